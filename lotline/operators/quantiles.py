"""Exact grouped quantiles that hold up on skewed, very large groups.

Spark's `percentile` keeps every value of a group in one aggregation buffer,
so a global fence over a whole dataset (one group) or a hot segment (a third
of all rows) lands in a single task. This operator ranks values over many:

1. Collapse the input to distinct `(group, value)` pairs with a weight, and
   deal them out in ranges of group and value (with `upto`, by their leading
   digits). The result is checkpointed, and every later step reads it.
2. Sum the weights per group and range. A running sum over a group's ranges
   tells which of them holds each needed rank.
3. Sort only those ranges to find the values.

No task holds more than one range. Interpolation follows the linear rule at
rank (n - 1) * p, written as NumPy writes it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotline.functions.numbers import lerp
from lotline.session import checkpoint_root


#: Summaries of so many groups (some 10 MB) are sent to every executor; more are joined by a shuffle.
FEW_GROUPS = 20_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                    count_name: str | None = None, ranks: Mapping[str, object] | None = None,
                    upto: tuple[str, Sequence] | None = None, weight: str | None = None) -> DataFrame:
    """One row per group of `keys` with a column per entry of `probs`.

    Null and NaN values are ignored; a group with no values gets no row.
    When `count_name` is given, the number of values is added under that name.
    `ranks` adds order statistics by exact 0-based rank: name -> function of
    the group's value count (a Column) giving the rank (clamped to the group).

    `upto` names a column and its steps, such as months: every group then gets a
    row per step, over the values of that step and all before it. `weight`
    counts a value more than once, or takes it away again with a negative count
    at a later step.
    """
    keys = list(keys)
    step, steps = upto or (None, ())
    by = [*keys, step] if step else keys
    rank_fns = dict(ranks or {})
    names = [*probs, *rank_fns]
    v = F.col(value)
    data = df.select(*by, v.cast("double").alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    checkpoint_root(df.sparkSession)
    dv = data.groupBy(*by, "_v").agg(F.sum("_w").alias("_w"))
    # The values of a searched range are looked at once per step, so with steps the ranges are narrow, whatever the tasks.
    dv = (dv.withColumn("_range", _leading_digits(F.col("_v"))) if step
          else dv.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id())).checkpoint(eager=True)
    ranges = dv.groupBy(*by, "_range").agg(F.sum("_w").alias("_c"))
    if step:
        later = F.filter(F.array(*map(F.lit, steps)).cast(ArrayType(df.schema[step].dataType)), lambda s: s >= F.col(step))
        ranges = ranges.withColumn(step, F.explode(later)).groupBy(*by, "_range").agg(F.sum("_c").alias("_c"))
    stats = ranges.groupBy(*by).agg(F.sum("_c").alias("_n"))

    # Positions to find: (n - 1) * p for every p, plus exact ranks. A position between two ranks needs both.
    n = F.col("_n")
    asked = [(name, (n - 1).cast("double") * float(p)) for name, p in probs.items()]
    asked += [(name, F.least(F.greatest(fn(n).cast("long"), F.lit(0)), n - 1).cast("double"))
              for name, fn in rank_fns.items()]
    wanted = stats.select(*by, "_n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), at.alias("_at")) for name, at in asked]))).select(
        *by, "_n", "_name", "_at", F.explode(F.array_distinct(F.array(
            F.floor("_at").cast("long"), F.ceil("_at").cast("long")))).alias("_rank"))

    # First the range that holds each rank, then the value within it.
    in_range = wanted.join(_running(ranges, by, "_range", "_c"), by).where(
        (F.col("_start") <= F.col("_rank")) & (F.col("_rank") < F.col("_end")))
    searched = in_range.groupBy(*by, "_range").agg(F.collect_list(F.struct(  # no more than two ranks per name
        (F.col("_rank") - F.col("_start")).alias("within"), "_name", "_at", "_n")).alias("_asked"))
    if step:
        found = (dv.withColumnRenamed(step, "_step").join(searched, [*keys, "_range"]).where(F.col("_step") <= F.col(step))
                 .groupBy(*by, "_range", "_v").agg(F.sum("_w").alias("_w"), F.first("_asked").alias("_asked")))
    else:
        found = dv.join(searched, [*keys, "_range"])
    values = _running(found, [*by, "_range"], "_v", "_w").select(
        *by, "_v", F.inline(F.filter("_asked", lambda x: (x["within"] >= F.col("_start")) & (x["within"] < F.col("_end")))))

    def quantile(name: str) -> Column:
        low, high, at = (f(F.when(F.col("_name") == name, F.col(c)))
                         for f, c in ((F.min, "_v"), (F.max, "_v"), (F.max, "_at")))
        return F.when(low == high, low).otherwise(lerp(low, high, at - F.floor(at))).alias(name)

    counts = [F.max("_n").alias(count_name)] if count_name else []
    return values.groupBy(*by).agg(*map(quantile, names), *counts)


def bracketed_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                        count_name: str | None = None, rank_error: float = 0.0005) -> DataFrame:
    """`exact_quantiles` for few groups of any size: one row per group with a column per entry of `probs`.

    A first pass summarises each group in a mergeable sketch, which brackets every needed rank between two values. A
    second pass counts the values outside the brackets and keeps only those inside apart. These few are ranked exactly.
    Should a sketch have missed a rank, the groups concerned take the longer way.
    """
    checkpoint_root(df.sparkSession)
    keys, v = list(keys), F.col(value).cast("double")
    data = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    order = sorted(probs, key=probs.get)
    slack = 3 * rank_error
    marks = [m for name in order for m in (max(0.0, probs[name] - slack), min(1.0, probs[name] + slack))]
    sketch = data.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most"),
                                     F.percentile_approx("_v", marks, round(1 / rank_error)).alias("_marks"))

    def mark(i: int) -> Column:
        p = probs[order[i // 2]]
        return F.col("_least") if p == 0 or marks[i] == 0 else F.col("_most") if p == 1 or marks[i] == 1 else F.col("_marks")[i]

    groups = sketch.select(*keys, "_n", F.array(*[mark(2 * i) for i in range(len(order))]).alias("_lows"),
                           F.array(*[mark(2 * i + 1) for i in range(len(order))]).alias("_highs")).checkpoint(eager=True)
    # How many brackets begin at or below a value tells its place among them; values past the last of those are only counted.
    begun = F.size(F.filter("_lows", lambda low: low <= F.col("_v")))
    inside = F.col("_v") <= F.try_element_at("_highs", F.greatest("_begun", F.lit(1)))
    few = F.broadcast(groups) if groups.count() <= FEW_GROUPS else groups
    counted = (data.join(few, keys).withColumn("_begun", begun)
               .select(*keys, "_begun", F.when((F.col("_begun") > 0) & inside, F.col("_v")).alias("_v"))
               .groupBy(*keys, "_begun", "_v").agg(F.count("*").alias("_w")))
    so_far = Window.partitionBy(*keys).orderBy("_begun", F.asc_nulls_last("_v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_w").over(so_far)).join(few.select(*keys, "_n"), keys)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_w") <= rank) & (rank < F.col("_end")), F.col("_v")))

    found = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"), *[
        at_rank(f((F.col("_n") - 1) * F.lit(float(probs[name])))).alias(f"_{side}_{name}")
        for name in order for side, f in (("low", F.floor), ("high", F.ceil))]).checkpoint(eager=True)

    def quantile(name: str) -> Column:
        low, high, at = F.col(f"_low_{name}"), F.col(f"_high_{name}"), (F.col("_n") - 1) * F.lit(float(probs[name]))
        return F.when(low == high, low).otherwise(lerp(low, high, at - F.floor(at))).alias(name)

    counts = [F.col("_n").alias(count_name)] if count_name else []
    missed = found.where(" or ".join(f"`_{side}_{name}` is null" for name in order for side in ("low", "high")))
    out = found.select(*keys, *map(quantile, probs), *counts)
    if missed.isEmpty():
        return out
    again = df.join(missed.select(*keys), keys, "left_semi")
    return out.join(missed.select(*keys), keys, "left_anti").unionByName(exact_quantiles(again, keys, value, probs, count_name))


def _running(df: DataFrame, keys: Sequence[str], order: str, weight: str) -> DataFrame:
    """Add the weight before each row (`_start`) and up to it (`_end`), within `keys`."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_end", F.sum(weight).over(so_far)).withColumn("_start", F.col("_end") - F.col(weight))


def _leading_digits(v: Column) -> Column:
    """A number that never falls as `v` grows, alike for values of one magnitude that share their first three digits."""
    size = F.abs(v)
    power = F.greatest(F.least(F.floor(F.log10(size)), F.lit(308)), F.lit(-300))
    digits = F.least(F.floor(size / F.pow(F.lit(10.0), (power - 2).cast("double"))), F.lit(9999))
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("long") * ((power + 400) * 10_000 + digits))


def segment_medians(df: DataFrame, segments: Column, keys: Sequence[str], measures: Mapping[str, str],
                    count_name: str) -> DataFrame:
    """Rows and exact medians of several measures (name -> column) for all segments that each row belongs to.

    `segments` is an array of structs with the fields `keys`, none of them null. A first pass counts values by their
    leading digits only, which tells where each median lies. A second pass takes just the values with those digits. What
    is shuffled are these counts and values, not a copy of every row per segment and measure. Meanwhile a 64-bit hash stands
    for a segment, so its labels are not copied per measure. Null and NaN are ignored; a measure without values is null.
    """
    checkpoint_root(df.sparkSession)
    keys, by = list(keys), ["_s", "_m"]
    segment_sizes = (df.select(F.explode(segments).alias("_s")).select("_s.*").groupBy(*keys).agg(F.count("*").alias(count_name))
                     .withColumn("_s", F.xxhash64(*keys)))
    values = df.select(F.transform(segments, lambda s: F.xxhash64(*[s[k] for k in keys])).alias("_s"), *[
        F.nanvl(F.col(source).cast("double"), F.lit(None).cast("double")).alias(f"_{i}") for i, source in enumerate(measures.values())])
    # Digits are found once per row, before it is unfolded.
    rows = values.select("_s", F.filter(F.array(*[
        F.struct(F.lit(i).alias("_m"), F.col(f"_{i}").alias("_v"), _leading_digits(F.col(f"_{i}")).alias("_digits")).cast(
            "struct<_m: int, _v: double, _digits: bigint>")
        for i in range(len(measures))]), lambda x: x["_v"].isNotNull()).alias("_values")).select(
        F.explode("_s").alias("_s"), "_values").select("_s", F.inline("_values"))
    counted = rows.groupBy(*by, "_digits").agg(F.count("*").alias("_w")).checkpoint(eager=True)

    # The middle one or two ranks, and the leading digits found there.
    low, high = F.expr("(_n - 1) div 2"), F.expr("_n div 2")
    sizes = F.sum("_w").over(Window.partitionBy(*by))
    wanted = (_running(counted, by, "_digits", "_w").withColumn("_n", sizes)
              .where((F.col("_start") <= high) & (low < F.col("_end")))
              .select(*by, "_digits", (low - F.col("_start")).alias("_low"), (high - F.col("_start")).alias("_high"))
              .checkpoint(eager=True))
    place = [*by, "_digits"]
    if wanted.count() <= FEW_GROUPS:
        found = rows.join(F.broadcast(wanted), place).groupBy(*place, "_low", "_high", "_v").agg(F.count("*").alias("_w"))
    else:
        found = rows.groupBy(*place, "_v").agg(F.count("*").alias("_w")).join(wanted, place)
    ranked = _running(found, place, "_v", "_w")

    def median(i: int, name: str) -> Column:
        least, most = (F.max(F.when((F.col("_m") == i) & (F.col("_start") <= F.col(r)) & (F.col(r) < F.col("_end")), F.col("_v")))
                       for r in ("_low", "_high"))
        return F.when(least == most, least).otherwise(lerp(least, most, F.lit(0.5))).alias(name)

    medians = ranked.groupBy("_s").agg(*[median(i, name) for i, name in enumerate(measures)])
    return segment_sizes.join(medians, "_s", "left").select(*keys, count_name, *measures)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                     rank_error: float) -> DataFrame:
    """Quantiles with rank error at most `rank_error * n`, in one pass.

    Uses Spark's Greenwald-Khanna sketch (`percentile_approx`), whose
    accuracy parameter is the inverse of the relative rank error.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    names = list(probs)
    arr = F.percentile_approx(F.col(value).cast("double"), [float(probs[n]) for n in names], accuracy)
    data = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    out = data.groupBy(*keys).agg(arr.alias("_qs"))
    return out.select(*keys, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
