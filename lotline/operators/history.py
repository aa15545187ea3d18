"""How figures moved over time: fences refitted month by month, dashboard months revised file by file.

Nothing is refitted from scratch per month. Each row is counted at the step where it comes in (and again where a newer
version takes its place), and running sums give the state at every step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.dates import month_start
from lotline.functions.text import clean_text
from lotline.operators.outliers import metric_long, valid_metric
from lotline.operators.quantiles import exact_quantiles
from lotline.operators.serving import version_order
from lotline.rules import EVENT_DATE, OutlierRule

FENCES = ("lower_1_5", "upper_1_5", "lower_3_0", "upper_3_0")


def monthly_fence_drift(featured: DataFrame, rule: OutlierRule) -> DataFrame:
    """Fences per metric as they stood after each month, and how many older rows crossed them in that month.

    Rows without a date belong to every fit. `moved_out_*` counts values that were inside the fences of the month
    before and are outside the new ones, `moved_in_*` the reverse; both are null where there were no fences before.
    """
    rows = featured.withColumn("month", month_start(EVENT_DATE[rule.kind]))
    months = sorted(r[0] for r in rows.select("month").where("month is not null").distinct().collect())
    first = F.lit(months[0] if months else None).cast("date")
    long = (metric_long(rows, rule, "month").withColumns({"dated": F.col("month").isNotNull(), "valid_value": valid_metric()})
            .withColumn("month", F.coalesce("month", first)))
    values = long.where("valid_value").select("kind", "metric", "month", "value")
    q = exact_quantiles(values, ["kind", "metric"], "value", {"q1": 0.25, "q3": 0.75}, "valid", upto=("month", months))
    iqr = F.col("q3") - F.col("q1")
    before = Window.partitionBy("kind", "metric").orderBy("month")  # one row per month
    fits = (long.where("dated").select("kind", "metric", "month").distinct().join(q, ["kind", "metric", "month"], "left")
            .withColumns({"lower_1_5": F.col("q1") - rule.fence_k * iqr, "upper_1_5": F.col("q3") + rule.fence_k * iqr,
                          "lower_3_0": F.col("q1") - rule.extreme_k * iqr, "upper_3_0": F.col("q3") + rule.extreme_k * iqr})
            .withColumns({f"old_{name}": F.lag(name).over(before) for name in FENCES})).checkpoint()

    def outside(fit: Column, age: str, width: str) -> Column:
        return (F.col("value") < fit[f"{age}lower_{width}"]) | (F.col("value") > fit[f"{age}upper_{width}"])

    def crossed(fit: Column) -> Column:
        return (fit["month"] > F.col("month")) & ((outside(fit, "", "1_5") != outside(fit, "old_", "1_5"))
                                                  | (outside(fit, "", "3_0") != outside(fit, "old_", "3_0")))

    # A row meets its metric's fits, one per month, in place; only rows that cross a fence go further.
    by_metric = fits.where("old_lower_1_5 is not null").groupBy("kind", "metric").agg(
        F.collect_list(F.struct("month", *FENCES, *[f"old_{name}" for name in FENCES])).alias("fits"))
    moves = values.join(F.broadcast(by_metric), ["kind", "metric"]).select(
        "kind", "metric", "value", F.explode(F.filter("fits", crossed)).alias("fit"))
    fit = F.col("fit")
    moved = moves.groupBy("kind", "metric", "fit.month").agg(*[
        F.count_if(outside(fit, new, width) & ~outside(fit, old, width)).alias(f"moved_{way}_{width}")
        for width in ("1_5", "3_0") for way, new, old in (("out", "", "old_"), ("in", "old_", ""))])
    counts = [F.when(F.col("old_lower_1_5").isNotNull(), F.coalesce(name, F.lit(0))).alias(name)
              for name in ("moved_out_1_5", "moved_in_1_5", "moved_out_3_0", "moved_in_3_0")]
    return fits.join(moved, ["kind", "metric", "month"], "left").select(
        "kind", "metric", "month", F.coalesce("valid", F.lit(0)).alias("valid"), "q1", "q3", *FENCES, *counts)


def _version_changes(eligible: DataFrame, kind: str) -> DataFrame:
    """`file_month, month, price, change`: 1 where a row becomes its key's latest version, -1 where another replaces it."""
    price = F.col("ClosePrice").cast("double") if kind == "sold" else F.lit(None).cast("double")
    rows = eligible.select("file_month", clean_text("ListingKey").alias("key"), F.struct(
        version_order(kind).alias("version"), month_start(EVENT_DATE[kind]).alias("month"), price.alias("price")).alias("row"))
    so_far = Window.partitionBy("key").orderBy("file_month")  # one row per file month
    newest = (rows.where("key is not null").groupBy("key", "file_month").agg(F.max("row").alias("row"))
              .withColumn("row", F.max("row").over(so_far)).withColumn("old", F.lag("row").over(so_far))
              .where("old is null or old.version != row.version"))
    came = rows.where("key is null").select("file_month", "row").union(newest.select("file_month", "row"))
    went = newest.where("old is not null").select("file_month", F.col("old").alias("row"))
    return came.withColumn("change", F.lit(1)).union(went.withColumn("change", F.lit(-1))).select(
        F.lit(kind).alias("kind"), "file_month", "row.month", "row.price", "change")


def monthly_revisions(eligible: Mapping[str, DataFrame]) -> DataFrame:
    """The dashboard's monthly counts and median price as they stood after each file month, and how they changed.

    `eligible` has the dashboard-eligible rows per kind. A month is reported from the first file month that brought it
    a row, also when newer versions have since moved all its rows elsewhere.
    """
    changes, files = None, None
    for kind, rows in eligible.items():
        one, names = _version_changes(rows, kind), rows.select("file_month")
        changes, files = (one, names) if changes is None else (changes.union(one), files.union(names))
    changes = changes.where("month is not null").checkpoint()
    file_months = sorted(r[0] for r in files.distinct().collect())
    medians = exact_quantiles(changes.where("kind = 'sold'"), ["month"], "price", {"median_close_price": 0.5},
                              upto=("file_month", file_months), weight="change")
    steps = changes.groupBy("month", "file_month").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("change")).otherwise(0)).alias(f"{name}_change")
        for kind, name in (("listing", "new_listings"), ("sold", "closed_sales"))])
    later = F.filter(F.array(*map(F.lit, file_months)).cast("array<string>"), lambda f: f >= F.col("first"))
    grid = changes.groupBy("month").agg(F.min("file_month").alias("first")).select("month", F.explode(later).alias("file_month"))
    so_far = Window.partitionBy("month").orderBy("file_month")
    return (grid.join(steps, ["month", "file_month"], "left").fillna(0).join(medians, ["month", "file_month"], "left")
            .select("file_month", "month", F.sum("new_listings_change").over(so_far).alias("new_listings"),
                    F.sum("closed_sales_change").over(so_far).alias("closed_sales"), "median_close_price",
                    "new_listings_change", "closed_sales_change"))
