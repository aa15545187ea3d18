"""Exploratory market reports over the combined (uncleaned) residential rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import percent, round_half_even
from lotline.functions.parse import parse_date, parse_double
from lotline.functions.text import strip
from lotline.operators.ingest import residential_mask
from lotline.operators.profile import _value_long
from lotline.operators.quantiles import exact_quantiles
from lotline.rules import SUMMARY_FIELDS, SUMMARY_PROBS

BINS = 50


def field_values(df: DataFrame, fields: Sequence[str] = SUMMARY_FIELDS) -> DataFrame:
    """`field, value, rows`: each parsed value of the fields with its number of rows; null counts the missing ones."""
    return _value_long(df, fields).groupBy("field", "value").agg(F.count("*").alias("rows"))


def field_statistics(values: DataFrame) -> DataFrame:
    """Per field of `field_values`: counts, mean, extremes and quantiles, all from one search, and the quartiles of the
    trimmed values (`trimmed`), from a second one."""
    counts = values.groupBy("field").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("numeric_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("missing_count"),
        F.try_divide(F.sum(F.col("value") * F.col("rows")), F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))).alias("mean"))
    found = exact_quantiles(values, ["field"], "value", {"min": 0.0, **dict(SUMMARY_PROBS), "max": 1.0}, weight="rows")
    # Where no value lies between the outer percents, none is trimmed.
    between = values.join(F.broadcast(found), "field").where("value between p01 and p99").groupBy("field").agg(
        F.min("value").alias("low"), F.max("value").alias("high"))
    found = found.join(between, "field", "left").withColumns({"low": F.coalesce("low", "min"), "high": F.coalesce("high", "max")})
    quartiles = exact_quantiles(trimmed_values(values, found), ["field"], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, weight="rows")
    return counts.join(found, "field").join(quartiles, "field")


def trimmed_values(values: DataFrame, stats: DataFrame) -> DataFrame:
    """The values between the outer percents of their field, which become its range `low` to `high`."""
    limits = stats.select("field", "low", "high")
    return values.join(F.broadcast(limits), "field").where("value between low and high")  # one row a field


def numeric_distribution(values: DataFrame, stats: DataFrame, kind: str, k: float = 1.5) -> DataFrame:
    """Unrounded summary with 1.5 IQR bounds and counts strictly beyond them (invalid values included)."""
    iqr = F.col("p75") - F.col("p25")
    stats = stats.withColumns({"iqr": iqr, "lower_bound": F.col("p25") - F.lit(k) * iqr,
                               "upper_bound": F.col("p75") + F.lit(k) * iqr})
    beyond = values.join(F.broadcast(stats.select("field", "lower_bound", "upper_bound")), "field").groupBy("field").agg(
        F.sum(F.when(F.col("value") < F.col("lower_bound"), F.col("rows"))).alias("below_count"),
        F.sum(F.when(F.col("value") > F.col("upper_bound"), F.col("rows"))).alias("above_count"))
    return stats.join(beyond, "field", "left").select(
        F.lit(kind).alias("kind"), "field", "numeric_count", "missing_count", "min", "p01", "p05", "p25", "median",
        "mean", "p75", "p95", "p99", "max", "iqr", "lower_bound", "upper_bound",
        F.coalesce("below_count", F.lit(0)).alias("below_count"),
        F.coalesce("above_count", F.lit(0)).alias("above_count"))


def trimmed_histogram(values: DataFrame, stats: DataFrame, kind: str, bins: int = BINS) -> DataFrame:
    """Equal-width bins over the trimmed values; the maximum falls in the last bin; empty bins are 0."""
    width = (F.col("high") - F.col("low")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.col("low") + i.cast("double") * width

    # A value on an edge can come out one bin off in floating point, so its bin is checked against the edges.
    near = F.least(F.floor((F.col("value") - F.col("low")) * F.lit(float(bins)) / (F.col("high") - F.col("low"))), F.lit(bins - 1))
    place = (F.when((F.col("_near") > 0) & (F.col("value") < edge(F.col("_near"))), F.col("_near") - 1)
             .when((F.col("_near") < bins - 1) & (F.col("value") >= edge(F.col("_near") + 1)), F.col("_near") + 1)
             .otherwise(F.col("_near")))
    counts = (trimmed_values(values, stats).withColumn("_near", F.when(F.col("high") > F.col("low"), near).otherwise(F.lit(0)).cast("long"))
              .withColumn("_near", F.when(F.col("high") > F.col("low"), place).otherwise(F.col("_near")))
              .groupBy("field", (F.col("_near") + 1).cast("int").alias("bin")).agg(F.sum("rows").alias("count")))
    grid = stats.select("field", "low", "high", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["field", "bin"], "left").select(
        F.lit(kind).alias("kind"), "field", "bin", edge(F.col("bin") - 1).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("high")).otherwise(edge(F.col("bin"))).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def boxplot_stats(values: DataFrame, stats: DataFrame, kind: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and flier count of trimmed values, plus untrimmed median, min and max."""
    iqr = F.col("q3") - F.col("q1")
    fences = stats.withColumns({"_lo": F.col("q1") - F.lit(k) * iqr, "_hi": F.col("q3") + F.lit(k) * iqr})
    whiskers = (trimmed_values(values, stats).join(F.broadcast(fences.select("field", "_lo", "_hi")), "field").groupBy("field").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("high_whisker"),
        F.coalesce(F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("rows"))), F.lit(0)).alias("fliers")))
    return fences.join(whiskers, "field").select(
        F.lit(kind).alias("kind"), "field", "q1", F.col("q2").alias("median"), "q3", "low_whisker", "high_whisker", "fliers",
        F.col("median").alias("untrimmed_median"), F.col("min").alias("untrimmed_min"), F.col("max").alias("untrimmed_max"))


def capped_sample(df: DataFrame, values: DataFrame, stats: DataFrame, kind: str, fields: Sequence[str] = SUMMARY_FIELDS,
                  cap: int = 100_000, seed: int = 42) -> DataFrame:
    """At most `cap` trimmed values per field, the same on every run for a seed.

    `values` and `stats` are `field_values` and `field_statistics` of the rows. The rows with the smallest seeded hashes
    of position and value are kept. As hashes are spread evenly, the number of values tells how far to look: tasks pass on
    only `cap` rows and ten standard deviations more, and these few are ranked.
    """
    pos = F.col("src_pos") if "src_pos" in df.columns else F.xxhash64(*df.columns)
    share = (cap + 10 * (cap ** 0.5 + 1)) / F.col("_n")
    limits = (trimmed_values(values, stats).groupBy("field").agg(F.sum("rows").alias("_n"))
              .join(stats.select("field", "low", "high"), "field").withColumn("_share", share))
    long = df.select(pos.alias("_pos"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), parse_double(F.col(f)).alias("value")) for f in fields if f in df.columns])))
    near = (long.join(F.broadcast(limits), "field").where("value between low and high")  # one row a field
            .withColumn("_h", F.xxhash64(F.lit(seed), "_pos", "value"))
            .where(F.col("_h") / F.lit(2.0 ** 64) + 0.5 <= F.col("_share")))
    first = F.row_number().over(Window.partitionBy("field").orderBy("_h", "_pos"))
    return near.withColumn("_rank", first).where(F.col("_rank") <= cap).select(F.lit(kind).alias("kind"), "field", "value")


def residential_share(df: DataFrame, kind: str) -> DataFrame:
    res = residential_mask() if "PropertyType" in df.columns else F.lit(False)
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(res).alias("residential_rows")).select(
        F.lit(kind).alias("kind"), "total_rows", "residential_rows",
        percent("residential_rows", "total_rows", digits=2, empty=0.0).alias("percent"))


def sale_to_list(sold_res: DataFrame) -> DataFrame:
    close, lst = parse_double("ClosePrice"), parse_double("ListPrice")
    ok = (close > 0) & (lst > 0)
    agg = sold_res.agg(F.count_if(ok).alias("eligible"), F.count_if(ok & (close > lst)).alias("_above"),
                       F.count_if(ok & (close == lst)).alias("_at"), F.count_if(ok & (close < lst)).alias("_below"))
    return agg.select("eligible", *[percent(f"_{n}", "eligible", digits=2, empty=None).alias(f"{n}_percent")
                                    for n in ("above", "at", "below")])


def date_consistency(res: DataFrame, kind: str) -> DataFrame:
    def d(c):
        return parse_date(c) if c in res.columns else F.lit(None).cast("date")
    lc, pc, cd = d("ListingContractDate"), d("PurchaseContractDate"), d("CloseDate")
    a, b, c = F.coalesce(lc > cd, F.lit(False)), F.coalesce(pc > cd, F.lit(False)), F.coalesce(lc > pc, F.lit(False))
    return res.agg(F.count_if(a).alias("listing_after_close"), F.count_if(b).alias("purchase_after_close"),
                   F.count_if(c).alias("listing_after_purchase"), F.count_if(a | b | c).alias("any_issue")).select(
        F.lit(kind).alias("kind"), "listing_after_close", "purchase_after_close", "listing_after_purchase",
        "any_issue")


def county_prices(sold_res: DataFrame, min_sales: int = 30) -> DataFrame:
    """Counties with at least `min_sales` positive sales, ranked by unrounded median (gaps on ties)."""
    county = strip("CountyOrParish")
    rows = sold_res.select(county.alias("county"), parse_double("ClosePrice").alias("price")).where(
        (F.col("price") > 0) & F.col("county").isNotNull() & (F.col("county") != ""))
    agg = rows.groupBy("county").agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("_mean"),
                                     F.min("price").alias("_min"), F.max("price").alias("_max"))
    med = exact_quantiles(rows, ["county"], "price", {"_median": 0.5})
    big = agg.where(F.col("sales") >= min_sales).join(med, "county")
    # One row per county after the aggregation, so a whole-table window is small.
    rank = F.rank().over(Window.orderBy(F.col("_median").desc()))
    return big.select("county", "sales", round_half_even("_median", 2).alias("median_price"),
                      round_half_even("_mean", 2).alias("mean_price"), round_half_even("_min", 2).alias("min_price"),
                      round_half_even("_max", 2).alias("max_price"), rank.cast("int").alias("rank"), "_median")\
        .orderBy(F.col("_median").desc(), F.col("sales").desc()).drop("_median")


def market_summary(all_rows: dict, res_rows: dict) -> DataFrame:
    """Fifteen-row long table (dataset, category, metric, value, unit, notes)."""
    from lotline.rules import DATASET_LABELS
    parts = []
    for kind in ("listing", "sold"):
        share = residential_share(all_rows[kind], kind)
        parts.append(share.select(F.lit(DATASET_LABELS[kind]).alias("dataset"), F.inline(F.array(
            F.struct(F.lit("coverage").alias("category"), F.lit("residential_share").alias("metric"),
                     F.col("percent").cast("double").alias("value"), F.lit("percent").alias("unit"),
                     F.concat(F.col("residential_rows").cast("string"), F.lit(" of "),
                              F.col("total_rows").cast("string"), F.lit(" rows")).alias("notes"))))))
    sold = res_rows["sold"]
    close, dom = parse_double("ClosePrice"), parse_double("DaysOnMarket")
    agg = sold.agg(F.avg(close).alias("mean_close"), F.count_if(close <= 0).alias("nonpos"),
                   F.count_if(close > 0).alias("pos"), F.avg(dom).alias("mean_dom"),
                   F.count_if(dom < 0).alias("neg_dom"))
    med = exact_quantiles(sold.select(F.lit(1).alias("_g"), close.alias("c"), dom.alias("d"))
                          .select("_g", F.inline(F.array(F.struct(F.lit("c").alias("m"), F.col("c").alias("v")),
                                                         F.struct(F.lit("d").alias("m"), F.col("d").alias("v"))))),
                          ["_g", "m"], "v", {"median": 0.5})
    med_c = med.where(F.col("m") == "c").select(F.col("median").alias("median_close"), "_g")
    med_d = med.where(F.col("m") == "d").select(F.col("median").alias("median_dom"), "_g")
    stl = sale_to_list(sold)
    dc = date_consistency(sold, "sold")
    one = (agg.withColumn("_g", F.lit(1)).join(med_c, "_g", "left").join(med_d, "_g", "left")
           .join(stl.withColumn("_g", F.lit(1)), "_g").join(dc.withColumn("_g", F.lit(1)), "_g"))

    def row(cat, metric, val, unit, note=""):
        return F.struct(F.lit(cat).alias("category"), F.lit(metric).alias("metric"), val.cast("double").alias("value"),
                        F.lit(unit).alias("unit"), F.lit(note).alias("notes"))
    rows = F.array(
        row("price", "close_price_mean", F.col("mean_close"), "usd", "uncleaned values"),
        row("price", "close_price_median", F.col("median_close"), "usd", "uncleaned values"),
        row("price", "close_price_nonpositive", F.col("nonpos"), "rows"),
        row("price", "close_price_positive", F.col("pos"), "rows"),
        row("timing", "days_on_market_median", F.col("median_dom"), "days"),
        row("timing", "days_on_market_mean", F.col("mean_dom"), "days"),
        row("timing", "days_on_market_negative", F.col("neg_dom"), "rows"),
        row("sale_to_list", "above_list_percent", F.col("above_percent"), "percent"),
        row("sale_to_list", "at_list_percent", F.col("at_percent"), "percent"),
        row("sale_to_list", "below_list_percent", F.col("below_percent"), "percent"),
        row("dates", "listing_after_close", F.col("listing_after_close"), "rows"),
        row("dates", "purchase_after_close", F.col("purchase_after_close"), "rows"),
        row("dates", "listing_after_purchase", F.col("listing_after_purchase"), "rows"),
    )
    parts.append(one.select(F.lit("sold").alias("dataset"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
