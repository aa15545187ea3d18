"""Outlier screening: IQR fences per dataset and metric, row verdicts, reasons.

Fences are fitted once per dataset over every featured row (all versions)
with the exact quantile operator, then joined to the rows as a one-row-per-
kind broadcast table. Every flag is a non-null boolean: a null or invalid
value is never an IQR outlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import relative_change, safe_ratio
from lotline.operators.quantiles import bracketed_quantiles
from lotline.rules import GAP_REASONS, RATIO_REASON, Metric, OutlierRule

FENCE_PROBS = {"min": 0.0, "p01": 0.01, "p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95,
               "p99": 0.99, "max": 1.0}
VERDICT_FLAGS = ("BusinessRuleInvalidFlag", "CoreIQRFlag", "ReviewIQRFlag", "ExtremeReviewIQRFlag",
                 "AnyIQRFlag", "AnyOutlierFlag", "AnalysisExcludeFlag")


class ReconcileFailed(RuntimeError):
    pass


def _value(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("double") if name in df.columns else F.lit(None).cast("double")


def valid_value(v: Column, m: Metric) -> Column:
    return v > 0 if m.valid == "positive" else v >= 0


def metric_long(df: DataFrame, rule: OutlierRule, *keep: str) -> DataFrame:
    """(kind, metric, value) for every row and metric, with the columns of `keep`."""
    arr = F.array(*[F.struct(F.lit(m.name).alias("metric"), _value(df, m.name).alias("value"),
                             F.lit(m.valid).alias("valid_rule")) for m in rule.metrics])
    return df.select("kind", *keep, F.inline(arr))


def valid_metric() -> Column:
    """Whether a row of `metric_long` has a value that its metric's rule accepts."""
    v = F.col("value")
    return F.coalesce(F.when(F.col("valid_rule") == "positive", v > 0).otherwise(v >= 0), F.lit(False))


def iqr_thresholds(featured: DataFrame, rule: OutlierRule) -> DataFrame:
    """Counts, exact quantiles of valid values, fences and flagged counts per metric.

    The job fails (lazily, when the table is computed) if a metric has no
    valid value.
    """
    long = metric_long(featured, rule)
    v = F.col("value")
    long = long.withColumn("_valid", valid_metric())
    counts = long.groupBy("kind", "metric").agg(
        F.count(F.lit(1)).alias("total"), F.count("value").alias("populated"),
        F.count_if(F.col("_valid")).alias("valid"))
    # Every metric has a row, so that one without any value is noticed too.
    metrics = featured.sparkSession.createDataFrame([(rule.kind, m.name) for m in rule.metrics], "kind string, metric string")
    counts = F.broadcast(metrics).join(counts, ["kind", "metric"], "left").fillna(0, ["total", "populated", "valid"])
    counts = counts.withColumns({"missing": F.col("total") - F.col("populated"),
                                 "invalid": F.col("populated") - F.col("valid")})
    q = bracketed_quantiles(long.where(F.col("_valid")), ["kind", "metric"], "value", FENCE_PROBS)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"iqr": iqr,
                            "lower_1_5": F.col("q1") - F.lit(rule.fence_k) * iqr,
                            "upper_1_5": F.col("q3") + F.lit(rule.fence_k) * iqr,
                            "lower_3_0": F.col("q1") - F.lit(rule.extreme_k) * iqr,
                            "upper_3_0": F.col("q3") + F.lit(rule.extreme_k) * iqr})
    b = F.broadcast(fences.select("kind", "metric", "lower_1_5", "upper_1_5", "lower_3_0", "upper_3_0"))
    flagged = long.where(F.col("_valid")).join(b, ["kind", "metric"]).groupBy("kind", "metric").agg(
        F.count_if((v < F.col("lower_1_5")) | (v > F.col("upper_1_5"))).alias("flagged_1_5"),
        F.count_if((v < F.col("lower_3_0")) | (v > F.col("upper_3_0"))).alias("flagged_3_0"))
    out = counts.join(fences, ["kind", "metric"], "left").join(flagged, ["kind", "metric"], "left")
    out = out.withColumns({
        "flagged_1_5": F.coalesce("flagged_1_5", F.lit(0)).cast("long"),
        "flagged_3_0": F.coalesce("flagged_3_0", F.lit(0)).cast("long"),
        "flagged_1_5_fraction": F.try_divide(F.col("flagged_1_5").cast("double"), F.col("valid").cast("double")),
        "flagged_3_0_fraction": F.try_divide(F.col("flagged_3_0").cast("double"), F.col("valid").cast("double")),
    })
    order = F.create_map(*[x for i, m in enumerate(rule.metrics) for x in (F.lit(m.name), F.lit(i))])
    out = out.withColumn("metric_order", order[F.col("metric")])
    guard = F.when(F.col("valid") == 0, F.raise_error(F.concat(F.lit("no valid value for metric "),
                                                               F.col("metric"))))
    return out.withColumn("valid", F.when(F.col("valid") > 0, F.col("valid")).otherwise(guard.cast("long")))


def fence_row(thresholds: DataFrame, rule: OutlierRule) -> DataFrame:
    """One row per kind with every metric's four fences as columns."""
    aggs = []
    for m in rule.metrics:
        sel = F.col("metric") == m.name
        for f in ("lower_1_5", "upper_1_5", "lower_3_0", "upper_3_0"):
            aggs.append(F.max(F.when(sel, F.col(f))).alias(f"_{m.name}_{f}"))
    return thresholds.groupBy("kind").agg(*aggs)


def apply_flags(featured: DataFrame, thresholds: DataFrame, rule: OutlierRule) -> DataFrame:
    """Every featured row with per-metric flags, verdicts, count and reasons.

    The fence table has one row per kind, so it is broadcast and the rows are
    never shuffled.
    """
    df = featured.join(F.broadcast(fence_row(thresholds, rule)), "kind", "left")
    cols: dict[str, Column] = {}
    invalid, iqr, extreme = {}, {}, {}
    for m in rule.metrics:
        v = _value(df, m.name)
        present = v.isNotNull()
        ok = present & valid_value(v, m)
        invalid[m.name] = F.coalesce(present & ~valid_value(v, m), F.lit(False))
        iqr[m.name] = F.coalesce(ok & ((v < F.col(f"_{m.name}_lower_1_5")) | (v > F.col(f"_{m.name}_upper_1_5"))),
                                 F.lit(False))
        extreme[m.name] = F.coalesce(ok & ((v < F.col(f"_{m.name}_lower_3_0")) | (v > F.col(f"_{m.name}_upper_3_0"))),
                                     F.lit(False))
        cols[f"{m.name}IQRFlag"] = iqr[m.name]
        cols[f"{m.name}ExtremeIQRFlag"] = extreme[m.name]
    if rule.check_list_price_ratio:
        ratio = safe_ratio(_value(df, "ListPrice"), _value(df, "OriginalListPrice"))
        mismatch = F.coalesce((ratio < F.lit(rule.ratio_low)) | (ratio > F.lit(rule.ratio_high)), F.lit(False))
    else:
        ratio = F.lit(None).cast("double")
        mismatch = F.lit(False)
    cols["ListToOriginalListRatio"] = ratio
    cols["ListPriceOriginalMismatchFlag"] = mismatch
    gaps = [F.coalesce(_value(df, g) < 0, F.lit(False)) for g, _ in GAP_REASONS]
    date_bad = gaps[0] | gaps[1]
    cols["DateSequenceInvalidFlag"] = date_bad
    df = df.withColumns(cols)

    def any_of(xs):
        out = F.lit(False)
        for x in xs:
            out = out | x
        return out

    ratio_col = F.col("ListPriceOriginalMismatchFlag")
    business = any_of([invalid[m.name] for m in rule.metrics]) | ratio_col
    core = any_of([F.col(f"{m.name}IQRFlag") for m in rule.core])
    review = any_of([F.col(f"{m.name}IQRFlag") for m in rule.review])
    extreme_review = any_of([F.col(f"{m.name}ExtremeIQRFlag") for m in rule.review])
    date_col = F.col("DateSequenceInvalidFlag")
    count = sum((F.col(f"{m.name}IQRFlag").cast("long") for m in rule.metrics), F.lit(0).cast("long"))
    df = df.withColumns({
        "BusinessRuleInvalidFlag": business,
        "CoreIQRFlag": core,
        "ReviewIQRFlag": review,
        "ExtremeReviewIQRFlag": extreme_review,
    })
    df = df.withColumns({
        "AnyIQRFlag": F.col("CoreIQRFlag") | F.col("ReviewIQRFlag"),
        "AnyOutlierFlag": F.col("BusinessRuleInvalidFlag") | date_col | F.col("CoreIQRFlag") | F.col("ReviewIQRFlag"),
        "AnalysisExcludeFlag": F.col("BusinessRuleInvalidFlag") | date_col | F.col("CoreIQRFlag")
        | F.col("ExtremeReviewIQRFlag"),
        "OutlierFlagCount": count + F.col("BusinessRuleInvalidFlag").cast("long") + date_col.cast("long"),
    })
    outlier_parts, exclusion_parts = [], []
    for m in rule.metrics:
        inv = F.when(invalid[m.name], F.lit(m.invalid_label))
        outlier_parts += [inv, F.when(F.col(f"{m.name}IQRFlag"), F.lit(f"{m.name} outside 1.5 IQR"))]
        if m.review:
            exclusion_parts += [inv, F.when(F.col(f"{m.name}ExtremeIQRFlag"),
                                            F.lit(f"{m.name} outside 3.0 IQR extreme fence"))]
        else:
            exclusion_parts += [inv, F.when(F.col(f"{m.name}IQRFlag"), F.lit(f"{m.name} outside 1.5 IQR"))]
    tail = [F.when(ratio_col, F.lit(RATIO_REASON))] + [F.when(g, F.lit(text)) for g, (_, text) in
                                                       zip(gaps, GAP_REASONS)]
    df = df.withColumns({
        "OutlierReason": F.nullif(F.concat_ws("; ", *outlier_parts, *tail), F.lit("")),
        "AnalysisExclusionReason": F.nullif(F.concat_ws("; ", *exclusion_parts, *tail), F.lit("")),
    })
    return df.drop(*[c for c in df.columns if c.startswith("_") and c.endswith(("_1_5", "_3_0"))])


def analysis_clean(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("AnalysisExcludeFlag"))


def dashboard_eligible(flagged: DataFrame, rule: OutlierRule) -> DataFrame:
    """No business or date problem and no metric beyond its 3.0 fence (core included)."""
    bad = F.col("BusinessRuleInvalidFlag") | F.col("DateSequenceInvalidFlag")
    for m in rule.metrics:
        bad = bad | F.col(f"{m.name}ExtremeIQRFlag")
    return flagged.where(~bad)


def flag_summary(flagged: DataFrame, rule: OutlierRule, kind: str) -> DataFrame:
    specs = [("IQR", m.name, f"{m.name}IQRFlag", not m.review) for m in rule.metrics]
    specs += [("Extreme IQR", m.name, f"{m.name}ExtremeIQRFlag", True) for m in rule.review]
    specs += [("Business Rule", None, "BusinessRuleInvalidFlag", True),
              ("Date Sequence", None, "DateSequenceInvalidFlag", True)]
    agg = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c)).alias(f"_c{i}") for i, (_, _, c, _) in enumerate(specs)])
    arr = F.array(*[F.struct(F.lit(t).alias("flag_type"), F.lit(mname).cast("string").alias("metric"),
                             F.col(f"_c{i}").alias("count"), F.lit(ex).alias("excludes"))
                    for i, (t, mname, _, ex) in enumerate(specs)])
    return agg.select("_rows", F.inline(arr)).select(
        F.lit(kind).alias("kind"), "flag_type", "metric", "count",
        F.try_divide(F.col("count").cast("double"), F.col("_rows").cast("double")).alias("fraction"), "excludes")


def reason_combinations(flagged: DataFrame, kind: str) -> DataFrame:
    both = flagged.select(F.explode(F.array(
        F.struct(F.lit("outlier").alias("reason_type"), F.col("OutlierReason").alias("reason")),
        F.struct(F.lit("exclusion").alias("reason_type"), F.col("AnalysisExclusionReason").alias("reason")),
    )).alias("r")).select("r.reason_type", "r.reason").where(F.col("reason").isNotNull())
    return both.groupBy("reason_type", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(kind).alias("kind"), "reason_type", "reason", "rows")


def outlier_counters(flagged: DataFrame, rule: OutlierRule) -> DataFrame:
    """One wide row: rows, excluded, clean, per-verdict and per-metric counts."""
    aggs = [F.count(F.lit(1)).alias("flagged_rows"),
            F.count_if(F.col("AnalysisExcludeFlag")).alias("excluded_rows"),
            F.count_if(~F.col("AnalysisExcludeFlag")).alias("clean_rows"),
            F.count_if(F.col("DateSequenceInvalidFlag")).alias("DateSequenceInvalidFlag"),
            F.count_if(F.col("ListPriceOriginalMismatchFlag")).alias("ListPriceOriginalMismatchFlag")]
    aggs += [F.count_if(F.col(c)).alias(c) for c in VERDICT_FLAGS]
    for m in rule.metrics:
        aggs += [F.count_if(F.col(f"{m.name}IQRFlag")).alias(f"{m.name}IQRFlag"),
                 F.count_if(F.col(f"{m.name}ExtremeIQRFlag")).alias(f"{m.name}ExtremeIQRFlag")]
    return flagged.agg(*aggs)


def outlier_summary(featured: DataFrame, flagged: DataFrame, clean: DataFrame, rule: OutlierRule,
                    kind: str) -> DataFrame:
    """Per dataset: input, flagged, clean rows, flag counts, fractions and reconciliation booleans."""
    counters = outlier_counters(flagged, rule)
    inputs = featured.groupBy("kind").agg(F.count(F.lit(1)).alias("input_rows"))
    cleans = clean.groupBy("kind").agg(F.count(F.lit(1)).alias("written_clean_rows"))
    out = counters.withColumn("kind", F.lit(kind)).join(inputs, "kind", "left").join(cleans, "kind", "left")
    out = out.withColumns({"input_rows": F.coalesce("input_rows", F.lit(0)),
                           "written_clean_rows": F.coalesce("written_clean_rows", F.lit(0))})
    return out.withColumns({
        "excluded_fraction": F.try_divide(F.col("excluded_rows").cast("double"), F.col("flagged_rows").cast("double")),
        "retained_fraction": F.try_divide(F.col("clean_rows").cast("double"), F.col("flagged_rows").cast("double")),
        "rows_preserved": F.col("flagged_rows") == F.col("input_rows"),
        "clean_reconciles": (F.col("written_clean_rows") + F.col("excluded_rows")) == F.col("input_rows"),
    })


def before_after(flagged: DataFrame, rule: OutlierRule, kind: str) -> DataFrame:
    """Per metric: rows, populated, exact median and mean before and after exclusion."""
    arr = F.array(*[F.struct(F.lit(m.name).alias("metric"), _value(flagged, m.name).alias("value"))
                    for m in rule.metrics])
    sides = F.array(F.lit("before"), F.when(~F.col("AnalysisExcludeFlag"), F.lit("after")))
    long = (flagged.select(F.inline(arr), F.explode(sides).alias("side")).where(F.col("side").isNotNull()))
    stats = long.groupBy("metric", "side").agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("populated"),
                                               F.avg("value").alias("mean"))
    med = bracketed_quantiles(long, ["metric", "side"], "value", {"median": 0.5})
    both = stats.join(med, ["metric", "side"], "left")

    def side(s, c):
        return F.max(F.when(F.col("side") == s, F.col(c)))

    wide = both.groupBy("metric").agg(
        F.coalesce(side("before", "rows"), F.lit(0)).alias("rows_before"),
        F.coalesce(side("after", "rows"), F.lit(0)).alias("rows_after"),
        F.coalesce(side("before", "populated"), F.lit(0)).alias("populated_before"),
        F.coalesce(side("after", "populated"), F.lit(0)).alias("populated_after"),
        side("before", "median").alias("median_before"), side("after", "median").alias("median_after"),
        side("before", "mean").alias("mean_before"), side("after", "mean").alias("mean_after"))
    return wide.select(
        F.lit(kind).alias("kind"), "metric", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "populated_before", "populated_after",
        "median_before", "median_after", "mean_before", "mean_after",
        (F.col("median_after") - F.col("median_before")).alias("median_change"),
        (F.col("mean_after") - F.col("mean_before")).alias("mean_change"),
        relative_change("median_after", "median_before").alias("median_change_percent"),
        relative_change("mean_after", "mean_before").alias("mean_change_percent"))


def key_order_check(featured: DataFrame, flagged: DataFrame, kind: str) -> DataFrame:
    """Positions whose listing key differs between source and flagged rows (null as '')."""
    a = featured.select("src_pos", F.coalesce(F.col("ListingKey"), F.lit("")).alias("_a"))
    b = flagged.select("src_pos", F.coalesce(F.col("ListingKey"), F.lit("")).alias("_b"))
    j = a.join(b, "src_pos", "full_outer")
    diff = F.col("_a").isNull() | F.col("_b").isNull() | (F.col("_a") != F.col("_b"))
    return j.agg(F.count(F.lit(1)).alias("positions"), F.count_if(diff).alias("mismatches")).select(
        F.lit(kind).alias("kind"), "positions", "mismatches")


def outlier_reconcile(featured: DataFrame, flagged: DataFrame, clean: DataFrame, kind: str) -> DataFrame:
    keys = key_order_check(featured, flagged, kind)
    src = featured.agg(F.count(F.lit(1)).alias("_src"))
    flg = flagged.agg(F.count(F.lit(1)).alias("_flg"), F.count_if(F.col("AnalysisExcludeFlag")).alias("_exc"))
    cln = clean.agg(F.count(F.lit(1)).alias("_cln"), F.count_if(F.col("AnalysisExcludeFlag")).alias("_marked"))
    one = (keys.join(src.withColumn("kind", F.lit(kind)), "kind").join(flg.withColumn("kind", F.lit(kind)), "kind")
           .join(cln.withColumn("kind", F.lit(kind)), "kind"))
    out = one.select(
        "kind",
        (F.col("_flg") == F.col("_src")).alias("flagged_equals_source"),
        (F.col("mismatches") == 0).alias("keys_in_order"),
        (F.col("_marked") == 0).alias("clean_unmarked"),
        ((F.col("_cln") + F.col("_exc")) == F.col("_src")).alias("clean_plus_excluded"))
    return out.withColumn("passed", F.col("flagged_equals_source") & F.col("keys_in_order")
                          & F.col("clean_unmarked") & F.col("clean_plus_excluded"))


def gate_reconcile(report: DataFrame) -> None:
    bad = report.where(~F.col("passed")).collect()
    if bad:
        raise ReconcileFailed("outlier outputs do not reconcile: " + ", ".join(r["kind"] for r in bad))


def flagged_sample(flagged: DataFrame, kind: str, n: int = 30) -> DataFrame:
    """The `n` most-flagged outlier rows, without keys, ids, addresses, names or e-mail."""
    cols = [F.col(c) if c in flagged.columns else F.lit(None).cast("double").alias(c)
            for c in ("ClosePrice", "LivingArea", "DaysOnMarket")]
    return (flagged.where(F.col("AnyOutlierFlag")).orderBy(F.col("OutlierFlagCount").desc(), F.col("src_pos").asc())
            .limit(n).select(F.lit(kind).alias("kind"), "OutlierFlagCount", "OutlierReason", *cols))
