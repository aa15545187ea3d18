"""Cleaning: sparse-column drop, lenient typing, flags, invalid values, geofence.

The stage annotates every enriched row once (typed values, flags, region
membership, the keep decision and its reason) and every report is an
aggregate over that annotated table, so the geofence join runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import percent
from lotline.functions.parse import failed_parse, parse_typed
from lotline.functions.text import SUFFIX_PATTERN, is_blank, normalized_state
from lotline.operators.spatial import mark_inside
from lotline.rules import INVALID_VALUE_RULES, SPARSE_DROP_PERCENT, TYPED_FIELDS

FILTER_COORDINATES = "coordinates"
FILTER_STATE_FALLBACK = "state_fallback_missing_coordinates"
GEO_REASONS = ("missing_coordinates", "zero_coordinate", "impossible_coordinate", "positive_longitude",
               "outside_non_ca_label", "outside_ca_label")
TIMELINE_FLAGS = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag")

# Internal annotation columns carried by the annotated table.
KEEP = "_keep"
GEO_REASON = "_geo_reason"
STATE_LABEL = "_state_label"
FAILURES = "_failures"
HELPER_COLUMNS = (KEEP, GEO_REASON, STATE_LABEL, FAILURES, "_inside")


def _missing(c: str, dtype: str) -> Column:
    return is_blank(c) if dtype == "string" else F.col(c).isNull()


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long table (column, missing_count, rows, missing_percent) from one aggregation pass."""
    types = dict(df.dtypes)
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(c, types[c])).alias(f"_m{i}") for i, c in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing_count"))
                    for i, c in enumerate(cols)])
    return agg.select(F.col("_rows").alias("rows"), F.inline(arr)).select(
        "column", "missing_count", "rows",
        percent("missing_count", "rows", digits=2, empty=0.0).alias("missing_percent"))


def sparse_columns_report(df: DataFrame, kind: str, threshold: float = SPARSE_DROP_PERCENT,
                          protect: Sequence[str] = ()) -> DataFrame:
    """Dropped columns with reason: `duplicate_suffix` (wins) or `missing_over_90`.

    A column is sparse when its missing percent, rounded to 2 decimals, is
    above `threshold`; exactly the threshold is kept. `protect` lists columns
    that are never dropped.
    """
    prof = missing_profile(df)
    reason = (F.when(F.col("column").rlike(SUFFIX_PATTERN), F.lit("duplicate_suffix"))
              .when(F.col("missing_percent") > F.lit(threshold), F.lit("missing_over_90")))
    out = prof.select(F.lit(kind).alias("kind"), "column", reason.alias("reason"), "missing_count",
                      "missing_percent").where(F.col("reason").isNotNull())
    if protect:
        out = out.where(~F.col("column").isin(*protect))
    return out


def sparse_columns(report: DataFrame) -> list[str]:
    """The dropped column names; collects only the report (one row per column)."""
    return [r["column"] for r in report.select("column").collect()]


def coerce_types(df: DataFrame, fields: Sequence[tuple[str, str]] = TYPED_FIELDS) -> DataFrame:
    """Parse the date and numeric fields in place; absent fields are skipped."""
    present = [(f, t) for f, t in fields if f in df.columns]
    return df.withColumns({f: parse_typed(F.col(f), t) for f, t in present})


def parse_failures(fields: Sequence[tuple[str, str]], parsed: str | None = None) -> Column:
    """Array of (field, target_type, raw) for the raw values that fail to parse.

    Values parsed before are in columns whose names begin with `parsed`.
    """
    items = [F.when(failed_parse(f, t, parsed and f"{parsed}{f}"), F.struct(F.lit(f).alias("field"), F.lit(t).alias("target_type"),
                                                        F.col(f).alias("raw"))) for f, t in fields]
    if not items:
        return F.array().cast("array<struct<field:string,target_type:string,raw:string>>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _cmp(c: Column, op: str, bound: float) -> Column:
    return c <= F.lit(bound) if op == "le" else c < F.lit(bound)


def invalid_value_flags(df: DataFrame, rules=INVALID_VALUE_RULES) -> DataFrame:
    """Flag impossible values (never null; absent field gives false), then null them."""
    flags = {}
    for flag, field, op, bound in rules:
        flags[flag] = F.coalesce(_cmp(F.col(field), op, bound), F.lit(False)) if field in df.columns \
            else F.lit(False)
    out = df.withColumns(flags)
    return out.withColumns({field: F.when(~F.col(flag), F.col(field))
                            for flag, field, _, _ in rules if field in df.columns})


def _date(df: DataFrame, c: str) -> Column:
    return F.col(c) if c in df.columns else F.lit(None).cast("date")


def timeline_flags(df: DataFrame) -> DataFrame:
    """Listing or purchase contract after close, or listing after purchase; strict, never null."""
    lc, pc, cd = _date(df, "ListingContractDate"), _date(df, "PurchaseContractDate"), _date(df, "CloseDate")
    lac = F.coalesce(lc > cd, F.lit(False))
    pac = F.coalesce(pc > cd, F.lit(False))
    lap = F.coalesce(lc > pc, F.lit(False))
    return df.withColumns({"listing_after_close_flag": lac, "purchase_after_close_flag": pac,
                           "negative_timeline_flag": lac | pac | lap})


def geo_reason(lon: Column, lat: Column, state: Column) -> Column:
    """Removal reason of a point outside the region, first match in priority order."""
    return (F.when(lon.isNull() | lat.isNull(), F.lit("missing_coordinates"))
            .when((lat == 0) | (lon == 0), F.lit("zero_coordinate"))
            .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("impossible_coordinate"))
            .when(lon > 0, F.lit("positive_longitude"))
            .when(state != F.lit("CA"), F.lit("outside_non_ca_label"))
            .otherwise(F.lit("outside_ca_label")))


def annotate(enriched: DataFrame, region_edges: DataFrame, dropped: Sequence[str],
             fields: Sequence[tuple[str, str]] = TYPED_FIELDS) -> DataFrame:
    """Every enriched row with typed values, flags and the geofence decision.

    Kept rows (`_keep`) form the cleaned table; removed rows stay for the
    reports. Flagged invalid values are already nulled.
    """
    df = enriched.drop(*dropped)
    typed_fields = [(f, t) for f, t in fields if f in df.columns]
    # Each value is parsed once, for its column and for the list of failures.
    df = df.withColumns({f"_parsed_{f}": parse_typed(f, t) for f, t in typed_fields}).withColumn(
        FAILURES, parse_failures(typed_fields, "_parsed_"))
    df = df.withColumns({f: F.col(f"_parsed_{f}") for f, _ in typed_fields}).drop(*[f"_parsed_{f}" for f, _ in typed_fields])
    df = timeline_flags(df)
    df = invalid_value_flags(df)
    lon = F.col("Longitude") if "Longitude" in df.columns else F.lit(None).cast("double")
    lat = F.col("Latitude") if "Latitude" in df.columns else F.lit(None).cast("double")
    df = df.withColumns({"Longitude": lon, "Latitude": lat})
    df = mark_inside(df, region_edges, out="_inside")
    state = normalized_state("StateOrProvince") if "StateOrProvince" in df.columns else F.lit("")
    missing = F.col("Latitude").isNull() | F.col("Longitude").isNull()
    keep = F.col("_inside") | (missing & (state == F.lit("CA")))
    original = F.col("StateOrProvince") if "StateOrProvince" in df.columns else F.lit(None).cast("string")
    return df.withColumns({
        STATE_LABEL: state,
        KEEP: keep,
        GEO_REASON: F.when(~keep, geo_reason(F.col("Longitude"), F.col("Latitude"), state)),
        "StateOrProvinceOriginal": original,
        "missing_coordinates_flag": missing,
        "california_filter_method": F.when(keep, F.when(F.col("_inside"), F.lit(FILTER_COORDINATES))
                                           .otherwise(F.lit(FILTER_STATE_FALLBACK))),
    })


def cleaned_rows(annotated: DataFrame) -> DataFrame:
    """Kept rows with the state relabelled to CA and helper columns removed."""
    out = annotated.where(F.col(KEEP)).withColumn("StateOrProvince", F.lit("CA"))
    return out.drop(*[c for c in HELPER_COLUMNS if c in out.columns])


def removed_state_labels(annotated: DataFrame, kind: str) -> DataFrame:
    label = F.when(F.col(STATE_LABEL) == "", F.lit("MISSING")).otherwise(F.col(STATE_LABEL))
    return annotated.where(~F.col(KEEP)).groupBy(label.alias("state_label")).agg(
        F.count(F.lit(1)).alias("removed_rows")).select(F.lit(kind).alias("kind"), "state_label", "removed_rows")


def geo_exclusion_reasons(annotated: DataFrame, kind: str) -> DataFrame:
    """Rows per removal reason; all six reasons appear, zero when none."""
    spark = annotated.sparkSession
    counts = annotated.where(~F.col(KEEP)).groupBy(F.col(GEO_REASON).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"))
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(GEO_REASONS)], "reason string, _o int")
    return (F.broadcast(reasons).join(counts, "reason", "left")
            .select(F.lit(kind).alias("kind"), "reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def conversion_failures(annotated: DataFrame, kind: str, typed: Sequence[tuple[str, str]]) -> DataFrame:
    """Per typed field of the cleaned table: failures among kept rows; plus a TOTAL row."""
    kept = annotated.where(F.col(KEEP))
    def failed(field):
        return F.exists(FAILURES, lambda x: x["field"] == F.lit(field))

    agg = kept.agg(*[F.count_if(failed(f)).alias(f"_f{i}") for i, (f, _) in enumerate(typed)]) if typed else None
    spark = annotated.sparkSession
    if agg is None:
        per = spark.createDataFrame([], "field string, target_type string, failures bigint")
    else:
        arr = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(t).alias("target_type"),
                                 F.col(f"_f{i}").cast("long").alias("failures")) for i, (f, t) in enumerate(typed)])
        per = agg.select(F.inline(arr))
    total = per.agg(F.lit("TOTAL").alias("field"), F.lit(None).cast("string").alias("target_type"),
                    F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"))
    return per.unionByName(total).select(F.lit(kind).alias("kind"), "field", "target_type", "failures")


def top_invalid_values(annotated: DataFrame, kind: str, n: int = 8) -> DataFrame:
    """The `n` most frequent unparseable raw values per field among kept rows."""
    fails = annotated.where(F.col(KEEP) & (F.size(FAILURES) > 0)).select(F.explode(FAILURES).alias("x"))
    counts = fails.groupBy(F.col("x.field").alias("field"), F.col("x.raw").alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("field").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select(F.lit(kind).alias("kind"), "field", "value", "count"))


FLAG_TOTALS = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag",
               "close_price_nonpositive_flag", "living_area_nonpositive_flag", "days_on_market_negative_flag",
               "bedrooms_negative_flag", "bathrooms_negative_flag", "missing_coordinates_flag")


def cleaning_counters(annotated: DataFrame, input_columns: int, output_columns: int) -> DataFrame:
    """One wide row of row, column and geography counters (on all source rows)
    and flag totals (on kept rows)."""
    keep = F.col(KEEP)
    has = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    corrected = keep & F.col("_inside") & (F.coalesce(F.col("StateOrProvinceOriginal"), F.lit("")) != F.lit("CA"))
    return annotated.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(keep).alias("output_rows"),
        F.count_if(~keep).alias("removed_rows"),
        F.lit(input_columns).cast("long").alias("input_columns"),
        F.lit(output_columns).cast("long").alias("output_columns"),
        F.lit(input_columns - output_columns).cast("long").alias("dropped_columns"),
        F.count_if(has).alias("rows_with_coordinates"),
        F.count_if(~has).alias("rows_missing_coordinates"),
        F.count_if((F.col("Latitude") == 0) | (F.col("Longitude") == 0)).alias("rows_with_zero_coordinate"),
        F.count_if(F.col("Longitude") > 0).alias("rows_with_positive_longitude"),
        F.count_if(has & ~F.col("_inside")).alias("outside_region"),
        F.count_if(keep & F.col("_inside")).alias("kept_by_coordinates"),
        F.count_if(keep & ~F.col("_inside")).alias("kept_by_state_fallback"),
        F.count_if(~keep & ~has).alias("removed_missing_coordinates"),
        F.count_if(~keep & has & (F.col(STATE_LABEL) == "CA")).alias("removed_outside_ca_label"),
        F.count_if(corrected).alias("state_labels_corrected"),
        *[F.count_if(keep & F.col(f)).alias(f) for f in FLAG_TOTALS],
    )


def cleaning_summary(counters: DataFrame, kind: str) -> DataFrame:
    """Long (kind, category, metric, value) view of the counters."""
    geo = ("rows_with_coordinates", "rows_missing_coordinates", "rows_with_zero_coordinate",
           "rows_with_positive_longitude", "outside_region", "kept_by_coordinates", "kept_by_state_fallback",
           "removed_outside_ca_label", "state_labels_corrected")
    cats = ([("rows", m) for m in ("input_rows", "output_rows", "removed_rows")]
            + [("columns", m) for m in ("input_columns", "output_columns", "dropped_columns")]
            + [("geography", m) for m in geo] + [("flags", m) for m in FLAG_TOTALS])
    arr = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(m).alias("metric"),
                             F.col(m).cast("long").alias("value")) for c, m in cats])
    return counters.select(F.lit(kind).alias("kind"), F.inline(arr))


def cleaning_funnel(counters_by_kind: DataFrame, reasons_by_kind: DataFrame) -> DataFrame:
    """One wide row per kind plus a TOTAL row: before, after, removed percent,
    kept by method, removed by cause, labels corrected."""
    causes = reasons_by_kind.groupBy("kind").pivot("reason", list(GEO_REASONS)).agg(F.first("rows"))
    causes = causes.select("kind", *[F.coalesce(F.col(r), F.lit(0)).cast("long").alias(f"removed_{r}")
                                     for r in GEO_REASONS])
    base = counters_by_kind.select(
        "kind", F.col("input_rows").alias("before_rows"), F.col("output_rows").alias("after_rows"),
        "removed_rows", "kept_by_coordinates", "kept_by_state_fallback", "state_labels_corrected")
    wide = base.join(causes, "kind", "left")
    sums = [c for c in wide.columns if c != "kind"]
    total = wide.agg(F.lit("TOTAL").alias("kind"), *[F.sum(c).cast("long").alias(c) for c in sums])
    both = wide.unionByName(total)
    return both.withColumn("removed_percent", percent("removed_rows", "before_rows", digits=2, empty=0.0))
