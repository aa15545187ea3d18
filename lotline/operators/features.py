"""Feature stage: price and timing metrics, school districts, segment reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import day_gap, year_month
from lotline.functions.numbers import safe_ratio
from lotline.functions.text import strip
from lotline.operators.quantiles import segment_medians
from lotline.operators.spatial import near_features
from lotline.rules import (DISTRICT_LAYERS, OFFICE_ROLES, SEGMENT_DIMENSIONS, SEGMENT_MEASURES,
                           UNDEFINED_AREA_SUBSTRING, UNDEFINED_LABELS)

FEATURE_REQUIRED = ("ClosePrice", "OriginalListPrice", "LivingArea", "CloseDate", "ListingContractDate",
                    "PurchaseContractDate", "Latitude", "Longitude")
METRIC_COLUMNS = ("PriceRatio", "CloseToOriginalListRatio", "PricePerSqFt", "Year", "Month", "YrMo",
                  "ListingToContractDays", "ContractToCloseDays")


def district_columns(layer: str) -> tuple[str, str, str]:
    return (f"CDE{layer}SchoolDistrict", f"CDE{layer}SchoolDistrictCode", f"CDE{layer}SchoolDistrictMatchCount")


def market_metrics(df: DataFrame) -> DataFrame:
    """Ratios (both operands > 0), price per square foot, close-month fields, day gaps."""
    ratio = safe_ratio("ClosePrice", "OriginalListPrice")
    return df.withColumns({
        "PriceRatio": ratio,
        "CloseToOriginalListRatio": ratio,
        "PricePerSqFt": safe_ratio("ClosePrice", "LivingArea"),
        "Year": F.year("CloseDate").cast("long"),
        "Month": F.month("CloseDate").cast("long"),
        "YrMo": year_month("CloseDate"),
        "ListingToContractDays": day_gap("PurchaseContractDate", "ListingContractDate"),
        "ContractToCloseDays": day_gap("CloseDate", "PurchaseContractDate"),
    })


def _joined_sorted(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.filter(values, lambda x: x != F.lit("")))), " | ")


def district_assign(df: DataFrame, edges: DataFrame, layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    """Names, codes and number of the districts that hold each row's point, per layer.

    Every row looks up the few districts near its point and tests them in place, so rows are neither multiplied nor,
    while the districts are small enough to send around, shuffled. Without a match, name and code are null.
    """
    near = near_features(df, edges, ["feature_no", "layer", "name", "code"], "Longitude", "Latitude", "_districts")

    def of_layer(layer: str) -> Column:
        return F.filter("_districts", lambda d: d["layer"] == F.lit(layer))

    columns = {}
    for layer in layers:
        own = of_layer(layer)
        name, code, count = district_columns(layer)
        columns[name] = F.when(F.size(own) > 0, _joined_sorted(F.transform(own, lambda d: d["name"])))
        columns[code] = F.when(F.size(own) > 0, _joined_sorted(F.transform(own, lambda d: d["code"])))
        columns[count] = F.size(own).cast("long")
    return near.withColumns(columns).drop("_districts")


# --------------------------------------------------------------------------
# Segment reports.


def segment_report(df: DataFrame, groups: Sequence[tuple[str, Column]], group_name: str,
                   measures: Sequence[tuple[str, str]] = SEGMENT_MEASURES) -> DataFrame:
    """Sales count and exact medians per (group, label) for several groupings at once.

    `groups` are (group value, label expression) pairs. Rows without a label count in no segment of that grouping.
    """
    segments = F.array(*[F.struct(F.lit(g).alias(group_name), label.alias("label")) for g, label in groups])
    return segment_medians(df, F.filter(segments, lambda s: s["label"].isNotNull()), [group_name, "label"],
                           dict(measures), "ClosedSales")


SEGMENT_REPORT_GROUPS = {"segment_summary": "dimension", "office_summary": "OfficeRole",
                         "district_summary": "DistrictType"}


def segment_reports_long(sold: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS, roles=OFFICE_ROLES,
                         layers: Sequence[str] = DISTRICT_LAYERS,
                         measures: Sequence[tuple[str, str]] = SEGMENT_MEASURES) -> DataFrame:
    """Segment, office and district summaries from one search for medians.

    One row per (`_report`, `_group`, label) with the sales count and the
    medians; `split_segment_reports` turns it into the three reports. District
    rows without a match are left out, as in `district_summary`.
    """
    specs = ([("segment_summary", d, F.coalesce(F.col(d), F.lit("Missing"))) for d in dimensions]
             + [("office_summary", role, F.coalesce(F.col(c), F.lit("Missing"))) for role, c in roles]
             + [("district_summary", layer, F.col(district_columns(layer)[0])) for layer in layers])
    segments = F.array(*[F.struct(F.lit(r).alias("_report"), F.lit(g).alias("_group"), label.alias("label"))
                         for r, g, label in specs])
    return segment_medians(sold, F.filter(segments, lambda s: s["label"].isNotNull()), ["_report", "_group", "label"],
                           dict(measures), "ClosedSales")


def split_segment_reports(long: DataFrame) -> dict[str, DataFrame]:
    """The three reports of `segment_reports_long`, keyed by report name."""
    measures = [c for c in long.columns if c not in ("_report", "_group", "label", "ClosedSales")]
    return {r: long.where(F.col("_report") == r).select(F.col("_group").alias(g), "label", "ClosedSales", *measures)
            for r, g in SEGMENT_REPORT_GROUPS.items()}


def segment_summary(sold: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    groups = [(d, F.coalesce(F.col(d), F.lit("Missing"))) for d in dimensions]
    return segment_report(sold, groups, "dimension")


def office_summary(sold: DataFrame, roles=OFFICE_ROLES) -> DataFrame:
    groups = [(role, F.coalesce(F.col(c), F.lit("Missing"))) for role, c in roles]
    return segment_report(sold, groups, "OfficeRole")


def district_summary(sold: DataFrame, layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    groups = [(layer, F.col(district_columns(layer)[0])) for layer in layers]
    return segment_report(sold, groups, "DistrictType")


def undefined_label(label: Column, dimension: Column) -> Column:
    """Labels meaning 'no segment'; MLS areas also when they contain 'not defined'."""
    norm = F.lower(strip(F.coalesce(label, F.lit(""))))
    area = (dimension == F.lit("MLSAreaMajor")) & norm.contains(UNDEFINED_AREA_SUBSTRING)
    return norm.isin(*UNDEFINED_LABELS) | area


def undefined_label_share(segments: DataFrame, offices: DataFrame,
                          dimensions: Sequence[str] = ("CountyOrParish", "MLSAreaMajor", "PropertySubType")
                          ) -> DataFrame:
    both = segments.where(F.col("dimension").isin(*dimensions)).select("dimension", "label", "ClosedSales") \
        .unionByName(offices.select(F.col("OfficeRole").alias("dimension"), "label", "ClosedSales"))
    und = undefined_label(F.col("label"), F.col("dimension"))
    agg = both.groupBy("dimension").agg(
        F.coalesce(F.sum(F.when(und, F.col("ClosedSales"))), F.lit(0)).cast("long").alias("undefined_sales"),
        F.sum("ClosedSales").cast("long").alias("total_sales"))
    return agg.withColumn("share", F.try_divide(F.col("undefined_sales").cast("double"),
                                                F.col("total_sales").cast("double")))


def columns_equal(df: DataFrame, kind: str, a: str = "PriceRatio", b: str = "CloseToOriginalListRatio") -> DataFrame:
    return df.agg(F.coalesce(F.bool_and(F.col(a).eqNullSafe(F.col(b))), F.lit(True)).alias("equal")).select(
        F.lit(kind).alias("kind"), "equal")


def feature_sample(sold: DataFrame, n: int = 25) -> DataFrame:
    """The `n` most recent sales with every derived metric present (a top-k, not a sort)."""
    need = ["PriceRatio", "PricePerSqFt", "YrMo", "ListingToContractDays", "ContractToCloseDays"]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return (sold.where(cond).orderBy(F.col("CloseDate").desc_nulls_last(), F.col("ListingId").asc_nulls_last())
            .limit(n).select("ListingId", "CloseDate", "ClosePrice", "PriceRatio", "PricePerSqFt", "YrMo",
                             "ListingToContractDays", "ContractToCloseDays"))


def district_coverage(featured: DataFrame, kind: str, layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    has = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(has).alias("with_coordinates")]
    for layer in layers:
        c = F.col(district_columns(layer)[2])
        aggs += [F.count_if(c > 0).alias(f"{layer}_m"), F.count_if(c > 1).alias(f"{layer}_mm"),
                 F.count_if(has & (c == 0)).alias(f"{layer}_u")]
    agg = featured.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(layer).alias("layer"), F.col(f"{layer}_m").alias("matched"),
                             F.col(f"{layer}_mm").alias("multi_matched"),
                             F.col(f"{layer}_u").alias("unmatched_with_coordinates")) for layer in layers])
    out = agg.select(F.lit(kind).alias("kind"), "rows", "with_coordinates", F.inline(arr))
    return out.select(
        "kind", "layer", "rows", "with_coordinates", "matched", "multi_matched", "unmatched_with_coordinates",
        F.try_divide(F.lit(100.0) * F.col("with_coordinates"), F.col("rows").cast("double")).alias("coverage_percent"),
        F.try_divide(F.lit(100.0) * F.col("matched"), F.col("with_coordinates").cast("double")).alias("match_percent"))


def feature_audit(source: DataFrame, featured: DataFrame, kind: str,
                  layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    """Long (kind, metric, value) audit of the feature stage."""
    has = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    cnt = {layer: F.col(district_columns(layer)[2]) for layer in layers}
    any_match = F.lit(False)
    for layer in layers:
        any_match = any_match | (cnt[layer] > 0)
    aggs = [F.count(F.lit(1)).alias("rows_out")]
    aggs += [F.count(c).alias(f"populated_{c}") for c in METRIC_COLUMNS]
    aggs += [F.count_if(F.col("ListingToContractDays") < 0).alias("negative_listing_to_contract"),
             F.count_if(F.col("ContractToCloseDays") < 0).alias("negative_contract_to_close")]
    for layer in layers:
        aggs += [F.count_if(cnt[layer] > 0).alias(f"{layer.lower()}_matched"),
                 F.count_if(cnt[layer] > 1).alias(f"{layer.lower()}_multi_matched")]
    aggs += [F.count_if(any_match).alias("any_district_matched"),
             F.count_if(has & ~any_match).alias("unmatched_with_coordinates")]
    if "Elementary" in layers and "High" in layers:
        aggs.append(F.count_if((cnt["Elementary"] > 0) & (cnt["High"] > 0)).alias("elementary_and_high"))
    if "Elementary" in layers and "Unified" in layers:
        aggs.append(F.count_if((cnt["Elementary"] > 0) & (cnt["Unified"] > 0)).alias("elementary_and_unified"))
    if "HighSchoolDistrict" in featured.columns:
        aggs.append(F.count(F.nullif(strip("HighSchoolDistrict"), F.lit(""))).alias("source_district_populated"))
    agg = featured.agg(*aggs).withColumns({
        "columns_in": F.lit(len(source.columns)).cast("long"),
        "columns_out": F.lit(len(featured.columns)).cast("long")})
    arr = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in agg.columns])
    rows_in = source.agg(F.lit("rows_in").alias("metric"), F.count(F.lit(1)).cast("long").alias("value"))
    return rows_in.unionByName(agg.select(F.inline(arr))).select(F.lit(kind).alias("kind"), "metric", "value")
