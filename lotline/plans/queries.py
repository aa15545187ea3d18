"""Named queries over a data folder.

Each function takes `(spark, data_dir)` and returns a DataFrame with the
query's published columns. Stage tables come from the session's
`ExportPipeline`, so a set of reports run in one session shares them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.parse import parse_date, parse_double
from lotline.operators import (cleaning, comparables, explore, features, file_profiles, filters, history, ingest,
                               outliers, quantiles, rates, reports, serving, slices)
from lotline.operators.checks import absent_columns_frame
from lotline.plans.pipeline import ExportPipeline, each_kind, pipeline_for
from lotline.session import new_work_dir
from lotline.sources import geo, pages
from lotline.sources.landed import read_export_rows, read_table
from lotline.streaming import versions


def _p(spark: SparkSession, data_dir: str) -> ExportPipeline:
    return pipeline_for(spark, data_dir)


# ---------------------------------------------------------------- sources
def extract_landed_pages(spark, data_dir):
    """Records of the landed pages, as written partitioned by kind and request month."""
    return _p(spark, data_dir).run_pages().select(
        "page_id", "position", "kind", "request_month", *pages.TEXT_FIELDS, *pages.NUMBER_FIELDS)


def month_window_extract(spark, data_dir, kind: str = "sold", month: str = "202501"):
    recs = pages.extract_landed_pages(read_table(spark, data_dir, "api_pages"))
    return pages.month_window_extract(recs, kind, month).select("page_id", "position", "ListingKey", "MlsStatus")


# ----------------------------------------------------------------- ingest
def monthly_file_select(spark, data_dir):
    return _p(spark, data_dir).selection().select("kind", "month", "file_name", "filled", "chosen")


def missing_months(spark, data_dir, first: str = "202401", last: str = "202607"):
    return ingest.missing_months(_p(spark, data_dir).selection(), first, last)


def ingest_row_counts(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: ingest.ingest_row_counts(p.raw(k), p.selection(), k))


def drop_duplicate_columns(spark, data_dir):
    return each_kind(lambda k: ingest.verified_duplicates(read_export_rows(spark, data_dir, k), k))


def residential_filter(spark, data_dir):
    return each_kind(lambda k: ingest.residential_filter(read_export_rows(spark, data_dir, k)).select(
        "kind", "source_file", "line_no", "ListingKey", "PropertyType"))


def combine_monthly_exports(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.run_combine(k).select("kind", "month", "src_pos", "source_file", "line_no",
                                                       "ListingKey", "PropertyType"))


# ---------------------------------------------------------------- profile
def monthly_file_profiles(spark, data_dir):
    """Every column of every chosen monthly file, with what changed since the file before."""
    p = _p(spark, data_dir)
    manifest = read_table(spark, data_dir, "landed_files")
    return each_kind(lambda k: file_profiles.profile_changes(file_profiles.update_profiles(
        p.raw(k), manifest, p.selection(), k, f"{p.work_dir}/file_profiles/{k}")))


# --------------------------------------------------------------- explore
def numeric_distribution(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.numeric_distribution(p.field_values(k), p.field_statistics(k), k)).select(
        "kind", "field", "p25", "median", "p75", "iqr", "lower_bound", "upper_bound", "below_count", "above_count")


def trimmed_histogram(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.trimmed_histogram(p.field_values(k), p.field_statistics(k), k))


def boxplot_stats(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.boxplot_stats(p.field_values(k), p.field_statistics(k), k))


def capped_sample(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.capped_sample(
        p.combined(k), p.field_values(k), p.field_statistics(k), k))


def residential_share(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.residential_share(p.chosen(k), k))


def sale_to_list(spark, data_dir):
    return explore.sale_to_list(_p(spark, data_dir).residential("sold"))


def date_consistency(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: explore.date_consistency(p.residential(k), k))


def county_prices(spark, data_dir):
    return explore.county_prices(_p(spark, data_dir).residential("sold"))


# ------------------------------------------------------------------ rates
def rate_series_load(spark, data_dir):
    return rates.rate_series_load(read_table(spark, data_dir, "rate_weeks"))


def monthly_rates(spark, data_dir):
    return _p(spark, data_dir).monthly_rates()


def period_slice(spark, data_dir, first: str = "2024-01", last: str = "2024-12"):
    return rates.period_slice(_p(spark, data_dir).monthly_rates(), first, last).select("year_month",
                                                                                       "rate_30yr_fixed")


def enrich_with_rates(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.run_enrich(k, fail_on_unmatched=False).select("kind", "src_pos", "year_month", "rate_30yr_fixed"))


def enrichment_audit(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(p.enrichment_audit)


# --------------------------------------------------------------- cleaning
def coerce_types(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.coerce_types(p.combined(k)).select(
        "kind", "src_pos", "CloseDate", "ListingContractDate", "ClosePrice", "ListPrice", "LivingArea", "Latitude",
        "Longitude"))


def drop_sparse_columns(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(p.sparse_report)


def null_invalid_values(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.invalid_value_flags(cleaning.coerce_types(p.combined(k))).select(
        "kind", "src_pos", "close_price_nonpositive_flag", "living_area_nonpositive_flag",
        "days_on_market_negative_flag", "bedrooms_negative_flag", "bathrooms_negative_flag", "ClosePrice",
        "LivingArea", "DaysOnMarket"))


def timeline_flags(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.timeline_flags(cleaning.coerce_types(p.combined(k))).select(
        "kind", "src_pos", *cleaning.TIMELINE_FLAGS))


def point_in_region(spark, data_dir):
    p = _p(spark, data_dir)
    from lotline.operators.spatial import mark_inside
    return each_kind(lambda k: mark_inside(cleaning.coerce_types(p.combined(k)), p.region_edges()).select(
        "kind", "src_pos", "inside"))


def geofence_filter(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.cleaned(k).select("kind", "src_pos", "StateOrProvinceOriginal", "StateOrProvince",
                                                   "missing_coordinates_flag", "california_filter_method"))


def clean_exports(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.run_clean(k).select("kind", "src_pos", "StateOrProvince", "StateOrProvinceOriginal",
                                                   "missing_coordinates_flag", "california_filter_method"))


def removed_state_labels(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.removed_state_labels(p.annotated(k), k))


def geo_exclusion_reasons(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.geo_exclusion_reasons(p.annotated(k), k))


def conversion_failures(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.conversion_failures(p.annotated(k), k, p.typed_fields(k)))


def top_invalid_values(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.top_invalid_values(p.annotated(k), k))


def cleaning_summary(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: cleaning.cleaning_summary(p.cleaning_counters(k), k))


def cleaning_funnel(spark, data_dir):
    p = _p(spark, data_dir)
    counters = each_kind(lambda k: p.cleaning_counters(k).withColumn("kind", F.lit(k)))
    reasons = each_kind(lambda k: cleaning.geo_exclusion_reasons(p.annotated(k), k))
    return cleaning.cleaning_funnel(counters, reasons)


def boundary_summary(spark, data_dir):
    return geo.boundary_summary(read_table(spark, data_dir, "region_boundary"),
                                read_table(spark, data_dir, "school_districts"))


# --------------------------------------------------------------- features
def market_metrics(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: features.market_metrics(p.cleaned(k)).select(
        "kind", "src_pos", "PriceRatio", "CloseToOriginalListRatio", "PricePerSqFt", "Year", "Month", "YrMo",
        "ListingToContractDays", "ContractToCloseDays"))


def district_assign(spark, data_dir):
    p = _p(spark, data_dir)
    cols = ["kind", "src_pos"]
    for layer in ("Elementary", "High", "Unified"):
        cols += list(features.district_columns(layer))
    return each_kind(lambda k: p.featured(k).select(*cols))


def engineer_features(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.run_features(k).select(
        "kind", "src_pos", "PriceRatio", "PricePerSqFt", "YrMo", "ListingToContractDays", "ContractToCloseDays",
        "CDEElementarySchoolDistrict", "CDEHighSchoolDistrict", "CDEUnifiedSchoolDistrict"))


def segment_summary(spark, data_dir):
    return features.segment_summary(_p(spark, data_dir).featured("sold"))


def office_summary(spark, data_dir):
    return features.office_summary(_p(spark, data_dir).featured("sold"))


def district_summary(spark, data_dir):
    return features.district_summary(_p(spark, data_dir).featured("sold"))


def feature_audit(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: features.feature_audit(p.cleaned(k), p.featured(k), k))


def district_coverage(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: features.district_coverage(p.featured(k), k))


def columns_equal(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: features.columns_equal(p.featured(k), k))


def undefined_label_share(spark, data_dir):
    sold = _p(spark, data_dir).featured("sold")
    return features.undefined_label_share(features.segment_summary(sold), features.office_summary(sold))


def feature_sample(spark, data_dir):
    return features.feature_sample(_p(spark, data_dir).featured("sold"))


# --------------------------------------------------------------- outliers
def iqr_thresholds(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.thresholds(k)).select(
        "kind", "metric", "total", "populated", "missing", "valid", "invalid", "min", "p01", "p05", "q1", "median",
        "q3", "p95", "p99", "max", "iqr", "lower_1_5", "upper_1_5", "lower_3_0", "upper_3_0", "flagged_1_5",
        "flagged_3_0", "flagged_1_5_fraction", "flagged_3_0_fraction")


def price_mismatch_flag(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.flagged(k).select("kind", "src_pos", "ListToOriginalListRatio",
                                                   "ListPriceOriginalMismatchFlag"))


def date_sequence_flag(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.flagged(k).select("kind", "src_pos", "DateSequenceInvalidFlag"))


def outlier_verdict(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.flagged(k).select("kind", "src_pos", *outliers.VERDICT_FLAGS, "OutlierFlagCount"))


def outlier_reasons(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.flagged(k).select("kind", "src_pos", "OutlierReason", "AnalysisExclusionReason"))


def detect_outliers(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.run_outliers(k).select(
        "kind", "src_pos", "OutlierFlagCount", "AnalysisExcludeFlag", "OutlierReason", "AnalysisExclusionReason"))


def analysis_clean(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.clean(k).select("kind", "src_pos", "AnalysisExcludeFlag"))


def reason_combinations(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: outliers.reason_combinations(p.flagged(k), k))


def key_order_check(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: outliers.key_order_check(p.featured(k), p.flagged(k), k))


def outlier_reconcile(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(p.reconciled)


def flagged_sample(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: outliers.flagged_sample(p.flagged(k), k))


def stack_reports(spark, data_dir):
    p = _p(spark, data_dir)
    return reports.stack_reports({k: p.thresholds(k) for k in ("sold", "listing")})


def approx_segment_medians(spark, data_dir, rank_error: float = 0.01):
    sold = _p(spark, data_dir).featured("sold")
    dims = ("CountyOrParish", "MLSAreaMajor", "PropertyType", "PropertySubType")
    long = sold.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("Missing")).alias("label")) for d in dims
    ])).alias("s"), "ClosePrice", "PricePerSqFt").select("s.dimension", "s.label", "ClosePrice", "PricePerSqFt")
    counts = long.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("ClosedSales"))
    acc = max(1, int(round(1.0 / rank_error)))
    med = long.groupBy("dimension", "label").agg(
        F.percentile_approx("ClosePrice", 0.5, acc).alias("MedianClosePrice"),
        F.percentile_approx("PricePerSqFt", 0.5, acc).alias("MedianPricePerSqFt"))
    return counts.join(med, ["dimension", "label"], "left")


def approx_distinct_listings(spark, data_dir, standard_error: float = 0.01):
    p = _p(spark, data_dir)

    def one(k):
        df = p.chosen(k)
        key = F.nullif(F.regexp_replace("ListingKey", r"(?U)^\s+|\s+$", ""), F.lit(""))
        return df.groupBy(F.lit(k).alias("kind"), "month").agg(
            F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, standard_error).alias("keys"))
    return each_kind(one)


# ---------------------------------------------------------------- serving
def dashboard_eligible(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.eligible(k).select("kind", "src_pos"))


def latest_version(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: p.latest(k).select("kind", "src_pos", "ListingKey"))


def serving_projection(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(p.served)


def market_activity(spark, data_dir):
    return _p(spark, data_dir).activity().select(
        "ActivityKey", "ListingKey", "ActivityType", "AnalysisMonth", "AnalysisYrMo", "NewListings", "ClosedSales",
        "ClosePrice", "SoldDaysOnMarket", "ListingDaysOnMarket", "CountyOrParish", "City", "PropertySubType",
        "rate_30yr_fixed")


def prepare_market_activity(spark, data_dir):
    return _p(spark, data_dir).run_serving().select("ActivityKey", "ListingKey", "ActivityType", "AnalysisMonth",
                                                    "NewListings", "ClosedSales")


def serving_audit(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(p.serving_audit)


def filter_field_gaps(spark, data_dir):
    p = _p(spark, data_dir)
    return each_kind(lambda k: filters.filter_field_gaps(p.served(k), k))


def fill_filter_fields(spark, data_dir):
    """What other versions of a listing say where a filter field is missing; the served rows are written with it."""
    p = _p(spark, data_dir)
    votes = p.store("filter_field_votes", filters.field_votes(each_kind(p.cleaned)))

    def one(k):
        fills = p.store(f"filter_field_fills/{k}", filters.field_fills(p.served(k), votes))
        p.store(f"served_filled/{k}", filters.filled_rows(p.served(k), fills))
        return fills
    return each_kind(one)


def typed_extract(spark, data_dir):
    return serving.typed_extract(_p(spark, data_dir).activity())


def top_n_per_group(spark, data_dir):
    p = _p(spark, data_dir)
    sold = p.featured("sold")
    excl = each_kind(lambda k: outliers.reason_combinations(p.flagged(k), k))
    return reports.top_n_per_group(features.district_summary(sold), features.office_summary(sold), excl)


def top_segments(spark, data_dir):
    p = _p(spark, data_dir)
    return reports.top_segments(features.segment_summary(p.featured("sold")),
                                explore.county_prices(p.combined("sold")))


def require_columns(spark, data_dir, required=("ClosePrice", "OriginalListPrice", "LivingArea", "CloseDate",
                                              "ListingContractDate", "PurchaseContractDate", "Latitude",
                                              "Longitude", "BuyerOfficeName", "PoolPrivateYN")):
    """Required columns that an export table lacks, of either kind, by name."""
    return each_kind(lambda k: absent_columns_frame(read_export_rows(spark, data_dir, k), required)).distinct().orderBy("column")


def office_market_benchmark(spark, data_dir, selections=None):
    """Each office against its market; `selections` can name other counties, cities and subtypes for each office."""
    p = _p(spark, data_dir)
    activity = each_kind(lambda k: serving.activity_rows(p.served(k), k, also=["ListOfficeName"]))
    return slices.office_market_benchmark(activity, selections)


def comparable_sales(spark, data_dir):
    p = _p(spark, data_dir)
    return comparables.comparable_sales(p.latest("listing"), p.latest("sold"))


# ------------------------------------------------------ publish, refresh
def publish_activity_extract(spark, data_dir):
    """Publish the activity table as a verified, versioned extract and read back the current one."""
    from lotline.plans.publish import current_extract, publish_extract
    p = _p(spark, data_dir)
    root = f"{p.work_dir}/extract"
    publish_extract(p.activity(), root)
    return current_extract(spark, root)


def extract_reconcile(spark, data_dir):
    from lotline.plans.publish import publish_extract
    p = _p(spark, data_dir)
    _, report = publish_extract(p.activity(), f"{p.work_dir}/extract")
    return report.select("source_rows", "extract_rows", "source_keys", "extract_keys", "source_first_month",
                         "extract_first_month", "source_last_month", "extract_last_month",
                         "source_new_listings", "extract_new_listings", "source_closed_sales",
                         "extract_closed_sales", "matches")


def full_refresh(spark, data_dir):
    from lotline.plans.refresh import full_refresh as run
    return run(spark, data_dir)


def latest_version_upsert(spark, data_dir):
    """Latest versions kept up to date: later months land first, then the earlier ones with the last month once more."""
    p = _p(spark, data_dir)

    def one(k):
        rows = p.store(f"eligible/{k}", p.eligible(k).select("file_month", *versions.version_columns(k)))
        landing, table = new_work_dir(spark, f"landing-{k}"), new_work_dir(spark, f"latest-{k}")
        months = sorted(r[0] for r in rows.select("file_month").distinct().collect())  # a row a month
        middle, last = months[len(months) // 2:][:1], months[-1:]
        later = F.col("file_month").isin(middle) | (F.col("file_month") > F.lit(middle[0] if middle else ""))
        for delivery in (rows.where(later), rows.where(~later | F.col("file_month").isin(last))):
            delivery.drop("file_month").write.parquet(f"{landing}/{uuid.uuid4().hex}")
            versions.merge_landed_versions(spark, landing, table, k, rows.drop("file_month").schema)
        return versions.latest_versions(spark, table)
    return each_kind(one)


# --------------------------------------------------------------- streams
def stream_landed_pages(spark, data_dir):
    from lotline.sources.landed import table_path
    from lotline.streaming.pages import run_page_streams
    schema = spark.read.parquet(table_path(data_dir, "api_pages")).schema
    records, _ = run_page_streams(spark, data_dir, "api_pages.parquet", new_work_dir(spark, "page-stream"), schema)
    return spark.read.parquet(records).select("page_id", "position", "ListingKey")


def stream_monthly_counts(spark, data_dir):
    from lotline.sources.landed import EXPORT_TABLES, table_path
    from lotline.streaming.counts import latest_snapshot, run_count_stream
    sources = {}
    for k, name in EXPORT_TABLES.items():
        sources[k] = (data_dir, f"{name}.parquet", spark.read.parquet(table_path(data_dir, name)).schema)
    snaps = run_count_stream(spark, sources, new_work_dir(spark, "count-stream"))
    return latest_snapshot(spark, snaps)
