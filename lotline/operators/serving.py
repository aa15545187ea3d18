"""Serving: latest versions, the served projection, the activity table, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import month_start, yyyymm
from lotline.functions.text import clean_text, null_safe_key, strip
from lotline.rules import (ACTIVITY_COLUMNS, ACTIVITY_TYPES, DATASET_LABELS, EVENT_DATE, EXTRACT_COLUMNS,
                           SERVED_COLUMNS)

KEY = "_key"


class ServingMismatch(RuntimeError):
    pass


def version_order(kind: str):
    """Latest-version ordering: status change date (or the event date), the event date, position.

    Struct comparison puts nulls lowest, as the rule wants.
    """
    ev = F.col(EVENT_DATE[kind])
    return F.struct(F.coalesce(F.col("ContractStatusChangeDate"), ev).alias("a"), ev.alias("b"),
                    F.col("src_pos").alias("c"))


def with_key(df: DataFrame) -> DataFrame:
    return df.withColumn(KEY, F.nullif(strip("ListingKey"), F.lit("")))


def latest_version(eligible: DataFrame, kind: str) -> DataFrame:
    """One row per trimmed non-empty listing key (the greatest version); keyless rows all stay.

    The winner per key is a `max` over an ordering struct, a partially
    aggregated reduction, so a key holding a large share of rows is combined
    map-side instead of landing in one window partition. Winners join back on
    the unique `src_pos`.
    """
    keyed = with_key(eligible)
    winners = (keyed.where(F.col(KEY).isNotNull()).groupBy(KEY)
               .agg(F.max(version_order(kind)).alias("_w")).select(F.col("_w.c").alias("src_pos")))
    latest = keyed.where(F.col(KEY).isNotNull()).join(winners, "src_pos", "left_semi")
    keyless = keyed.where(F.col(KEY).isNull())
    return latest.unionByName(keyless).drop(KEY)


def serving_projection(latest: DataFrame, kind: str) -> DataFrame:
    """The `SERVED_COLUMNS`, blank text to null, plus AnalysisMonth, AnalysisYrMo and Dataset.

    A column that the exports lack is null.
    """
    def served(name, dtype):
        value = F.lit(None) if name not in latest.columns else clean_text(name) if dtype == "string" else F.col(name)
        return value.cast(dtype).alias(name)

    event = F.col(EVENT_DATE[kind])
    return latest.select(
        "kind", "src_pos", F.lit(DATASET_LABELS[kind]).alias("Dataset"), month_start(event).alias("AnalysisMonth"),
        yyyymm(event).alias("AnalysisYrMo"), *[served(*column) for column in SERVED_COLUMNS[kind]])


def activity_rows(served: DataFrame, kind: str, also: Sequence[str] = ()) -> DataFrame:
    """Served rows of one kind in the activity layout; fields the side lacks are null. `also` names more columns to keep."""
    sold = kind == "sold"
    atype = ACTIVITY_TYPES[kind]
    special = {
        "ActivityKey": null_safe_key(atype, "ListingKey"),
        "ActivityType": F.lit(atype),
        "NewListings": F.lit(0 if sold else 1).cast("long"),
        "ClosedSales": F.lit(1 if sold else 0).cast("long"),
        "SoldDaysOnMarket": F.col("DaysOnMarket") if sold else F.lit(None),
        "ListingDaysOnMarket": F.lit(None) if sold else F.col("DaysOnMarket"),
    }
    cols = []
    for name, dtype in ACTIVITY_COLUMNS:
        if name in special:
            expr = special[name]
        elif name in served.columns:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return served.select(*cols, *also)


def market_activity(served_sold: DataFrame, served_listing: DataFrame) -> DataFrame:
    return activity_rows(served_sold, "sold").unionByName(activity_rows(served_listing, "listing"))


def serving_audit(flagged: DataFrame, eligible: DataFrame, served: DataFrame, kind: str) -> DataFrame:
    """Source = served + duplicate versions + rule-excluded, with keys, dates and month span."""
    src = flagged.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("kind", F.lit(kind))
    key = F.nullif(strip("ListingKey"), F.lit(""))
    # Counted from the rows themselves, so that the sum can fail: versions beyond one per key, and rows left out.
    elig = eligible.agg(F.count(F.lit(1)).alias("eligible_rows"),
                        (F.count(key) - F.count_distinct(key)).alias("duplicate_versions")).withColumn("kind", F.lit(kind))
    left_out = (flagged.select("src_pos").join(eligible.select("src_pos"), "src_pos", "left_anti")
                .agg(F.count(F.lit(1)).alias("excluded_rows")).withColumn("kind", F.lit(kind)))
    srv = served.agg(F.count(F.lit(1)).alias("served_rows"), F.count_distinct(key).alias("distinct_keys"),
                     F.count("AnalysisMonth").alias("dated_rows"), F.min("AnalysisMonth").alias("first_month"),
                     F.max("AnalysisMonth").alias("last_month")).withColumn("kind", F.lit(kind))
    out = src.join(elig, "kind").join(left_out, "kind").join(srv, "kind")
    out = out.withColumn("reconciles", F.col("source_rows") == (F.col("served_rows") + F.col("duplicate_versions")
                                                                + F.col("excluded_rows")))
    return out.select("kind", "source_rows", "eligible_rows", "excluded_rows", "duplicate_versions", "served_rows",
                      "distinct_keys", "dated_rows", "first_month", "last_month", "reconciles")


def gate_serving(audit: DataFrame) -> None:
    bad = audit.where(~F.col("reconciles")).collect()
    if bad:
        raise ServingMismatch("serving counts do not reconcile: " + ", ".join(r["kind"] for r in bad))


def typed_extract(activity: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Cast to the fixed typed extract schema; nulls stay null."""
    return activity.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def reconcile_aggregates(df: DataFrame, prefix: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.count_distinct("ActivityKey").alias(f"{prefix}_keys"),
        F.min("AnalysisMonth").alias(f"{prefix}_first_month"),
        F.max("AnalysisMonth").alias(f"{prefix}_last_month"),
        F.coalesce(F.sum("NewListings"), F.lit(0)).cast("long").alias(f"{prefix}_new_listings"),
        F.coalesce(F.sum("ClosedSales"), F.lit(0)).cast("long").alias(f"{prefix}_closed_sales"),
    ).withColumn("_k", F.lit(1))


def extract_reconcile(source: DataFrame, extract: DataFrame) -> DataFrame:
    """One row of paired source/extract aggregates and whether all pairs agree (nulls equal)."""
    a, b = reconcile_aggregates(source, "source"), reconcile_aggregates(extract, "extract")
    j = a.join(b, "_k").drop("_k")
    pairs = ["rows", "keys", "first_month", "last_month", "new_listings", "closed_sales"]
    ok = F.lit(True)
    for p in pairs:
        ok = ok & F.col(f"source_{p}").eqNullSafe(F.col(f"extract_{p}"))
    return j.withColumn("matches", ok)
