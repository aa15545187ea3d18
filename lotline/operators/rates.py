"""Mortgage-rate series: weekly load, monthly means, the rate join and its audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import year_month
from lotline.functions.numbers import percent, round_half_even
from lotline.functions.parse import parse_date, parse_double
from lotline.operators.checks import require_columns

RATE_COLUMNS = ("observation_date", "MORTGAGE30US")


class EmptyRateSeries(ValueError):
    pass


class DuplicateRateMonth(ValueError):
    pass


class UnmatchedRows(RuntimeError):
    """Rows without a rate after enrichment; the run is marked REVIEW."""


def rate_series_load(weeks: DataFrame, check_empty: bool = True) -> DataFrame:
    """Weekly observations whose date and rate both parse; repeated dates stay."""
    require_columns(weeks, RATE_COLUMNS)
    out = weeks.select(parse_date("observation_date").alias("observation_date"),
                       parse_double("MORTGAGE30US").alias("rate")).where(
        F.col("observation_date").isNotNull() & F.col("rate").isNotNull())
    if check_empty and out.isEmpty():
        raise EmptyRateSeries("no weekly rate observation parses")
    return out


def monthly_rates(weekly: DataFrame, digits: int = 3) -> DataFrame:
    """Mean rate per calendar month (rounded half-even), observation count and date span."""
    return weekly.groupBy(year_month("observation_date").alias("year_month")).agg(
        round_half_even(F.avg("rate"), digits).alias("rate_30yr_fixed"),
        F.count(F.lit(1)).alias("observations"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )


def check_unique_months(rates: DataFrame) -> None:
    dup = rates.groupBy("year_month").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateRateMonth("rate table has a month twice: " + ", ".join(r["year_month"] for r in dup))


def rate_enrich(rows: DataFrame, rates: DataFrame, event_date: Column) -> DataFrame:
    """Left join of every row to its event month's rate; no row added or lost.

    `event_date` is the typed event date. The rate table has one row per
    calendar month, so it is broadcast; its uniqueness is checked before the
    join (`check_unique_months`).
    """
    ym = year_month(event_date)
    right = rates.select(F.col("year_month").alias("_ym"), "rate_30yr_fixed")
    out = rows.withColumn("year_month", ym).join(F.broadcast(right), F.col("year_month") == F.col("_ym"),
                                                 "left")
    return out.drop("_ym")


def period_slice(rates: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly rates with `first <= year_month <= last` (YYYY-MM); empty when first > last."""
    return rates.where((F.col("year_month") >= first) & (F.col("year_month") <= last))


def enrichment_audit(enriched: DataFrame, kind: str, event_date: Column) -> DataFrame:
    """One row: rows, valid and missing dates, matched, unmatched, match percent, span, status."""
    d = event_date
    agg = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("valid_dates"),
        F.count("rate_30yr_fixed").alias("matched"),
        F.min(d).alias("_first"), F.max(d).alias("_last"),
    )
    return agg.select(
        F.lit(kind).alias("kind"), "rows", "valid_dates",
        (F.col("rows") - F.col("valid_dates")).alias("missing_dates"),
        "matched", (F.col("rows") - F.col("matched")).alias("unmatched"),
        percent("matched", "rows", digits=4, empty=0.0).alias("match_percent"),
        year_month("_first").alias("first_month"), year_month("_last").alias("last_month"),
        F.when(F.col("rows") == F.col("matched"), F.lit("PASS")).otherwise(F.lit("REVIEW")).alias("status"),
    )


def gate_unmatched(audit: DataFrame) -> None:
    """Raise when any audited dataset has unmatched rows."""
    bad = audit.where(F.col("unmatched") > 0).select("kind", "unmatched").collect()
    if bad:
        raise UnmatchedRows("rows without a monthly rate: " +
                            ", ".join(f"{r['kind']}={r['unmatched']}" for r in bad))
