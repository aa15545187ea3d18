"""Landed query-interface pages: JSON bodies flattened to export-like records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FIELDS = ("ListingKey", "ListingId", "MlsStatus", "PropertyType", "City", "CountyOrParish",
               "ListingContractDate", "CloseDate")
NUMBER_FIELDS = ("ListPrice", "ClosePrice", "LivingArea", "Latitude", "Longitude")

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TEXT_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in NUMBER_FIELDS])
PAGE_SCHEMA = T.StructType([T.StructField("value", T.ArrayType(RECORD_SCHEMA))])

PAGE_COLUMNS = ("page_id", "kind", "request_month")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed against the declared record schema (unknown fields ignored)."""
    return pages.select(*PAGE_COLUMNS, F.from_json("body", PAGE_SCHEMA).alias("_body"))


def page_records(parsed: DataFrame) -> DataFrame:
    """One row per element of `value`; sold pages keep only `Closed` records."""
    rows = parsed.select(*PAGE_COLUMNS, F.posexplode("_body.value").alias("position", "r"))
    out = rows.select("page_id", F.col("position").cast("int").alias("position"), "kind", "request_month",
                      *[F.col(f"r.{f}").alias(f) for f in TEXT_FIELDS + NUMBER_FIELDS])
    return out.where((F.col("kind") != "sold") | (F.col("MlsStatus") == F.lit("Closed")))


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose body has no `value` array (error pages, unparseable bodies)."""
    return parsed.where(F.col("_body.value").isNull()).select(*PAGE_COLUMNS)


def extract_landed_pages(pages: DataFrame) -> DataFrame:
    return page_records(parse_pages(pages))


def month_window_extract(records: DataFrame, kind: str, month: str) -> DataFrame:
    """One month's records of a kind: closed sales by close date, listings by contract date.

    The window is half-open, [first day of the month, first day of the next).
    """
    start = F.to_date(F.lit(month), "yyyyMM")
    end = F.add_months(start, 1)
    date_col = "CloseDate" if kind == "sold" else "ListingContractDate"
    s = F.col(date_col)
    d = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    cond = (F.col("kind") == kind) & (d >= start) & (d < end)
    if kind == "sold":
        cond = cond & (F.col("MlsStatus") == F.lit("Closed"))
    return records.where(cond)
