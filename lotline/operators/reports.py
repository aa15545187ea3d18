"""Report helpers: stacking per-dataset reports, top-n per group, leading segments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.features import undefined_label
from lotline.rules import DATASET_LABELS


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of each kind's report under a `dataset` tag; columns aligned by name."""
    out = None
    for kind, df in reports.items():
        part = df.select(F.lit(DATASET_LABELS.get(kind, kind)).alias("dataset"), *df.columns)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def top_n(df: DataFrame, group: Column, label: Column, count: Column, n: int, source: str) -> DataFrame:
    """Rows ranked by count descending then label ascending within each group; ranks 1..n.

    Inputs here are aggregated reports (one row per segment), so the window
    partitions are small.
    """
    base = df.select(F.lit(source).alias("source"), group.alias("grp"), label.alias("label"),
                     count.cast("long").alias("count"))
    w = Window.partitionBy("grp").orderBy(F.col("count").desc(), F.col("label").asc())
    return base.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_n_per_group(districts: DataFrame, offices: DataFrame, exclusions: DataFrame,
                    n_districts: int = 5, n_offices: int = 10, n_reasons: int = 8) -> DataFrame:
    defined = offices.where(~undefined_label(F.col("label"), F.col("OfficeRole")))
    excl = exclusions.where(F.col("reason_type") == "exclusion")
    return (top_n(districts, F.col("DistrictType"), F.col("label"), F.col("ClosedSales"), n_districts, "district")
            .unionByName(top_n(defined, F.col("OfficeRole"), F.col("label"), F.col("ClosedSales"), n_offices,
                               "office"))
            .unionByName(top_n(excl, F.col("kind"), F.col("reason"), F.col("rows"), n_reasons, "exclusion")))


def _leading(df: DataFrame, name: str, label: Column, value: Column, order: list, n: int) -> DataFrame:
    """The first `n` rows of an aggregated report in `order`, with a 1-based position."""
    w = Window.orderBy(*order)
    return (df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
            .select(F.lit(name).alias("list"), label.alias("label"), value.cast("double").alias("value"), "position"))


def top_segments(segments: DataFrame, counties: DataFrame) -> DataFrame:
    """Leading counties, subtypes and areas by sales, and counties by median price."""
    def by_sales(dim, name, n):
        seg = segments.where(F.col("dimension") == dim)
        return _leading(seg, name, F.col("label"), F.col("ClosedSales"),
                        [F.col("ClosedSales").desc(), F.col("label").asc()], n)
    price = _leading(counties, "counties_by_median_price", F.col("county"), F.col("median_price"),
                     [F.col("median_price").desc(), F.col("sales").desc(), F.col("county").asc()], 10)
    return (by_sales("CountyOrParish", "counties_by_sales", 12)
            .unionByName(by_sales("PropertySubType", "subtypes_by_sales", 12))
            .unionByName(by_sales("MLSAreaMajor", "areas_by_sales", 15))
            .unionByName(price))
