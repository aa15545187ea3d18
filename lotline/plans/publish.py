"""Publishing the typed activity extract, versioned and verified.

Each publish writes a new version folder partitioned by `AnalysisMonth`,
checks it against its source (rows, distinct keys, month span, measure sums)
and only then adds a small marker that makes it current. Readers take the
newest marked version, so a failed or interrupted publish leaves the earlier
extract in place, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lotline.operators.serving import extract_reconcile, typed_extract
from lotline.rules import EXTRACT_COLUMNS


class PublishRejected(RuntimeError):
    """The written extract does not agree with its source; it was not made current."""


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in EXTRACT_COLUMNS])


def publish_extract(activity: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Write, verify and mark a new extract version; returns (path, reconcile row)."""
    spark = activity.sparkSession
    version = _version()
    path = f"{root}/versions/{version}"
    # Few files per month, however many tasks; a large month is split.
    typed_extract(activity).hint("rebalance", F.col("AnalysisMonth")).write.partitionBy("AnalysisMonth").parquet(path)
    report = extract_reconcile(activity, read_extract(spark, path))
    row = report.collect()[0]
    if not row["matches"]:
        raise PublishRejected(f"extract {version} does not match its source; the current extract is unchanged")
    spark.createDataFrame([(version, path)], "version string, path string").write.parquet(
        f"{root}/published/{version}")
    return path, report


def current_extract_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest marked version, or None when nothing was published."""
    try:
        markers = spark.read.parquet(f"{root}/published/*")
    except AnalysisException:
        return None
    row = markers.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0]["path"] if row else None


def current_extract(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_extract_path(spark, root)
    return read_extract(spark, path) if path else None
