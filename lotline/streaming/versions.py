"""The latest version of every listing, kept up to date as eligible rows arrive.

A streaming maximum per key holds each listing's newest version in Spark's state store. A run takes the files that have
landed since the last one and writes the versions that changed. Files may land in any order, and rows that land again change
nothing. Changes written twice after a stop do no harm either: the newest version per key is the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import clean_text
from lotline.operators.serving import version_order
from lotline.rules import EVENT_DATE


def version_columns(kind: str) -> list[str]:
    return ["kind", "src_pos", "ListingKey", "ContractStatusChangeDate", EVENT_DATE[kind]]


def newest_versions(rows: DataFrame, kind: str) -> DataFrame:
    """The greatest version per trimmed key (streaming or batch). A row without a key is a listing of its own."""
    key = clean_text("ListingKey")
    version = F.struct(version_order(kind).alias("order"), "ListingKey")
    return rows.groupBy("kind", key.alias("key"), F.when(key.isNull(), F.col("src_pos")).alias("keyless")).agg(
        F.max(version).alias("version"))


def merge_landed_versions(spark: SparkSession, landing: str, out_dir: str, kind: str, schema) -> None:
    """Take in the Parquet files that landed anywhere under `landing` since the last run with the same `out_dir`."""
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/changes/{batch_id}-{uuid.uuid4().hex[:8]}")

    query = (newest_versions(rows, kind).writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """`kind, src_pos, ListingKey` of every listing's latest version so far."""
    changes = spark.read.parquet(f"{out_dir}/changes/*")
    return changes.groupBy("kind", "key", "keyless").agg(F.max("version").alias("version")).select(
        "kind", F.col("version.order.c").alias("src_pos"), "version.ListingKey")
