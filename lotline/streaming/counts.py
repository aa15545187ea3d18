"""Running row counts per kind and file month, maintained as export rows arrive.

A streaming aggregation keyed by (kind, month) with its state in the query
checkpoint. Each micro-batch's complete result is written as a snapshot
folder named by the batch id; the newest snapshot is the current table. A
batch replayed after a restart writes a snapshot equal to the first one, so
nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.ingest import MONTHLY_FILE_PATTERN, residential_mask
from lotline.sources.landed import stream_path


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Rows and residential rows per kind and file month (streaming or batch)."""
    month = F.regexp_extract("source_file", MONTHLY_FILE_PATTERN, 2)
    return rows.groupBy("kind", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(residential_mask()).alias("residential_rows"))


def run_count_stream(spark: SparkSession, sources: dict, out_dir: str) -> str:
    """Consume every source (kind -> (folder, file pattern, schema)); returns the snapshot folder."""
    streams = None
    for kind, (folder, pattern, schema) in sources.items():
        s = spark.readStream.schema(schema).parquet(stream_path(folder, pattern)).select(
            F.lit(kind).alias("kind"), "source_file", "PropertyType")
        streams = s if streams is None else streams.unionByName(s)
    snapshots = f"{out_dir}/snapshots"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{snapshots}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex[:8]}")

    q = (monthly_counts(streams).writeStream.outputMode("complete").foreachBatch(write_snapshot)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshots


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest batch's snapshot (one attempt of it)."""
    all_rows = spark.read.parquet(snapshots)
    last = all_rows.agg(F.max("batch").alias("batch"))
    newest = all_rows.join(last, "batch", "left_semi")
    first_attempt = newest.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return newest.join(first_attempt, ["batch", "attempt"], "left_semi").select(
        "kind", "month", "rows", "residential_rows")
