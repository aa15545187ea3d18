"""Landed pages as a stream: the flattened record table, kept exactly once.

The page stream is de-duplicated on `page_id` in checkpointed state, so a
page delivered again (after a restart or a re-landing) adds nothing. Records
go to an append-only Parquet sink and pages without a `value` array to a
quarantine sink; both sinks commit through the query checkpoint, so a
restarted query resumes without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.sources.landed import stream_path
from lotline.sources.pages import PAGE_COLUMNS, page_records, parse_pages


def page_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Landed page files in `folder`, or in folders there, whose names match `pattern`, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(folder, pattern))


def run_page_streams(spark: SparkSession, folder: str, pattern: str, out_dir: str, schema) -> tuple[str, str]:
    """Consume everything available; returns (records path, quarantine path)."""
    unique = page_stream(spark, folder, pattern, schema).dropDuplicates(["page_id"])
    parsed = parse_pages(unique)
    records_path, quarantine_path = f"{out_dir}/records", f"{out_dir}/quarantine"
    q1 = (page_records(parsed).writeStream.format("parquet").option("path", records_path)
          .option("checkpointLocation", f"{out_dir}/_checkpoints/records").trigger(availableNow=True).start())
    rejected = parsed.where(parsed["_body.value"].isNull()).select(*PAGE_COLUMNS)
    q2 = (rejected.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return records_path, quarantine_path
