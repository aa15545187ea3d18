"""Helpers shared by the text operators: stored tables, text columns as bytes, one XXH64 rule."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lotline.session import new_work_dir

#: Rows handled at a time inside a task, so that working arrays stay small beside long texts.
ROWS_AT_A_TIME = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Tasks hand rows to Python a few at a time: Spark's usual 10,000 long texts take much memory on both sides."""
    before = spark.conf.get(BATCH_ROWS)
    if 0 < int(before) <= ROWS_AT_A_TIME:
        yield
        return
    spark.conf.set(BATCH_ROWS, ROWS_AT_A_TIME)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Work behind it is not repeated, its lineage ends there, and a lost executor costs no more than its running tasks.
    """
    path = new_work_dir(df.sparkSession, label)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Batches a few rows at a time. Memory that Arrow has done with goes back to the system after each batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is an empty one."""
    return pc.fill_null(column, "").cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
