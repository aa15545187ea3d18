"""Readers for the landed tables of a property-export folder.

A data folder holds one Parquet table per landed input:

- `listing_rows`, `sold_rows`: one row per delivered line of a monthly export
  file, every field as text (`source_file`, `line_no` identify the line);
- `landed_files`: the landing folder manifest;
- `api_pages`: raw JSON pages of the listing service's query interface;
- `rate_weeks`: weekly 30-year mortgage rates as text;
- `region_boundary`, `school_districts`: GeoJSON geometries as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_TABLES = {"listing": "listing_rows", "sold": "sold_rows"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, pattern: str) -> str:
    """Where a stream finds the tables in `folder` whose names match `pattern`, each a single file or a folder of files.

    The braces make any name a pattern, as a stream takes a single file by pattern only.
    """
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_export_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Delivered export lines of one kind, with a `kind` column in front."""
    df = read_table(spark, data_dir, EXPORT_TABLES[kind])
    return df.select(F.lit(kind).alias("kind"), *df.columns)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")
