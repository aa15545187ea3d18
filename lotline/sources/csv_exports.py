"""Monthly export files as delivered: header CSV files whose columns drift.

`read_export_files` turns a folder of export files into the landed-rows shape
the pipeline reads (`source_file`, `line_no`, then every field as text):

- Files are grouped by header line. Spark aligns columns by position when one
  scan covers files with different headers, so each distinct header gets its
  own scan, with column names supplied by us, and the scans are unioned by
  name in first-seen column order (a column a file lacks is null).
- A name repeated inside one header is kept apart as `X.1`, `X.2`, ...
- Quoted fields may hold commas, doubled quotes and line breaks.
- The usual spreadsheet missing-value tokens become null, so missing-value
  percentages count them as missing.
- `line_no` is the 1-based position of a record among the data records of its
  file. With multi-line parsing a file is read whole by one task, so
  `monotonically_increasing_id` rises in record order within the file.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.ingest import MONTHLY_FILE_PATTERN

# Text read as missing, as pandas' CSV reader does by default.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def header_names(header: str) -> list[str]:
    """Column names of one header line; a repeated name becomes `X.1`, `X.2`, ..."""
    raw = [h.strip().strip('"') for h in next(_split_csv_line(header))]
    seen: dict[str, int] = {}
    out = []
    for name in raw:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out


def _split_csv_line(line: str):
    import csv

    return csv.reader([line])


def file_headers(spark: SparkSession, paths: Sequence[str] | str) -> list[tuple[str, str]]:
    """(file path, header line) per file, ordered by file name.

    Files are listed, not read; then each is read as far as its first line, several at a time.
    """
    def first_line(path: str) -> str:
        row = spark.read.text(path).where("_metadata.file_block_start = 0").head()
        return row["value"] if row else ""

    files = sorted(spark.read.text(paths).inputFiles(), key=lambda path: path.rsplit("/", 1)[-1])
    with ThreadPoolExecutor(max_workers=16, thread_name_prefix="header") as pool:
        return [(path, line) for path, line in zip(files, pool.map(first_line, files), strict=True) if line]


def missing_to_null(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.when(~c.isin(*tokens), c)


def read_export_files(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str] | None = None,
                      tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Rows of monthly export CSV files: `source_file`, `line_no`, then the wanted `columns`.

    By default these are all columns of all headers. Others are not parsed. A column that a file lacks is null there.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    order = list(columns or [])
    for path, header in file_headers(spark, paths):
        names = tuple(header_names(header))
        groups.setdefault(names, []).append(path)
        if columns is None:
            order += [n for n in names if n not in order]
    if not groups:
        raise ValueError("no export files found")
    parts = []
    for names, files in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
              .option("mode", "PERMISSIVE").csv(files))
        parts.append(df.select(
            F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("_id"),
            *[(missing_to_null(F.col(f"`{n}`"), tokens) if n in names else F.lit(None).cast("string")).alias(n) for n in order]))
    rows = reduce(DataFrame.unionByName, parts)
    # Each file is read whole by one task, so a window per file is bounded by one file.
    line = F.row_number().over(Window.partitionBy("source_file").orderBy("_id")).cast("long")
    return rows.select("source_file", line.alias("line_no"), *[F.col(f"`{n}`") for n in order])


def monthly_rows(rows: DataFrame) -> DataFrame:
    """Rows of `read_export_files` with the kind and month in their file's name; other files' rows are left out."""
    name = F.col("source_file")
    return rows.where(name.rlike(MONTHLY_FILE_PATTERN)).select(
        F.regexp_extract(name, MONTHLY_FILE_PATTERN, 1).alias("kind"), F.regexp_extract(name, MONTHLY_FILE_PATTERN, 2).alias("month"),
        name.alias("file_name"), F.col("line_no").alias("row_no"), *[F.col(f"`{n}`") for n in rows.columns[2:]])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table: Parquet, optionally partitioned (for example by month). A path that exists is an error."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_report(report: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write a small report as one CSV file with a header, optionally sorted.

    Reports are aggregates (one row per field, segment or metric), so one
    output task is enough; never use this for row-level tables.
    """
    df = report.orderBy(*sort_by) if sort_by else report
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
