"""Ingest: choose monthly files, combine them, verify duplicate columns.

The landed rows carry `source_file` and `line_no`, so file choice is a join
with a small manifest (one row per landed file, not per data row) and the
combined table is a filter of the landed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import SUFFIX_PATTERN, base_column_name, strip
from lotline.operators.checks import require_columns
from lotline.rules import KINDS, RESIDENTIAL

# `<kind>_export_YYYYMM.csv` or `<kind>_export_YYYYMM_filled.csv`, exactly.
MONTHLY_FILE_PATTERN = r"^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$"


class DuplicateColumnMismatch(ValueError):
    """A suffixed copy of a column differs from its base column."""


def monthly_file_select(landed_files: DataFrame) -> DataFrame:
    """One row per monthly export file: kind, month, file_name, filled, chosen.

    Per kind and month a `_filled` re-issue wins, otherwise the smallest name.
    Names that are not monthly export files give no row.
    """
    name = F.col("file_name")
    prefix = F.regexp_extract(name, MONTHLY_FILE_PATTERN, 1)
    files = (
        landed_files.where(name.rlike(MONTHLY_FILE_PATTERN) & (prefix == F.col("kind")))
        .select(
            "kind",
            F.regexp_extract(name, MONTHLY_FILE_PATTERN, 2).alias("month"),
            name.alias("file_name"),
            (F.regexp_extract(name, MONTHLY_FILE_PATTERN, 3) == F.lit("_filled")).alias("filled"),
        )
    )
    # The manifest has one row per file, so this window is small.
    order = Window.partitionBy("kind", "month").orderBy(F.col("filled").desc(), F.col("file_name").asc())
    return files.withColumn("chosen", F.row_number().over(order) == 1)


def skipped_files(selection: DataFrame) -> DataFrame:
    return selection.where(~F.col("chosen"))


def missing_months(selection: DataFrame, first: str = "202401", last: str = "202607",
                   kinds: Sequence[str] = KINDS) -> DataFrame:
    """Expected months (inclusive range, `YYYYMM`) with no monthly file of a kind.

    An empty range gives no rows. The result is a warning only.
    """
    spark = selection.sparkSession
    lo, hi = F.to_date(F.lit(first), "yyyyMM"), F.to_date(F.lit(last), "yyyyMM")
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))
    expected = (spark.range(1)
                .select(F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
                .select("kind", F.explode(months).alias("d"))
                .select("kind", F.date_format("d", "yyyyMM").alias("month")))
    present = selection.select("kind", "month").distinct()
    return expected.join(present, ["kind", "month"], "left_anti")


def chosen_rows(rows: DataFrame, selection: DataFrame, kind: str) -> DataFrame:
    """Landed rows of the chosen files of one kind, with the file's `month`.

    The manifest side holds one row per month, so it is broadcast.
    """
    chosen = selection.where(F.col("chosen") & (F.col("kind") == kind)).select(
        F.col("file_name").alias("source_file"), "month")
    return rows.join(F.broadcast(chosen), "source_file")


def residential_mask(col: str = "PropertyType", value: str = RESIDENTIAL):
    """Trimmed property type equals the residential label, case-sensitive; never null."""
    return F.coalesce(strip(col) == F.lit(value), F.lit(False))


def residential_filter(df: DataFrame, col: str = "PropertyType", value: str = RESIDENTIAL) -> DataFrame:
    """Rows whose trimmed property type is exactly `value`; the stored text is untouched.

    Without the column no row could be told apart, so that is an error.
    """
    return require_columns(df, [col]).where(residential_mask(col, value))


def duplicate_candidates(columns: Sequence[str]) -> list[tuple[str, str]]:
    """(column, base) for every suffixed copy `X_n` whose base `X` exists."""
    present = set(columns)
    out = []
    for c in columns:
        base = base_column_name(c)
        if base is not None and base in present:
            out.append((c, base))
    return out


def duplicate_column_report(df: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per candidate: kind, column, base, equal (null-safe on every row).

    All candidates are checked in one aggregation pass.
    """
    spark = df.sparkSession
    pairs = duplicate_candidates(df.columns)
    if not pairs:
        return spark.createDataFrame([], "kind string, column string, base string, equal boolean")
    agg = df.agg(*[
        F.coalesce(F.bool_and(F.col(c).eqNullSafe(F.col(b))), F.lit(True)).alias(f"_eq{i}")
        for i, (c, b) in enumerate(pairs)
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(b).alias("base"), F.col(f"_eq{i}").alias("equal"))
        for i, (c, b) in enumerate(pairs)
    ])
    kind_col = F.lit(kind) if kind is not None else F.lit(None).cast("string")
    return agg.select(F.inline(rows)).select(kind_col.alias("kind"), "column", "base", "equal")


def verified_duplicates(df: DataFrame, kind: str | None = None) -> DataFrame:
    """`duplicate_column_report`, or an error naming the copies that differ from their base.

    Collects one row per suffixed column.
    """
    report = duplicate_column_report(df, kind)
    rows = report.collect()
    if bad := [f"{r['column']} != {r['base']}" for r in rows if not r["equal"]]:
        raise DuplicateColumnMismatch(f"suffixed columns differ from their base: {', '.join(bad)}")
    return df.sparkSession.createDataFrame(rows, report.schema)


def verify_and_drop_duplicates(df: DataFrame, kind: str | None = None) -> tuple[DataFrame, list[str]]:
    """Drop suffixed copies equal to their base; raise naming any that differ."""
    removed = sorted(r["column"] for r in verified_duplicates(df, kind).collect())
    return df.drop(*removed), removed


def suffixed_columns(columns: Sequence[str]) -> list[str]:
    import re

    return [c for c in columns if re.match(SUFFIX_PATTERN, c)]


def add_source_position(df: DataFrame, order: Sequence[str] = ("month", "line_no"),
                        name: str = "src_pos") -> DataFrame:
    """Add the 1-based rank of each row in `order`, without a single-task sort.

    Rows are range-partitioned and sorted on `order`; each row's rank is the
    row count of all earlier partitions plus its index inside its partition.
    The per-partition counts form a table of one row per partition, so it is
    broadcast. Ties (identical delivered copies) take any order.

    The result must be written before it is read twice: the ranks are only
    stable for one evaluation of the range partitioning.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    return ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))


def partition_offsets(staged: DataFrame) -> DataFrame:
    """Rows before each partition of the written table; one row per partition."""
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))


def finish_source_position(staged: DataFrame, offsets: DataFrame, name: str = "src_pos") -> DataFrame:
    """Second half of `add_source_position`, over the written table and its `partition_offsets`."""
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_local", "_off")


def ingest_row_counts(rows: DataFrame, selection: DataFrame, kind: str) -> DataFrame:
    """Per chosen file: total, residential and other rows; plus a TOTAL row.

    Counts are a partial aggregation by file, then a left join from the
    manifest so files without rows still appear.
    """
    chosen = selection.where(F.col("chosen") & (F.col("kind") == kind)).select(
        "kind", F.col("file_name").alias("file"), "month", "filled")
    res = residential_mask() if "PropertyType" in rows.columns else F.lit(False)
    counts = rows.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(res).alias("residential_rows"))
    per_file = chosen.join(counts, "file", "left").select(
        "kind", "file", "month", "filled",
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("residential_rows", F.lit(0)).cast("long").alias("residential_rows"),
    ).withColumn("other_rows", F.col("total_rows") - F.col("residential_rows"))
    total = per_file.agg(
        F.lit(kind).alias("kind"), F.lit("TOTAL").alias("file"), F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("boolean").alias("filled"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("residential_rows"), F.lit(0)).cast("long").alias("residential_rows"),
        F.coalesce(F.sum("other_rows"), F.lit(0)).cast("long").alias("other_rows"),
    )
    return per_file.unionByName(total)
