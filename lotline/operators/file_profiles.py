"""Column profiles of monthly files: each file is profiled once, stored, and merged with the others.

Counts per file add up, so a report over all files comes from their profiles alone. A new month, or one delivered anew,
is the only one whose rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lotline.functions.numbers import percent
from lotline.functions.parse import failed_parse
from lotline.functions.text import is_blank
from lotline.operators.ingest import duplicate_candidates
from lotline.rules import TYPED_FIELDS

PROFILE_SCHEMA = ("kind string, month string, file_name string, bytes long, landed_at timestamp, column string, rows long, "
                  "missing long, unparsed long, duplicate_of string")


def profile_files(rows: DataFrame) -> DataFrame:
    """`source_file, column, rows, missing, unparsed, duplicate_of` for every file and column of text, in one pass.

    `unparsed` counts values of date and number fields that do not parse, and `duplicate_of` names the column that a
    suffixed copy equals on every row of the file.
    """
    columns = [c for c in rows.columns if c not in ("kind", "month", "source_file", "line_no")]
    types, bases = dict(TYPED_FIELDS), dict(duplicate_candidates(columns))
    nothing = F.lit(None)
    counts = rows.groupBy("source_file").agg(F.count("*").alias("_rows"), *[
        F.struct(F.count_if(is_blank(c)).alias("missing"),
                 (F.count_if(failed_parse(c, types[c])) if c in types else nothing.cast("long")).alias("unparsed"),
                 (F.bool_and(F.col(c).eqNullSafe(F.col(bases[c]))) if c in bases else nothing.cast("boolean")).alias("equal"),
                 ).alias(c) for c in columns])
    return counts.select("source_file", F.col("_rows").alias("rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c)["missing"].alias("missing"), F.col(c)["unparsed"].alias("unparsed"),
                 F.when(F.col(c)["equal"], F.lit(bases.get(c))).cast("string").alias("duplicate_of")) for c in columns])))


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(PROFILE_SCHEMA).parquet(folder)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], PROFILE_SCHEMA)


def update_profiles(rows: DataFrame, manifest: DataFrame, selection: DataFrame, kind: str, folder: str) -> DataFrame:
    """Profiles of the chosen files of a kind, after adding those that `folder` lacks.

    `manifest` has `file_name, bytes, landed_at`: a file that landed anew counts as a new one. Only new files are read.
    """
    spark, version = rows.sparkSession, ["file_name", "bytes", "landed_at"]
    chosen = selection.where(F.col("chosen") & (F.col("kind") == kind)).select("kind", "month", "file_name").join(
        manifest.select(*version).distinct(), "file_name")
    known = stored_profiles(spark, folder).where(F.col("kind") == kind)
    new = chosen.join(known.select(*version).distinct(), version, "left_anti").select(*chosen.columns).collect()  # a row a file
    if new:
        files = spark.createDataFrame(new, chosen.schema)
        found = profile_files(rows.where(F.col("source_file").isin([r.file_name for r in new])))
        (found.join(F.broadcast(files), F.col("source_file") == F.col("file_name"))
         .selectExpr(*[f"`{c}`" for c in spark.createDataFrame([], PROFILE_SCHEMA).columns]).coalesce(1)
         .write.mode("append").parquet(folder))
    return stored_profiles(spark, folder).join(F.broadcast(chosen.select(*version)), version, "left_semi")


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Each file's profile beside that of the kind's file before it: the change in missing values, columns come or gone."""
    before = Window.partitionBy("kind", "column").orderBy("month", "file_name")  # a row a file
    share = F.col("missing") / F.col("rows")
    filled, was_filled = F.col("missing") < F.col("rows"), F.lag(F.col("missing") < F.col("rows")).over(before)
    return profiles.select(
        "kind", "month", "file_name", "column", "rows", "missing", share.alias("missing_share"), "unparsed", "duplicate_of",
        (share - F.lag(share).over(before)).alias("share_change"),
        F.when(filled & ~was_filled, "appeared").when(~filled & was_filled, "vanished").alias("change"))


def merged_profile(profiles: DataFrame) -> DataFrame:
    """Per kind and column over all files: rows, missing values and their percentage, values that do not parse, and the
    column that it equals in every file."""
    same = F.when(F.count("duplicate_of") == F.count("*"), F.min("duplicate_of"))
    return profiles.groupBy("kind", "column").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing_count"),
        percent(F.sum("missing"), F.sum("rows"), digits=2, empty=0.0).alias("missing_percent"),
        F.sum("unparsed").alias("unparsed"), same.alias("duplicate_of"))
