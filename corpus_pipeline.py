"""The corpus pipeline: from raw documents to packed training sequences, one stored table per stage.

    run(spark, data_dir) -> DataFrame of packed sequences

A stage takes (spark, docs, data_dir) and works on all that the stage before it kept. All stages but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.common import stored
from lotline.llm.decontaminate import find_leaks
from lotline.llm.line_dedup import drop_shared_lines
from lotline.llm.packing import join_pieces, pack_documents
from lotline.llm.quality_rules import judge_quality
from lotline.llm.queries import PACK_END_ID, table, tokenizer_path
from lotline.llm.simhash import near_duplicates

#: Rows in a file take so many bits of a document's number.
ROW_BITS = 40
#: So many numbers take some 50 MB in memory.
FEW_REMOVED = 3_000_000


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of `row`, with the text and its length as they are now."""
    now = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return docs.select([now.get(name, F.col(f"row.`{name}`")).alias(name) for name in columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """`row_id, row`: every document with a number of its own, the same each time it is read.

    Ids can be missing or repeated; a stage that removes documents by number removes just those it judged. Rows of Parquet
    files are numbered by file and place, so no copy of them is needed. Other rows are stored first.
    """
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    try:
        placed = docs.select("_metadata.file_path", "_metadata.row_index", row)
    except AnalysisException:
        return _numbered(stored(docs, "numbered"))
    files = stored(placed.select("file_path").distinct().withColumn(
        "file", F.row_number().over(Window.orderBy("file_path")).cast("long")), "files")  # a row a file
    return placed.join(F.broadcast(files), "file_path").select(
        (F.shiftleft("file", ROW_BITS) + F.col("row_index")).alias("row_id"), "row")


def _texts(numbered: DataFrame) -> DataFrame:
    """The texts under their numbers, for operators that tell documents apart by `doc_id`."""
    return numbered.select(F.col("row_id").alias("doc_id"), F.col("row.text").alias("text"))


def _without(numbered: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents but for those removed. Up to `FEW_REMOVED` numbers are sent to the texts; more are joined by a shuffle."""
    removed = stored(removed, "removed")
    if removed.count() <= FEW_REMOVED:
        removed = F.broadcast(removed)
    return numbered.join(removed, "row_id", "left_anti").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts go; repeated rows are judged alike."""
    return judge_quality(docs, keep=docs.columns).where("kept").select("row.*").select([f"`{name}`" for name in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document whose every line goes has nothing left to train on and goes too."""
    return _with_text(drop_shared_lines(docs).where("n_dropped < n_lines"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group, the document with the smallest id stays; one without an id only if none has any."""
    numbered = _numbered(docs)
    groups = near_duplicates(_texts(numbered)).select(F.col("doc_id").alias("row_id"), "component_id")
    members = stored(groups.join(numbered.select("row_id", F.col("row.doc_id").alias("doc_id")), "row_id"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    kept = members.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1")
    return _without(numbered, members.join(kept, "component_id").where("row_id != kept").select("row_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage. Each row is judged by its own text; null and empty texts stay."""
    numbered = _numbered(docs)
    leaks = find_leaks(_texts(numbered), table(spark, data_dir, "benchmark"))
    return _without(numbered, leaks.select(F.col("doc_id").alias("row_id")).distinct())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Full sequences of token ids over all documents, with where each lies. A null or empty text is its end id alone."""
    return join_pieces(pack_documents(docs, tokenizer_path(), PACK_END_ID))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`, each one's result stored for the next. An empty table gives no sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
