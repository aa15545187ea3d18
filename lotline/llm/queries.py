"""The text operators as jobs over a folder of tables, with the parameters they run with in production.

Each takes (spark, data_dir) and covers whole tables and whole texts. `tokenizer_dir` holds public tokenizer files.
"""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.common import slices, stored
from lotline.llm.decontaminate import find_leaks
from lotline.llm.language_id import fit_language_model, identify_languages
from lotline.llm.lexical_search import rank_documents
from lotline.llm.line_dedup import drop_shared_lines
from lotline.llm.packing import pack_documents
from lotline.llm.quality_classifier import fit_quality_model, score_quality
from lotline.llm.quality_rules import judge_quality
from lotline.llm.shingle_join import similar_documents
from lotline.llm.simhash import near_duplicates
from lotline.llm.token_files import read_token_files, write_token_files
from lotline.llm.url_filter import judge_urls
from lotline.llm.vector_codes import compress_vectors
from lotline.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
#: Token ids that end a document in token files and in packed sequences.
FILE_END_ID, PACK_END_ID = 2, 1
GOOD_SCORE = 0.3
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """One document in five, by its id; models learn from the others."""
    return F.expr("coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, true)")


def ids_crc32(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the token files and a checksum of its ids, as read back from them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_path(), FILE_END_ID)
    return read_token_files(spark, folder, ids_crc32).withColumnRenamed("summary", "ids_crc32")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judge_quality(table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _piece_checksums(batches):
    for batch in slices(batches):
        width = "<u2" if batch.num_rows and len(batch.column("ids")[0].as_py()) == 2 * batch.column("length")[0].as_py() else "<u4"
        sums = [ids_crc32(np.frombuffer(ids, width)) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                         names=[*batch.schema.names[:-1], "ids_crc32"])


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), PACK_END_ID)
    return pieces.mapInArrow(_piece_checksums, "doc_id long, start long, length long, doc_tokens long, "
                                               "sequence_id long, offset long, ids_crc32 long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(table(spark, data_dir, "documents"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code and error, the error of its whole label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    coded = stored(coded, "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.alias("v").join(labels.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
