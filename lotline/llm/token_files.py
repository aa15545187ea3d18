"""Token files: Arrow IPC files of fixed-size-list batches for random access to equal-length sequences and masks.

A folder of token files holds, for each shard:

- `*.tokens.arrow`: `input_ids` and `mask`, fixed-size lists of `sequence_length`. The shard's ids follow each other
  across sequences; the mask is false only on the padding that fills up its last one. All record batches but the last
  have `SEQUENCES_PER_BATCH` rows, so sequence i is row i % SEQUENCES_PER_BATCH of batch i // SEQUENCES_PER_BATCH, and
  a memory-mapped file gives it without a copy.
- `*.documents.arrow`: `doc_id`, `start` (ids before it in the shard) and `n_tokens` of each document.

`shards/` lists the files with the number of ids in all shards before each. Files that a lost task left unfinished are
in no list. The folder can be in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.common import slices
from lotline.llm.encoding import text_encoder

SEQUENCES_PER_BATCH = 256
_SHARD = pa.schema([("shard", pa.int64()), ("name", pa.string()), ("n_tokens", pa.int64())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _lists(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


def _shard_writer(folder: str, tokenizer: str, end_id: int, length: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(encoder.dtype), length)),
                            ("mask", pa.list_(pa.bool_(), length))])
        whole, rest, total = length * SEQUENCES_PER_BATCH, np.empty(0, encoder.dtype), 0
        with (store.open_output_stream(f"{name}.tokens.arrow") as a, ipc.new_file(a, schema) as tokens,
              store.open_output_stream(f"{name}.documents.arrow") as b, ipc.new_file(b, _DOCUMENTS) as documents):
            def put(ids: np.ndarray) -> None:
                mask = np.ones(-(-len(ids) // length) * length, bool)
                mask[len(ids):] = False
                ids = np.concatenate([ids, np.zeros(len(mask) - len(ids), ids.dtype)])
                tokens.write_batch(pa.record_batch([_lists(ids, length), _lists(mask, length)], schema=schema))

            for batch in slices(batches):
                ids, begins = encoder.encode(batch.column("text"))
                documents.write_batch(pa.record_batch(
                    [batch.column("doc_id"), pa.array(total + begins[:-1]), pa.array(np.diff(begins))],
                    schema=_DOCUMENTS))
                total += len(ids)
                rest = np.concatenate([rest, ids])
                while len(rest) >= whole:
                    put(rest[:whole])
                    rest = rest[whole:]
            if len(rest):
                put(rest)
        if total:
            yield pa.RecordBatch.from_pylist(
                [{"shard": TaskContext.get().partitionId(), "name": name.rpartition("/")[2], "n_tokens": total}], _SHARD)
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, sequence_length: int = 2048) -> None:
    """Encode every text of `docs` (`doc_id, text`) and write the ids in ascending order of doc_id.

    A null text has the end id only; documents without an id come first, and those that share one in any order. An
    empty table gives no files. Ids take two bytes where the vocabulary allows it.
    """
    fs_, root = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root, recursive=True)
    shards = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(_shard_writer(folder, tokenizer, end_id, sequence_length),
                          "shard long, name string, n_tokens long"))
    shards.write.parquet(f"{folder}/written")
    written = docs.sparkSession.read.schema(shards.schema).parquet(f"{folder}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    written.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))) \
        .write.parquet(f"{folder}/shards")


def shard_documents(store: fs.FileSystem, name: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start, ids) of each document of a shard; holds one batch of sequences and one document."""
    with store.open_input_file(f"{name}.tokens.arrow") as a, store.open_input_file(f"{name}.documents.arrow") as b:
        tokens, documents = ipc.open_file(a), ipc.open_file(b)
        length = tokens.schema.field("input_ids").type.list_size
        whole, at, ids = length * SEQUENCES_PER_BATCH, -1, None
        for i in range(documents.num_record_batches):
            columns = documents.get_batch(i).to_pydict()
            for doc_id, start, n in zip(columns["doc_id"], columns["start"], columns["n_tokens"], strict=True):
                pieces, place = [], start
                while place < start + n:
                    if place // whole != at:
                        at = place // whole
                        ids = tokens.get_batch(at).column("input_ids").flatten().to_numpy()
                    piece = ids[place - at * whole:start + n - at * whole]
                    pieces.append(piece)
                    place += len(piece)
                yield doc_id, start, pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def read_token_files(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int]) -> DataFrame:
    """`doc_id, start, n_tokens, summary` of every document, read back from the files.

    `start` counts the ids of all documents before it, over all shards; `summary` turns a document's ids into a number.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([*_DOCUMENTS, ("summary", pa.int64())])
        for batch in batches:
            for shard in batch.to_pylist():
                documents = shard_documents(store, f"{root}/{shard['name']}")
                while rows := [(doc_id, shard["tokens_before"] + start, len(ids), summary(ids))
                               for doc_id, start, ids in islice(documents, 10_000)]:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    shards = spark.read.parquet(f"{folder}/shards")
    tasks = spark.sparkContext.defaultParallelism * 4
    return shards.repartition(tasks, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, summary long")
