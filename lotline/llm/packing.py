"""Packing: concatenate all documents' ids and cut them into sequences of equal length, with no padding but the last.

Two passes: the first encodes each document where it lies and counts ids per partition; prefix sums over the
partition totals then place every document in one global run of ids. The second pass cuts at fixed windows. A window
that crosses from one partition to the next is made up of pieces from both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.common import slices, stored
from lotline.llm.encoding import text_encoder

ENCODED_SCHEMA = "doc_id long, partition int, before long, n_tokens long, ids binary"
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

PLACE = ("doc_id", "start", "length", "offset")
SEQUENCE_SCHEMA = "sequence_id long, ids binary, documents array<struct<doc_id: long, start: long, length: long, offset: long>>"
SEQUENCE_ARROW = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()),
                            ("documents", pa.list_(pa.struct([(k, pa.int64()) for k in PLACE])))])


def _cut_binary(ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    offsets = pa.array((begins * ids.dtype.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, offsets.buffers()[1], pa.py_buffer(ids)])


def _encode(tokenizer: str, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer, end_id), 0
        partition = TaskContext.get().partitionId()
        for batch in slices(batches):
            ids, begins = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(begins) - 1, partition, np.int32)),
                 pa.array(before + begins[:-1]), pa.array(np.diff(begins)), _cut_binary(ids, begins)],
                names=["doc_id", "partition", "before", "n_tokens", "ids"])
            before += len(ids)
    return encode


def _cut(sequence_length: int, itemsize: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in slices(batches):
            place, n = batch.column("place").to_numpy(), batch.column("n_tokens").to_numpy()
            first, last = place // sequence_length, (place + n - 1) // sequence_length
            per_doc = last - first + 1
            row = np.repeat(np.arange(len(n)), per_doc)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            begin = np.maximum(place[row], sequence * sequence_length)
            length = np.minimum((place + n)[row], (sequence + 1) * sequence_length) - begin
            # Pieces follow each other as the documents do, so the ids need no copy.
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint8)
            ends = np.concatenate([[0], np.cumsum(length)])
            offsets = pa.array((ends * itemsize).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(begin - place[row]), pa.array(length),
                 pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * sequence_length),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                names=names)
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048) -> DataFrame:
    """One row per piece of a document: where it begins in the document and in its sequence, and its ids.

    Ids are little-endian unsigned integers, of two bytes if the vocabulary allows it, else four. Every text, also a
    null or empty one, ends with `end_id`; each id is in exactly one piece, and each sequence but the last is full.
    Documents that share an id are packed one by one. An empty table gives no pieces.
    """
    encoded = stored(docs.select("doc_id", "text").mapInArrow(_encode(tokenizer, end_id), ENCODED_SCHEMA), "encoded")
    totals = encoded.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    placed = totals.select("partition", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("partition_before"))
    whole = (encoded.join(F.broadcast(placed), "partition")
             .select("doc_id", "n_tokens", "ids", (F.col("before") + F.col("partition_before")).alias("place")))
    return whole.mapInArrow(_cut(sequence_length, text_encoder(tokenizer, end_id).dtype.itemsize), PIECE_SCHEMA)


def _side_by_side(sequence_length: int, full: bool) -> Callable:
    """Joins the pieces of sequences that lie next to each other in a task, or returns those of all other sequences."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = SEQUENCE_ARROW if full else None
        open_: list[dict] = []

        def close() -> list[dict]:
            open_.sort(key=lambda p: p["offset"])
            if (sum(p["length"] for p in open_) == sequence_length) != full:
                return []
            return [{"sequence_id": open_[0]["sequence_id"], "ids": b"".join(p["ids"] for p in open_),
                     "documents": [{k: p[k] for k in PLACE} for p in open_]}] if full else open_

        for batch in slices(batches):
            schema, rows = schema or batch.schema, []
            for piece in batch.to_pylist():
                if open_ and piece["sequence_id"] != open_[0]["sequence_id"]:
                    rows += close()
                    open_ = []
                open_.append(piece)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if open_:
            yield pa.RecordBatch.from_pylist(close(), schema=schema)
    return joined


def join_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """One row per sequence: its ids, and the documents in it with where their pieces begin.

    Most sequences lie within one task and are joined there. Only the pieces of those that cross into another are shuffled.
    Pieces are stored first: they are read twice, and a task that also cuts them would hold two Python workers.
    """
    pieces = stored(pieces, "pieces")
    full = pieces.mapInArrow(_side_by_side(sequence_length, True), SEQUENCE_SCHEMA)
    piece = F.struct("offset", *PLACE[:3], "ids")
    rest = (pieces.mapInArrow(_side_by_side(sequence_length, False), pieces.schema)
            .groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces")))  # no more than a window
    return full.union(rest.select(
        "sequence_id",
        F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("pieces", lambda p: F.struct(*[p[k].alias(k) for k in PLACE])).alias("documents")))
