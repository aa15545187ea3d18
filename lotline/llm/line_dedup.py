"""Line deduplication: drop lines that many documents share, all but in one of them.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case. Counts per hashed key give
the shared lines. They are indexed by sharded minimal perfect hashes, whose slots hold compact arrays of fingerprints
and of the document that keeps the line. Documents probe those arrays; lines are never joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices
from lotline.session import new_work_dir

#: Stands for a missing doc_id: smaller than any other.
NO_ID = -(1 << 63)
_INDEX_SCHEMA = "shard long, sizes binary, bits binary, keys binary, keepers binary"


def line_key(line: bytes, min_chars: int) -> int | None:
    """The hashed key of a line; None if it is too short to be dropped."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_64_intdigest(key)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, about three bits a key.

    Keys that have a bit of the first level to themselves set it; the others go on to the next, smaller level. A key's
    slot is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(16)) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            places = cls._places(keys, len(sizes), size).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.empty(0, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. Keys that were not built in get any slot, or -1."""
        slots, open_, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = self._places(keys[open_], level, size)
            word, bit = first + (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            held = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word[held]] & ((np.uint64(1) << bit[held]) - np.uint64(1))
            slots[open_[held]] = self.before[word[held]] + np.bitwise_count(below)
            open_, first = open_[~held], first + size // 64
        return slots


def _line_rows(min_chars: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [list({k for line in text.split(b"\n") if (k := line_key(line, min_chars)) is not None})
                    for text in as_bytes(batch.column("text"))]
            ids = np.repeat(batch.column("doc_id").fill_null(NO_ID).to_numpy(), [len(k) for k in keys])
            found = np.array([k for some in keys for k in some], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids)], names=["key", "doc_id"])
    return rows


def _index_shard(lines: pa.Table) -> pa.Table:
    """One shard's lines, `lines_per_shard` or so, into its arrays."""
    keys = lines["key"].to_numpy().view(np.uint64)
    hash_ = PerfectHash.build(keys)
    slots = hash_.slots(keys)
    by_slot, keepers = np.empty_like(keys), np.empty(len(keys), np.int64)
    by_slot[slots], keepers[slots] = keys, lines["keeper"].to_numpy()
    return pa.Table.from_pylist([{
        "shard": lines["shard"][0].as_py(), "sizes": hash_.sizes.tobytes(), "bits": hash_.bits.tobytes(),
        "keys": by_slot.tobytes(), "keepers": keepers.tobytes()}])


def index_shared_lines(docs: DataFrame, folder: str, min_chars: int = 20, min_docs: int = 3,
                       lines_per_shard: int = 1_000_000) -> int:
    """Index the lines found in `min_docs` documents or more under `folder`; returns the number of shards."""
    lines = docs.select("doc_id", "text").mapInArrow(_line_rows(min_chars), "key long, doc_id long")
    counted = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    counted.where(F.col("docs") >= min_docs).select("key", "keeper").write.parquet(f"{folder}/counted")
    shared = docs.sparkSession.read.schema("key long, keeper long").parquet(f"{folder}/counted")
    shards = shared.count() // lines_per_shard + 1
    (shared.withColumn("shard", F.expr(f"pmod(key, {shards})"))
     .groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA)
     .write.partitionBy("shard").option("compression", "none").parquet(f"{folder}/index"))
    return shards


@lru_cache(maxsize=64)
def _shard(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
    """A shard's arrays; a worker process keeps those it used last."""
    store, root = fs.FileSystem.from_uri(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(f"{root}/index/shard={shard}", allow_not_found=True))
             if f.path.endswith(".parquet")]
    if not files:
        return None
    with store.open_input_file(files[0]) as file:
        row = pq.read_table(file).to_pylist()[0]
    return (PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], "<u8")),
            np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["keepers"], np.int64))


def keepers(folder: str, shards: int, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each key found in a document: the document that keeps the line, or the document itself if it isn't shared."""
    kept = ids.copy()
    of = keys.view(np.int64) % shards
    for shard in np.unique(of):
        arrays = _shard(folder, int(shard))
        if arrays:
            at = np.flatnonzero(of == shard)
            hash_, known, keeper = arrays
            slots = hash_.slots(keys[at])
            hit = (slots >= 0) & (known[slots] == keys[at])
            kept[at[hit]] = keeper[slots[hit]]
    return kept


def _drop(folder: str, shards: int, min_chars: int) -> Callable:
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row = batch.column("row")
            texts = [text.split(b"\n") for text in as_bytes(row.field("text"))]
            ids = row.field("doc_id").fill_null(NO_ID).to_numpy()
            where, keys = [], []
            for doc, lines in enumerate(texts):
                for number, line in enumerate(lines):
                    if (key := line_key(line, min_chars)) is not None:
                        where.append((doc, number))
                        keys.append(key)
            lines_before, dropped = np.array([len(x) for x in texts], np.int64), np.zeros(len(texts), np.int64)
            if keys:
                where, own = np.array(where), ids[np.array(where)[:, 0]]
                for doc, number in where[keepers(folder, shards, np.array(keys, np.uint64), own) != own]:
                    texts[doc][number] = None
                    dropped[doc] += 1
            kept = [b"\n".join([line for line in lines if line is not None]) for lines in texts]
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines_before), pa.array(dropped)],
                names=["row", "kept_text", "n_lines", "n_dropped"])
    return drop


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`row` (the document as it came), `kept_text`, `n_lines` and `n_dropped` for every document.

    Lines whose key has `min_chars` code points and is in `min_docs` documents are dropped, except from the document
    with the largest doc_id among them. Each row counts as a document: rows that share the largest id all keep their
    lines, and a row without an id gives way to any other. A null or empty text is one empty line.
    """
    folder = new_work_dir(docs.sparkSession, "lines")
    shards = index_shared_lines(docs, folder, min_chars, min_docs)
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    schema = docs.select(row).schema.add("kept_text", "string").add("n_lines", "long").add("n_dropped", "long")
    return docs.select(row).mapInArrow(_drop(folder, shards, min_chars), schema)
