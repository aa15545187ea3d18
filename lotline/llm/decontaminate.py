"""Benchmark decontamination: find passages of training texts that copy test items, also if edited.

Seeds are runs of a few words in test items. Documents pass a bitmap of all seeds; where one may occur, the passage
around it is cut out. Joined on seeds, passages meet the items they may copy, and a Smith-Waterman alignment of words
scores each pair. No seed is left out: where many passages and many items share one, they must share another word too,
one of those that no copy of the item can do without.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored

#: A copy with up to a fourth of its words changed still has this many in a row, wherever the changes are.
SEED_WORDS = 3
#: Shorter items cannot be told from chance.
LEAST_WORDS = 4
#: Words on either side of a seed that belong to its passage. Alignments need no more: see `FULL_WORDS`.
REACH = 120
#: An item longer than this counts as copied if as much of it is.
FULL_WORDS = 50
BITMAP_BITS = 1 << 25
MATCH, MISMATCH, GAP = 2, -1, -1

#: Punctuation and control characters to spaces, A-Z to lower case.
_PLAIN = bytes(32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b + 32 if 65 <= b <= 90 else b
               for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def plain_words(text: bytes) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return text.translate(_PLAIN).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def seed_codes(codes: np.ndarray) -> np.ndarray:
    """One code per run of `SEED_WORDS` words."""
    n = len(codes) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        runs += (codes[i:i + n] + np.uint64(1)) * _FACTORS[i]
        runs ^= runs >> np.uint64(31)
    return runs.view(np.int64)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        items = [plain_words(text) for text in as_bytes(batch.column("text"))]
        seeds = [seed_codes(word_codes(words if len(words) >= LEAST_WORDS else [])) for words in items]
        lengths = [len(x) for x in seeds]
        places = np.concatenate([np.arange(n) for n in lengths] or [np.empty(0, np.int64)])
        ids = np.repeat(batch.column("item_id").to_numpy(zero_copy_only=False), lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.astype(np.int64)), pa.array(places), pa.array(np.concatenate([*seeds, np.empty(0, np.int64)]))],
            names=["item_id", "place", "seed"])


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit per seed, `BITMAP_BITS` in all however many seeds there are."""
    words = (seeds.select(F.expr(f"pmod(seed, {BITMAP_BITS})").alias("bit"))
             .groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _passages(bitmap) -> Callable:
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), strict=True):
                words = plain_words(text)
                seeds = seed_codes(word_codes(words))
                place = seeds.view(np.uint64) & np.uint64(BITMAP_BITS - 1)
                hits = np.flatnonzero((bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1))
                if not len(hits):
                    continue
                for near in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * REACH) + 1):
                    first, last = max(0, int(near[0]) - REACH), int(near[-1]) + SEED_WORDS + REACH
                    rows.append({"doc_id": doc_id, "first_word": first, "seeds": np.unique(seeds[near]).tolist(),
                                 "passage": b" ".join(words[first:last]).decode(errors="replace")})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("first_word", pa.int64()), ("seeds", pa.list_(pa.int64())), ("passage", pa.string())]))
    return passages


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and the place in the passage where it ends (Smith-Waterman)."""
    if not len(item) or not len(passage):
        return 0, 0
    drift = -GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP), 0)
        above = np.maximum.accumulate(row + drift) - drift  # gaps in the item, any number in one step
        if (top := int(above.argmax())) and above[top] > best:
            best, end = int(above[top]), top
    return best, end


def _align(least_score: float) -> Callable:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            scores, ends = [], []
            for text, passage in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist(), strict=True):
                if text not in items:
                    if len(items) > 10_000:
                        items.clear()
                    items[text] = word_codes(plain_words(text.encode()))
                item, words = items[text], word_codes(passage.encode().split())
                full = min(len(item), FULL_WORDS)
                # Most pairs share a phrase and little else: too few words for the score, in whatever order.
                best, end = align(item, words) if np.isin(item, words).sum() / full >= least_score else (0, 0)
                scores.append(best / (MATCH * full))
                ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(scores, pa.float64()),
                 pa.array(np.array(ends, np.int64) + batch.column("first_word").to_numpy())],
                names=["doc_id", "item_id", "score", "end_word"])
    return aligned


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = as_bytes(batch.column("text"))
        words = [word_codes(plain_words(text)).astype(np.int64) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").cast(pa.int64()), pa.array(map(crc32, texts), pa.int64()), pa.array(words, pa.list_(pa.int64()))],
            names=["item_id", "version", "words"])


def _needed_words(items: DataFrame, least_score: float) -> DataFrame:
    """`item_id, word`: the rarest words of each item, so many that every copy scoring `least_score` has one of them.

    Such a copy matches at least that share of the item's words (of `FULL_WORDS`, if it has more), so it can miss all of
    a set of words only if the set is no larger than the rest.
    """
    words = (items.distinct().mapInArrow(_item_words, "item_id long, version long, words array<long>")
             .select("item_id", "version", F.size("words").alias("n"), F.explode("words").alias("word")))
    uses = words.groupBy("word").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("item_id", "version").orderBy("uses", "word"))
    matched = F.greatest(F.lit(1), F.ceil(least_score * F.least("n", F.lit(FULL_WORDS)) - 1e-9))
    return (words.join(uses, "word").withColumn("rank", rank).where(F.col("rank") <= F.col("n") - matched + 1)
            .select("item_id", "word").distinct())


def _words_near_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        rows = []
        for row in batch.to_pylist():
            words = word_codes(row["passage"].encode().split()).astype(np.int64)
            seeds = seed_codes(words.view(np.uint64))
            for place in np.flatnonzero(np.isin(seeds, row["crowded"])):
                near = np.unique(words[max(0, place - REACH):place + SEED_WORDS + REACH])
                rows.append({"doc_id": row["doc_id"], "first_word": row["first_word"], "seed": int(seeds[place]), "words": near.tolist()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("doc_id", pa.int64()), ("first_word", pa.int64()), ("seed", pa.int64()), ("words", pa.list_(pa.int64()))]))


def _pairs(seeds: DataFrame, passages: DataFrame, items: DataFrame, least_score: float, many_passages: float,
           many_items: int) -> DataFrame:
    """`doc_id, first_word, item_id` of passages and items that share a seed and may reach `least_score`.

    A seed of few items or few passages pairs them all. One with many of both would give their product, so there a
    pair must also share a needed word of the item near the seed.
    """
    found = passages.select("doc_id", "first_word", F.explode("seeds").alias("seed"))
    held = seeds.select("item_id", "seed").distinct()
    crowded = stored(held.groupBy("seed").count().where(F.col("count") > many_items).select("seed").join(
        found.groupBy("seed").count().where(F.col("count") > many_passages).select("seed"), "seed"), "crowded")
    if crowded.isEmpty():
        return found.join(held, "seed").select("doc_id", "first_word", "item_id").distinct()
    near = (found.join(crowded, "seed").groupBy("doc_id", "first_word").agg(F.collect_set("seed").alias("crowded"))
            .join(passages.drop("seeds"), ["doc_id", "first_word"])
            .mapInArrow(_words_near_seeds, "doc_id long, first_word long, seed long, words array<long>")
            .select("doc_id", "first_word", "seed", F.explode("words").alias("word")).distinct())
    needed = held.join(crowded, "seed").join(_needed_words(items, least_score), "item_id")
    return (found.join(held.join(crowded, "seed", "left_anti"), "seed").select("doc_id", "first_word", "item_id")
            .union(near.join(needed, ["seed", "word"]).select("doc_id", "first_word", "item_id")).distinct())


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.6, common_share: float = 0.001,
               many_items: int = 20) -> DataFrame:
    """`doc_id, item_id, score, end_word` for each document that copies a test item (`item_id, text`).

    The score is 1 for a whole item copied word for word (or `FULL_WORDS` of a longer one, up to more than 1) and falls
    with every word changed, left out or put in; pairs from `least_score` up are returned, with the place of the copy's
    last word. Copies with at least `SEED_WORDS` unchanged words in a row are found: those of items up to `FULL_WORDS` words all have
    them. Items of under `LEAST_WORDS` words match nothing, like null and empty texts; rows without a doc_id are not searched. Of rows that share a doc_id, the best passage counts. `common_share` of
    the documents and `many_items` only say from when on a shared seed takes the longer way to the same pairs.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null")
    seeds = stored(items.mapInArrow(_seed_rows, "item_id long, place long, seed long"), "seeds")
    bitmap = spark.sparkContext.broadcast(_bitmap(seeds))
    passages = stored(docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _passages(bitmap), "doc_id long, first_word long, seeds array<long>, passage string"), "passages")
    pairs = _pairs(seeds, passages, items, least_score, max(20, common_share * docs.count()), many_items)
    scored = (pairs.join(passages.drop("seeds"), ["doc_id", "first_word"])
              .join(items.withColumnRenamed("text", "item"), "item_id")
              .select("doc_id", "item_id", "first_word", "passage", "item")
              .mapInArrow(_align(least_score), "doc_id long, item_id long, score double, end_word long"))
    return (scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "end_word")).alias("best")).select("doc_id", "item_id", "best.*"))
