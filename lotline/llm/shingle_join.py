"""Jaccard join of word shingles: documents whose sets of shingles overlap by a given share are linked, exactly.

Texts with equal sets are one from the start. Then:

1. A text that links to another holds few shingles found nowhere else. A part of all shingles, picked by hash, shows which
   texts have too many; most have, and drop out here.
2. Similar texts of one size are put into groups. The token-group matrix holds the union of each group's shingles. How many
   of a text's shingles are in that union bounds its overlap with every text in the group. Groups below the needed overlap
   stay closed.
3. Near copies are first linked through a few comparisons each, mostly with their most typical text. Only texts that this
   leaves apart are compared with the single members of the groups open to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored
from lotline.llm.components import connected_components

FILTER_BITS = 1 << 26
#: Groups hold texts whose numbers of shingles differ by less than this factor.
BAND = 1.08
#: In how many ways near copies are brought together with their most typical text.
MEETINGS = 4
#: About so many of the sets that meet in a crowded place are also compared with each other.
BLOCK = 32
#: A shingle in more sets than this is common. Common ones are looked up only for sets made up of them.
COMMON = 64
#: Sets of up to so many bytes in all are sent to every executor to be compared; more are joined by a shuffle.
BROADCAST_BYTES = 48 << 20
#: Codes from here on, about a third of all, show which texts may link to others. Each text must have more of them than it
#: can lack in a similar one, or it stays in without need.
PROBED_FROM = int(0.36 * 2**63)
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F],
                np.uint64)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct 64-bit codes of a text's runs of `words` words, sorted; a shorter text is one run."""
    split = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not split:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    width = min(words, len(split))
    runs = np.full(len(split) - width + 1, width, np.uint64)
    for i in range(width):
        runs ^= runs >> np.uint64(29)
        runs += codes[i:i + len(runs)] * _MIX[i % len(_MIX)]
        runs *= np.uint64(0x2545F4914F6CDD1D)
    runs ^= runs >> np.uint64(32)
    return np.unique(runs.view(np.int64))


def _least(found: np.ndarray) -> np.ndarray:
    """For each way to meet, the shingle whose code comes first when mixed in that way."""
    mixed = found.view(np.uint64)[None, :] * _MIX[:MEETINGS, None]
    return found[(mixed ^ (mixed >> np.uint64(31))).argmin(1)]


def _probed(words: int, needed: int) -> Callable:
    """`shingle, set_id, spare` for all shingles with codes from `PROBED_FROM`, and one row more for each set.

    `spare` is how many shingles a set can lack in another and still link to it.
    """
    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found = [s for text in as_bytes(batch.column("text")) if len(s := shingles(text, words))]
            ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
            spare = np.array([len(s) * (100 - needed) // 100 for s in found], np.int64)
            found = [np.append(s[np.searchsorted(s, PROBED_FROM):], id_ | np.int64(-1 << 63)) for s, id_ in zip(found, ids, strict=True)]
            sizes = [len(s) for s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*found, np.empty(0, np.int64)])), pa.array(np.repeat(ids, sizes)),
                 pa.array(np.repeat(spare, sizes))], names=["shingle", "set_id", "spare"])
    return probed


def _open_sets(words: int, open_) -> Callable:
    """Every document's set, with its shingles if it may link to another one."""
    def open_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = open_.value
        for batch in slices(batches, 200):
            found = [shingles(text, words) for text in as_bytes(batch.column("text"))]
            ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64)
            place = ids & np.uint64(FILTER_BITS - 1)
            held = (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)
            kept = [s if h and len(s) else None for s, h in zip(found, held, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids.view(np.int64)), pa.array([len(s) for s in found], pa.int64()),
                 pa.array(kept, pa.list_(pa.int64())),
                 pa.array([None if s is None else _least(s) for s in kept], pa.list_(pa.int64()))],
                names=["doc_id", "set_id", "n_shingles", "shingles", "least"])
    return open_sets


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bit per set, `FILTER_BITS` in all (8 MB) however many sets there are."""
    words = (ids.select(F.expr(f"pmod(set_id, {FILTER_BITS})").alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _least_overlap(size: Column, other: Column | None, needed: int) -> Column:
    """How many shingles sets of these sizes must share; for any other size, if none is given."""
    if other is None:
        return F.ceil(size * needed / 100)
    return F.ceil((size + other) * needed / (100 + needed))


def _similar(pairs: DataFrame, sets: DataFrame, needed: int) -> DataFrame:
    """Those pairs of sets (`low`, `high`) that overlap by `needed` percent."""
    a, b = (sets.select(F.col("set_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("shingles").alias(f"{side}_shingles"))
            for side in ("low", "high"))
    if (sets.agg(F.sum("n")).first()[0] or 0) * 8 <= BROADCAST_BYTES:
        a, b = F.broadcast(a), F.broadcast(b)
    both = pairs.join(a, "low").join(b, "high").withColumn("shared", F.size(F.array_intersect("low_shingles", "high_shingles")))
    return both.where(F.expr(f"100 * shared >= {needed} * (low_n + high_n - shared)")).select("low", "high")


def _by_meeting(sets: DataFrame, needed: int) -> DataFrame:
    """Links that take a few comparisons a set, however many sets are alike.

    Sets meet in a place if the first of their shingles is the same in one way of mixing. They are compared with the most
    typical one there, which meets most: a text rather than its edited copies. That text may not be among them, so crowds
    are also dealt into small blocks, whose members are compared with each other.
    """
    met = stored(sets.select("set_id", "n", F.posexplode("least").alias("way", "shingle")), "met")
    crowds = met.groupBy("way", "shingle").agg(F.count("*").alias("members")).where("members > 1")
    placed = stored(met.join(crowds, ["way", "shingle"]), "placed")
    typical = placed.groupBy("set_id").agg(F.sum("members").alias("typical"))
    placed = placed.join(typical, "set_id")
    centres = placed.groupBy("way", "shingle").agg(F.max(F.struct("typical", "set_id", "n")).alias("best")).select(
        "way", "shingle", F.col("best.set_id").alias("centre"), F.col("best.n").alias("centre_n"))
    # Sets of too unlike sizes cannot overlap enough, so their shingles need no look.
    alike = "100 * least({0}, {1}) >= " + str(needed) + " * greatest({0}, {1})"
    pairs = (placed.join(centres, ["way", "shingle"]).where("set_id != centre").where(alike.format("n", "centre_n"))
             .select(F.least("set_id", "centre").alias("low"), F.greatest("set_id", "centre").alias("high")).distinct())
    block = F.expr(f"pmod(xxhash64(set_id, way), ceil(members / {BLOCK}))")
    dealt = placed.where(F.col("members") > BLOCK).select("set_id", "n", F.struct("way", "shingle", block.alias("part")).alias("block"))
    among = (dealt.alias("a").join(dealt.alias("b"), F.expr("a.block = b.block and a.set_id < b.set_id and " + alike.format("a.n", "b.n")))
             .select(F.col("a.set_id").alias("low"), F.col("b.set_id").alias("high")))
    return _similar(pairs.union(among).distinct(), sets, needed)


def _open_groups(sets: DataFrame, needed: int) -> DataFrame:
    """`set_id, group, overlap`: the groups whose union of shingles leaves room for a set similar to this one.

    `overlap` is how many of the set's shingles are in the union: no member of the group shares more.
    """
    reach = int(np.log(100 / needed) / np.log(BAND)) + 1
    tokens = sets.select("set_id", "n", "group", "band", F.explode("shingles").alias("shingle"))
    common = stored(tokens.groupBy("shingle").count().where(F.col("count") > COMMON).select("shingle"), "common")
    held = tokens.join(common, "shingle").groupBy("set_id").agg(F.count("*").alias("common"))
    # A set with enough other shingles shares one of those with any similar set. Its common ones count as shared everywhere.
    of_common = stored(held.join(sets.select("set_id", "n"), "set_id").select(
        "set_id", "common", (F.col("common") >= _least_overlap(F.col("n"), None, needed)).alias("all")), "of-common")
    asked = (tokens.join(common, "shingle", "left_anti")
             .union(tokens.join(of_common.where("all").select("set_id"), "set_id", "left_semi").join(common, "shingle", "left_semi")
                    .select("shingle", "set_id", "n", "group", "band")))
    matrix = tokens.groupBy("shingle", "group", "band").agg(F.count("*").alias("holders"))
    others = F.expr("m.holders > if(t.group = m.group, 1, 0)")  # a set's own shingles say nothing about others
    overlaps = (asked.alias("t").join(matrix.alias("m"), "shingle")
                .where(others & F.expr(f"abs(t.band - m.band) <= {reach}"))
                .groupBy("t.set_id", "t.n", "m.group").agg(F.count("*").alias("found"))
                .join(of_common, "set_id", "left")
                .withColumn("overlap", F.expr("found + if(all, 0, coalesce(common, 0))")))
    smallest = sets.groupBy("group").agg(F.min("n").alias("least_n"))
    room = F.greatest(_least_overlap(F.col("n"), F.col("least_n"), needed), _least_overlap(F.col("n"), None, needed))
    enough = overlaps.where(F.col("overlap") >= _least_overlap(F.col("n"), None, needed))
    return enough.join(smallest, "group").where(F.col("overlap") >= room).select("set_id", "group", "overlap")


def _within_groups(sets: DataFrame, components: DataFrame, needed: int) -> DataFrame:
    """Links between sets in different components, found by comparing sets with the members of the groups open to them.

    Of two components, the smaller one asks. Both sets of a pair must find the other's group open.
    """
    open_ = stored(_open_groups(sets, needed), "open-groups")
    placed = sets.select("set_id", "n", "group").join(components, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "n", "group", F.coalesce("component", "set_id").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    placed = stored(placed.join(open_.select("set_id").distinct(), "set_id", "left_semi").join(sizes, "component"), "placed")
    one = placed.groupBy("group").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    asked = (open_.withColumnRenamed("group", "asked").join(placed, "set_id")
             .join(one.withColumnRenamed("group", "asked"), "asked")
             .where("component != first or component != last"))  # else the group lies in the set's own component
    room = f"{100 + needed} * overlap >= {needed} * (x.n + y.n)"
    met = (asked.alias("x").join(placed.alias("y"), F.expr(
        "x.asked = y.group and x.component != y.component "
        f"and (x.size < y.size or (x.size = y.size and x.component < y.component)) and {room}"))
        .select(F.col("x.set_id").alias("a"), F.col("x.group").alias("a_group"), F.col("y.set_id").alias("b"),
                (F.col("x.n") + F.col("y.n")).alias("both_n")))
    both = met.join(open_.select(F.col("set_id").alias("b"), F.col("group").alias("a_group"), "overlap"), ["b", "a_group"]).where(
        f"{100 + needed} * overlap >= {needed} * both_n")
    return _similar(both.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")), sets, needed)


def similar_documents(docs: DataFrame, shingle_words: int = 5, needed: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id`: documents linked, over any chain, by shingles that overlap by `needed` percent.

    The overlap is the size of the intersection of two texts' sets in percent of their union. `component_id` is the smallest
    doc_id reachable. A text of fewer words is one shingle. A null text or one without words has an empty set, which links to
    nothing. Repeated rows link like any other copies. A row without a doc_id names no component unless there is no other id
    in it, when it is null. Shingles are told apart by 64-bit hashes.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    alone = (texts.select("text").mapInArrow(_probed(shingle_words, needed), "shingle long, set_id long, spare long")
             .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"), F.min("spare").alias("spare"))
             .where("set_id = last").groupBy("set_id", "spare").agg(F.count("*").alias("alone")))
    open_ = spark.sparkContext.broadcast(_bitmap(alone.where("alone - 1 <= spare")))
    all_sets = stored(texts.mapInArrow(
        _open_sets(shingle_words, open_),
        "doc_id long, set_id long, n_shingles long, shingles array<long>, least array<long>"), "sets")
    band = F.floor(F.log("n") / float(np.log(BAND)))
    sets = stored(all_sets.where("shingles is not null").groupBy("set_id", F.col("n_shingles").alias("n"))
                  .agg(F.any_value("shingles").alias("shingles"), F.any_value("least").alias("least"))
                  .withColumn("band", band).withColumn("group", F.xxhash64(F.col("least")[0], "band")), "open-sets")
    links = stored(_by_meeting(sets, needed), "meetings")
    components = connected_components(links)
    more = stored(_within_groups(sets, components, needed), "within-groups")
    if not more.isEmpty():
        components = connected_components(links.union(more))
    named = (all_sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
             .join(components, F.col("set_id") == F.col("id"), "left")
             .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (all_sets.join(named.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
