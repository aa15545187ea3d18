"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are split into blocks. If two differ in at most `max_bits` bits, then at least `blocks - max_bits` blocks
are equal, so every such pair meets under one choice of that many blocks. Pairs that meet are verified by their Hamming
distance. Equal fingerprints are one class from the start and never paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored
from lotline.llm.components import connected_components

SEED = 42
BITS = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles; zero for a text without words."""
    words = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int) -> Callable:
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text_fingerprint(text, shingle_words) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])
    return fingerprints


def _links(classes: DataFrame, max_bits: int, blocks: int, crowded: int) -> DataFrame:
    """Links between classes (`fingerprint`, `id`) whose fingerprints differ in at most `max_bits` bits."""
    width = -(-BITS // blocks)
    masks = [((1 << min(width, BITS - width * i)) - 1) << (width * i) for i in range(blocks)]
    keys = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [k - (1 << BITS) if k >> (BITS - 1) else k for k in keys]
    met = classes.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(k)).alias("shared"))
        for n, k in enumerate(signed)])).alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(met.join(sizes, "bucket"), "buckets")
    few = shared.where(F.col("members") <= crowded).drop("members")
    pairs = (few.alias("a").join(few.alias("b"), F.expr(
        f"a.bucket = b.bucket and a.id < b.id and bit_count(a.fingerprint ^ b.fingerprint) <= {max_bits}"))
        .select(F.col("a.id").alias("low"), F.col("b.id").alias("high")))
    # A crowded bucket would give the square of its members as pairs. Its members meet one bit at a time instead:
    # every chain of `max_bits` flips passes a point that is half the flips away from both ends.
    near = F.array(F.col("fingerprint"))
    for _ in range((max_bits + 1) // 2):
        near = F.flatten(F.transform(near, lambda p: F.concat(F.array(p), F.transform(
            F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)]), lambda b: p.bitwiseXOR(b)))))
    points = (shared.where(F.col("members") > crowded).select("id", "fingerprint").distinct()
              .select("id", F.explode(F.array_distinct(near)).alias("point")))
    hubs = points.groupBy("point").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    stars = points.join(hubs, "point").where("id != low").select("low", F.col("id").alias("high"))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, blocks: int = 4,
                    crowded: int = 100) -> DataFrame:
    """`doc_id, fingerprint, component_id`: documents linked by fingerprints at most `max_bits` apart, over any chain.

    `component_id` is the smallest doc_id reachable. Null and empty texts have fingerprint zero and are linked like
    any other; repeated rows are near-duplicates of each other. Rows without doc_id are returned, but name no
    component unless there is no other id in theirs, when it is null. `max_bits` must be even: the points
    where crowded buckets meet lie half of it away from either side.
    """
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"),
                    "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    components = connected_components(_links(classes.where("id is not null"), max_bits, blocks, crowded))
    named = classes.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
