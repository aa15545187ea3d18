"""Ranked lexical search: the best documents for each of many stated queries, such as test items.

Documents are reduced to the terms that some query uses, most frequent first, so that similar documents share paths of a
trie. Every node holds the largest count of each term and the smallest length norm below it. Together they bound the score
of all documents there. Each query walks the trie depth first, best branch first, and leaves out branches whose bound is
below the scores it already has. What it finds is exact, also for equal scores.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored
from lotline.llm.decontaminate import plain_words

#: Queries are searched in blocks of about so many terms, which every task holds.
TERMS_AT_ONCE = 20_000
#: Term counts in one trie: documents times the terms of all queries.
CELLS = 1 << 23
#: Documents that are scored together instead of being told apart further.
LEAF_DOCS = 32
SLICES = 64


def term_weight(docs: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * with_term + 1)))


def impact(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight; more for a higher count, less for a longer document."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms = [sorted(set(plain_words(text))) for text in as_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(np.repeat(np.arange(len(terms)), [len(t) for t in terms]))),
             pa.array([t for some in terms for t in some], pa.binary())], names=["item_id", "term"])


def _vectors(vocabulary) -> Callable:
    """Each document's number of terms, and which of the vocabulary it holds how often."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in slices(batches):
            sizes, begins, terms, counts = [], [0], [], []
            for text in as_bytes(batch.column("text")):
                words = plain_words(text)
                held = Counter(map(number, words))
                held.pop(None, None)
                terms.extend(held)
                counts.extend(held.values())
                sizes.append(len(words))
                begins.append(len(terms))
            begins = pa.array(begins, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(begins, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(begins, pa.array(counts, pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"])
    return vectors


class DocumentTrie:
    """A trie over documents' terms. Chains are one node, and up to `LEAF_DOCS` neighbours in a node share a leaf.

    `terms` are numbered from the most frequent one and lie in that order within each document, whose place in `terms`
    and `counts` begins at `begins`.
    """

    def __init__(self, begins: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray, vocabulary: int):
        paths = [terms[a:b].astype(">u4") for a, b in pairwise(begins.tolist())]
        self.order = np.array(sorted(range(len(paths)), key=lambda i: paths[i].tobytes()))
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(paths))
        self.counts = np.zeros((len(paths), vocabulary), np.int32)
        self.counts[np.repeat(place, np.diff(begins)), terms] = counts
        self.norms = norms[self.order]
        shared = np.array([0] + [self._shared(paths[a], paths[b]) for a, b in pairwise(self.order.tolist())])
        self.ranges, self.children = [], []
        self._split(shared)
        self._summarise()

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    def _split(self, shared: np.ndarray) -> None:
        """Nodes as ranges of documents; a node's children follow it."""
        todo = [(0, len(shared), None)]
        while todo:
            low, high, parent = todo.pop()
            node = len(self.ranges)
            self.ranges.append((low, high))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if high - low <= LEAF_DOCS:
                continue
            inside = shared[low + 1:high]
            cuts = [low, *(low + 1 + np.flatnonzero(inside == inside.min())).tolist(), high]
            begin = low
            for end, after in pairwise(cuts[1:] + [None]):
                if after is None or after - begin > LEAF_DOCS:
                    todo.append((begin, end, node))
                    begin = end

    def _summarise(self) -> None:
        self.most = np.zeros((len(self.ranges), self.counts.shape[1]), np.int32)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            below = self.children[node]
            low, high = self.ranges[node]
            self.most[node] = (self.most[below] if below else self.counts[low:high]).max(0)
            self.least[node] = (self.least[below] if below else self.norms[low:high]).min()

    def bounds(self, terms: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each node and query, a score that no document below the node exceeds."""
        added = impact(self.most.astype(np.int64), self.least[:, None])
        return np.add.reduceat(added[:, terms] * weights, begins, axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, bounds: list[int], ids: list[int | None], best: list,
               limit: int) -> None:
        """Keep a query's `limit` best in the heap `best`, as (score, has an id, -id)."""
        todo = [0]
        while todo:
            node = todo.pop()
            if bounds[node] < (best[0][0] if len(best) == limit else 1):
                continue
            if self.children[node]:
                todo.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            low, high = self.ranges[node]
            counts = self.counts[low:high, terms].astype(np.int64)
            scores = impact(counts, self.norms[low:high, None]) @ weights
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == limit else 1)).tolist():
                doc = ids[self.order[low + at]]
                found = (int(scores[at]), doc is not None, -(doc or 0))
                if len(best) < limit:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _search(shared, docs: int, all_terms: int, limit: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, begins, terms, weights, rank = shared.value
        best = [[] for _ in items]
        ends = [*begins[1:].tolist(), len(terms)]
        for batch in slices(batches, max(LEAF_DOCS, CELLS // len(rank))):
            if not batch.num_rows:
                continue
            column = batch.column("terms")
            sizes = np.diff(column.offsets.to_numpy())
            held, counts = rank[column.flatten().to_numpy()], batch.column("counts").flatten().to_numpy()
            by = np.lexsort((held, np.repeat(np.arange(len(sizes)), sizes)))
            norms = 50 + 50 * batch.column("n_terms").to_numpy() * docs // all_terms
            trie = DocumentTrie(np.concatenate([[0], np.cumsum(sizes)]), held[by], counts[by], norms, len(rank))
            bounds, ids = trie.bounds(terms, weights, begins).T.tolist(), batch.column("doc_id").to_pylist()
            for item, (a, b) in enumerate(zip(begins.tolist(), ends, strict=True)):
                trie.search(terms[a:b], weights[a:b], bounds[item], ids, best[item], limit)
        found = [(item, -doc if has_id else None, score) for item, some in enumerate(best) for score, has_id, doc in some]
        item, doc, score = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [items.take(pa.array(item, pa.int64())), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
            names=["item_id", "doc_id", "score"])
    return search


def _best(found: DataFrame, limit: int, *among: str) -> DataFrame:
    order = Window.partitionBy("item_id", *among).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _search_block(docs: DataFrame, queries: pa.Table, limit: int) -> DataFrame:
    """`item_id, doc_id, score`: at least the best documents for one block of queries (`item_id, term`, by item)."""
    spark = docs.sparkSession
    vocabulary = queries["term"].combine_chunks().dictionary_encode()
    numbers = {term: number for number, term in enumerate(vocabulary.dictionary.to_pylist())}
    vectors = stored(docs.select("doc_id", "text").mapInArrow(
        _vectors(spark.sparkContext.broadcast(numbers)), "doc_id long, n_terms long, terms array<int>, counts array<int>")
        .where("n_terms > 0"), "vectors")
    n_docs, all_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    uses = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row a term
    held = np.zeros(len(numbers), np.int64)
    held[uses["term"].to_numpy()] = uses["count"].to_numpy()
    rank = np.empty(len(numbers), np.int32)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(numbers))
    weights = np.array([term_weight(n_docs, int(n)) for n in held], np.int64)
    used = vocabulary.indices.to_numpy()
    items = queries["item_id"].combine_chunks()
    begins = np.flatnonzero([True, *(a != b for a, b in pairwise(items.to_pylist()))])
    shared = spark.sparkContext.broadcast((items.take(pa.array(begins)), begins, rank[used], weights[used], rank))
    return vectors.mapInArrow(_search(shared, n_docs, all_terms, limit), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """`item_id, rank, doc_id, score`: the `limit` best documents (`doc_id, text`) for each query (`item_id, text`).

    Terms are runs of letters and digits, with A-Z in lower case; every character outside ASCII counts as a letter. A
    document's score adds up the query's terms, each once: rarer terms weigh more, further occurrences add less and less,
    and long documents need more of them. Documents that score 0 are left out, and equal scores rank by ascending doc_id,
    missing ids last. Repeated rows are documents of their own. Queries that share an id are one query with all their
    terms; null and empty texts have none and find nothing.

    Queries are searched in blocks, each with one pass over all documents, so that their number has no limit.
    """
    terms = stored(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, term binary")
                   .distinct(), "query-terms")
    sizes = terms.groupBy("item_id").count()
    before = F.sum("count").over(Window.orderBy("item_id").rowsBetween(Window.unboundedPreceding, -1))  # a row a query
    blocks = stored(sizes.select("item_id", F.expr("0L").alias("zero"), before.alias("before")).select(
        "item_id", F.floor(F.coalesce("before", "zero") / TERMS_AT_ONCE).alias("block")), "blocks")
    found = None
    for row in blocks.select("block").distinct().orderBy("block").collect():
        block = (terms.alias("t").join(blocks.where(F.col("block") == row.block).alias("b"),
                                       F.col("t.item_id").eqNullSafe(F.col("b.item_id")))
                 .select("t.item_id", "term").orderBy("item_id", "term").toArrow())
        some = _search_block(docs, block, limit)
        found = some if found is None else found.union(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    # In two steps, so that no task gets what all others found for a query.
    some = _best(found.withColumn("slice", F.expr(f"pmod(xxhash64(doc_id), {SLICES})")), limit, "slice")
    return _best(some, limit).select("item_id", "rank", "doc_id", "score")
