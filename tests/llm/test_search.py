"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

from lotline.llm import lexical_search
from lotline.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, limit):
    held = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    uses = Counter(term for _, counts in held for term in counts)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    found = set()
    for item, wanted in queries.items():
        scores = []
        for doc, counts in held:
            norm = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * uses[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in wanted if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:limit], 1)}
    return found


def test_ranking_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 12)  # several blocks of queries
    rng = random.Random(3)
    words = [f"Wort{i}" for i in range(40)] + ["it's", "ÉTÉ", "a_b", "12", "можно", "  \n"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(150)] + [docs[7], docs[7], (None, docs[7][1]), (None, None)]
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "wort1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(8)]
    items += [(8, docs[7][1]), (8, "ÉTÉ"), (9, None), (10, ""), (11, "unheard-of"), (None, "wort3")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as `a.b`").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1, 20):
        assert {tuple(r) for r in rank_documents(rows, asked, limit).collect()} == plain_ranking(docs, items, limit)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
