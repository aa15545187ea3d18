"""The shingle join against comparing every pair of sets."""

import random

from lotline.llm.shingle_join import similar_documents


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(docs, width, needed):
    sets = [shingle_set(text, width) for _, text in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= needed * len(a | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted(str((doc, len(sets[i]), smallest.get(root(i)))) for i, (doc, _) in enumerate(docs))


def edited(rng, words, share):
    return " ".join(w if rng.random() > share else f"new{rng.random()}" for w in words)


def test_links_equal_a_comparison_of_all_pairs(spark):
    """Made-up texts: near copies around the limit, chains of them, and passages that unlike texts share."""
    rng = random.Random(11)
    texts = [edited(rng, [f"w{i}" for i in range(120)], share) for share in [0.01, 0.02, 0.03, 0.04, 0.06] for _ in range(50)]
    common = " ".join(f"common{i}" for i in range(60))
    texts += [f"{common} " + " ".join(f"own{rng.random()}" for _ in range(rng.choice([3, 8, 12, 15, 60]))) for _ in range(80)]
    chain = [f"c{i}" for i in range(400)]
    texts += [" ".join(chain[8 * i:8 * i + 100]) for i in range(37)]
    texts += [texts[0].upper(), texts[0].replace(" ", " \n\t"), "one two", "One two", "one two three", "one", "É é", "é É"]
    texts += [None, None, "", " \n ", "same " * 50_000, "same " * 9, "same same"]
    docs = [(3 * i % 1009, text) for i, text in enumerate(texts)] + [(7, texts[3]), (None, texts[4]), (None, "alone here"), (None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as set_id", "2 as `a.b`").repartition(5)
    for width, needed in ((5, 80), (2, 60)):
        found = sorted(str(tuple(r)) for r in similar_documents(rows, width, needed).collect())
        assert found == plain_components(docs, width, needed)


def test_an_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
