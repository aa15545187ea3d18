"""The whole corpus pipeline over a few made-up documents, and copies of test items edited in every way."""

import os
import random

import corpus_pipeline
from lotline.llm.decontaminate import align, find_leaks, plain_words, word_codes
from lotline.llm.packing import join_pieces, pack_documents

WORDS = [f"word{i}" for i in range(3000)]


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(4)

    def text(n):
        return " ".join(rng.choices(WORDS, k=n))
    item, shared = text(40), text(12)
    kept = {i: text(60) for i in range(30)}
    docs = [(i, t) for i, t in kept.items()] + [(100, kept[3]), (101, kept[3].replace(" ", "  ")), (None, kept[4])]
    docs += [(110 + i, f"{text(50)}\n{shared}") for i in range(3)] + [(120, f"{text(30)} {item} {text(30)}")]
    docs += [(130, None), (131, ""), (132, "too short"), (133, "again and again " * 50)]
    rows = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in docs],
                                 "doc_id long, text string, lang string, source string, n_chars long, `a.b` string")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == rows.columns
        if name == "line dedup":
            assert {r.doc_id: shared in r.text for r in docs.where("doc_id between 110 and 112").collect()} == {110: False, 111: False, 112: True}
    assert sorted(r.doc_id for r in docs.collect()) == [*range(30), 110, 111, 112]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {place.doc_id for row in packed for place in row.documents} == {*range(30), 110, 111, 112}


def test_sequences_across_tasks_are_whole(spark):
    docs = spark.createDataFrame([(i, "one two three " * (i % 7)) for i in range(200)], "doc_id long, text string").repartition(6)
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, 64)
    lengths = {r.sequence_id: len(r.ids) // 2 for r in join_pieces(pieces, 64).collect()}
    total = sum(r.length for r in pieces.collect())
    assert sorted(lengths) == list(range(-(-total // 64)))
    assert all(n == 64 for i, n in lengths.items() if i < max(lengths)) and sum(lengths.values()) == total


def test_edited_copies_are_found_as_by_aligning_every_pair(spark):
    """Words changed evenly or at random, left out and put in, at every score from the limit up."""
    rng = random.Random(9)
    items = {i: rng.choices(WORDS, k=n) for i, n in enumerate([12, 20, 40, 50, 90])}
    docs = []
    for item in items.values():
        for step in (4, 5, 8):
            docs.append([w if k % step else "changed" for k, w in enumerate(item)])
        for _ in range(40):
            share, kind = rng.uniform(0, 0.3), rng.choice(["changed", "left out", "put in"])
            edited = [[w] if rng.random() > share else {"changed": ["new"], "left out": [], "put in": [w, "more"]}[kind] for w in item]
            docs.append([w for some in edited for w in some])
    texts = [" ".join(rng.choices(WORDS, k=30) + d + rng.choices(WORDS, k=30)) for d in docs]
    expected = set()
    for n, text in enumerate(texts):
        passage = word_codes(plain_words(text.encode()))
        for i, item in items.items():
            codes = word_codes([w.encode() for w in item])
            if align(codes, passage)[0] / (2 * min(50, len(codes))) >= 0.6:
                expected.add((n, i))
    found = {(r.doc_id, r.item_id) for r in find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")).collect()}
    assert found <= expected and len(found) >= 0.98 * len(expected) and len(expected) > 120
