"""Trained operators: held-out accuracy on the given tables, and defined results for odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm.language_id import LanguageModel, byte_grams, fit_language_model, identify_languages
from lotline.llm.quality_classifier import fit_quality_model, score_quality, train_dictionary
from lotline.llm.queries import held_out, table

ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "a" * 300_000), (None, "the")]  # made up


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.1")


def test_language_of_held_out_documents(spark, data_dir):
    docs = table(spark, data_dir, "documents")
    found = identify_languages(docs.where(held_out()), fit_language_model(docs.where(~held_out()), 200))
    right = found.join(docs, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.99


def test_language_of_odd_texts(spark, data_dir):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    model = fit_language_model(table(spark, data_dir, "documents").limit(50), 50)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3))
    assert found[4].lang_pred in model.languages and found[None].lang_pred == "en"
    none = fit_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution():
    """After any context, the probabilities of all bytes sum to one: escapes leave out what longer contexts rule out."""
    grams = np.concatenate(list(byte_grams("abracadabra abba", 3)))
    counts = [np.unique(grams & ((1 << 8 * length) - 1), return_counts=True) for length in range(1, 5)]
    model = LanguageModel.fit(["x"], [(g, n[:, None].astype(float)) for g, n in counts])
    for context in (b"abr", b"bra", b"xab", b"xyz", b"\n\n\n"):
        after = int.from_bytes(context, "big") << 8
        assert sum(np.exp2(-model.bits(np.array([after | byte]))[0]) for byte in range(256)) == pytest.approx(1, abs=1e-4)
    assert model.code_lengths("abra")[0] < model.code_lengths("qzxj")[0]


def test_longer_contexts_tell_languages_apart(spark):
    """Made-up languages in which all pairs of letters, two bytes each, are equally frequent: only longer runs differ."""
    rng = np.random.default_rng(5)
    cycles = {"one": "аабб" * 12, "two": "ааабаббб" * 6}
    rows = [(lang, text[(cut := int(rng.integers(8))):] + text[:cut]) for lang, text in cycles.items() for _ in range(60)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, lang string, text string")

    def right(longest):
        model = fit_language_model(docs.where("doc_id % 3 > 0"), longest=longest)
        found = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id")
        return found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]

    assert right(4) == 1 > right(2)
    with pytest.raises(ValueError, match="0 to 6 bytes"):
        fit_language_model(docs, longest=7)


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.where(~held_out()))
    rows = score_quality(docs.where(held_out()), model).join(labels, "doc_id").select("score", "quality").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.97
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.8


def test_dictionaries_learn_from_all_samples():
    """What recurs in the last of many made-up samples gets in, though the first ones would fill the dictionary."""
    rng = np.random.default_rng(2)
    late = rng.bytes(500)
    samples = [rng.bytes(3000) for _ in range(60)] + [rng.bytes(200) + late + rng.bytes(200) for _ in range(60)]
    assert late[100:400] in train_dictionary(samples, 20_000)
    assert train_dictionary([], 100) == b"" and train_dictionary([b"a", b"b"], 100) == b"a\nb"


def test_quality_of_odd_texts(spark, data_dir):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = table(spark, data_dir, "labels")
    trained = score_quality(docs, fit_quality_model(table(spark, data_dir, "documents"), labels.limit(200)))
    scores = {r.doc_id: r.score for r in trained.collect()}
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]
    untrained = score_quality(docs, fit_quality_model(docs, labels.where("false")))
    assert {r.score for r in untrained.collect()} == {0.5}
