"""Text operators against brute-force versions, on small rows made up here, odd ones included."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_copies, keep_one_of_near_duplicates
from lotline.llm.chat import chat_digests, escape, format_chats, parse_chat, unescape
from lotline.llm.common import BATCH_ROWS, ROWS_AT_A_TIME, stored
from lotline.llm.components import connected_components
from lotline.llm.decontaminate import find_leaks
from lotline.llm.encoding import TextEncoder
from lotline.llm.line_dedup import PerfectHash, drop_shared_lines
from lotline.llm.packing import join_pieces, pack_documents
from lotline.llm.quality_rules import judge_quality, text_counts
from lotline.llm.simhash import near_duplicates
from lotline.llm.token_files import read_token_files, write_token_files
from lotline.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, row string"
#: Made-up texts: null, empty, blank, repeated, very long, with control strings and other scripts.
ODD = [None, "", " \t\n ", "one", "one", "Été Déjà vu, <|endoftext|> it's 12,5%\r\n\n", "a b c\n" * 3000, "日本語 テキスト\x85x\u00a0y",
       "STRASSE ß ΑΣ e\u0301 İ", "\x00\x1c a\x1cb", "word, other; word."]


def prose(seed: int, words: int) -> str:
    return " ".join(f"w{n}x" for n in np.random.default_rng(seed).integers(0, 5000, words))


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """`row` clashes with a name that operators use inside."""
    return spark.createDataFrame([(i, text, None, None, "kept") for i, text in enumerate(ODD)], DOCS).repartition(3)


def expected_ids(path: str, text: str | None, end_id: int) -> list[int]:
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(file):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    ids, begins = TextEncoder(path, 7, max_words=2).encode(pa.array(ODD, pa.string()))
    for i, text in enumerate(ODD):
        assert ids[begins[i]:begins[i + 1]].tolist() == expected_ids(path, text, 7)


def test_encoder_remembers_only_words_used_lately(tokenizer):
    encoder = TextEncoder(tokenizer, 7, max_words=100)
    for i in range(50):
        text = "often " + " ".join(f"w{n}x" for n in range(20 * i, 20 * i + 20))
        assert encoder.encode(pa.array([text]))[0].tolist() == expected_ids(tokenizer, text, 7)
        assert "often" in encoder.words
    assert len(encoder.words) + len(encoder.words.older) < 200


def test_tables_are_stored_in_small_batches(spark):
    """Long texts by the ten thousand would not fit beside each other; the session's own setting stays as it was."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})
    before = spark.conf.get(BATCH_ROWS)
    found = [r.rows for r in stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "rows long"), "sizes").collect()]
    assert sum(found) == 5000 and max(found) <= ROWS_AT_A_TIME
    assert spark.conf.get(BATCH_ROWS) == before


def test_token_files_round_trip(spark, odd_docs, tokenizer, tmp_path):
    write_token_files(odd_docs, f"file://{tmp_path}/t", tokenizer, 2, sequence_length=16)
    rows = read_token_files(spark, f"file://{tmp_path}/t", lambda ids: hash(ids.tobytes()) % 1000003).collect()
    place = 0
    assert len(rows) == len(ODD)
    for row in sorted(rows):
        ids = expected_ids(tokenizer, ODD[row.doc_id], 2)
        assert (row.start, row.n_tokens) == (place, len(ids))
        place += len(ids)


def test_token_files_of_an_empty_table(spark, odd_docs, tokenizer, tmp_path):
    write_token_files(odd_docs.where("false"), f"file://{tmp_path}/t", tokenizer, 2)
    assert read_token_files(spark, f"file://{tmp_path}/t", len).count() == 0


def test_packed_sequences_hold_every_id_once(odd_docs, tokenizer):
    pieces = pack_documents(odd_docs, tokenizer, 1, sequence_length=64)
    found = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found[piece.doc_id])
        found[piece.doc_id] += np.frombuffer(piece.ids, np.uint16).tolist()
    assert found == {i: expected_ids(tokenizer, text, 1) for i, text in enumerate(ODD)}
    sequences = sorted(join_pieces(pieces).collect())
    assert [s.sequence_id for s in sequences] == list(range(len(sequences)))
    assert {len(s.ids) for s in sequences[:-1]} == {128}
    for s in sequences:
        for d in s.documents:
            ids = np.frombuffer(s.ids, np.uint16)[d.offset:d.offset + d.length].tolist()
            assert ids == found[d.doc_id][d.start:d.start + d.length]
    assert pack_documents(odd_docs.where("false"), tokenizer, 1).count() == 0


def test_escaping_is_reversible():
    for text in ["<|im_end|>", r"<\|x", r"<\\|<|", "<", "|", "<\\", "plain"]:
        assert "<|" not in escape(text)
        assert unescape(escape(text)) == text


def test_chats_fold_deltas_edits_and_regenerations(spark):
    # Made-up chat turns.
    events = [(1, 0, 0, "message", "user", "Hi<|im_end|>"), (1, 1, 0, "message", "assistant", "Hel"),
              (1, 1, 1, "delta", None, "lo"), (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "Good "),
              (1, 1, 4, "delta", None, "day"), (1, 0, 5, "edit", None, "Hey"), (1, 2500, 0, None, "a\nb\\", None),
              (2, None, None, None, None, None), (2, None, None, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    chats = format_chats(log).collect()
    turns = {k: [t for c in sorted(c for c in chats if c.conv_id == k) for t in parse_chat(c.text)] for k in (1, 2)}
    assert turns == {1: [("user", "Hey"), ("assistant", "Good day"), ("a\nb\\", "")], 2: [("", ""), ("", "")]}
    digest = {row.conv_id: row for row in chat_digests(format_chats(log)).collect()}
    assert (digest[1].n_turns, digest[1].loss_chars) == (3, 8)
    assert digest[1].loss_sha256 == hashlib.sha256(b"Good day").hexdigest()
    assert format_chats(log.where("false")).count() == 0


def test_longest_url_rule_decides(spark):
    urls = [None, "", "no scheme", "https://A.B.org/x/1?q", "https://b.org/x", "https://ab.org/x/1", "http://b.org?/x/1",
            "s://b.org/y#/x", "https://c.net/", "https://b.org/x/1", "https://b.org/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("b.org/", "allow"), ("b.org/x/", "block"), ("org/", "block"), (None, "block")],
                                  "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, blocks=1).collect()}
    assert found[3] == ("a.b.org", "/x/1", "b.org/x/", "block")
    assert found[4] == ("b.org", "/x", "b.org/", "allow")
    assert found[5] == ("ab.org", "/x/1", "org/", "block")
    assert found[6] == ("b.org", "", None, "allow")
    assert [found[i] for i in (0, 1, 2)] == [("", "", None, "allow")] * 3
    assert found[8][2:] == (None, "allow") and found[9] == found[10] and len(found) == len(urls)
    assert judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(urls)


def brute_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    again = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_text_counts():
    for text in [*filter(None, ODD), "a b c d e f a b c d e", "x " * 9, prose(1, 300) + " " + prose(1, 40)]:
        assert text_counts(text.encode())[:5] == brute_counts(text)


def test_quality_limits_adapt_to_the_group(spark):
    plain = [(i, prose(i, 60), "en", "web", "") for i in range(60)]
    marked = [(100 + i, re.sub(" ", " # ", prose(i, 60)), "en", "code", "") for i in range(60)]
    rows = [*plain, *marked, (900, marked[0][1], "en", "web", ""), (901, None, None, None, "")]
    judged = judge_quality(spark.createDataFrame(rows, DOCS), keep=["doc_id", "row"], min_docs=50).collect()
    assert {r.row.doc_id for r in judged if not r.kept} == {900, 901}
    assert judge_quality(spark.createDataFrame([], DOCS), keep=["doc_id"]).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 20_000).astype(np.uint64))
    hash_ = PerfectHash.build(keys)
    assert sorted(hash_.slots(keys)) == list(range(len(keys)))
    assert hash_.slots(keys + np.uint64(1)).max() < len(keys)
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def test_shared_lines_stay_in_the_largest_document(spark):
    shared, accents = "This line is in many documents", "é" * 19
    texts = [f"{shared}\nown {i}" for i in range(4)] + [f"  {shared.upper()}\t\n{shared}", None, "", *[accents] * 3, "own\n\nown"]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.row.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert [found[i].kept_text for i in range(4)] == [f"own {i}" for i in range(4)]
    assert all(found[i].kept_text == (texts[i] or "") and not found[i].n_dropped for i in range(4, len(texts)))
    assert found[5].n_lines == 1 and found[10].n_lines == 3
    assert drop_shared_lines(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "low long, high long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}


def test_odd_bit_distances_are_refused(spark):
    with pytest.raises(ValueError, match="even"):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), max_bits=3)


@pytest.mark.parametrize("crowded", [100, 1])
def test_near_duplicates_match_all_pairs(spark, crowded):
    """With crowded=1, every bucket goes the way of those too full for pairs."""
    long = prose(5, 4000).split()
    texts = [*ODD, *[" ".join([*long[:i * 90], "new", *long[i * 90:]]) for i in range(12)], *[prose(i, 8) for i in range(20)]]
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs, crowded=crowded).collect()}
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == component
    assert len(set(component[len(ODD):len(ODD) + 12])) < 12  # some differ, but little


def test_leaks_found_whole_and_edited(spark):
    items = {i: prose(100 + i, 40) for i in range(5)} | {8: "too short", 9: None}
    edited = items[1].split()
    for i in range(3, 40, 8):
        edited[i] = "changed"
    del edited[20]
    docs = [(0, f"{prose(1, 300)} {items[0].upper().replace(' ', ', ')}. {prose(2, 300)}"), (1, f"{prose(3, 50)} {' '.join(edited)}"),
            (2, prose(4, 500)), (3, " ".join(items[2].split()[:8]) + " " + prose(5, 90)), (4, None), (5, "too short"), (None, items[3])]
    docs += [(100 + i, f"{prose(200 + i, 30)} {items[4]}") for i in range(40)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert found.keys() == {(0, 0), (1, 1), *((100 + i, 4) for i in range(40))}
    assert found[0, 0].score == 1 and found[0, 0].end_word == 340 and 0.6 < found[1, 1].score < 0.9
    assert find_leaks(docs, items.where("false")).count() == find_leaks(docs.where("false"), items).count() == 0


def changed(text: str, every: int, start: int = 0) -> str:
    return " ".join("changed" if i >= start and i % every == every - 1 else word for i, word in enumerate(text.split()))


def test_leaks_of_widely_copied_items(spark):
    """Whole copies of an item don't hide its edited copies, nor does a phrase that many items and documents share."""
    phrase = prose(7, 16)
    items = {0: prose(100, 40)} | {i: f"{phrase} {prose(100 + i, 24)}" for i in range(1, 26)}
    texts = [items[0]] * 60 + [changed(items[0], 8)] * 30 + [changed(items[0], 5)] * 30
    texts += [changed(items[3], 4, start=16)] * 30  # has only the phrase's seeds
    leaks = {(i, 0 if i < 120 else 3) for i in range(len(texts))}
    texts += [phrase] * 30
    docs = spark.createDataFrame([(i, f"{prose(200 + i, 30)} {text} {prose(500 + i, 30)}") for i, text in enumerate(texts)],
                                 "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path):
    """Documents without an id are searched too, and one that shares its id with a copy stays."""
    spark.createDataFrame([(0, prose(100, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copy, other = f"{prose(1, 50)} {prose(100, 40)}", prose(2, 90)
    docs = spark.createDataFrame([(i, text, None, None, "kept") for i in (None, 1) for text in (copy, other)], DOCS)
    left = drop_benchmark_copies(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(None, other), (1, other)])


def test_one_document_stays_of_each_group(spark):
    """Also if rows are repeated, have no id, or share one with another text."""
    a, b, c, d = (prose(i, 200) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (3, d), (3, d), (4, d)]
    docs = spark.createDataFrame([(i, text, None, None, "kept") for i, text in rows], DOCS).repartition(3)
    left = keep_one_of_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, a), (None, b), (2, c), (3, d)])


def test_odd_texts_take_no_more_memory_or_time(spark, tokenizer):
    """Made-up texts without spaces are not remembered, and a host of many labels is judged by its last ones."""
    encoder = TextEncoder(tokenizer, 1)
    encoder.encode(pa.array(["字" * 500 + str(i) for i in range(20)] + ["word"]))
    assert "word" in encoder.words and max(map(len, encoder.words)) <= 40
    pages = spark.createDataFrame([(1, "http://" + "a." * 30_000 + "example.org/es/x")], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block")], "rule string, verdict string")
    assert judge_urls(pages, rules).first().verdict == "block"
