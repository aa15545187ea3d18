"""Vector codes against a plain Lloyd's method that compares every part with every entry."""

import numpy as np

from lotline.llm.vector_codes import compress_vectors, restore_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, `a.b` string"


def plain_codes(rows, parts, entries, rounds):
    usable = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0))
    longest = -(-max(len(r[1]) for r in usable) // parts) * parts
    steps = np.array([[int(np.floor(256 * x)) for x in r[1]] + [0] * (longest - len(r[1])) for r in usable])
    cut = steps.reshape(len(steps), parts, -1)
    book = cut[:entries].copy()

    def nearest():
        return ((cut[:, None] - book[None]) ** 2).sum(3).argmin(1)
    for _ in range(rounds):
        chosen = nearest()
        for part in range(parts):
            for entry in range(len(book)):
                own = cut[chosen[:, part] == entry, part]
                if len(own):
                    book[entry, part] = own.sum(0) // len(own)
    chosen = nearest()
    error = ((cut - book[chosen, np.arange(parts)]) ** 2).sum((1, 2))
    return sorted(zip([str(r[0]) for r in usable], [bytes(c.tolist()) for c in chosen], error.tolist(), strict=True)), book


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 12))
    rows = [(i, (centres[i % 9] + rng.normal(scale=0.1, size=12)).astype("f4").tolist(), i % 3, "x") for i in range(700)]
    rows += [(1000 + i, rows[0][1], None, None) for i in range(400)]  # copies, which tie everywhere
    rows += [(2000, None, 1, "x"), (2001, [1.0, None] * 6, 1, "x"), (2002, [float("nan")] * 12, 1, "x"),
             (2003, [float("inf")] * 12, 1, "x"), (2004, [], 1, "x"), (2005, [0.5, -0.5], 1, "x"), (None, [0.25] * 12, 1, "x")]
    for entries in (7, 16):
        coded, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries)
        want, book = plain_codes(rows, 4, entries, 2)
        assert sorted((str(r.vec_id), bytes(r.entries), r.error) for r in coded.collect()) == want
        assert (codebooks == book.transpose(1, 0, 2)).all()


def test_fewer_vectors_than_entries_are_restored(spark):
    rows = [(i, [i / 8, -i / 8, 0.0, 1.0], 0, "x") for i in range(5)]
    coded, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=64)
    assert codebooks.shape == (2, 5, 2)
    for row in restore_vectors(coded, codebooks).collect():
        assert np.allclose(row.embedding, rows[row.vec_id][1], atol=1 / 256)


def test_no_usable_vectors(spark):
    coded, codebooks = compress_vectors(spark.createDataFrame([(1, None, 0, "x")], SCHEMA))
    assert coded.count() == 0 and codebooks.size == 0
