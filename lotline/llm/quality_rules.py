"""Quality rules whose thresholds adapt to each language and source.

Every document is measured. Mergeable quantile sketches (KLL) of the measures, per language and source, then say what
is usual there, and documents far outside are rejected. Two fixed rules apply everywhere: too few words, and too many
words in repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored

#: Limits of so many groups (some 10 MB) are sent to every executor; more are joined by a shuffle.
FEW_GROUPS = 50_000
SPACE, SYMBOLS, CAPITALS = b" \t\n\v\f\r", b"#*$%&|<>", bytes(range(65, 91))
PHRASE_WORDS = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Share measured: how far above the third quartile a value is usual even where all others are alike.
SLACK = {"symbol_share": 0.05, "capital_share": 0.2, "dup_line_share": 0.4, "word_length": 2.0}
SHARES = {
    "symbol_share": "n_symbols / nullif(word_chars, 0)",
    "capital_share": "n_capitals / nullif(word_chars, 0)",
    "dup_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "word_length": "word_chars / if(n_words >= 50, n_words, null)",  # the mean of a few words says little
}

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F],
                np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words in `PHRASE_WORDS`-word windows that occur more than once in the text, the first time included."""
    n = len(words) - PHRASE_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MIX):
        windows ^= windows >> np.uint64(29)
        windows += hashes[i:i + n] * factor
        windows *= np.uint64(0x2545F4914F6CDD1D)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for i in range(PHRASE_WORDS):
        covered[i:i + n] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The `COUNTS` of a whole text; words are runs without ASCII white space."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, SPACE)
    return (len(words), len(solid.decode()), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(solid) - len(solid.translate(None, CAPITALS)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = np.array([text_counts(text) for text in as_bytes(batch.column("measured_text"))], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, counts.reshape(-1, len(COUNTS)).T)],
                                         names=["row", *COUNTS])


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """`row` (the columns of `docs` named in `keep`) and the `COUNTS` of each whole text; a null text has none."""
    row = F.struct(*[docs[f"`{name}`"] for name in keep]).alias("row")
    schema = docs.select(row).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(row, F.col("text").alias("measured_text")).mapInArrow(_measure, schema)


def base_failed() -> Column:
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def usual_limits(measured: DataFrame, spread: float, min_docs: int) -> DataFrame:
    """The upper limit of each share per `lang, source`: `spread` quartile ranges, or the slack, above the third quartile.

    Sources with under `min_docs` documents take their language's limits, from the merged sketches of its sources.
    """
    groups = measured.select(F.col("row.lang").alias("lang"), F.col("row.source").alias("source"),
                             *[F.expr(rule).cast("double").alias(name)
                               for name, rule in SHARES.items()])
    sketches = stored(groups.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(name).alias(name) for name in SHARES]), "sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in SHARES])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("docs") >= min_docs, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))
                     for q in (0.25, 0.75))
        return (high + F.greatest((high - low) * spread, F.lit(SLACK[name]))).alias(f"{name}_limit")

    limits = (sketches.alias("s").join(merged.alias("m"), F.col("s.lang").eqNullSafe(F.col("m.lang")))
              .select("s.lang", "source", *[limit(name) for name in SHARES]))
    return F.broadcast(limits) if sketches.count() <= FEW_GROUPS else limits


def judge_quality(docs: DataFrame, keep: list[str], spread: float = 3.0, min_docs: int = 200) -> DataFrame:
    """`row`, the `COUNTS`, `base_failed` and `kept` for every document.

    A document is kept unless a fixed rule fails or a share is over its group's limit. Null languages and sources form
    groups of their own. A null or empty text has no words and fails.
    """
    measured = stored(measure_texts(docs, list(dict.fromkeys([*keep, "lang", "source"]))), "measured")
    limits = usual_limits(measured, spread, min_docs)
    unusual = " or ".join(f"coalesce({rule} > {name}_limit, false)"
                          for name, rule in SHARES.items())
    return (measured.withColumn("base_failed", base_failed())
            .join(limits, F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.expr(unusual))
            .select("row", *COUNTS, "base_failed", "kept"))
