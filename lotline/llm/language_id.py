"""Language identification by partial matching (PPM) over bytes.

Per language, a tree of contexts of up to `longest` bytes holds how often each byte followed. A byte's code length comes
from the longest context that has seen it; every longer one that is known costs an escape, and what it has seen is ruled
out. Statistics are frozen after training, so code lengths are worked out once, for all languages side by side. Trees are
sparse: only contexts that are frequent in some language are kept. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import slices, stored

UNKNOWN = "und"
_CHUNK = 1 << 17


def byte_grams(text: str | None, longest: int) -> Iterator[np.ndarray]:
    """Per byte of the lower-cased text, itself and the `longest` bytes before it as one number, chunk by chunk.

    A text is read as if empty lines went before it.
    """
    data = np.frombuffer(b"\n" * longest + (text or "").lower().encode(), np.uint8)
    for start in range(0, len(data) - longest, _CHUNK):
        part = data[start:start + _CHUNK + longest].astype(np.int64)
        grams = np.zeros(len(part) - longest, np.int64)
        for i in range(longest + 1):
            grams = grams << 8 | part[i:i + len(grams)]
        yield grams


def _last(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1)


def _counted(lang: str, parts: list[np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    grams = np.concatenate(parts)
    for length in range(longest + 1):
        found, n = np.unique(_last(grams, length + 1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), length, np.int32)),
                                          pa.array(found), pa.array(n)], names=["lang", "length", "gram", "n"])


def _count_grams(longest: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            waiting: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for grams in byte_grams(text, longest):
                    parts = waiting.setdefault(lang, [])
                    parts.append(grams)
                    if sum(map(len, parts)) > 8 * _CHUNK:
                        yield from _counted(lang, waiting.pop(lang), longest)
            for lang, parts in waiting.items():
                yield from _counted(lang, parts, longest)
    return count


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `wanted` in the ascending `known`, and which of them are there."""
    at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
    return at, known[at] == wanted if len(known) else np.zeros(len(wanted), bool)


@dataclass(frozen=True)
class Branches:
    """All contexts of one length: code lengths of the bytes seen after them, and the cost of escaping, by language."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """`branches` has an entry per context length from 0."""

    languages: list[str]
    branches: list[Branches]

    @classmethod
    def fit(cls, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        """`counts` holds, per context length, the ascending grams and how often each language has them.

        A gram's shorter ends must be there too.
        """
        branches: list[Branches] = []
        for length, (grams, n) in enumerate(counts):
            if length:
                shorter = np.exp2(-branches[-1].bits[_find(branches[-1].grams, _last(grams, length))[0]].astype(float))
            else:
                shorter = np.full(n.shape, 1 / 256)
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            total, kinds, ruled_out = np.zeros((3, len(contexts), len(languages)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            np.add.at(ruled_out, of, np.where(n > 0, shorter, 0))
            spread = (total + kinds) * np.maximum(1 - ruled_out, 1e-9)
            escape = np.where(total > 0, kinds / np.where(spread > 0, spread, 1), 1)
            chance = np.where(n > 0, n / np.maximum(total + kinds, 1)[of], shorter * escape[of])
            branches.append(Branches(grams, -np.log2(np.maximum(chance, 1e-30)).astype(np.float32),
                                     contexts, -np.log2(escape).astype(np.float32)))
        return cls(languages, branches)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits to code the last byte of all grams, in each language."""
        total = np.zeros(len(self.languages))
        for length in reversed(range(len(self.branches))):
            branch, own = self.branches[length], _last(grams, length + 1)
            at, seen = _find(branch.grams, own)
            total += branch.bits.take(at[seen], axis=0).sum(0, dtype=np.float64)
            grams = grams[~seen]
            at, known = _find(branch.contexts, own[~seen] >> 8)
            total += branch.escapes.take(at[known], axis=0).sum(0, dtype=np.float64)
        return total + 8 * len(grams)

    def code_lengths(self, text: str | None) -> np.ndarray:
        """Bits to code the text in each language."""
        return sum(map(self.bits, byte_grams(text, len(self.branches) - 1)), np.zeros(len(self.languages)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all are equally likely beforehand; `und` and 0 without a letter."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def fit_language_model(docs: DataFrame, docs_per_language: int = 3000, longest: int = 4,
                       max_contexts: int = 5000) -> LanguageModel:
    """Learn from the whole texts of about `docs_per_language` documents of each language (`text, lang`).

    They are picked by a hash of the text, alike in every run. Rows without a language teach nothing. Contexts have up to
    `longest` bytes, six at most. The `max_contexts` with the largest share in any language are kept, each with all bytes
    that followed. A model sent to the workers so takes no more than 256 code lengths, or 1 KB, per context and language.
    """
    if not 0 <= longest <= 6:
        raise ValueError(f"contexts have 0 to 6 bytes, not {longest}")
    labelled = docs.select("lang", "text").where("lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    names = sorted(sizes)
    if not names:
        return LanguageModel([], [])
    shares = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, docs_per_language / sizes[name]))])
    picked = labelled.where(F.expr("pmod(xxhash64(text, 7), 1000000) / 1000000d") < shares[F.col("lang")])
    counts = stored(picked.mapInArrow(_count_grams(longest), "lang string, length int, gram long, n long")
                    .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")), "grams")
    counts = counts.withColumn("context", F.shiftright("gram", 8))
    bytes_read = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("bytes"))
    # The shorter end of a context is at least as frequent, and goes first where it is not more so.
    kept = (counts.groupBy("lang", "length", "context").agg(F.sum("n").alias("n")).join(F.broadcast(bytes_read), "lang")
            .groupBy("length", "context").agg(F.max(F.col("n") / F.col("bytes")).alias("share"))
            .orderBy(F.desc("share"), "length", "context").limit(max_contexts).select("length", "context"))
    table = counts.join(F.broadcast(kept), ["length", "context"]).toPandas()
    by_length = []
    for length in range(longest + 1):
        own = table[table["length"] == length]
        grams, at = np.unique(own["gram"].to_numpy(np.int64), return_inverse=True)
        n = np.zeros((len(grams), len(names)))
        n[at, np.searchsorted(names, own["lang"].to_numpy(str))] = own["n"]
        by_length.append((grams, n))
    return LanguageModel.fit(names, by_length)


def _predict(model) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.value.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id, lang_pred, score` for the whole text of every document.

    Equal scores give the language first in the alphabet; null texts and texts without a letter are `und`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")
