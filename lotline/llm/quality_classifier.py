"""A compression classifier of text quality.

Two Zstandard dictionaries are trained on labelled text, one good and one bad: they hold the stretches that recur most over
all samples. A text that compresses better with the good one resembles good text. The difference of both compressed sizes, over the larger one, is calibrated to a
probability together with how compressible and how long the text is, since both change what a difference means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import as_bytes, slices, stored

LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def size_features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """Normalised difference of the compressed sizes, compressed share, and logarithm of the length."""
    with_good, with_bad = (len(_compressor(d).compress(text)) for d in (good, bad))
    return ((with_bad - with_good) / max(with_bad, with_good), with_good / max(1, len(text)),
            float(np.log(len(text) + 20)))


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _terms(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        z = np.clip((features - mean) / scale, -4, 4)
        pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
        return np.column_stack([np.ones(len(z)), z, *pairs])

    @classmethod
    def fit(cls, good: bytes, bad: bytes, features: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Calibrate by logistic regression; a slight penalty keeps it steady on few or separable rows."""
        mean, scale = features.mean(0), features.std(0) + 1e-6
        terms = cls._terms(features, mean, scale)
        weights, penalty = np.zeros(terms.shape[1]), np.diag([1e-6] + [0.02] * (terms.shape[1] - 1))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
            slope = terms.T @ (labels - p) - penalty @ weights
            step = np.linalg.solve((terms.T * (p * (1 - p) + 1e-9)) @ terms + penalty, slope)
            weights = weights + step / max(1, np.linalg.norm(step) / 2)  # whole steps could overshoot ever further
        return cls(good, bad, mean, scale, weights)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = np.array([size_features(text, self.good, self.bad) for text in texts]).reshape(-1, 3)
        logits = self._terms(features, self.mean, self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Up to `size` bytes of the stretches, about 1000 bytes long, that cover most of what recurs in the samples.

    Samples too few or too short to train on are the dictionary themselves.
    """
    try:
        return zstandard.train_dictionary(size, samples, k=1000, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:size]


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dictionary_bytes: int = 112_000,
                      excerpt_chars: int = 4000) -> QualityModel:
    """Learn from at most `sample_rows` labelled documents, picked by a hash of their id.

    `labels` has `doc_id` and `quality`, 1 for good. Half of the sample trains the dictionaries, with the middle
    `excerpt_chars` of each text, which bounds what the driver holds; the whole texts of the other half give the calibration.
    """
    sample = (labels.where("quality in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("quality").alias("label"), F.xxhash64("doc_id").alias("pick"))
              .orderBy("pick").limit(sample_rows))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "pick", "text"), "labelled")
    builds = F.expr("pmod(pick, 2) = 0")
    middle = F.expr(f"substring(text, greatest(1, cast((length(text) - {excerpt_chars}) / 2 as int)), {excerpt_chars})")
    excerpts = texts.where(builds).orderBy("pick").select("label", middle.alias("text")).collect()  # of the sample only
    good, bad = (train_dictionary([(r["text"] or "").encode() for r in excerpts if r["label"] == label], dictionary_bytes)
                 for label in (1, 0))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([size_features(text, good, bad) for text in as_bytes(batch.column("text"))]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, found.T)], names=["label", "a", "b", "c"])

    rows = texts.where(~builds).select(F.col("label").cast("int"), "text").mapInArrow(
        features, "label int, a double, b double, c double").collect()
    if not rows:
        return QualityModel(good, bad, np.zeros(3), np.ones(3), np.zeros(10))
    table = np.array(sorted(map(tuple, rows)), float)
    return QualityModel.fit(good, bad, table[:, 1:], table[:, 0])


def _score(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.value.scores(as_bytes(batch.column("text"))))],
                names=["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1, the probability of good quality) for the whole text of every document.

    Null texts score as empty ones. A model fitted without labels gives 0.5 to all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")
