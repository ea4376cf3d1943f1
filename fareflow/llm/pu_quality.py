"""Quality classifier learned from trusted positives and unlabelled text only.

Negatives are never labelled. The share of positives among the unlabelled
texts (the class prior) is estimated first; training then minimises the
non-negative unbiased risk: the loss of the positives, plus the loss of the
unlabelled texts as negatives less what the positives among them add to it,
kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from fareflow.llm import encoding, shingles

# The classifier is fitted on at most this many texts of each kind.
POSITIVES = 10_000
UNLABELLED = 20_000

# Classes of bytes; features are the shares of the ordered pairs of them.
_CLASSES = np.full(256, 11, np.int64)
for _number, _bytes in enumerate(
    [b" \t\r\x0b\x0c", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"]
    + [b".,;:?", b"!", b"#*$%&", b"|<>{}[]\\/_=+~^`@", b"'\"()-"]
):
    _CLASSES[list(_bytes)] = _number
_CLASSES[128:] = 10
_N = 12
WORD_FEATURES = 128  # words share these by hash


def text_features(texts: pa.Array) -> np.ndarray:
    """Features of whole texts: byte-class pairs, word lengths, repetition and words; zeros for an empty text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _CLASSES[data]
    words, starts = shingles.word_hashes(texts)
    out = np.zeros((len(texts), _N * _N + 6 + WORD_FEATURES), np.float32)
    for row, (a, b, first, last) in enumerate(zip(offsets[:-1], offsets[1:], starts[:-1], starts[1:], strict=True)):
        if a == b:
            continue
        pairs = np.bincount(kinds[a : b - 1] * _N + kinds[a + 1 : b], minlength=_N * _N)
        out[row, : _N * _N] = np.sqrt(pairs / (b - a))
        own = words[first:last]
        if len(own):
            n = len(own)
            double = own[1:] * np.uint64(3) + own[:-1]
            found = np.bincount((own % np.uint64(WORD_FEATURES)).astype(np.int64), minlength=WORD_FEATURES)
            out[row, _N * _N + 6 :] = np.sqrt(found / n)
            out[row, _N * _N : _N * _N + 6] = [
                1.0,
                np.log1p(n) / 10,
                (b - a) / n / 10,
                (own[1:] == own[:-1]).mean() if n > 1 else 0.0,
                len(np.unique(own)) / n,
                len(np.unique(double)) / max(1, n - 1),
            ]
    return out


@dataclass(frozen=True)
class Model:
    """A linear score of scaled features, and the class prior it was trained with."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of good quality, 0 to 1."""
        return _sigmoid(_scaled(features, self.mean, self.scale) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _scaled(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - mean) / scale, -8, 8)
    return np.concatenate([x, np.ones((len(x), 1))], axis=1).astype(np.float32)


def _descend(gradient, size: int, steps: int) -> np.ndarray:
    """Minimise by Adam from zero."""
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(weights)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from scores of a positive-or-unlabelled classifier.

    Above any threshold, the unlabelled texts hold at least the prior times
    the positives' share. The least ratio of the two shares, each with its
    sampling error, bounds the prior closely where hardly any negative scores high.
    """
    ratios = []
    for threshold in np.quantile(positive, np.linspace(0.02, 0.9, 45)):
        p, u = (positive >= threshold).mean(), (unlabelled >= threshold).mean()
        error = np.sqrt(1 / len(unlabelled)) + np.sqrt(1 / len(positive))
        ratios.append((u + error / 2) / p)
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400, decay: float = 1e-3) -> Model:
    """Fit a model to the features of trusted positives and unlabelled texts."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = _scaled(positive, mean, scale), _scaled(unlabelled, mean, scale)

    def naive(w: np.ndarray) -> np.ndarray:
        return -(p.T @ (1 - _sigmoid(p @ w))) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + decay * w

    # Every other text trains the first classifier, the rest give its scores.
    fold_p, fold_u = p, u
    p, u = fold_p[::2], fold_u[::2]
    first = _descend(naive, p.shape[1], steps // 2)
    prior = estimate_prior(fold_p[1::2] @ first, fold_u[1::2] @ first)
    p, u = fold_p, fold_u

    def risk(w: np.ndarray) -> np.ndarray:
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        # Logistic losses; as negatives, the unlabelled less the share of positives.
        negative = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
        as_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if negative < 0:
            return -as_negative
        return -prior * (p.T @ (1 - sp)) / len(p) + as_negative + decay * w

    return Model(mean, scale, _descend(risk, p.shape[1], steps), prior)


def with_features(docs: DataFrame) -> DataFrame:
    """The features of every text, beside the columns other than text."""
    kept = [c for c in docs.columns if c != "text"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            features = text_features(texts)
            ends = pa.array(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(features.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [lists], [*kept, "features"])

    return docs.mapInArrow(measured, StructType(docs.select(*kept).schema.fields).add("features", ArrayType(FloatType())))


def train(docs: DataFrame, trusted: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> Model:
    """Fit a model on bounded samples of ``docs`` (doc_id, text).

    ``trusted`` lists the doc_id of good texts; all other texts count as
    unlabelled. Samples follow a hash of doc_id, so reruns agree. Without any
    positives, or any other texts, the model scores every text 0.5.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good = ids.join(trusted, "doc_id", "left_semi").orderBy(*order).limit(positives)
    other = ids.join(trusted, "doc_id", "left_anti").orderBy(*order).limit(unlabelled)
    chosen = good.withColumn("good", F.lit(True)).union(other.withColumn("good", F.lit(False)))
    sample = with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")).toArrow()
    width = text_features(pa.array([""], pa.large_string())).shape[1]
    features = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    good_rows = sample["good"].to_numpy().astype(bool)
    if good_rows.all() or not good_rows.any():
        return Model(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    return fit(features[good_rows], features[~good_rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the text column by ``score``, the chance of good quality of the whole text.

    Null texts score like empty ones; a column score is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "score")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            scores = pa.array(model.score(text_features(texts)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [scores], [*kept, "score"])

    return docs.mapInArrow(scored, StructType(docs.select(*kept).schema.fields).add("score", DoubleType()))
