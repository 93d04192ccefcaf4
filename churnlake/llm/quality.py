"""Quality scores from a linear model over naive-Bayes weighted n-grams.

A text is the set of its n-grams: single words, plus runs of character classes
(capitals, small letters, digits, each punctuation mark) and of repeated words,
which tell shouting, tables, symbol noise and stuttering apart in any language.
Each n-gram's indicator is scaled by the log ratio of its frequency in good and
bad texts; a hinge-loss model over the scaled indicators is fitted by dual
coordinate descent.  Both learn from one bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.labelled import draw_labels
from churnlake.llm.shingles import mix, word_hashes

BUCKETS = 1 << 18
SAMPLE_ROWS = 6000
SMOOTHING = 1.0

_CLASSES = np.arange(256, dtype=np.uint64)
_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_CLASSES[0x80:] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _runs(codes: np.ndarray, width: int, salt: int) -> np.ndarray:
    if len(codes) < width:
        return np.empty(0, np.uint64)
    total = np.full(len(codes) - width + 1, salt, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x100000001B3) + codes[k : len(codes) - width + 1 + k]
    return mix(total)


def ngrams(text: bytes | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text; none for a NULL or empty one."""
    if not text:
        return np.empty(0, np.int64)
    classes = _CLASSES[np.frombuffer(text, np.uint8)]
    collapsed = classes[np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))]
    words = word_hashes(text)
    repeats = (words[1:] == words[:-1]).astype(np.uint64)
    found = np.concatenate([_runs(collapsed, 3, 1), _runs(collapsed, 5, 2), _runs(repeats, 3, 3), words])
    return np.unique(found >> np.uint64(46)).astype(np.int64)


@dataclass
class QualityModel:
    """Weight and squared scale of every feature, with the logistic calibration of the margin."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: bytes | None) -> float:
        """Probability, 0 to 1, that the text is labelled good."""
        found = ngrams(text)
        margin = self.bias
        if len(found):
            margin += self.weights[found].sum() / np.sqrt(max(self.squares[found].sum(), 1e-12))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngrams(t.as_py()).astype(np.uint32).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())], names=["doc_id", "quality", "found"])


def _hinge(rows: list[np.ndarray], values: list[np.ndarray], truth: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; the constant feature is 1."""
    weights, bias = np.zeros(BUCKETS), 0.0
    alphas, rng = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            x, v, y = rows[i], values[i], truth[i]
            gradient = y * (v @ weights[x] + bias) - 1 + alphas[i] / (2 * cost)
            updated = max(alphas[i] - gradient / (v @ v + 1 + 1 / (2 * cost)), 0.0)
            weights[x] += (updated - alphas[i]) * y * v
            bias += (updated - alphas[i]) * y
            alphas[i] = updated
    return weights, bias


def _calibrate(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps with a small prior."""
    positives = (truth > 0).sum()
    target = np.where(truth > 0, (positives + 1) / (positives + 2), 1 / (len(truth) - positives + 2))
    x, at = np.column_stack((margins, np.ones(len(margins)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -2, 2)
    return max(float(at[0]), 0.1), float(at[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most about ``rows`` labels are drawn, by a hash of doc_id, and sent to the
    texts, which are read once; all of them count for the n-gram ratios, and every
    fourth calibrates the scores.  Other labels, and labels without a document,
    teach nothing; without any, all scores are 0.5.
    """
    drawn = draw_labels(labels.select("doc_id", F.col("quality").cast("long").alias("quality")).where("quality in (0, 1)"), rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
    sample = texts.select("doc_id", "quality", "text").mapInArrow(_features, "doc_id long, quality long, found binary").collect()
    sample = sorted((r.doc_id, r.quality, bytes(r.found)) for r in sample)
    if not sample:
        return QualityModel(np.zeros(BUCKETS), np.ones(BUCKETS), 0.0, 1.0, 0.0)
    counts = np.full((2, BUCKETS), SMOOTHING)
    for _, good, features in sample:
        counts[good, np.frombuffer(features, np.uint32)] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    order = np.random.default_rng(2).permutation(len(sample))
    found = [np.frombuffer(sample[i][2], np.uint32) for i in order]
    truth = np.array([1.0 if sample[i][1] else -1.0 for i in order])
    values = [ratios[f] / np.sqrt(max((ratios[f] ** 2).sum(), 1e-12)) for f in found]
    held = np.arange(len(found)) % 4 == 3
    if held.sum() < 20:
        held = np.ones(len(found), bool)
    fitted = np.flatnonzero(~held) if not held.all() else np.arange(len(found))
    weights, bias = _hinge([found[i] for i in fitted], [values[i] for i in fitted], truth[fitted])
    margins = np.array([values[i] @ weights[found[i]] + bias for i in np.flatnonzero(held)])
    slope, offset = _calibrate(margins, truth[held])
    return QualityModel(weights * ratios, ratios**2, bias, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (doc_id, text); NULL and empty texts get the score of no n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")
