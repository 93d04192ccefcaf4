"""Language identification from averaged hashed subword embeddings.

Every run of three or four bytes of the lower-cased text picks a row of an
embedding table; the average of the rows goes through a linear softmax.  Both
layers are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled rows of every language.  A temperature fitted on rows kept out of the
training turns the outputs into calibrated confidences, by which uncertain
texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled rows that each language is learnt from at most.
ROWS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def subwords(text: bytes | None) -> np.ndarray:
    """Bucket numbers of all three- and four-byte runs of the whole text, with a blank at both ends."""
    raw = np.frombuffer(b" " + b" ".join((text or b"").lower().split()) + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.empty(0, np.uint16)
    three = (raw[:-2] + np.uint32(1)) * _MULTIPLIERS[0] ^ (raw[1:-1] + np.uint32(7)) * _MULTIPLIERS[1] ^ (raw[2:] + np.uint32(13)) * _MULTIPLIERS[2]
    four = three[:-1] * np.uint32(31) ^ raw[3:] * _MULTIPLIERS[3]
    runs = np.concatenate((three, four))
    return ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.uint16)


@dataclass
class LanguageModel:
    """Both layers multiplied out: one row of class scores per subword bucket."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letters(text):
            return UNDETERMINED, 0.0
        ids = subwords(text)
        logits = self.bias + (self.scores[ids].mean(axis=0, dtype=np.float64) if len(ids) else 0.0)
        weights = np.exp(logits - logits.max())
        best = int(weights.argmax())
        return self.languages[best], float(weights[best] / weights.sum())


def has_letters(text: bytes | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit on (language, distinct buckets, their shares of the text); every fifth example calibrates."""
    languages = sorted({e[0] for e in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    layer += rng.normal(0, 0.1, layer.shape)
    truth = np.array([languages.index(e[0]) for e in examples], int)
    held = np.arange(len(examples)) % 5 == 4
    training = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(training):
            _, ids, shares = examples[i]
            hidden = shares @ table[ids]
            error = _softmax(hidden @ layer + bias)
            error[truth[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            table[ids] -= (step * 20) * shares[:, None] * back[None, :]
    product = table @ layer
    checks = np.flatnonzero(held) if held.sum() >= 20 else np.arange(len(examples))
    logits = np.array([examples[i][2] @ product[examples[i][1]] + bias for i in checks]).reshape(-1, len(languages))
    factors = np.geomspace(0.1, 10, 41)
    loss = [-np.log(np.maximum(_softmax(logits * f)[np.arange(len(checks)), truth[checks]], 1e-12)).sum() for f in factors]
    factor = factors[int(np.argmin(loss))] if len(checks) else 1.0
    return LanguageModel(languages, (product * factor).astype(np.float32), bias * factor)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [np.unique(subwords(t.as_py()), return_counts=True) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([i.tobytes() for i, _ in counted], pa.binary()), pa.array([n.astype(np.uint32).tobytes() for _, n in counted], pa.binary())],
            names=["lang", "ids", "counts"],
        )


def fit_language_model(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Train on labelled rows of ``docs`` (doc_id, text, lang), at most ``rows`` doc_ids of each language.

    A hash of doc_id deals a language's rows to ``rows`` places, and one of each
    place is taken, so a rare language has examples however large the others are.
    Rows without a language or without text teach nothing; with no other rows
    the model knows no language and answers ``und``.
    """
    labelled = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).where("lang is not null and length(text) > 2")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(rows)).alias("place")
    drawn = labelled.where("doc_id is not null").groupBy("lang", place).agg(F.min("doc_id").alias("doc_id")).select("lang", "doc_id")
    found = labelled.join(F.broadcast(drawn), ["lang", "doc_id"]).select("lang", "text").mapInArrow(_examples, "lang string, ids binary, counts binary").collect()
    examples = []
    for lang, ids, counts in sorted((r.lang, bytes(r.ids), bytes(r.counts)) for r in found):
        n = np.frombuffer(counts, np.uint32)
        if len(n):
            examples.append((lang, np.frombuffer(ids, np.uint16), n / n.sum()))
    order = np.random.default_rng(1).permutation(len(examples))
    return train([examples[i] for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every row of ``docs`` (doc_id, text).

    Only the whole text decides.  A NULL text or one without letters is ``und``
    with score 0; ``rejected`` marks these and texts below ``min_confidence``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            answers = [known.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64()),
                 pa.array([a[0] == UNDETERMINED or a[1] < min_confidence for a in answers], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language ``identify_languages`` would not reject.

    The pass that reads a text also decides on its row, so nothing is shuffled.
    NULL and empty texts and those without letters go.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = (shared.value.predict(t.as_py()) for t in batch.column(at).cast(pa.binary()))
            yield batch.filter(pa.array([lang != UNDETERMINED and sure >= min_confidence for lang, sure in answers], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
