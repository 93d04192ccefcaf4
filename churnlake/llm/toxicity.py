"""Toxicity scores from a linear model that may not react to which group a text mentions.

A text is the shares of its words and of their first letters, so inflected and
compounded insults count as well.  Where a labelled text names a group of people
(a religion, an origin, a gender), the name is swapped for others of the same
kind or left out, and the model is penalised for every difference between the scores.  Names
that occur in toxic texts more often than others therefore do not become
evidence by themselves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.labelled import draw_labels
from churnlake.llm.shingles import prefix_hashes, word_spans

BUCKET_BITS = 18
#: Labelled texts the model is fitted on, about.
SAMPLE_ROWS = 5000
#: Lengths in bytes of the word starts that count beside the whole word.
STEMS = (4, 5, 6, 7, 8)
#: Part of the difference between the scores of a text and its swapped version that one training step takes back.
SWAP_PENALTY = 1.0
SWAPS = 2
TOXIC_WEIGHT = 3

#: Words for groups of people; each line holds words that can stand for each other.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "protestant", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "protestants", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indian"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens", "natives"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("deaf", "blind", "disabled", "autistic", "healthy"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "katholiken", "atheisten"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "catholiques", "athées"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "católicos", "ateos"),
    ("mujeres", "hombres", "chicas", "chicos"),
)
_GROUP_OF = {term: group for group in reversed(IDENTITY_TERMS) for term in group}
_NAMED = re.compile(r"\b(" + "|".join(sorted(_GROUP_OF, key=len, reverse=True)) + r")\b")


def swapped(text: str, step: int) -> str:
    """``text`` in small letters with every group named replaced by the one ``step`` places further in its line."""

    def other(found: re.Match) -> str:
        group = _GROUP_OF[found[0]]
        return group[(group.index(found[0]) + 1 + step % (len(group) - 1)) % len(group)]

    return _NAMED.sub(other, text.lower())


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words and word starts of a whole text, and how large a share of its words has each."""
    raw, starts, ends = word_spans(text)
    if not len(starts):
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    found, counts = np.unique(prefix_hashes(raw, starts, ends, STEMS) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
    return found.astype(np.uint32), np.minimum(counts * (50 / len(starts)), 3).astype(np.float32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """Probability, 0 to 1, that the text is toxic."""
        found, shares = features(text)
        return _sigmoid(float(self.weights[found] @ shares) + self.bias)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _changes(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """What leaving out, and then swapping, the groups named in a text changes in its features; nothing where it names none."""
    named = " ".join(_NAMED.findall(text.decode("utf-8", "replace").lower()))
    if not named:
        return []
    share = len(named.split()) / max(len(word_spans(text)[1]), 1)
    (ids, shares), first, changes = features(named.encode()), zlib.crc32(text), []
    for other in ["", *(swapped(named, first + i) for i in range(SWAPS))]:
        other_ids, other_shares = features(other.encode())
        found, places = np.unique(np.concatenate((ids, other_ids)), return_inverse=True)
        change = np.bincount(places, np.concatenate((shares, -other_shares)), len(found)) * share
        changes.append((found[change != 0], change[change != 0].astype(np.float32)))
    return changes


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, and one with label -1 per change of its features that must not count."""
    for batch in batches:
        rows = []
        for doc_id, toxic, value in zip(batch.column("doc_id").to_pylist(), batch.column("toxic").to_pylist(), batch.column("text")):
            text = value.as_py() or b""
            rows.append((doc_id, toxic, *features(text)))
            rows += [(doc_id, -1, *change) for change in _changes(text)]
        columns = list(zip(*rows)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), *(pa.array([c.tobytes() for c in columns[i]], pa.binary()) for i in (2, 3))],
            names=["doc_id", "toxic", "found", "shares"],
        )


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], penalty: float = SWAP_PENALTY, epochs: int = 15, rate: float = 1.0, sparsity: float = 2e-3) -> ToxicityModel:
    """Logistic regression by adaptive gradient steps on (label, features, shares).

    Rows with label -1 hold a change of features that must not change the score;
    ``penalty`` (0 to 1) is the part of a difference that one step takes back.  ``sparsity`` draws weights of chance words to 0.
    """
    weights, seen = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-2)
    bias, bias_seen = 0.0, 1e-2
    rng = np.random.default_rng(0)
    order = np.repeat(np.arange(len(examples)), [TOXIC_WEIGHT if e[0] == 1 else 1 for e in examples])
    for _ in range(epochs):
        for i in rng.permutation(order):
            label, found, shares = examples[i]
            margin = float(weights[found] @ shares)
            if label < 0:
                weights[found] -= penalty * margin / max(float(shares @ shares), 1e-6) * shares
                continue
            error = _sigmoid(margin + bias) - label
            gradient = error * shares
            seen[found] += gradient * gradient
            pace = rate / np.sqrt(seen[found])
            moved = weights[found] - pace * gradient
            weights[found] = np.sign(moved) * np.maximum(np.abs(moved) - sparsity * pace, 0)
            bias_seen += error * error
            bias -= rate * error / np.sqrt(bias_seen)
    return ToxicityModel(weights.astype(np.float32), bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most about ``rows`` labels are drawn and sent to the texts, which are read
    once.  Other labels, and labels without a document, teach nothing; without any,
    every text scores 0.5.
    """
    drawn = draw_labels(labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)"), rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
    found = texts.select("doc_id", "toxic", "text").mapInArrow(_examples, "doc_id long, toxic long, found binary, shares binary").collect()
    ordered = sorted((r.doc_id, r.toxic, bytes(r.found), bytes(r.shares)) for r in found)
    return train([(toxic, np.frombuffer(ids, np.uint32), np.frombuffer(shares, np.float32)) for _, toxic, ids, shares in ordered], penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (doc_id, text), from the whole text.

    A NULL or empty text, or one without letters and digits, gets the score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")
