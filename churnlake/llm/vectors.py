"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots).  Inverted
lists hold the vectors of each combination of pivots, so two vectors meet when
they share enough of their nearest pivots; only then are their cosines computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.storage import pinned

LEAST_PIVOTS, PIVOTS_PER_ROOT = 128, 3.5
SAMPLE_PER_PIVOT = 16
MAX_PIVOT_COSINE = 0.6
NEAREST, NEAREST_ONE_WAY = 5, 7
SHARED = 3
BLOCK_ROWS = 512


def _unit(values: list | None) -> np.ndarray | None:
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    length = np.sqrt(vector @ vector)
    if not np.isfinite(length):  # squares can overflow although the components are finite
        vector = vector / max(np.abs(vector).max(), 1.0)
        length = np.sqrt(vector @ vector)
    return vector / length if np.isfinite(length) and length > 0 else None


class Pivots(NamedTuple):
    """Directions around the mean, the mean's own product with each, and how many of the nearest describe a vector."""

    directions: np.ndarray
    offsets: np.ndarray
    nearest: int


def pivot_count(rows: int) -> int:
    """Pivots for a table of ``rows``: they grow with its cube root, as three of them name an inverted list."""
    return max(LEAST_PIVOTS, round(PIVOTS_PER_ROOT * rows ** (1 / 3)))


def choose_pivots(vectors: DataFrame, pivots: int) -> Pivots:
    """At most ``pivots`` well spread directions around the mean.

    They come from a sample of ``SAMPLE_PER_PIVOT`` times as many different
    vectors, one of every hash place.  The sample's mean is subtracted first, so
    that vectors which all point roughly one way are still told apart.  A drawn
    vector near a chosen one is passed over, so that a crowd of similar vectors
    does not get pivots it cannot tell apart.  Where vectors mostly share one
    direction, a small difference turns them further around the mean, so more
    pivots describe each.
    """
    hashed = vectors.where("size(embedding) > 0").select(F.xxhash64("embedding").alias("draw"), "embedding")
    places = hashed.groupBy(F.pmod("draw", F.lit(SAMPLE_PER_PIVOT * pivots))).agg(F.min("draw").alias("draw")).select("draw")
    drawn = hashed.join(F.broadcast(places), "draw").groupBy("draw").agg(F.first("embedding").alias("embedding")).collect()
    units = [u for u in (_unit(r.embedding) for r in sorted(drawn, key=lambda r: r.draw)) if u is not None]
    if not units:
        return Pivots(np.zeros((0, 0)), np.zeros(0), NEAREST)
    width = max({len(u) for u in units}, key=lambda w: (sum(len(u) == w for u in units), w))
    points = np.array([u for u in units if len(u) == width])
    mean = points.mean(axis=0)
    lengths = np.linalg.norm(points - mean, axis=1)
    if lengths.max() < 1e-6:  # all vectors are one
        return Pivots(points[:1], np.zeros(1), NEAREST)
    apart = lengths >= 1e-6
    points = (points[apart] - mean) / lengths[apart, None]
    chosen = [0]
    for i in range(1, len(points)):
        if len(chosen) < pivots and (points[chosen] @ points[i]).max() < MAX_PIVOT_COSINE:
            chosen.append(i)
    return Pivots(points[chosen], points[chosen] @ mean, NEAREST if mean @ mean < 0.5 else NEAREST_ONE_WAY)


def _describe(shared_pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, offsets, nearest = shared_pivots.value
        for batch in batches:
            nodes, units, orders = [], [], []
            for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding").to_pylist()):
                unit = _unit(values) if label is not None else None
                if unit is None:
                    nodes.append(None)
                    units.append(None)
                    orders.append(None)
                    continue
                unit = unit + 0.0
                nodes.append(hashlib.blake2b(f"{label}|".encode() + unit.tobytes(), digest_size=16).digest())
                units.append(unit.tobytes())
                # Vectors of another width than the pivots' meet by width alone.
                near = np.argsort(offsets - pivots @ unit, kind="stable")[:nearest] if pivots.shape[1:] == unit.shape else np.array([-len(unit)])
                orders.append(np.sort(near).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(nodes, pa.binary()), pa.array(units, pa.binary()), pa.array(orders, pa.list_(pa.int32()))],
                names=["vec_id", "label", "node", "unit", "pivots"],
            )

    return run


def _verify(threshold: float):
    """Links and groups inside one block pair of an inverted list; rows of a list come together."""

    def answers(cell: list[int], pair: int, rows: list[tuple]) -> tuple[list, list, list]:
        units = np.array([np.frombuffer(r[2], np.float64) for r in rows])
        sides = np.array([r[3] for r in rows])
        weights = np.array([r[4] for r in rows])
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if pair >> 31 != pair & 0x7FFFFFFF:  # two different blocks: only pairs across them
            linked &= sides[:, None] != sides[None, :]
        held = np.zeros((len(rows), cell[-1] + 1 if cell[-1] >= 0 else 1), np.float32)
        for i, row in enumerate(rows):
            for p in row[1]:
                if 0 <= p <= cell[-1]:
                    held[i, p] = 1
        # A pair that meets in several lists is counted where its first shared pivots are the list's own.
        own = linked & (held @ held.T == len(cell)) if cell[-1] >= 0 else linked
        labels = np.arange(len(rows))
        while True:
            lower = np.minimum(labels, np.where(linked, labels[None, :], len(rows)).min(axis=1, initial=len(rows)))
            if (lower == labels).all():
                break
            labels = lower
        return [r[0] for r in rows], (own @ weights).tolist(), [rows[k][0] for k in labels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("label", "cell", "pair", "node", "pivots", "unit", "side", "copies")
        place, rows = None, []
        for batch in batches:
            out = ([], [], [])
            for label, cell, pair, *row in zip(*(batch.column(c).to_pylist() for c in names)):
                if (label, cell, pair) != place:
                    if len(rows) > 1:
                        for target, values in zip(out, answers(*place[1:], rows)):
                            target.extend(values)
                    place, rows = (label, cell, pair), []
                rows.append(tuple(row))
            yield _links(*out)
        if len(rows) > 1:
            yield _links(*answers(*place[1:], rows))

    return run


def _links(nodes: list, counts: list, groups: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(counts, pa.int64()), pa.array(groups, pa.binary())], names=["node", "n", "peer"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links of cosine ``threshold`` or more between vectors of the same label.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept`` (the row
    is its component's).  Rows with a NULL label, and vectors that are NULL,
    empty, zero or hold NULL or non-finite components, link with nothing.
    Every found pair is verified in double precision.  Long inverted lists are
    compared block by block in separate tasks; none is cut.
    """
    spark = vectors.sparkSession
    source = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    pivots = choose_pivots(source, pivot_count(source.count()))
    described = pinned(source.mapInArrow(_describe(spark.sparkContext.broadcast(pivots)), "vec_id long, label long, node binary, unit binary, pivots array<int>"), "vectors")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.first("pivots").alias("pivots"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = pinned(nodes, "distinct-vectors")
    chosen = list(combinations(range(pivots.nearest), SHARED))
    lists = F.when(F.size("pivots") < SHARED, F.array("pivots")).when(
        F.size("pivots") == pivots.nearest, F.array(*[F.array(*[F.get("pivots", F.lit(i)) for i in c]) for c in chosen])
    ).otherwise(F.array(F.slice("pivots", 1, SHARED)))
    posted = nodes.select("node", "label", F.explode(lists).alias("cell"))
    lengths = posted.groupBy("label", "cell").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    placed = posted.join(lengths, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "cell", "node", F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).alias("blocks"), F.col("block"),
    )
    rows = pairs.select(
        "label", "cell", (F.col("blocks.low").cast("long") * F.lit(1 << 31) + F.col("blocks.high")).alias("pair"), "node", (F.col("block") != F.col("blocks.low")).alias("side")
    ).join(nodes.select("node", "pivots", "unit", "copies"), "node")
    ordered = rows.repartition("label", "cell", "pair").sortWithinPartitions("label", "cell", "pair")
    found = pinned(ordered.select("label", "cell", "pair", "node", "pivots", "unit", "side", "copies").mapInArrow(_verify(threshold), "node binary, n long, peer binary"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")).distinct())
    counted = found.groupBy("node").agg(F.sum("n").alias("n"))
    labelled = nodes.select("node", "copies", "first_id").join(roots, "node", "left").join(counted, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answer = labelled.join(firsts, "root").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return described.join(answer, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
