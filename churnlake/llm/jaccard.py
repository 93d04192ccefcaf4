"""Exact near-duplicate groups by Jaccard similarity of word shingles.

Random orders of all shingles name, for every distinct shingle set, a few
regions; similar sets almost surely share one.  Inside a region all sets are
compared with reference sets of that region (pivots) by their true Jaccard
similarity.  A set leaves a region only when it was a pivot there, as it has then
met all others.  Regions that still hold sets of different groups are joined
again around new pivots, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.shingles import mix, set_key, shingle_set
from churnlake.llm.storage import pinned

BANDS, ORDERS_PER_BAND = 32, 4
PIVOTS_PER_ROUND = 1000
SLICE_ROWS = 2000

_ORDERS = np.random.default_rng(77).integers(1, 2**63, BANDS * ORDERS_PER_BAND, dtype=np.uint64) | np.uint64(1)


def pivot_names(shingles: np.ndarray) -> np.ndarray:
    """One region name per band: the set's lowest shingles under the band's random orders.

    Sets of similarity ``s`` share a name in one band with probability ``s ** 4``;
    at 0.85 all 32 bands miss with probability below 1e-10.
    """
    lowest = np.full(len(_ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(lowest, ((part[None, :] ^ _ORDERS[::-1, None]) * _ORDERS[:, None]).min(axis=1), out=lowest)
    names = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ORDERS_PER_BAND).T:
        names = mix(names + column)
    return names.view(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, names = [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), width)
                sizes.append(len(s))
                keys.append(set_key(s) if len(s) else None)
                names.append(pivot_names(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(names, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "names"],
            )

    return run


class _Pivots:
    """The shingle sets of a region's pivots, compared with one set at a time."""

    def __init__(self) -> None:
        self.nodes: dict[bytes, int] = {}
        self.groups: list[int] = []
        self.blocks: list[list[np.ndarray]] = [[]]
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.sizes = None

    def add(self, node: bytes, shingles: np.ndarray) -> None:
        if node in self.nodes:
            return
        self.groups.append(len(self.nodes))
        self.nodes[node] = len(self.nodes)
        if len(self.blocks[-1]) >= 64 or sum(map(len, self.blocks[-1])) > 1_000_000:
            self.blocks.append([])
        self.blocks[-1].append(shingles)

    def common(self, shingles: np.ndarray) -> np.ndarray:
        """How many shingles each pivot shares with the given set."""
        if self.sizes is None:
            self.sizes = np.array([len(s) for block in self.blocks for s in block])
            for block in self.blocks:
                universe, place = np.unique(np.concatenate(block), return_inverse=True)
                owners = np.zeros((len(universe), len(block)), np.uint8)
                owners[place, np.repeat(np.arange(len(block)), [len(s) for s in block])] = 1
                self.tables.append((universe, owners))
        counts = []
        for universe, owners in self.tables:
            at = np.searchsorted(universe, shingles)
            at[at == len(universe)] = 0
            counts.append(owners[at[universe[at] == shingles]].sum(axis=0, dtype=np.int64))
        return np.concatenate(counts)

    def group(self, i: int) -> int:
        while self.groups[i] != i:
            self.groups[i] = i = self.groups[self.groups[i]]
        return i

    def join(self, linked: np.ndarray) -> None:
        """Note that these pivots belong to one group, as all are linked to one set."""
        roots = {self.group(int(i)) for i in linked}
        lowest = min(roots)
        for root in roots:
            self.groups[root] = lowest

    def merged(self) -> list[tuple[bytes, bytes]]:
        names = list(self.nodes)
        return [(name, names[self.group(i)]) for i, name in enumerate(names) if self.group(i) != i]


def _compare(width: int, percent: int):
    """Compare every member with its region's pivots; rows come sorted, pivots first.

    A member linked to several pivots puts these into one group, so one link per
    member and one per merged pivot tell all that the comparisons found.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.bool_())
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["region", "node", "linked", "was_pivot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pivots = (None, None), _Pivots()
        for batch in batches:
            out = []
            columns = [batch.column(c).to_pylist() for c in ("region", "slice", "member", "node", "text")]
            for region, part, member, node, text in zip(*columns):
                shingles = shingle_set(text, width)
                if set_key(shingles) != node:  # a repeated doc_id brought another text
                    continue
                if (region, part) != place:
                    out += [(place[0], a, b, True) for a, b in pivots.merged()]
                    place, pivots = (region, part), _Pivots()
                if not member:
                    pivots.add(node, shingles)
                    continue
                if not pivots.nodes:
                    continue
                common = pivots.common(shingles)
                union = pivots.sizes + len(shingles) - common
                linked = np.flatnonzero(100 * common >= percent * union)
                if len(linked):
                    pivots.join(linked)
                out.append((region, node, list(pivots.nodes)[linked[0]] if len(linked) else None, node in pivots.nodes))
            yield batch_of(out)
        yield batch_of([(place[0], a, b, True) for a, b in pivots.merged()])

    return run


def _regions(sets: DataFrame) -> DataFrame:
    """(region, node) for all sets that share a name, by the lowest short key among them.

    A region whose own lowest set also lies in a lower region is merged into
    that one, which saves comparing a large family many times over.
    """
    short = F.conv(F.substring(F.hex("node"), 1, 15), 16, 10).cast("long")
    named = sets.select("node", short.alias("short"), F.explode("names").alias("name"))
    shared = named.groupBy("name").agg(F.min("short").alias("region"), F.max("short").alias("last")).where("region < last")
    found = pinned(named.join(shared, "name").select("region", "short", "node").distinct(), "shared-names")
    lower = found.groupBy(F.col("short").alias("region")).agg(F.min("region").alias("lower"))
    return found.join(lower, "region").select(F.col("lower").alias("region"), "node").distinct()


def _choose_pivots(members: DataFrame, turn: int) -> DataFrame:
    """Mark the next pivots of every region among the sets outside its largest group.

    All of them when they are few, else about ``PIVOTS_PER_ROUND`` by hash.
    """
    groups = members.groupBy("region", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("region").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("top"), F.sum("n").alias("size"), F.count("*").alias("groups")
    )
    draw = F.pmod(F.xxhash64("node", "region", F.lit(turn)), F.greatest(F.col("outside"), F.lit(1)))
    return (
        members.join(largest.where("groups > 1").withColumn("outside", F.col("size") - F.col("top")), "region")
        .withColumn("pivot", (F.col("component") != F.col("largest")) & ((F.col("outside") <= PIVOTS_PER_ROUND) | (draw < PIVOTS_PER_ROUND)))
        .select("region", "node", "pivot", F.ceil(F.col("size") / SLICE_ROWS).cast("int").alias("slices"))
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents reachable by links of Jaccard similarity ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the set of
    ``width``-word shingles) and ``component_id`` (smallest doc_id of the group).
    Texts that are NULL, empty or blank have an empty set and stay alone; equal
    texts are one set; rows that share a doc_id are judged by their own text;
    rows with a NULL doc_id take part and give no id of their own.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = pinned(source.mapInArrow(_describe(width), "doc_id long, n_shingles long, node binary, names array<long>"), "shingle-sets")
    sets = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("names").alias("names"))
    members = pinned(_regions(sets).withColumn("component", F.col("node")), "regions")
    needed = members.select("node").distinct().join(sets.select("node", F.coalesce("doc_id", F.lit(0)).alias("doc_id")), "node")
    texts = pinned(source.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text").join(needed, "doc_id").select("node", "text"), "texts")
    edges, turn = None, 0
    while not members.isEmpty():
        chosen = _choose_pivots(members, turn)
        parts = F.sequence(F.lit(0), F.col("slices") - 1)
        rows = chosen.select("region", "node", F.lit(True).alias("member"), F.pmod(F.xxhash64("node"), F.col("slices")).cast("int").alias("slice")).union(
            chosen.where("pivot").select("region", "node", F.lit(False), F.explode(parts))
        )
        placed = rows.join(texts, "node").repartition("region", "slice").sortWithinPartitions("region", "slice", "member", "node")
        compared = pinned(
            placed.select("region", "slice", "member", "node", "text").mapInArrow(
                _compare(width, percent), "region long, node binary, linked binary, was_pivot boolean"
            ),
            "comparisons",
        )
        links = compared.where("linked is not null").select(F.col("node").alias("a"), F.col("linked").alias("b"))
        edges = links if edges is None else edges.union(links)
        labels = connected_components(edges)
        edges = labels.select(F.col("node").alias("a"), F.col("root").alias("b"))
        remaining = compared.where("not was_pivot")
        labelled = remaining.select("region", "node").distinct().join(labels, "node", "left").select("region", "node", F.coalesce("root", "node").alias("component"))
        open_regions = labelled.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("region")
        members = pinned(labelled.join(open_regions, "region"), "regions")
        turn += 1
    per_set = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    if edges is not None:
        per_set = per_set.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    else:
        per_set = per_set.withColumn("root", F.col("node"))
    per_set = per_set.withColumn("root", F.coalesce("root", "node"))
    groups = per_set.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return described.join(per_set.join(groups, "root").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
