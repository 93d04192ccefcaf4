"""The prefix trie of a conversation table, with totals over every subtree.

Conversations that start with the same turns share the nodes of these turns.
Totals over subtrees would take one pass per turn if they rose from the leaves,
so the forest of parent edges is split at centroids instead: every pass finds
the deepest node below which more than half of a component's weight lies, adds
the component's total below it to the nodes between it and the top, and cuts it
out.  The heaviest component halves each time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import pinned
from churnlake.operators.sequence import ranks_within

#: Turns of one conversation whose running hash is computed by one task.
BLOCK = 4096
TOTALS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """``nodes`` has one row per distinct prefix, ``ends`` one row per conversation with the node of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _key(a: Column, b: Column) -> Column:
    """128 bits that stand for a sequence of turns; all zero for the empty one."""
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _key(F.lit(0).cast("long"), F.lit(0).cast("long"))


def prefixes(turns: DataFrame) -> DataFrame:
    """``node``, ``parent``, ``depth``, ``left`` (turns from this one on) and ``words`` of every turn of ``turns``.

    The hashes of a conversation's turns, each bound to its place, are combined
    by exclusive or, so that blocks of a long conversation are hashed apart.
    """
    spaces = r"[^\x20\x09-\x0D]+"
    facts = turns.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("p"), F.xxhash64(F.lit(2), "role", "text").alias("q"),
        F.regexp_count("text", F.lit(spaces)).cast("long").alias("words"),
    )
    placed = ranks_within(facts, "conv_id", [F.col("turn").asc_nulls_first(), F.col("p"), F.col("q")], name="depth")
    hashed = placed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "words", F.floor(F.col("depth") / BLOCK).alias("block"),
        F.xxhash64(F.lit(3), "depth", "p", "q").alias("x"), F.xxhash64(F.lit(4), "depth", "q", "p").alias("y"),
    )
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "conv_id", "block", F.coalesce(F.bit_xor("x").over(before), F.lit(0)).alias("from_x"),
        F.coalesce(F.bit_xor("y").over(before), F.lit(0)).alias("from_y"), F.sum("n").over(whole).alias("length"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    local = hashed.withColumn("to_x", F.bit_xor("x").over(inside)).withColumn("to_y", F.bit_xor("y").over(inside))
    a, b = F.col("from_x").bitwiseXOR(F.col("to_x")), F.col("from_y").bitwiseXOR(F.col("to_y"))
    return local.join(starts, ["conv_id", "block"]).select(
        "conv_id", "depth", "words", (F.col("length") - F.col("depth") + 1).alias("left"),
        _key(a, b).alias("node"), _key(a.bitwiseXOR(F.col("x")), b.bitwiseXOR(F.col("y"))).alias("parent"),
    )


def _next_round(nodes: DataFrame, paths: DataFrame, half: int) -> DataFrame:
    """Cut the centroid out of every component that weighs more than ``half`` (and at most twice that).

    In such a component the nodes above ``half`` form a path from its top, whose
    last node is the centroid.  A node lies below the centroid if its own
    conversation passes through it, which ``paths`` tells.  Nodes that are alone
    in their component are ``done``.
    """
    heavy = F.col("weight") > half
    centroids = nodes.where(heavy).groupBy("part").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("cut"))
    placed = nodes.join(centroids, "part", "left")
    step = paths.select(F.col("conv_id").alias("via"), F.col("depth").alias("step"), F.col("node").alias("branch"), F.col("parent").alias("above"))
    deeper = F.when(F.col("depth") > F.col("cut.depth"), F.col("cut.depth") + 1)
    found = placed.withColumn("look", deeper).join(step, (F.col("conv_id") == F.col("via")) & (F.col("look") == F.col("step")), "left")
    is_cut = F.coalesce(F.col("node") == F.col("cut.node"), F.lit(False))
    below = F.coalesce(F.col("above") == F.col("cut.node"), F.lit(False))
    judged = pinned(found.select(*nodes.columns, "cut", is_cut.alias("is_cut"), below.alias("below"), "branch"), "trie-round")
    sums = judged.where("is_cut or below").groupBy("part").agg(*[F.sum(f"own_{t}").alias(f"sum_{t}") for t in TOTALS])
    summed = judged.join(sums, "part", "left")
    on_path = heavy & F.col("cut").isNotNull() & ~F.col("below")
    lost = F.when(F.col("depth") == F.col("cut.depth") - 1, 1).otherwise(0)
    return summed.select(
        "conv_id", "depth", "node",
        F.when(F.col("below"), F.col("branch")).otherwise(F.col("part")).alias("part"),
        F.when(on_path & ~F.col("is_cut"), F.col("weight") - F.col("cut.weight")).otherwise(F.col("weight")).alias("weight"),
        F.when(on_path, F.col("kids") - lost).otherwise(F.col("kids")).alias("kids"),
        *[F.col(f"own_{t}") for t in TOTALS],
        *[F.when(on_path, F.col(t) + F.col(f"sum_{t}")).otherwise(F.col(t)).alias(t) for t in TOTALS],
        F.col("is_cut").alias("done"),
    )


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``node`` with the sum of every ``own_`` column of ``TOTALS`` over its subtree.

    ``nodes`` has conv_id (of a conversation through the node), depth, node, kids
    (its children), weight (1 or more for each node, summed over its subtree) and
    the ``own_`` columns; ``paths`` has node and parent by conv_id and depth, for
    every conversation that ``nodes`` names.
    """
    start = nodes.select(
        "conv_id", "depth", "node", _root().alias("part"), "weight", "kids", *[f"own_{t}" for t in TOTALS], *[F.lit(0).cast("long").alias(t) for t in TOTALS],
    )
    finished = []
    current = pinned(start, "trie-nodes")
    while True:
        heaviest = current.agg(F.max("weight")).first()[0]
        if heaviest is None:
            break
        cut = pinned(_next_round(current, paths, heaviest // 2), "trie-cut")
        alone = ~F.col("done") & (F.col("part") == F.col("node")) & (F.col("kids") == 0)
        finished.append(cut.where(F.col("done")).select("node", *TOTALS))
        finished.append(cut.where(alone).select("node", *[(F.col(t) + F.col(f"own_{t}")).alias(t) for t in TOTALS]))
        current = cut.where(~F.col("done") & ~alone).drop("done")
    return reduce(DataFrame.union, finished, start.limit(0).select("node", *TOTALS))


def build_trie(turns: DataFrame) -> Trie:
    """The prefix trie of ``turns`` (conv_id, turn, role, text).

    ``nodes`` has one row per distinct sequence of first turns, the empty one
    included: ``node`` (its key), ``conv_id`` (the smallest conversation through
    it), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations through it),
    ``n_children``, and over its subtree ``n_leaves`` and ``saved_tokens`` (words
    that need not be stored again because conversations share the turn).

    Turns are read by ``turn``, NULL first, in a fixed order where equal.  A NULL
    role or text counts as empty; where both are NULL, the row only names its
    conversation, which may have no turns.  Rows without a conv_id belong to no
    conversation and are left out; without any conversation there are no nodes.
    """
    known = turns.where("conv_id is not null")
    real = F.col("role").isNotNull() | F.col("text").isNotNull()
    filled = known.where(real).select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    steps = pinned(prefixes(filled), "trie-prefixes")
    convs = pinned(known.groupBy("conv_id").agg(F.count_if(real).alias("length")), "trie-conversations")
    top = convs.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), (F.sum("length") + F.count("*")).alias("weight")).where("n_convs > 0")
    top = top.select(_root().alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), "weight")
    inner = steps.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.any_value("words").alias("words"), F.sum("left").alias("weight"),
    )
    nodes = pinned(top.unionByName(inner), "trie-nodes")

    shared = F.col("n_convs") > 1
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(shared).alias("kids"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(children, "node", "left").join(above, "parent", "left").fillna(0, ["n_children", "kids"])
    placed = pinned(placed.drop("parent"), "trie-placed")

    # One conversation alone has one leaf and shares nothing, so only shared nodes need totals.
    ends_here = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_children") - F.col("kids")).cast("long")
    rising = placed.where(shared).select("conv_id", "depth", "node", "kids", "weight", ends_here.alias("own_n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved_tokens"))
    deepest = rising.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    paths = pinned(steps.join(deepest, "conv_id").where("depth <= deepest").select("conv_id", "depth", "node", "parent"), "trie-paths")
    totals = subtree_totals(rising, paths)
    full = placed.join(totals, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    ends = steps.where("left = 1").select("node", "conv_id").union(convs.where("length = 0").select(_root(), "conv_id"))
    return Trie(full, ends)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv_id in zip(batch["a"], batch["b"], batch["conv_id"]):
            if current == (a, b):
                digest.update(b",%d" % conv_id)
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if current:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 per ``node`` of the ids of the conversations that end there, ascending and joined by commas.

    The ids are streamed in order, so a node where very many end takes no more memory.
    """
    ordered = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInPandas(_digests, "a long, b long, ends_sha256 string").select(_key(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def describe_trie(trie: Trie) -> DataFrame:
    """The nodes of ``trie`` with a fingerprint of the conversations that end at each."""
    nothing = F.lit(hashlib.sha256().hexdigest())
    found = trie.nodes.join(digest_ends(trie.ends), "node", "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("node")
