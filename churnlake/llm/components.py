"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import pinned


def _only_stars(edges: DataFrame) -> bool:
    """True when every node is either a centre or has exactly one neighbour, a centre."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("outer"), F.lit(0).alias("centre"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.max("centre").alias("centre")).where("outer + centre > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (a, b): ``node`` and ``root``, the smallest reachable node.

    Every pass links the larger neighbours of a node, then the smaller ones,
    to the smallest neighbour; the edge table never grows, and a logarithmic
    number of passes leaves one star per component.  Loops and edges with a
    NULL end are ignored; no edges give an empty table.
    """
    current = pinned(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    while not _only_stars(current):
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        current = pinned(small.distinct(), "edges")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
