"""Duplicate reports.

Both are two grouped aggregates: first over whole rows (which collapses
exact copies map-side, however many there are), then over the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Keys on more than one row: rows, distinct row versions, min and max of ``measure``."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min(measure).alias(f"min_{measure.split('_')[0]}"),
        F.max(measure).alias(f"max_{measure.split('_')[0]}"),
    ).where(F.col("rows") > 1)


def repeated_snapshots(df: DataFrame, key: str) -> DataFrame:
    """Groups of rows equal in every column but ``key`` (NULL equal to NULL)."""
    content = [c for c in df.columns if c != key]
    return df.groupBy(*content).agg(
        F.min(key).alias(f"first_{key}"), F.max(key).alias(f"last_{key}"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2).select(f"first_{key}", f"last_{key}", "copies")
