"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlake.session import workspace_path


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as a new Parquet table in the shared folder; returns its path."""
    path = workspace_path(df.sparkSession, "pinned", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def discard_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote with ``write_table`` and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def pinned(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs one re-read instead of a
    recomputation, and so that later steps all see the same rows.
    """
    path = write_table(df, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)
