"""Writing tables.

Tables are Parquet folders.  Overwrites replace a table as a whole; appends
add files.  Streaming jobs write one folder per micro-batch id so that a
replayed batch overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.sources.tables import table_exists


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``, schema included."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, creating it when absent.

    Columns are matched by name; an existing table's column order wins.  Raises
    when the column sets differ, so that no column is lost or left empty.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).columns
        if set(existing) != set(df.columns):
            raise ValueError(f"columns differ from {path}: {sorted(set(existing) ^ set(df.columns))}")
        df = df.select(*[f"`{c}`" for c in existing])
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               column_types: str | None = None, batch_size: int = 10000) -> None:
    """Write to a JDBC table, batching inserts; credentials come from ``properties``."""
    w = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a JDBC table in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
