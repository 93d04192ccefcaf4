"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], order: list[str], amount: Column, name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's earlier rows, and ``name``_row, a key of the row in its group.

    Rows are ordered by a hash of the ``order`` columns.  Every group is split
    into ``buckets`` by that hash, so a group that holds most rows is still
    summed by many tasks; one small row per group and bucket links them.  The
    group columns must not be NULL, and ``df`` must give the same rows twice.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")).withColumn("_amount", amount.cast("long"))
    sums = keyed.groupBy(*group, "_bucket").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = keyed.withColumn("_local", F.sum("_amount").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_amount"))
    local = local.withColumn(f"{name}_row", F.col("_bucket").cast("long") * F.lit(1 << 40) + F.row_number().over(inside))
    return local.join(offsets, [*group, "_bucket"]).withColumn(name, F.col("_offset") + F.col("_local")).drop("_bucket", "_amount", "_local", "_offset")
