"""Operators that depend on a total order of rows, without a single-task window.

A window with no partition (``row_number() over (order by ...)``) moves every
row into one task.  These operators instead range-partition the rows on the
ordering, work inside each range in parallel, and combine the ranges with a
table that has one row per range.  That table's size is the number of ranges
the caller chose, so collecting it to the driver is bounded.

The ranged data is written to the reliable checkpoint folder first, so that
range membership cannot change between the pass that sizes the ranges and
the pass that uses them, even when an executor is lost and its work redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.session import checkpoint_dir, default_buckets

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def range_count(df: DataFrame) -> int:
    """Ranges for ordered work: up to four per input partition (input partitions
    follow data volume), at most one per shuffle partition."""
    return max(1, min(default_buckets(df.sparkSession), 4 * df.rdd.getNumPartitions()))


def _ranged(df: DataFrame, keys: Sequence[Column], buckets: int | None,
            reuse_input: bool = False) -> tuple[DataFrame, int]:
    """Rows range-partitioned and sorted on ``keys``, pinned in the checkpoint folder, and their number of ranges.

    That number is counted, as a session may deal out more or fewer ranges than asked for.
    Range partitioning samples its input in a job of its own before the
    shuffle; ``reuse_input`` keeps an expensive input (an aggregate, say)
    so that it is computed once for both.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    source = df.persist() if reuse_input else df
    try:
        n = buckets or range_count(source)
        ranged = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
        return ranged, max(1, ranged.rdd.getNumPartitions())
    finally:
        if reuse_input:
            source.unpersist()


def _local_index() -> Column:
    """Position of a row within its (sorted) partition, from 0."""
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)


def dense_row_numbers(df: DataFrame, order: Sequence[Column], start: int = 0, name: str = "row_id",
                      buckets: int | None = None) -> DataFrame:
    """Add ``name`` = start + number of rows before this one in ``order``.

    ``order`` must be a total order (end it with a unique key) for repeatable
    numbers.  The result is consecutive from ``start`` with no gaps.
    """
    ranged, n_parts = _ranged(df, order, buckets)
    counts = ranged.groupBy(F.spark_partition_id().alias("b")).count().collect()
    size = {r["b"]: r["count"] for r in counts}
    offsets, acc = [], int(start)
    for b in range(n_parts):
        offsets.append(acc)
        acc += size.get(b, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.spark_partition_id() + 1)
    return ranged.withColumn(name, offset + _local_index())


def ranks_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank",
                 buckets: int | None = None) -> DataFrame:
    """1-based rank of each row inside its ``group`` value under ``order``.

    Groups may be arbitrarily large: a group spanning several ranges is
    numbered across them, by a table with one row per range and group.
    """
    g = F.col(group)
    ranged, _ = _ranged(df, [g.asc_nulls_first(), *order], buckets)
    placed = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_at", _local_index())
    pieces = placed.groupBy("_range", g.alias("_group")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_range").alias("_piece"), "_group",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
    )
    own = (F.col("_range") == F.col("_piece")) & g.eqNullSafe(F.col("_group"))
    return (placed.join(offsets, own).withColumn(name, F.col("_at") + F.col("_offset") + 1)
            .drop("_range", "_at", "_piece", "_group", "_offset"))


def prior_max(df: DataFrame, order_key: str, value: str, name: str = "prior_max",
              buckets: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows with a smaller ``order_key``.

    NULL values are ignored; rows with no earlier value get NULL.  Within a
    range the running maximum is a window over that range only; the maximum
    of all earlier ranges comes from one row per range.
    """
    k = F.col(order_key)
    ranged, n_parts = _ranged(df, [k.asc()], buckets)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    maxima = ranged.groupBy("_range").agg(F.max(value).alias("m")).collect()
    per = {r["_range"]: r["m"] for r in maxima}
    prefix, running = [], None
    for b in range(n_parts):
        prefix.append(running)
        m = per.get(b)
        if m is not None and (running is None or m > running):
            running = m
    vtype = dict(df.dtypes)[value]
    before = F.element_at(F.array(*[F.lit(p).cast(vtype) for p in prefix]), F.col("_range") + 1)
    w = Window.partitionBy("_range").orderBy(k).rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(F.col(value)).over(w)
    return ranged.withColumn(name, F.greatest(before, within)).drop("_range")


def sum_before(df: DataFrame, order: Sequence[Column], value: str, name: str, buckets: int | None = None,
               reuse_input: bool = False) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows strictly before in ``order``."""
    ranged, n_parts = _ranged(df, order, buckets, reuse_input)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("s")).collect()
    per = {r["_range"]: r["s"] or 0 for r in sums}
    prefix, acc = [], 0
    for b in range(n_parts):
        prefix.append(acc)
        acc += per.get(b, 0)
    vtype = "double" if any(isinstance(v, float) for v in per.values()) else "long"
    before = F.element_at(F.array(*[F.lit(p).cast(vtype) for p in prefix]), F.col("_range") + 1)
    w = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(F.col(value)).over(w), F.lit(0).cast(vtype))
    return ranged.withColumn(name, before + within).drop("_range")
