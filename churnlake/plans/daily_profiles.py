"""Numeric profiles stored per event date, from which any range of dates is answered.

A day's profile holds exact counts, sums and extremes, and two sketches that can
be merged: HyperLogLog for distinct values and KLL for quantiles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec

COLUMNS = [*spec.AMOUNTS, "age", "number_of_dependents", "number_of_referrals", "tenure_in_months"]
DATE = "event_date"
#: Keeps the rank error of quantiles near 0.2 %, and that of distinct counts below 1 %.
QUANTILE_ITEMS, DISTINCT_BITS = 2000, 14


def _profile(name: str) -> Column:
    value, exact = F.col(name).cast("double"), F.col(name).cast("decimal(12,2)")
    return F.struct(
        F.lit(name).alias("column_name"), F.count(value).alias("non_null"), F.min(value).alias("minimum"), F.max(value).alias("maximum"),
        F.sum(exact).cast("decimal(38,2)").alias("total"),
        F.hll_sketch_agg((exact * 100).cast("long"), DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_double(value, QUANTILE_ITEMS).alias("quantiles"),
    )


def store_profiles(events: DataFrame, path: str) -> None:
    """Store the profile of every date in ``events``, replacing those dates' earlier profiles and no others.

    ``events`` must hold all events of the dates it has.  Events without a time belong to no date.
    """
    dated = events.where(F.col(spec.EVENT_TIME).isNotNull())
    days = dated.groupBy(F.to_date(spec.EVENT_TIME).alias(DATE)).agg(F.array(*[_profile(c) for c in COLUMNS]).alias("profiles"))
    rows = days.select(DATE, F.inline("profiles"))
    rows.repartition(DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path)


def profile_range(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """The profile of all events from ``first`` to ``last``, both included, from the stored days alone."""
    merged = spark.read.parquet(path).where(F.col(DATE).between(F.lit(first), F.lit(last))).groupBy("column_name").agg(
        F.sum("non_null").alias("n"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"), F.sum("total").alias("total"),
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("quantiles").alias("quantiles"))
    names = spark.createDataFrame([(c,) for c in COLUMNS], "column_name string")
    some = F.col("n") > 0
    return names.join(merged, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("non_null"), "minimum", "maximum",
        F.when(some, F.col("total").cast("double") / F.col("n")).alias("mean"),
        F.coalesce(F.when(some, F.hll_sketch_estimate("distinct")), F.lit(0)).alias("distinct_approx"),
        *[F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))).alias(f"p{int(q * 100)}") for q in (0.1, 0.5, 0.9)],
    )
