"""Progress marks and arrival order of RAW.

Incremental jobs keep rows strictly newer than the target's high-water mark.
Late rows (event time at or before an earlier row's) are what that rule
misses; ``late_events`` finds them with a distributed running maximum over
arrival order (event_id), never a single-task window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.operators.sequence import dense_row_numbers, prior_max
from churnlake.sources.tables import table_exists


def mark_summary(df: DataFrame, ts: str = spec.EVENT_TIME) -> DataFrame:
    """One row: rows, rows with NULL time, and the latest non-NULL time."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ts).isNull()).alias("null_times"),
        F.max(ts).alias("mark"),
    )


def high_water_mark(spark: SparkSession, path: str, ts: str) -> datetime | None:
    """Latest time in the table at ``path``; None when absent or empty."""
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(ts).alias("m")).collect()[0]["m"]


def after_mark(df: DataFrame, mark, ts: str = spec.EVENT_TIME, granularity: str = "exact") -> DataFrame:
    """Rows strictly newer than the mark, or than the mark cut to its UTC day."""
    m = F.lit(mark).cast("timestamp")
    if granularity == "day":
        m = F.date_trunc("day", m)
    elif granularity != "exact":
        raise ValueError(granularity)
    return df.where(F.col(ts) > m)


def event_row_ids(df: DataFrame, start: int = 0) -> DataFrame:
    """Dense row ids in event-time order (NULL last), then event_id."""
    order = [F.col(spec.EVENT_TIME).asc_nulls_last(), F.col(spec.EVENT_ID).asc()]
    return dense_row_numbers(df, order, start=start, name="row_id")


def with_prior_max(df: DataFrame) -> DataFrame:
    """Adds prior_max: the latest event time among rows with a smaller event_id."""
    return prior_max(df, spec.EVENT_ID, spec.EVENT_TIME, name="prior_max")


def late_events(raw: DataFrame) -> DataFrame:
    """Events a strict newer-than-mark load would skip, with how far behind they are."""
    ts = F.col(spec.EVENT_TIME)
    pm = F.col("prior_max")
    lag = (F.unix_micros(pm) - F.unix_micros(ts)) / F.lit(1e6)
    return with_prior_max(raw.select(spec.EVENT_ID, spec.EVENT_TIME)).where(
        pm.isNotNull() & (ts.isNull() | (ts <= pm))
    ).select(spec.EVENT_ID, spec.EVENT_TIME, "prior_max", lag.alias("lag_seconds"))


def daily_profile(raw: DataFrame) -> DataFrame:
    """Volume, churn share, mean charge and late arrivals per UTC event date."""
    base = raw.select(spec.EVENT_ID, spec.EVENT_TIME, spec.LABEL_SOURCE, "monthly_charge")
    flagged = with_prior_max(base).where(F.col(spec.EVENT_TIME).isNotNull())
    late = F.col("prior_max").isNotNull() & (F.col(spec.EVENT_TIME) < F.col("prior_max"))
    return flagged.groupBy(F.to_date(spec.EVENT_TIME).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col(spec.LABEL_SOURCE) == F.lit(spec.CHURNED)).alias("churned"),
        F.avg(F.col("monthly_charge").cast("double")).alias("avg_monthly_charge"),
        F.count_if(late).alias("late_arrivals"),
    ).select("event_date", "events", "churned", (F.col("churned") / F.col("events")).alias("churn_share"),
             "avg_monthly_charge", "late_arrivals")
