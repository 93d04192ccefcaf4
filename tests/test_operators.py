"""Ordered operators, sampling, ranking and AUC against brute-force versions."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F
from churnlake.operators.profile import column_medians_exact
from churnlake.operators.sequence import dense_row_numbers, prior_max, ranks_within, sum_before


def _skewed_events(spark, n=3000):
    base = datetime(2025, 2, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(1, n + 1):
        if i % 3 == 0:
            ts = base  # a third of all rows share one time
        elif i % 97 == 0:
            ts = None
        else:
            ts = base + timedelta(seconds=(i * 7919) % 100000)
        rows.append((i, ts))
    return spark.createDataFrame(rows, "event_id long, event_timestamp timestamp")


def test_dense_row_numbers_match_a_global_row_number(spark):
    df = _skewed_events(spark)
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("event_id").asc()]
    got = {r["event_id"]: r["row_id"] for r in dense_row_numbers(df, order, start=5, buckets=7).collect()}
    want = {r["event_id"]: r["rn"] for r in df.select("event_id", (F.row_number().over(Window.orderBy(*order)) + 4).alias("rn")).collect()}
    assert got == want


def test_prior_max_matches_a_running_window(spark):
    df = _skewed_events(spark)
    got = {r["event_id"]: r["prior_max"] for r in prior_max(df, "event_id", "event_timestamp", buckets=5).collect()}
    w = Window.orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["event_id"]: r["m"] for r in df.select("event_id", F.max("event_timestamp").over(w).alias("m")).collect()}
    assert got == want


def test_ranks_within_and_sum_before(spark):
    df = _skewed_events(spark).withColumn("g", (F.col("event_id") % 4 == 0).cast("int")).withColumn("v", F.col("event_id") % 10)
    order = [F.col("event_id").asc()]
    got = {r["event_id"]: r["rank"] for r in ranks_within(df, "g", order, buckets=6).collect()}
    want = {r["event_id"]: r["rk"] for r in df.select("event_id", F.row_number().over(Window.partitionBy("g").orderBy("event_id")).alias("rk")).collect()}
    assert got == want
    sums = {r["event_id"]: r["before"] for r in sum_before(df, order, "v", "before", buckets=6).collect()}
    w = Window.orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    want2 = {r["event_id"]: r["s"] or 0 for r in df.select("event_id", F.sum("v").over(w).alias("s")).collect()}
    assert sums == want2


def test_more_ranges_than_asked_for_change_no_result(spark, monkeypatch):
    df = spark.range(1, 101).withColumn("v", F.col("id") % 10)
    deal = type(df).repartitionByRange
    monkeypatch.setattr(type(df), "repartitionByRange", lambda self, n, *keys: deal(self, n + 4, *keys))
    order = [F.col("id").asc()]
    assert all(r["row_id"] == r["id"] for r in dense_row_numbers(df, order, start=1, buckets=2).collect())
    assert all(r["prior_max"] == (r["id"] - 1 or None) for r in prior_max(df.withColumn("w", F.col("id")), "id", "w", buckets=2).collect())
    assert all(r["before"] == sum(i % 10 for i in range(r["id"])) for r in sum_before(df, order, "v", "before", buckets=2).collect())


def test_ranks_within_number_null_groups_too(spark):
    df = spark.range(500).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 5 % 2).alias("g"))
    got = {r["id"]: r["rank"] for r in ranks_within(df, "g", [F.col("id").asc()], buckets=7).collect()}
    want = {r["id"]: r["rk"] for r in df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("id")).alias("rk")).collect()}
    assert got == want


def test_exact_medians_of_even_odd_and_missing_values(spark):
    df = spark.createDataFrame([(20, 1.0, None), (30, 1.0, None), (40, 1.0, None), (60, None, None), (None, None, None)], "a int, b double, c int")
    got = {r["column_name"]: tuple(r)[1:] for r in column_medians_exact(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (4, 30.0, 35.0), "b": (3, 1.0, 1.0), "c": (0, None, None)}
