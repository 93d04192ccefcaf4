"""Laws of the jobs whose results are approximate or not fixed."""

import json
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.plans import jobs


def test_approx_distinct_customers_within_bound(spark, odd):
    got = {r["city"]: (r["rows"], r["customers_approx"]) for r in jobs.approx_distinct_customers(spark, odd).collect()}
    exact = spark.read.parquet(f"{odd}/telecom_customers.parquet").groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("ids")).collect()
    for r in exact:
        rows, approx = got[r["city"]]
        assert rows == r["rows"] and abs(approx - r["ids"]) <= 0.05 * r["ids"] + 2


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    # Within 1% of n; groups under 100 rows cannot do better than one rank.
    return hi >= lo and any(abs(r - q * n) <= max(0.01 * n, 1.0) for r in range(lo, hi + 1))


def test_approx_quantiles_and_medians_within_rank_error(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/customer_events_raw.parquet")
    values = {}
    for r in raw.select("contract", "monthly_charge").where("monthly_charge IS NOT NULL").collect():
        values.setdefault(r["contract"], []).append(float(r["monthly_charge"]))
    for r in jobs.approx_charge_quantiles(spark, sf001).collect():
        vals = values.get(r["contract"], [])
        assert r["n"] == len(vals)
        if vals:
            assert _rank_ok(vals, float(r["value"]), r["q"])
    cols = {r["column_name"]: r for r in jobs.column_medians_approx(spark, sf001).collect()}
    for c in ["age", "monthly_charge", "total_revenue"]:
        vals = [float(x[0]) for x in raw.select(c).where(F.col(c).isNotNull()).collect()]
        assert cols[c]["non_null"] == len(vals) and _rank_ok(vals, cols[c]["median_approx"], 0.5)


def test_synthetic_events_are_json_with_all_keys(spark, sf0001):
    rows = jobs.produce_synthetic_events(spark, sf0001).limit(50).collect()
    keys = set(spec.DISPLAY_NAMES.values()) | {spec.TIMESTAMP_KEY}
    for r in rows:
        obj = json.loads(r["value"])
        assert set(obj) == keys
        assert obj["Age"] is None or isinstance(obj["Age"], int)


def test_dashboards_and_variant(spark, odd):
    tiles = {(r["dashboard"], r["value"]): r for r in jobs.gold_dashboard_queries(spark, odd).collect()}
    total = spark.read.parquet(f"{odd}/scored_events.parquet").count()
    assert tiles[("overall", "all")]["events"] == total
    assert sum(r["events"] for (d, _), r in tiles.items() if d == "contract") == total
    variant = jobs.transform_reference_variant(spark, odd)
    nan_cols = [c for c in variant.columns if c.endswith("_nan")]
    assert nan_cols and variant.where(F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in nan_cols]) > 0).count() == 0
    assert variant.count() == spark.read.parquet(f"{odd}/customer_events_raw.parquet").count()
