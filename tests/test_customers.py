"""One row per customer, survival curves, segments and the audit of stored features."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from churnlake import spec
from churnlake.plans import customers, jobs, reports


def test_master_matches_a_row_by_row_version(spark, odd):
    rows = [r.asDict() for r in spark.read.parquet(f"{odd}/telecom_customers.parquet").collect()]
    allowed = {c: [spec.FLAG_POSITIVE[c], spec.FLAG_NEGATIVE[c]] for c in spec.FLAGS} | {spec.LABEL_SOURCE: spec.STATUS_VALUES}
    for r in spark.read.parquet(f"{odd}/category_levels.parquet").where("level is not null").collect():
        allowed.setdefault(r["column_name"], []).append(r["level"])
    for row in rows:
        for name, value in row.items():
            if isinstance(value, str) and name != spec.CUSTOMER_ID:
                value = value.strip(" ")
                value = None if value in ("None", "NA", "") else value
                row[name] = next((a for a in allowed.get(name, []) if value and a.lower() == value.lower()), value)
    spellings = defaultdict(Counter)
    for row in rows:
        if row["city"] is not None:
            spellings[row["city"].lower()][row["city"]] += 1
    groups = defaultdict(list)
    for row in rows:
        if row["city"] is not None:
            row["city"] = min(spellings[row["city"].lower()].items(), key=lambda x: (-x[1], x[0]))[0]
        groups[row[spec.CUSTOMER_ID]].append(row)

    def rank(row):
        return [(v is not None, v if v is not None else 0) for v in (row["tenure_in_months"], *row.values())]

    want = {k: max(g, key=rank) | {"source_rows": len(g)} for k, g in groups.items()}
    got = jobs.build_customer_master(spark, odd).collect()
    assert len(got) == len(want)
    assert all(r.asDict() == want[r[spec.CUSTOMER_ID]] for r in got)


def test_survival_counts_active_customers_as_at_risk(spark):
    rows = [("A", 1, "Churned"), ("A", 2, "Stayed"), ("A", 3, "Churned"), ("A", 3, None), (None, 5, "Churned"), ("A", None, "Churned")]
    master = spark.createDataFrame(rows, "contract string, tenure_in_months int, customer_status string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in customers.survival_curves(master).collect()}
    assert got == {("A", 1): (4, 1, 0.75), ("A", 2): (3, 0, 0.75), ("A", 3): (2, 1, 0.375), (None, 5): (1, 1, 0.0)}


def test_segments_hold_every_customer_once(spark, sf0001):
    got = jobs.segment_customers(spark, sf0001)
    rows = got.collect()
    assert len({r["customer_id"] for r in rows}) == len(rows) == jobs.build_customer_master(spark, sf0001).count()
    sizes = Counter(r["segment"] for r in rows)
    assert sorted(sizes) == list(range(5))
    assert all(r["segment_customers"] == sizes[r["segment"]] and 0 <= r["segment_churn_rate"] <= 1 for r in rows)


def test_audit_finds_only_changed_features(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/customer_events_raw.parquet")
    state = jobs._saved_state(spark, sf0001)
    stored = state.transform(raw, before=["event_id"])
    changed = stored.withColumn("age_scaled", F.col("age_scaled") + F.when(F.col("event_id") == raw.first()["event_id"], 2.0).otherwise(0.0))
    got = {r["feature"]: r for r in reports.audit_features(raw, changed, state).collect()}
    assert len(got) == 42 and all(r["pairs"] == raw.count() for r in got.values())
    assert {f: r["mismatches"] for f, r in got.items() if r["mismatches"]} == {"age_scaled": 1}
    assert abs(got["age_scaled"]["max_difference"] - 2) < 1e-9 and got["gender"]["max_difference"] == 0
    empty = reports.audit_features(raw.limit(0), stored, state).collect()
    assert all(r["pairs"] == 0 and r["mismatch_share"] is None and r["max_difference"] is None for r in empty)


def test_audit_sends_no_large_table_to_every_executor(spark, sf0001, capsys):
    raw, scored = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("customer_events_raw", "scored_events"))
    reports.audit_features(raw, scored, jobs._saved_state(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_segments_hold_a_bounded_number_of_vectors_in_a_task(spark, sf0001, monkeypatch):
    master = jobs.build_customer_master(spark, sf0001).coalesce(1)
    monkeypatch.setattr(customers, "VECTORS_PER_TASK", 20)
    dealt, fit = [], customers.KMeans.fit
    monkeypatch.setattr(customers.KMeans, "fit", lambda self, points: dealt.append(points.rdd.getNumPartitions()) or fit(self, points))
    assert customers.segments(master, jobs._levels(spark, sf0001)).count() == master.count()
    assert dealt == [-(-master.count() // 20)]
