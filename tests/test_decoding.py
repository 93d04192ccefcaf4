"""Decoding edge cases and the encode-then-decode law."""

from pyspark.sql import functions as F

from churnlake.functions import decoding as dec
from churnlake.operators.state import FeatureState
from churnlake.plans import gold, jobs


def test_decode_group_rules(spark):
    # Made-up indicator rows: all zero, two set, a missing-level winner, NULL skipped.
    df = spark.createDataFrame([(0, 0, 0), (1, 1, 0), (0, 0, 1), (None, 1, 0)], "a int, b int, n int")
    group = [(F.col("a"), "A"), (F.col("b"), "B"), (F.col("n"), None)]
    got = [r[0] for r in df.select(dec.decode_group(group)).collect()]
    assert got == [None, "A", None, "B"]
    first = [r[0] for r in df.select(dec.decode_group(group, on_empty="first")).collect()]
    assert first == ["A", "A", "nan", "B"]
    absent = df.select(dec.decode_group([(None, "A")]).alias("x")).collect()
    assert all(r["x"] is None for r in absent)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.001,)], "x double")
    assert [r[0] for r in df.select(dec.round_half_even(F.col("x"), 2)).collect()] == [0.12, 0.14, 2.68, 0.0]


def test_clean_events_decode_back_to_their_values(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/customer_events_raw.parquet")
    state = jobs._saved_state(spark, sf001)
    feats = state.transform(raw, before=["event_id"], after=[F.col("event_timestamp").alias("uploaded_date")])
    scored = feats.withColumns({"row_id": F.col("event_id"), "churn_prediction": F.lit(1),
                                "churn_probability_class_0": F.lit(0.25), "churn_probability_class_1": F.lit(0.75)})
    g = gold.build_gold(scored, state, __import__("datetime").datetime(2025, 3, 1))
    levels = {c: [lv.level for lv in state.levels_of(c) if lv.level is not None] for c in ["offer", "contract"]}
    clean = raw.where(F.col("gender").isin("Male", "Female") & F.col("married").isin("Yes", "No")
                      & F.col("contract").isin(levels["contract"]) & F.col("monthly_charge").isNotNull()
                      & (F.col("monthly_charge") >= 0) & F.col("age").isNotNull())
    joined = clean.alias("r").join(g.alias("g"), "event_id")
    bad = joined.where(
        (F.col("r.gender") != F.col("g.gender")) | (F.col("r.married") != F.col("g.married"))
        | (F.col("r.contract") != F.col("g.contract"))
        | (F.abs(F.col("r.monthly_charge").cast("double") - F.col("g.monthly_charge")) > 0.006)
        | (F.abs(F.col("r.age").cast("double") - F.col("g.age")) > 0.006)
        | ~F.col("r.offer").eqNullSafe(F.col("g.offer")) & F.col("r.offer").isin(levels["offer"])
    )
    assert joined.count() > 0 and bad.count() == 0
    assert g.select(F.max(F.abs(F.col("churn_probability_class_0") + F.col("churn_probability_class_1") - 100))).first()[0] < 0.011


def test_reference_variant_labels(spark, sf001):
    out = jobs.gold_reference_variant(spark, sf001)
    scored = spark.read.parquet(f"{sf001}/scored_events.parquet")
    pair = out.join(scored.select(F.col("row_id").cast("string").alias("row_id"), F.col("gender").alias("code")), "row_id")
    assert pair.where("(code = 1 AND gender <> 'Female') OR (code = 0 AND gender <> 'Male')").count() == 0
    assert set(out.columns) >= {"monthly_charge", "churn_probability", "uploaded_date"}
    assert "age" not in out.columns and "event_id" not in out.columns
