"""Reports over the customer extract, RAW and the prediction table.

Each report is one grouped aggregate (partial aggregation first, so hot
groups are combined before the shuffle), sometimes followed by a join of two
already-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import decoding as dec
from churnlake.functions import encoding as enc
from churnlake.operators.state import FeatureState
from churnlake.plans.gold import category_exprs

SEGMENT_DIMENSIONS = ["contract", "offer", "internet_type", "payment_method"]


def _p1() -> F.Column:
    p = F.col("churn_probability_class_1").cast("double")
    return F.when(p.isNotNull() & ~F.isnan(p), p)


def churned() -> F.Column:
    return enc.col(spec.LABEL_SOURCE) == F.lit(spec.CHURNED)


def churn_rate_by_segment(customers: DataFrame) -> DataFrame:
    """Rows, churned rows and churn rate per value of each segment dimension."""
    stacked = customers.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), enc.col(d).alias("value"),
                                     churned().alias("churned")) for d in SEGMENT_DIMENSIONS])).alias("s")
    ).select("s.*")
    return stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churned")).alias("churned")
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def churn_rate_by_city(customers: DataFrame) -> DataFrame:
    """Customers, distinct ids, churn and revenue per city.

    Distinct ids are counted by first reducing to (city, customer_id), so a
    city holding a large share of rows is still combined map-side.
    """
    per_id = customers.groupBy("city", spec.CUSTOMER_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(churned()).alias("churned"),
        F.sum(F.col("total_revenue").cast("double")).alias("revenue"),
        F.sum(F.col("latitude")).alias("lat_sum"),
        F.count(F.col("latitude")).alias("lat_n"),
        F.sum(F.col("longitude")).alias("lon_sum"),
        F.count(F.col("longitude")).alias("lon_n"),
    )
    return per_id.groupBy("city").agg(
        F.sum("rows").alias("customers"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("churned").alias("churned"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("latitude"),
        (F.sum("lon_sum") / F.sum("lon_n")).alias("longitude"),
    ).select(
        "city", "customers", "distinct_ids", "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"), "total_revenue", "latitude", "longitude",
    )


def churn_reason_breakdown(customers: DataFrame) -> DataFrame:
    """Churned rows per (category, reason) with shares of the category and of all churned."""
    churned_rows = customers.where(churned())
    pairs = churned_rows.groupBy("churn_category", "churn_reason").agg(F.count(F.lit(1)).alias("customers"))
    per_category = pairs.groupBy(F.col("churn_category").alias("_cat")).agg(F.sum("customers").alias("cat_rows"))
    total = churned_rows.count()
    joined = pairs.join(per_category, F.col("churn_category").eqNullSafe(F.col("_cat")))
    return joined.select(
        "churn_category", "churn_reason", "customers",
        (F.col("customers") / F.col("cat_rows")).alias("share_of_category"),
        (F.col("customers") / F.lit(float(max(total, 1)))).alias("share_of_churned"),
    )


def tenure_cohort() -> Column:
    """The year of a customer's tenure, from 1; 0 for unknown or out-of-range tenure."""
    t = F.col("tenure_in_months")
    return F.when((t >= 1) & (t <= 72), F.ceil(t / F.lit(12.0))).otherwise(F.lit(0)).cast("int")


def tenure_cohort_churn(customers: DataFrame) -> DataFrame:
    """Churn and revenue per yearly tenure cohort (0 for unknown or out-of-range tenure)."""
    return customers.groupBy(tenure_cohort().alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned()).alias("churned"),
        F.count_if(enc.col(spec.LABEL_SOURCE) == F.lit("Joined")).alias("joined"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_total_revenue"),
    ).select("cohort", "customers", "churned", "joined",
             (F.col("churned") / F.col("customers")).alias("churn_rate"), "avg_total_revenue")


def revenue_at_risk(scored: DataFrame, state: FeatureState) -> DataFrame:
    """Expected churners and monthly revenue at risk per decoded contract."""
    contract = category_exprs(scored, state)["contract"]
    ms = state.stat("monthly_charge")
    charge = dec.inverse_value(F.col(ms.output_column), ms.mean, ms.std, ms.transform)
    return scored.groupBy(contract.alias("contract")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(_p1()), F.lit(0.0)).alias("expected_churners"),
        F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"),
        F.coalesce(F.sum(_p1() * charge), F.lit(0.0)).alias("revenue_at_risk"),
    )


def risk_band_distribution(scored: DataFrame) -> DataFrame:
    """Events per tenth of churn probability, every band present."""
    p = _p1()
    band = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    counted = scored.where(p.isNotNull())
    per_band = counted.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"),
        F.avg(p).alias("mean_probability"),
    )
    bands = scored.sparkSession.range(10).select(F.col("id").cast("int").alias("band"))
    total = F.sum("events").over(Window.partitionBy(F.lit(0)))
    return bands.join(F.broadcast(per_band), "band", "left").select(
        "band",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("predicted_churners", F.lit(0)).cast("long").alias("predicted_churners"),
        "mean_probability",
    ).withColumn("share", F.col("events") / F.when(total > 0, total))


def top_risk_events(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k events with the highest churn probability (ties by event_id)."""
    p = _p1()
    top = (scored.where(p.isNotNull())
           .select("event_id", "uploaded_date", p.alias("churn_probability_class_1"))
           .orderBy(F.col("churn_probability_class_1").desc(), F.col("event_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("churn_probability_class_1").desc(), F.col("event_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_id", "uploaded_date",
                      "churn_probability_class_1")


def predicted_churn_by_day(scored: DataFrame) -> DataFrame:
    """Scored events and predicted churners per UTC event date."""
    return scored.groupBy(F.to_date("uploaded_date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"),
        F.avg(_p1()).alias("mean_probability"),
    ).select("event_date", "events", "predicted_churners",
             (F.col("predicted_churners") / F.col("events")).alias("churn_share"), "mean_probability")


def gold_segment_summary(scored: DataFrame, state: FeatureState) -> DataFrame:
    """Predicted churn share and mean churn percentage per decoded contract and payment method."""
    cats = category_exprs(scored, state)
    return scored.groupBy(cats["contract"].alias("contract"), cats["payment_method"].alias("payment_method")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"),
        F.avg(_p1() * 100).alias("mean_churn_percent"),
    ).select("contract", "payment_method", "events", "predicted_churners",
             (F.col("predicted_churners") / F.col("events")).alias("churn_share"), "mean_churn_percent")


DASHBOARD_DIMENSIONS = ["contract", "payment_method", "internet_type", "offer", "gender", "paperless_billing"]


def dashboard_tiles(gold_rows: DataFrame) -> DataFrame:
    """The churn dashboards over GOLD as one long table of tiles.

    One row per (dashboard, value): 'overall', one dashboard per decoded
    attribute in DASHBOARD_DIMENSIONS, 'event_date' (day of the event) and
    'risk_band' (tenth of churn percentage).  Each tile has events, predicted
    churners, their share, the mean churn percentage and the monthly charge
    of predicted churners.  All dashboards come from one scan and one grouped
    aggregate over (dashboard, value) pairs.
    """
    pct = F.col("churn_probability")
    band = F.when(pct.isNull() | F.isnan(pct), F.lit(None)).otherwise(
        F.least(F.floor(pct / 10), F.lit(9)).cast("string"))
    pairs = [F.struct(F.lit("overall").alias("dashboard"), F.lit("all").alias("value"))]
    pairs += [F.struct(F.lit(d).alias("dashboard"), F.col(d).cast("string").alias("value")) for d in DASHBOARD_DIMENSIONS]
    pairs.append(F.struct(F.lit("event_date").alias("dashboard"), F.to_date("event_timestamp").cast("string").alias("value")))
    pairs.append(F.struct(F.lit("risk_band").alias("dashboard"), band.alias("value")))
    churner = F.col("churn_prediction") == F.lit("Yes")
    stacked = gold_rows.select(F.explode(F.array(*pairs)).alias("t"), "churn_prediction", "churn_probability",
                               "monthly_charge")
    return stacked.groupBy("t.dashboard", "t.value").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(churner).alias("predicted_churners"),
        F.avg(F.when(~F.isnan(pct), pct)).alias("mean_churn_percent"),
        F.coalesce(F.sum(F.when(churner, F.col("monthly_charge"))), F.lit(0.0)).alias("churner_monthly_charge"),
    ).select("dashboard", "value", "events", "predicted_churners",
             (F.col("predicted_churners") / F.col("events")).alias("churn_share"),
             "mean_churn_percent", "churner_monthly_charge")


def score_calibration(scored: DataFrame, raw: DataFrame) -> DataFrame:
    """Observed churn against stored probability per tenth of probability.

    Events whose status is known (joined to RAW by event_id) are grouped by
    band; a well calibrated model has observed_rate close to mean_probability.
    """
    p = _p1()
    joined = scored.select("event_id", p.alias("p")).where(F.col("p").isNotNull()).join(
        raw.select(spec.EVENT_ID, spec.LABEL_SOURCE), "event_id")
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("p").alias("mean_probability"),
        F.avg(F.coalesce(churned(), F.lit(False)).cast("double")).alias("observed_rate"),
    ).withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))


def feature_drift(raw: DataFrame, state: FeatureState) -> DataFrame:
    """How well the saved scaling fits RAW: per scaled feature, the mean and
    deviation of its z-scores (0 and 1 when it fits) and the share beyond 3."""
    feats = state.transform(raw)
    aggs = []
    for s in state.ordered_stats():
        z = F.col(s.output_column)
        aggs.append(F.struct(
            F.lit(s.feature).alias("feature"), F.lit(s.output_column).alias("output_column"),
            F.count(z).alias("rows"), F.avg(z).alias("mean_z"), F.stddev_pop(z).alias("std_z"),
            F.avg((F.abs(z) > 3).cast("double")).alias("share_beyond_3"),
        ))
    return feats.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def audit_features(raw: DataFrame, scored: DataFrame, state: FeatureState, tolerance: float = 1e-6) -> DataFrame:
    """Per feature, how many stored values differ from what their RAW events give under the saved state.

    Only events found in both tables count; without any, shares and differences are NULL.
    The tables are merged: their compressed files look small enough to be sent to every
    executor long after the rows are not.
    """
    names = state.feature_columns()
    expected = state.transform(raw, before=[spec.EVENT_ID]).toDF(spec.EVENT_ID, *[f"_expected_{i}" for i in range(len(names))])
    pairs = scored.select(spec.EVENT_ID, *[enc.col(name) for name in names]).join(expected.hint("merge"), spec.EVENT_ID)
    found = []
    for i, name in enumerate(names):
        gap = F.abs(enc.col(name).cast("double") - F.col(f"_expected_{i}").cast("double"))
        found.append(F.struct(F.lit(name).alias("feature"), F.count_if(gap > tolerance).alias("mismatches"), F.max(F.when(gap > tolerance, gap)).alias("largest")))
    each = pairs.agg(F.count("*").alias("pairs"), F.array(*found).alias("_all")).select("pairs", F.explode("_all").alias("_one")).select("pairs", "_one.*")
    return each.select("feature", "pairs", "mismatches", F.try_divide("mismatches", "pairs").alias("mismatch_share"),
                       F.when(F.col("pairs") > 0, F.coalesce("largest", F.lit(0.0))).alias("max_difference"))
