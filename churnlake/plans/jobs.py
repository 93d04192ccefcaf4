"""One callable per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the project's tables as Parquet
(``telecom_customers``, ``customer_events_raw``, ``event_messages``,
``scored_events``, ``feature_stats``, ``category_levels``).  Jobs that write
tables put them in the session workspace (see ``churnlake.session``) and
return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import decoding as dec
from churnlake.functions import encoding as enc
from churnlake.functions import vectors as vec
from churnlake.operators import duplicates as dup
from churnlake.operators import evaluation
from churnlake.operators import profile as prof
from churnlake.operators import sampling, synthesis
from churnlake.operators.state import FeatureState, Level
from churnlake.plans import customers as cust
from churnlake.plans import daily_profiles, explain
from churnlake.plans import features as feat
from churnlake.plans import gold
from churnlake.plans import incremental as inc
from churnlake.plans import ingest as ing
from churnlake.plans import model as mdl
from churnlake.plans import replay
from churnlake.plans import reports as rep
from churnlake.plans import retention, unknown_fields, variant
from churnlake.session import ensure_utc, workspace_path
from churnlake.sources import sinks
from churnlake.sources import tables as tb
from churnlake.sources import topic
from churnlake.streaming import features as stream_features
from churnlake.streaming import ingest as stream_ingest
from churnlake.streaming import monitor
from churnlake.streaming import scoring as stream_scoring

# Progress marks used by the incremental jobs when run on the sample tables.
FEATURE_MARK = datetime(2025, 2, 15, 0, 0, 0, tzinfo=timezone.utc)
EVENT_MARK = datetime(2025, 2, 15, 13, 45, 0, tzinfo=timezone.utc)
PROFILE_DATES = (date(2025, 2, 8), date(2025, 2, 21))


def _levels(spark: SparkSession, data_dir: str):
    return FeatureState.from_frames(tb.read_table(spark, data_dir, tb.CATEGORY_LEVELS)).levels


def _saved_state(spark: SparkSession, data_dir: str) -> FeatureState:
    return FeatureState.from_frames(
        tb.read_table(spark, data_dir, tb.CATEGORY_LEVELS), tb.read_table(spark, data_dir, tb.FEATURE_STATS)
    )


def _dir_key(data_dir: str) -> str:
    """A folder name of its own for every data path."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace_path(spark, "tables", _dir_key(data_dir), name)


# --------------------------------------------------------------------- features
def transform_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RAW event as a feature row, statistics fitted on the same rows;
    written to the feature table."""
    ensure_utc(spark)
    raw = tb.read_table(spark, data_dir, tb.RAW)
    out = feat.transform_raw(raw, _levels(spark, data_dir))
    path = _out(spark, data_dir, "transformed")
    sinks.overwrite_table(out, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ encoding steps
def encode_binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 yes/no attributes of each RAW event as exact-match 0/1 codes."""
    raw = tb.read_table(spark, data_dir, tb.RAW)
    codes = enc.flag_codes()
    return raw.select(enc.col(spec.EVENT_ID), *[codes[f].alias(f) for f in spec.FLAGS])


def derive_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the status is exactly 'Churned', else 0."""
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.LABEL_SOURCE])
    return raw.select(spec.EVENT_ID, enc.churn_label(enc.col(spec.LABEL_SOURCE)).alias("churn"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categories as indicator columns of the saved vocabulary."""
    levels = _levels(spark, data_dir)
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID] + spec.CATEGORIES)
    return raw.select(
        spec.EVENT_ID, *[enc.indicator(enc.col(lv.column_name), lv.level).alias(lv.indicator) for lv in levels]
    )


def prepare_log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight amounts cleaned (NULL or negative to 0) and their ln(1 + x)."""
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID] + spec.AMOUNTS)
    return raw.select(
        spec.EVENT_ID,
        *[enc.clean_amount(enc.col(a)).alias(a) for a in spec.AMOUNTS],
        *[enc.log_amount(enc.col(a)).alias(f"{a}_log") for a in spec.AMOUNTS],
    )


def impute_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, referrals and tenure with NULLs replaced by the saved medians."""
    medians = _saved_state(spark, data_dir).medians()
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID] + spec.PLAIN_NUMERICS)
    return raw.select(spec.EVENT_ID, *[enc.impute(enc.col(n), medians.get(n)).alias(n) for n in spec.PLAIN_NUMERICS])


STANDARDIZED = ["age", "tenure_in_months", "monthly_charge"]


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of age, tenure and monthly charge with the input's mean and sample deviation."""
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID] + STANDARDIZED)
    moments = raw.agg(
        *[x for c in STANDARDIZED for x in (F.avg(enc.col(c).cast("double")).alias(f"m_{c}"),
                                            F.stddev_samp(enc.col(c).cast("double")).alias(f"s_{c}"))]
    ).collect()[0]
    return raw.select(
        spec.EVENT_ID,
        *[enc.zscore(enc.col(c), moments[f"m_{c}"], moments[f"s_{c}"]).alias(f"{c}_z") for c in STANDARDIZED],
    )


# ------------------------------------------------------------------ profiling
PROFILED_NUMERICS = ["age", "number_of_dependents", "number_of_referrals", "tenure_in_months",
                     "monthly_charge", "total_charges", "total_revenue", "avg_monthly_gb_download"]


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary of the four category columns of RAW, NULL last, with row counts."""
    raw = tb.read_table(spark, data_dir, tb.RAW, spec.CATEGORIES)
    return prof.category_vocabulary(raw, spec.CATEGORIES)


def column_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and interpolated medians of the numeric RAW columns."""
    return prof.column_medians_exact(tb.read_table(spark, data_dir, tb.RAW, PROFILED_NUMERICS), PROFILED_NUMERICS)


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate medians of the numeric RAW columns."""
    return prof.column_medians_approx(tb.read_table(spark, data_dir, tb.RAW, PROFILED_NUMERICS), PROFILED_NUMERICS)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample and population deviations of the numeric RAW columns."""
    return prof.column_moments(tb.read_table(spark, data_dir, tb.RAW, PROFILED_NUMERICS), PROFILED_NUMERICS)


def read_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 profile columns of the extract with missing-value tokens as NULL."""
    return tb.read_customer_extract(tb.read_table(spark, data_dir, tb.CUSTOMERS))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every value of every profile column of the extract."""
    extract = tb.read_customer_extract(tb.read_table(spark, data_dir, tb.CUSTOMERS))
    return prof.value_frequencies(extract, spec.ATTRIBUTE_NAMES)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each column of the extract spells missing data."""
    return prof.missing_value_profile(tb.read_table(spark, data_dir, tb.CUSTOMERS))


def _allowed_values(levels: list[Level]) -> dict[str, list[str]]:
    return prof.allowed_values(
        {c: [lv.level for lv in levels if lv.column_name == c and lv.level is not None] for c in spec.CATEGORIES}
    )


def flag_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, category and status values the exact-match encoders turn into 0."""
    allowed = _allowed_values(_levels(spark, data_dir))
    cols = list(allowed)
    customers = tb.clean_missing_text(tb.read_table(spark, data_dir, tb.CUSTOMERS, cols), spec.TRAINING_MISSING_TOKENS)
    raw = tb.read_table(spark, data_dir, tb.RAW, cols)
    parts = [prof.value_anomalies(customers, allowed).select(F.lit(tb.CUSTOMERS).alias("table_name"), "*"),
             prof.value_anomalies(raw, allowed).select(F.lit(tb.RAW).alias("table_name"), "*")]
    return parts[0].unionByName(parts[1])


def marginal_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value shares of the text attributes in RAW against the extract."""
    cols = spec.TEXT_COLUMNS
    customers = tb.clean_missing_text(tb.read_table(spark, data_dir, tb.CUSTOMERS, cols), spec.TRAINING_MISSING_TOKENS)
    raw = tb.read_table(spark, data_dir, tb.RAW, cols)
    return prof.share_difference(customers, raw, cols)


# ----------------------------------------------------------------- decoding
def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.SCORED)


def decode_one_hot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator group of the prediction table collapsed to its category."""
    state = _saved_state(spark, data_dir)
    scored = _scored(spark, data_dir)
    cats = gold.category_exprs(scored, state)
    return scored.select("event_id", *[cats[c].alias(c) for c in spec.CATEGORIES])


def inverse_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts, age, referrals and tenure restored to their units."""
    state = _saved_state(spark, data_dir)
    scored = _scored(spark, data_dir)
    restored = gold.restored_exprs(scored, state)
    return scored.select("event_id", *[e.alias(name) for name, e in restored.items()])


def decode_flag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag codes and the predicted class as labels."""
    scored = _scored(spark, data_dir)
    flags = gold.flag_label_exprs(scored)
    return scored.select(
        "event_id", *[flags[f].alias(f) for f in spec.FLAGS],
        dec.label(F.col("churn_prediction"), gold.PREDICTION_LABELS).alias("churn_prediction"),
    )


def probability_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities as percentages with two decimals."""
    pct = gold.percent_exprs()
    return _scored(spark, data_dir).select("event_id", *[e.alias(n) for n, e in pct.items()])


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction table decoded into GOLD, which is overwritten."""
    ensure_utc(spark)
    out = gold.build_gold(_scored(spark, data_dir), _saved_state(spark, data_dir), datetime.now(timezone.utc))
    path = _out(spark, data_dir, "gold")
    sinks.overwrite_table(out, path)
    return spark.read.parquet(path)


def export_gold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """GOLD as an all-text table, overwritten."""
    ensure_utc(spark)
    g = gold.build_gold(_scored(spark, data_dir), _saved_state(spark, data_dir), datetime.now(timezone.utc))
    path = _out(spark, data_dir, "gold_text")
    sinks.overwrite_table(gold.gold_text(g), path)
    return spark.read.parquet(path)


def gold_reference_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy all-text decoding with its fixed constants and labels."""
    ensure_utc(spark)
    state = FeatureState.from_frames(tb.read_table(spark, data_dir, tb.CATEGORY_LEVELS))
    return gold.legacy_gold(_scored(spark, data_dir), state, datetime.now(timezone.utc))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW events with their stored prediction, unscored events kept."""
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.EVENT_TIME, spec.LABEL_SOURCE])
    scored = tb.read_table(spark, data_dir, tb.SCORED, ["event_id", "churn_prediction", "churn_probability_class_1"])
    s = scored.withColumn("_scored", F.lit(True))
    return raw.join(s, "event_id", "left").select(
        "event_id", spec.EVENT_TIME, spec.LABEL_SOURCE,
        F.coalesce(F.col("_scored"), F.lit(False)).alias("scored"),
        "churn_prediction", "churn_probability_class_1",
    )


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 features of each scored event as one ordered array of doubles."""
    state = FeatureState.from_frames(tb.read_table(spark, data_dir, tb.CATEGORY_LEVELS),
                                     tb.read_table(spark, data_dir, tb.FEATURE_STATS))
    scored = _scored(spark, data_dir)
    return scored.select("event_id", vec.pack(state.feature_columns()).alias("features"))


def read_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and event time of stored feature rows newer than the mark."""
    state = _saved_state(spark, data_dir)
    cols = ["event_id", "uploaded_date"] + state.feature_columns()
    return tb.read_table(spark, data_dir, tb.SCORED, cols).where(F.col("uploaded_date") > F.lit(FEATURE_MARK))


# ------------------------------------------------------------------ reports
def _customers(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return tb.clean_missing_text(tb.read_table(spark, data_dir, tb.CUSTOMERS, cols), spec.TRAINING_MISSING_TOKENS)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of the extract by contract, offer, internet type and payment method."""
    return rep.churn_rate_by_segment(_customers(spark, data_dir, rep.SEGMENT_DIMENSIONS + [spec.LABEL_SOURCE]))


def churn_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn and revenue per city."""
    cols = ["city", spec.CUSTOMER_ID, spec.LABEL_SOURCE, "total_revenue", "latitude", "longitude"]
    return rep.churn_rate_by_city(tb.read_table(spark, data_dir, tb.CUSTOMERS, cols))


def churn_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers per churn category and reason."""
    return rep.churn_reason_breakdown(_customers(spark, data_dir, [spec.LABEL_SOURCE, "churn_category", "churn_reason"]))


def tenure_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and revenue per yearly tenure cohort."""
    cols = ["tenure_in_months", spec.LABEL_SOURCE, "total_revenue"]
    return rep.tenure_cohort_churn(tb.read_table(spark, data_dir, tb.CUSTOMERS, cols))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected churners and revenue at risk per contract from stored predictions."""
    return rep.revenue_at_risk(_scored(spark, data_dir), _saved_state(spark, data_dir))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored churn probabilities over ten bands."""
    return rep.risk_band_distribution(_scored(spark, data_dir))


def top_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 stored events with the highest churn probability."""
    return rep.top_risk_events(_scored(spark, data_dir), k=100)


def predicted_churn_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored events and predicted churners per event date."""
    ensure_utc(spark)
    return rep.predicted_churn_by_day(_scored(spark, data_dir))


def gold_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churn per decoded contract and payment method."""
    state = FeatureState.from_frames(tb.read_table(spark, data_dir, tb.CATEGORY_LEVELS))
    return rep.gold_segment_summary(_scored(spark, data_dir), state)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of stored churn probabilities against RAW status."""
    scored = tb.read_table(spark, data_dir, tb.SCORED, ["event_id", "churn_probability_class_1"])
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.LABEL_SOURCE])
    joined = scored.join(raw, "event_id").select(
        "churn_probability_class_1", enc.churn_label(F.col(spec.LABEL_SOURCE)).alias("label"))
    return evaluation.roc_auc(joined, "churn_probability_class_1", "label")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct customers per city, one pass (HyperLogLog++)."""
    customers = tb.read_table(spark, data_dir, tb.CUSTOMERS, ["city", spec.CUSTOMER_ID])
    return customers.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(spec.CUSTOMER_ID, 0.01).alias("customers_approx"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charge quantiles per contract within a small rank error."""
    raw = tb.read_table(spark, data_dir, tb.RAW, ["contract", "monthly_charge"])
    q = raw.groupBy("contract").agg(
        F.count("monthly_charge").alias("n"),
        F.percentile_approx("monthly_charge", QUANTILES, 10_000).alias("values"),
    )
    each = q.select("contract", "n", "values", F.posexplode(F.array(*[F.lit(x) for x in QUANTILES])).alias("i", "q"))
    return each.select("contract", "q", "n", F.get("values", F.col("i")).cast("decimal(10,2)").alias("value"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unshuffled cross-validation folds per churn class of the extract."""
    customers = tb.read_table(spark, data_dir, tb.CUSTOMERS)
    labelled = customers.withColumn("churn", enc.churn_label(F.col(spec.LABEL_SOURCE)))
    order = [F.col(spec.CUSTOMER_ID).asc(), F.col("tenure_in_months").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in customers.columns if c not in (spec.CUSTOMER_ID, "tenure_in_months")]
    folded = evaluation.stratified_folds(labelled, "churn", order, k=5)
    return folded.select(spec.CUSTOMER_ID, "churn", "fold")


# ------------------------------------------------------------- event topic
def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.MESSAGES)


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured message with its 32 known fields as text."""
    return ing.parse_messages(_topic(spark, data_dir))


def validate_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct message fits RAW's types, and the first reason it does not."""
    checked = ing.checked_messages(_topic(spark, data_dir))
    return checked.select(*ing.MESSAGE_KEY, "accepted", "reason", "reason_column")


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason and column."""
    return ing.reject_summary(ing.checked_messages(_topic(spark, data_dir)))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages captured more than once."""
    return ing.duplicate_messages(_topic(spark, data_dir))


def partition_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, gaps and time span of each topic partition."""
    return ing.partition_offsets(_topic(spark, data_dir))


def backfill_raw_from_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW and its rejects rebuilt from the whole captured topic; both tables are overwritten.

    Event ids start anew, so messages replayed into the earlier RAW are forgotten and can be replayed again.
    """
    ensure_utc(spark)
    checked = ing.checked_messages(_topic(spark, data_dir)).persist()
    try:
        raw = ing.number_events(ing.raw_rows(checked), start=1)
        raw_path, rejects_path = _out(spark, data_dir, "raw_backfill"), _out(spark, data_dir, "raw_backfill_rejects")
        sinks.overwrite_table(raw, raw_path)
        sinks.overwrite_table(ing.rejected_rows(checked), rejects_path)
        nothing = ing.number_events(ing.recovered_rows(checked).limit(0), keep=[*ing.MESSAGE_KEY, "dropped_fields"])
        sinks.overwrite_table(nothing, _out(spark, data_dir, "raw_backfill_replayed"))
    finally:
        checked.unpersist()
    return spark.read.parquet(raw_path)


def replay_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events recovered from the backfill's quarantine and appended to its RAW table, without the fields that do not fit.

    The backfill is run first where there is none yet.
    """
    ensure_utc(spark)
    raw_path, rejects_path = _out(spark, data_dir, "raw_backfill"), _out(spark, data_dir, "raw_backfill_rejects")
    if not tb.table_exists(spark, rejects_path):
        backfill_raw_from_capture(spark, data_dir)
    replayed = replay.replay_rejects(spark.read.parquet(rejects_path), raw_path, _out(spark, data_dir, "raw_backfill_replayed"))
    return replayed.select(*ing.MESSAGE_KEY, *spec.ATTRIBUTE_NAMES, spec.EVENT_TIME, "dropped_fields")


def keep_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of topic messages that RAW has no column for; the fields and their values are stored per message."""
    ensure_utc(spark)
    path = _out(spark, data_dir, "unknown_fields")
    sinks.overwrite_table(unknown_fields.unknown_fields(_topic(spark, data_dir)), path)
    return unknown_fields.field_report(spark.read.parquet(path))


def encode_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW rows serialised as topic messages."""
    ensure_utc(spark)
    return ing.encode_events(tb.read_table(spark, data_dir, tb.RAW))


# ---------------------------------------------------- marks and arrival order
def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL times and the latest event time of RAW."""
    return inc.mark_summary(tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_TIME]))


def events_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW events newer than the mark, exactly and with the mark cut to its day."""
    ensure_utc(spark)
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.EVENT_TIME])
    parts = [inc.after_mark(raw, EVENT_MARK, granularity=g).select(F.lit(g).alias("granularity"), "*")
             for g in ("exact", "day")]
    return parts[0].unionByName(parts[1])


def assign_event_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row ids from 0 in event-time order."""
    raw = tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.EVENT_TIME])
    return inc.event_row_ids(raw, start=0).select(spec.EVENT_ID, "row_id")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW events a strict newer-than-mark load would skip."""
    return inc.late_events(tb.read_table(spark, data_dir, tb.RAW, [spec.EVENT_ID, spec.EVENT_TIME]))


def daily_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, churn share, mean charge and late arrivals of RAW."""
    ensure_utc(spark)
    return inc.daily_profile(tb.read_table(spark, data_dir, tb.RAW))


def profile_date_range(spark: SparkSession, data_dir: str, first: date = PROFILE_DATES[0], last: date = PROFILE_DATES[1]) -> DataFrame:
    """Numeric profile of RAW over a range of dates, from daily profiles; they are stored on the first call."""
    ensure_utc(spark)
    path = _out(spark, data_dir, "daily_profiles")
    if not tb.table_exists(spark, path):
        daily_profiles.store_profiles(tb.read_table(spark, data_dir, tb.RAW), path)
    return daily_profiles.profile_range(spark, path, first, last)


# --------------------------------------------------------------- duplicates
def duplicate_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids exported more than once and whether the copies agree."""
    return dup.repeated_keys(tb.read_table(spark, data_dir, tb.CUSTOMERS), spec.CUSTOMER_ID, "tenure_in_months")


def duplicate_event_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of RAW events repeating one snapshot under different ids."""
    return dup.repeated_snapshots(tb.read_table(spark, data_dir, tb.RAW), spec.EVENT_ID)


# ---------------------------------------------------------------- customers
def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_master(tb.read_table(spark, data_dir, tb.CUSTOMERS), _allowed_values(_levels(spark, data_dir)))


def build_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per customer; the customer master table is overwritten."""
    path = _out(spark, data_dir, "customer_master")
    sinks.overwrite_table(_master(spark, data_dir), path)
    return spark.read.parquet(path)


def churn_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still there after each tenure, per contract."""
    return cust.survival_curves(_master(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of similar customers and how much each churns."""
    return cust.segments(build_customer_master(spark, data_dir), _levels(spark, data_dir))


def find_churn_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of services, contract and payment with which customers churn more than with any part of them."""
    return retention.churn_patterns(_spread(build_customer_master(spark, data_dir), spec.CUSTOMER_ID))


def compare_offer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of every offer's customers beside that of similar customers without an offer."""
    return retention.offer_effects(_master(spark, data_dir))


# -------------------------------------------------------------------- model
FOREST = "forest"


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace_path(spark, "models", _dir_key(data_dir), name)


def _save_model(spark: SparkSession, data_dir: str, model: mdl.ChurnModel) -> None:
    """Save a model under its own name and make it the one that the scoring jobs use."""
    name = model.summary["model"]
    model.save(spark, _model_dir(spark, data_dir, name))
    sinks.overwrite_table(spark.createDataFrame([(name,)], "model string").coalesce(1), _model_dir(spark, data_dir, "_current"))


def _load_model(spark: SparkSession, data_dir: str, name: str | None = None) -> mdl.ChurnModel:
    """The named model, or the one saved last; raises when there is none for this data folder."""
    name = name or spark.read.parquet(_model_dir(spark, data_dir, "_current")).first()["model"]
    return mdl.ChurnModel.load(spark, _model_dir(spark, data_dir, name))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract as 42 features and a churn label per row; the fitted state is saved."""
    customers = tb.read_table(spark, data_dir, tb.CUSTOMERS)
    state = feat.fit_training_state(customers, _levels(spark, data_dir))
    state.save(spark, workspace_path(spark, "states", _dir_key(data_dir), "training"))
    return feat.training_set(customers, state)


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians, means and population deviations of the extract, in the feature_stats layout."""
    return feat.fit_state_table(tb.read_table(spark, data_dir, tb.CUSTOMERS))


def compare_churn_models(spark: SparkSession, data_dir: str, candidates: dict[str, Estimator] | None = None) -> DataFrame:
    """Fold AUC of the named kinds of model; the best is refitted on all rows and saved for scoring."""
    return _train(spark, data_dir, candidates or mdl.default_candidates(), search=True)


def fit_churn_model(spark: SparkSession, data_dir: str, name: str, estimator: Estimator) -> None:
    """Fit one model on the training set, without cross-validation, and save it for scoring."""
    _train(spark, data_dir, {name: estimator}, search=False)


def _training_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureState]:
    """The cached training rows with their folds, and the state fitted on them."""
    customers = tb.read_table(spark, data_dir, tb.CUSTOMERS)
    state = feat.fit_training_state(customers, _levels(spark, data_dir))
    labelled = feat.training_rows(customers).withColumn(mdl.LABEL, enc.churn_label(F.col(spec.LABEL_SOURCE)))
    return mdl.training_frame(labelled, state, mdl.training_order(labelled)), state


def _summary(frame: DataFrame, name: str, auc: float | None) -> dict:
    counts = frame.agg(F.count("*").alias("n"), F.sum(mdl.LABEL).alias("c")).first()
    return {"model": name, "training_rows": counts["n"], "churned_rows": int(counts["c"] or 0), "cv_auc": auc}


def _train(spark: SparkSession, data_dir: str, candidates: dict[str, Estimator], search: bool) -> DataFrame | None:
    frame, state = _training_input(spark, data_dir)
    try:
        results = mdl.compare(frame, candidates) if search else None
        best = results.where("is_best").first().asDict() if search else {"model": next(iter(candidates))}
        summary = _summary(frame, best["model"], best.get("mean_auc"))
        classifier = candidates[best["model"]].fit(frame)
    finally:
        frame.unpersist()
    _save_model(spark, data_dir, mdl.ChurnModel(classifier, state, summary))
    return results


def calibrate_churn_model(spark: SparkSession, data_dir: str, name: str = FOREST, estimator: Estimator | None = None) -> DataFrame:
    """How far correcting a model's probabilities brings them to churn rates; model and correction are saved for scoring.

    The saved model is called ``calibrated_<name>``, so an uncorrected one keeps its place.
    """
    estimator = estimator or mdl.forest(50, 8, 4)
    frame, state = _training_input(spark, data_dir)
    try:
        held_out = mdl.held_out_probabilities(frame, estimator).persist()
        checked = mdl.corrected_by_other_folds(held_out).persist()
        quality = mdl.probability_quality(checked, mdl.RAW_PROBABILITY, "model").union(mdl.probability_quality(checked, mdl.CORRECTED, "calibrated"))
        results = quality.collect()  # two rows
        summary = _summary(frame, f"calibrated_{name}", results[0]["auc"])
        model = mdl.ChurnModel(estimator.fit(frame), state, summary, mdl.fit_correction(held_out))
        checked.unpersist()
        held_out.unpersist()
    finally:
        frame.unpersist()
    _save_model(spark, data_dir, model)
    return spark.createDataFrame(results, quality.schema)


def forest_feature_importance(spark: SparkSession, data_dir: str, name: str = FOREST) -> DataFrame:
    """How much each feature contributes to the splits of the forest saved as ``name``."""
    rows = mdl.feature_importance(mdl.require_forest(_load_model(spark, data_dir, name)))
    return spark.createDataFrame(rows, "position int, feature string, importance double, rank int")


def explain_customer_risk(spark: SparkSession, data_dir: str, name: str = FOREST) -> DataFrame:
    """Every customer's churn risk by the forest saved as ``name``, and what each feature adds to it."""
    model = mdl.require_forest(_load_model(spark, data_dir, name))
    nodes = explain.ForestNodes.read(spark, _model_dir(spark, data_dir, name))
    return explain.explain_customers(_spread(_master(spark, data_dir), spec.CUSTOMER_ID), model, nodes)


def preview_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model would change the stored predictions, per contract and stored class."""
    ensure_utc(spark)
    model = _load_model(spark, data_dir)
    raw = tb.read_table(spark, data_dir, tb.RAW)
    feats = model.state.transform(_spread(raw, spec.EVENT_ID), before=[spec.EVENT_ID], after=[F.col("contract").alias("_contract")])
    new = mdl.score_features(feats, model, keep=[spec.EVENT_ID, "_contract"]).select(
        spec.EVENT_ID, F.col("_contract").alias("contract"), F.col("churn_probability_class_1").alias("new"))
    old = tb.read_table(spark, data_dir, tb.SCORED).select(
        spec.EVENT_ID, F.col("churn_prediction").alias("old_prediction"), F.col("churn_probability_class_1").alias("old"))
    return new.join(old, spec.EVENT_ID, "left").groupBy("contract", "old_prediction").agg(
        F.count("*").alias("events"), F.count_if(F.col("new") > 0.5).alias("new_churners"),
        F.avg("old").alias("mean_old_probability"), F.avg("new").alias("mean_new_probability"),
        F.avg(F.abs(F.col("new") - F.col("old"))).alias("mean_abs_change"))


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows by ``key`` to a fixed number of tasks, as a classifier costs far more per row than the row's size tells."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _predictions(raw: DataFrame, model: mdl.ChurnModel) -> DataFrame:
    """Prediction rows for RAW events: ids, features, row ids from 0, class and probabilities.

    Row ids are numbered on the narrow (event_id, event time) projection and
    joined back, so the forest is applied once, in the final pass.
    """
    ids = inc.event_row_ids(raw.select(spec.EVENT_ID, spec.EVENT_TIME), start=0).select(spec.EVENT_ID, "row_id")
    keyed = _spread(raw, spec.EVENT_ID).join(_spread(ids, spec.EVENT_ID), spec.EVENT_ID)
    feats = model.state.transform(keyed, before=[spec.EVENT_ID, "row_id"],
                                  after=[F.col(spec.EVENT_TIME).alias("uploaded_date")])
    scored = mdl.score_features(feats, model, keep=[spec.EVENT_ID, "uploaded_date", "row_id"])
    return scored.select(spec.EVENT_ID, "uploaded_date", *model.state.feature_columns(), *spec.PREDICTION_COLUMNS)


def score_events_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RAW event rescored with the saved model; the prediction table is overwritten."""
    ensure_utc(spark)
    model = _load_model(spark, data_dir)
    out = _predictions(tb.read_table(spark, data_dir, tb.RAW), model)
    path = _out(spark, data_dir, "predictions")
    sinks.overwrite_table(out, path)
    return spark.read.parquet(path)


def score_new_events(spark: SparkSession, raw: DataFrame, model: mdl.ChurnModel, target: str) -> DataFrame:
    """Score RAW events newer than the target's latest uploaded_date and append them.

    Returns the appended rows; nothing is written when no event is new.
    """
    mark = inc.high_water_mark(spark, target, "uploaded_date")
    new = raw if mark is None else inc.after_mark(raw, mark)
    if new.isEmpty():
        return spark.createDataFrame([], _predictions(raw.limit(0), model).schema)
    sinks.append_table(_predictions(new, model), target)
    written = spark.read.parquet(target)
    return written if mark is None else inc.after_mark(written, mark, "uploaded_date")


def event_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RAW event with its decoded attributes and churn risk from the saved model."""
    ensure_utc(spark)
    model = _load_model(spark, data_dir)
    predictions = _predictions(tb.read_table(spark, data_dir, tb.RAW), model)
    return gold.build_gold(predictions, model.state, datetime.now(timezone.utc))


def customer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 active customers per city by predicted churn probability."""
    model = _load_model(spark, data_dir)
    scan = tb.read_table(spark, data_dir, tb.CUSTOMERS)
    cleaned = [c for c in scan.columns if c not in (spec.CUSTOMER_ID, "city")]  # id and city are reported as stored
    customers = tb.clean_missing_text(scan, spec.TRAINING_MISSING_TOKENS, cleaned)
    active = customers.where(~F.col(spec.LABEL_SOURCE).eqNullSafe(F.lit(spec.CHURNED)))
    # One row per customer: the largest tenure wins, a row hash breaks ties repeatably.
    cols = active.columns
    pick = F.struct(F.col("tenure_in_months").isNotNull(), F.col("tenure_in_months"),
                    F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
    latest = _spread(active, spec.CUSTOMER_ID).groupBy(spec.CUSTOMER_ID).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), pick).alias("r"))
    latest = latest.select("r.*")
    feats = model.state.transform(latest, before=[spec.CUSTOMER_ID, "city"])
    scored = mdl.score_features(feats, model, keep=[spec.CUSTOMER_ID, "city"])
    ranked = mdl.rank_within_groups(scored.select("city", spec.CUSTOMER_ID, "churn_probability_class_1"),
                                    "city", "churn_probability_class_1", spec.CUSTOMER_ID, k=10)
    return ranked.select("city", "rank", spec.CUSTOMER_ID,
                         F.col("churn_probability_class_1").alias("churn_probability"))


# ---------------------------------------------------------------- streaming
def _topic_files(data_dir: str) -> str:
    """A file-source path matching exactly the captured topic table."""
    path = tb.table_path(data_dir, tb.MESSAGES)
    return path[:-1] + "[" + path[-1] + "]"


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic streamed into RAW with serial ids, rejects quarantined."""
    ensure_utc(spark)
    root = _out(spark, data_dir, "stream_ingest")
    stream_ingest.ingest_stream(spark, _topic_files(data_dir), root, f"{root}/_checkpoint")
    return stream_ingest.read_batches(spark, f"{root}/raw")


def monitor_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, rejects and longest delay per topic and hour, from the captured topic read as a stream."""
    ensure_utc(spark)
    root = _out(spark, data_dir, "feed_monitor")
    monitor.monitor_stream(spark, _topic_files(data_dir), root, f"{root}/_checkpoint")
    return monitor.add_up(stream_ingest.read_batches(spark, f"{root}/totals"))


def incremental_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW streamed into the feature table with the saved state; one row per RAW row."""
    ensure_utc(spark)
    root = _out(spark, data_dir, "feature_stream")
    path = tb.table_path(data_dir, tb.RAW)
    stream_features.feature_stream(spark, path[:-1] + "[" + path[-1] + "]", _saved_state(spark, data_dir),
                                   f"{root}/features", f"{root}/_checkpoint")
    return stream_ingest.read_batches(spark, f"{root}/features")


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic streamed through ingest, scoring and decoding into GOLD."""
    ensure_utc(spark)
    model = _load_model(spark, data_dir)
    root = _out(spark, data_dir, "stream_scoring")
    stream_scoring.scoring_stream(spark, _topic_files(data_dir), model, root, f"{root}/_checkpoint")
    return stream_ingest.read_batches(spark, f"{root}/gold").select(*gold.GOLD_COLUMNS)


def load_new_features(spark: SparkSession, raw: DataFrame, state: FeatureState, target: str) -> DataFrame:
    """Append feature rows of RAW events newer than the target's latest event time.

    Returns the appended rows; nothing is written when no event is new.
    """
    mark = inc.high_water_mark(spark, target, spec.EVENT_TIME)
    new = raw if mark is None else inc.after_mark(raw, mark)
    out = feat.build_features(new, state)
    if new.isEmpty():
        return out.limit(0)
    sinks.append_table(out, target)
    written = spark.read.parquet(target)
    return written if mark is None else inc.after_mark(written, mark)


# ------------------------------------------------------- synthetic and variants
SYNTHETIC_EVENTS = 20_000
RESAMPLE_SEED = 7


def resample_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic customers as the extract has rows, each column drawn on its own."""
    extract = tb.read_customer_extract(tb.read_table(spark, data_dir, tb.CUSTOMERS))
    return sampling.resample(extract, spec.ATTRIBUTE_NAMES, extract.count(), RESAMPLE_SEED)


def synthesize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many made-up customers as the extract has rows, whose columns depend on each other as in the extract."""
    extract = tb.read_customer_extract(tb.read_table(spark, data_dir, tb.CUSTOMERS))
    return synthesis.synthesize(extract, spec.ATTRIBUTE_NAMES, extract.count(), RESAMPLE_SEED)


def produce_synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic JSON events drawn from the extract's value frequencies, published to a topic folder."""
    ensure_utc(spark)
    extract = tb.read_customer_extract(tb.read_table(spark, data_dir, tb.CUSTOMERS), spec.TRAINING_MISSING_TOKENS)
    drawn = sampling.resample(extract, spec.ATTRIBUTE_NAMES, SYNTHETIC_EVENTS, RESAMPLE_SEED)
    stamped = drawn.withColumn(spec.EVENT_TIME, F.current_timestamp()).withColumn(spec.EVENT_ID, F.lit(0))
    events = ing.encode_events(stamped).select("value")
    path = _out(spark, data_dir, "synthetic_topic")
    topic.publish(events, path, mode="overwrite")
    return spark.read.parquet(path)


def transform_reference_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW transformed batch by batch (daily event-time windows) as the legacy job did."""
    ensure_utc(spark)
    return variant.per_batch_transform(tb.read_table(spark, data_dir, tb.RAW), batch_seconds=86_400)


def gold_dashboard_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn dashboards over GOLD decoded from the prediction table."""
    ensure_utc(spark)
    g = gold.build_gold(_scored(spark, data_dir), _saved_state(spark, data_dir), datetime.now(timezone.utc))
    return rep.dashboard_tiles(g)


# ------------------------------------------------------------- model health
def score_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate of scored RAW events against their stored probability, per band."""
    scored = tb.read_table(spark, data_dir, tb.SCORED, ["event_id", "churn_probability_class_1"])
    return rep.score_calibration(scored, tb.read_table(spark, data_dir, tb.RAW))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score mean, deviation and tail share of RAW under the saved scaling."""
    return rep.feature_drift(tb.read_table(spark, data_dir, tb.RAW), _saved_state(spark, data_dir))


def audit_scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, whether stored predictions were made from what their RAW events say."""
    return rep.audit_features(tb.read_table(spark, data_dir, tb.RAW), _scored(spark, data_dir), _saved_state(spark, data_dir))
