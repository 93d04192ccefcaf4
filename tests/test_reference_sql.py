"""Each job against its DuckDB reference statement, on sample and odd tables."""

import pytest

from churnlake.plans import jobs, reference_sql
from churnlake.testing import check_against_sql

CASES = [
    (jobs.encode_binary_flags, "encoded_flags", ["event_id"]),
    (jobs.derive_churn_label, "churn_labels", ["event_id"]),
    (jobs.one_hot_categories, "category_indicators", ["event_id"]),
    (jobs.prepare_log_amounts, "log_amounts", ["event_id"]),
    (jobs.impute_numeric_medians, "imputed_numerics", ["event_id"]),
    (jobs.standardize_columns, "standardized_columns", ["event_id"]),
    (jobs.category_vocabulary, "category_vocabulary", ["column_name", "position"]),
    (jobs.column_medians_exact, "exact_medians", ["column_name"]),
    (jobs.column_moments, "column_moments", ["column_name"]),
    (jobs.read_customer_extract, "customer_extract", None),
    (jobs.value_frequencies, "value_frequencies", ["column_name", "value"]),
    (jobs.missing_value_profile, "missing_value_profile", ["column_name"]),
    (jobs.flag_value_anomalies, "flag_value_anomalies", ["table_name", "column_name", "value"]),
    (jobs.marginal_drift_report, "marginal_drift", ["column_name", "value"]),
    (jobs.decode_one_hot_groups, "decoded_categories", ["event_id"]),
    (jobs.inverse_scale_features, "restored_units", ["event_id"]),
    (jobs.decode_flag_labels, "flag_labels", ["event_id"]),
    (jobs.probability_percentages, "probability_percentages", ["event_id"]),
    (jobs.attach_predictions, "attached_predictions", ["event_id"]),
    (jobs.assemble_feature_vector, "feature_arrays", ["event_id"]),
    (jobs.read_feature_projection, "feature_projection", ["event_id"]),
    (jobs.churn_rate_by_segment, "churn_rate_by_segment", ["dimension", "value"]),
    (jobs.churn_rate_by_city, "churn_rate_by_city", ["city"]),
    (jobs.churn_reason_breakdown, "churn_reason_breakdown", ["churn_category", "churn_reason"]),
    (jobs.tenure_cohort_churn, "tenure_cohort_churn", ["cohort"]),
    (jobs.revenue_at_risk, "revenue_at_risk", ["contract"]),
    (jobs.risk_band_distribution, "risk_bands", ["band"]),
    (jobs.top_risk_events, "top_risk_events", ["rank"]),
    (jobs.predicted_churn_by_day, "predicted_churn_by_day", ["event_date"]),
    (jobs.gold_segment_summary, "gold_segment_summary", ["contract", "payment_method"]),
    (jobs.roc_auc, "stored_auc", None),
    (jobs.stratified_folds, "stratified_folds", ["customer_id", "churn", "fold"]),
    (jobs.duplicate_message_report, "duplicate_messages", ["topic", "partition", "offset"]),
    (jobs.partition_offset_report, "partition_offsets", ["topic", "partition"]),
    (jobs.high_water_mark, "high_water_mark", None),
    (jobs.events_after_mark, "events_after_mark", ["granularity", "event_id"]),
    (jobs.assign_event_row_ids, "event_row_ids", ["event_id"]),
    (jobs.late_event_report, "late_events", ["event_id"]),
    (jobs.daily_event_profile, "daily_event_profile", ["event_date"]),
    (jobs.duplicate_customer_rows, "duplicate_customers", ["customer_id"]),
    (jobs.duplicate_event_snapshots, "duplicate_snapshots", ["first_event_id"]),
    (jobs.score_calibration_report, "score_calibration", ["band"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    problems = check_against_sql(job(spark, data_dir), data_dir, reference_sql(sql), keys=keys)
    assert problems == []
