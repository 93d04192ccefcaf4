from churnlake.plans import jobs
from churnlake.plans import reference_sql
from churnlake.testing import check_against_sql


def test_transform_raw_features_matches_reference_sql(spark, sf001):
    df = jobs.transform_raw_features(spark, sf001)
    assert check_against_sql(df, sf001, reference_sql("raw_feature_rows"), keys=["event_id"]) == []


def test_transform_raw_features_on_odd_rows(spark, odd):
    df = jobs.transform_raw_features(spark, odd)
    assert check_against_sql(df, odd, reference_sql("raw_feature_rows"), keys=["event_id"]) == []
