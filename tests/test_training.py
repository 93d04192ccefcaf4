"""Training-set construction and the fitted state against reference SQL."""

from churnlake.plans import jobs, reference_sql
from churnlake.testing import check_against_sql


def test_fitted_state_matches_reference_sql(spark, odd):
    df = jobs.fit_feature_state(spark, odd)
    assert check_against_sql(df, odd, reference_sql("fitted_state"), keys=["feature"]) == []
