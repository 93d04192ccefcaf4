"""Model comparison, saving, loading and scoring laws."""

import pytest
from churnlake.plans import jobs


def test_scoring_without_a_saved_model_fails(spark, sf0001, tmp_path):
    with pytest.raises(Exception):
        jobs.score_events_full(spark, str(tmp_path))
