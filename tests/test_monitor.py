"""The hourly feed report from a stream equals one batch over everything, also after restarts."""

from pyspark.sql import functions as F
from churnlake.plans import jobs
from churnlake.streaming.ingest import read_batches


def test_monitor_job_counts_like_the_reject_report(spark, sf001):
    rows = jobs.monitor_event_feed(spark, sf001)
    rejected = jobs.reject_reason_summary(spark, sf001).agg(F.sum("messages")).first()[0]
    again = jobs.monitor_event_feed(spark, sf001)  # nothing new to read
    assert rows.agg(F.sum("rejected")).first()[0] == again.agg(F.sum("rejected")).first()[0] == rejected
    assert rows.where("reject_share < 0 or reject_share > 1 or messages < 1").count() == 0
