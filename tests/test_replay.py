"""Rejected messages recovered into RAW, once each."""

from datetime import datetime, timezone

from churnlake import spec
from churnlake.plans import jobs


def _topic(spark, values, start=0):
    rows = [(start + i, 0, "customer_events", v, datetime(2025, 2, 1, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, spec.topic_schema())


def test_replay_job_agrees_with_validation(spark, sf001):
    before = jobs.backfill_raw_from_capture(spark, sf001).count()
    replayed = {(r.topic, r.partition, r.offset): r for r in jobs.replay_rejected_messages(spark, sf001).collect()}
    jobs.replay_rejected_messages(spark, sf001)
    assert spark.read.parquet(jobs._out(spark, sf001, "raw_backfill")).count() == before + len(replayed)
    judged = jobs.validate_event_types(spark, sf001).where("not accepted and reason <> 'malformed'").collect()
    assert len(judged) == len(replayed) > 0
    for r in judged:
        row = replayed[(r.topic, r.partition, r.offset)]
        assert row.dropped_fields[0] == r.reason_column and all(row[c] is None for c in row.dropped_fields)
