"""Streams resume from their checkpoint without losing or repeating rows."""

import tempfile

from pyspark.sql import functions as F

from churnlake import spec
from churnlake.operators.state import FeatureState
from churnlake.streaming import features as stream_features
from churnlake.streaming import ingest as stream_ingest


def _split_topic(spark, odd, folder):
    topic = spark.read.parquet(f"{odd}/event_messages.parquet")
    first = topic.where(F.col("offset") % 2 == 0)
    second = topic.where(F.col("offset") % 2 == 1)
    return topic, first, second


def test_feature_stream_gives_one_row_per_raw_row_across_restarts(spark, odd):
    root = tempfile.mkdtemp(prefix="feature-stream-test-")
    raw = spark.read.parquet(f"{odd}/customer_events_raw.parquet")
    state = FeatureState.from_frames(spark.read.parquet(f"{odd}/category_levels.parquet"),
                                     spark.read.parquet(f"{odd}/feature_stats.parquet"))
    raw.where(F.col("event_id") % 2 == 0).write.parquet(f"{root}/raw/a")
    stream_features.feature_stream(spark, f"{root}/raw/*", state, f"{root}/features", f"{root}/ck")
    raw.where(F.col("event_id") % 2 == 1).write.parquet(f"{root}/raw/b")
    stream_features.feature_stream(spark, f"{root}/raw/*", state, f"{root}/features", f"{root}/ck")
    stream_features.feature_stream(spark, f"{root}/raw/*", state, f"{root}/features", f"{root}/ck")
    out = stream_ingest.read_batches(spark, f"{root}/features")
    assert out.count() == raw.count()
    assert out.select("event_id").distinct().count() == raw.count()
    assert out.columns[:2] == ["event_id", "gender"] and out.columns[-1] == spec.EVENT_TIME
