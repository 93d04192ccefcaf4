"""Hourly health of the event topic, kept up to date while it is read.

Every micro-batch writes the totals of its own new messages to its own folder,
so a replayed batch replaces them.  Reading adds the folders up.  There is no
watermark: a message counts in its hour however late the stream delivers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import messages as msg
from churnlake.plans import ingest as ing
from churnlake.streaming.ingest import batch_path, read_topic_stream, unseen_messages


def hourly_totals(distinct: DataFrame) -> DataFrame:
    """Messages, rejects and longest delay per topic and hour of publication, from distinct topic messages."""
    checked = ing.validate_messages(ing.parse_messages(distinct, keep=["published_at"]))
    event_time = F.when(F.col("accepted"), msg.typed_value(spec.EVENT_TIME, F.col(spec.EVENT_TIME)))
    delay = (F.unix_micros("published_at") - F.unix_micros(event_time)) / 1_000_000
    return checked.groupBy("topic", F.date_trunc("hour", "published_at").alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(~F.col("accepted")).alias("rejected"), F.max(delay).alias("max_delay_seconds"))


def add_up(totals: DataFrame) -> DataFrame:
    """One row per topic and hour from the totals of any number of batches."""
    merged = totals.groupBy("topic", "hour").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"), F.max("max_delay_seconds").alias("max_delay_seconds"))
    return merged.select("topic", "hour", "messages", "rejected", (F.col("rejected") / F.col("messages")).alias("reject_share"), "max_delay_seconds")


def monitor_stream(spark: SparkSession, source: str | dict, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the hourly totals under ``out_root`` up to date with all messages available now.

    Copies of a message count once: the keys seen are kept beside the totals.
    """
    totals_root, keys_root = f"{out_root}/totals", f"{out_root}/keys"

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(batch, batch_id, keys_root).persist()
        try:
            hourly_totals(fresh).write.mode("overwrite").parquet(batch_path(totals_root, batch_id))
            fresh.select(*ing.MESSAGE_KEY).write.mode("overwrite").parquet(batch_path(keys_root, batch_id))
        finally:
            fresh.unpersist()

    stream = read_topic_stream(spark, source, max_files_per_trigger)
    stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
