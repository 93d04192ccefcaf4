"""Structured Streaming from the event topic.

``readStream`` (Kafka, or Parquet files holding a captured topic) feeds
``foreachBatch``.  Exactly-once output comes from three rules:

* Each micro-batch writes its own folder ``batch_id=<n>`` with overwrite, so
  a batch replayed after a failure replaces its earlier, partial output.
* Serial event ids of a batch start after the largest id of *earlier*
  batches, recorded in a small ``ids`` table, so a replay reuses its ids.
* Redelivered copies of a (topic, partition, offset) are dropped within the
  batch, and against the keys recorded by earlier batches (a narrow
  ``keys`` table, one folder per batch).  Unlike watermark-based
  de-duplication this never drops a late but genuine message.

The streaming checkpoint records which offsets were committed; a restarted
query resumes there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.plans import ingest as ing
from churnlake.sources.tables import table_exists



def read_topic_stream(spark: SparkSession, source: str | dict, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of (offset, partition, topic, value, published_at).

    ``source`` is either a path (or glob) of Parquet files holding captured
    messages, or Kafka options such as ``{"kafka.bootstrap.servers": ...,
    "subscribe": "customer_events"}``, read from the earliest offset.
    """
    if isinstance(source, dict):
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset"), F.col("partition"), F.col("topic"), F.col("value"), F.col("timestamp").alias("published_at")
        )
    reader = spark.readStream.schema(spec.topic_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def next_event_id(spark: SparkSession, ids_root: str, batch_id: int) -> int:
    """First serial id of a batch: one after the largest id of all earlier batches."""
    if not table_exists(spark, ids_root):
        return 1
    row = spark.read.parquet(ids_root).where(F.col("batch_id") < batch_id).agg(F.max("last_id").alias("m")).collect()[0]
    return int(row["m"] or 0) + 1


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch folders of a streamed table, without the batch column."""
    return spark.read.parquet(root).drop("batch_id")


def unseen_messages(batch: DataFrame, batch_id: int, keys_root: str) -> DataFrame:
    """The batch without in-batch copies and without keys that earlier batches recorded.

    Earlier keys are first narrowed to the batch's own offsets, by literals that
    reach the Parquet scan and skip the files of older offsets, then to the range
    of each topic partition (one row each, collected and broadcast).
    """
    spark = batch.sparkSession
    distinct = ing.distinct_messages(batch)
    if not table_exists(spark, keys_root):
        return distinct
    per_partition = distinct.where(F.col("offset").isNotNull()).groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    ranges = per_partition.collect()
    if not ranges:
        return distinct
    lowest, highest = min(r["_lo"] for r in ranges), max(r["_hi"] for r in ranges)
    seen = (spark.read.parquet(keys_root).where((F.col("batch_id") < batch_id) & F.col("offset").between(lowest, highest))
            .join(F.broadcast(spark.createDataFrame(ranges, per_partition.schema)), ["topic", "partition"])
            .where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
            .select(*ing.MESSAGE_KEY))
    return distinct.join(seen, ing.MESSAGE_KEY, "left_anti")


def write_ingest_batch(batch: DataFrame, batch_id: int, raw_root: str, rejects_root: str, ids_root: str,
                       on_raw: Callable[[DataFrame, int], None] | None = None, keys_root: str | None = None) -> None:
    """Validate one micro-batch, number its events, and write RAW and rejects for it."""
    spark = batch.sparkSession
    keys_root = keys_root or ids_root.rstrip("/") + "_keys"
    fresh = unseen_messages(batch, batch_id, keys_root)
    checked = ing.validate_messages(ing.parse_messages(fresh, keep=["value", "published_at"])).persist()
    try:
        start = next_event_id(spark, ids_root, batch_id)
        rows = ing.raw_rows(checked)
        raw = ing.number_events(rows, start=start) if not rows.isEmpty() else None
        if raw is not None:
            raw.write.mode("overwrite").parquet(batch_path(raw_root, batch_id))
            written = spark.read.parquet(batch_path(raw_root, batch_id))
            last = written.agg(F.max(spec.EVENT_ID).alias("m")).collect()[0]["m"]
        else:
            written, last = None, start - 1
        ing.rejected_rows(checked).write.mode("overwrite").parquet(batch_path(rejects_root, batch_id))
        checked.select(*ing.MESSAGE_KEY).write.mode("overwrite").parquet(batch_path(keys_root, batch_id))
        spark.createDataFrame([(start, int(last))], "first_id long, last_id long") \
            .write.mode("overwrite").parquet(batch_path(ids_root, batch_id))
        if on_raw is not None and written is not None:
            on_raw(written, batch_id)
    finally:
        checked.unpersist()


def ingest_stream(spark: SparkSession, source: str | dict, out_root: str, checkpoint: str,
                  on_raw: Callable[[DataFrame, int], None] | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Run the ingest until the source is drained (``availableNow``), then stop.

    RAW goes to ``<out_root>/raw``, the quarantine to ``<out_root>/rejects``,
    serial id ranges to ``<out_root>/ids`` and processed message keys to
    ``<out_root>/keys``.  ``on_raw`` receives each batch's written RAW rows,
    for downstream work in the same micro-batch.
    """
    raw_root, rejects_root, ids_root = f"{out_root}/raw", f"{out_root}/rejects", f"{out_root}/ids"
    keys_root = f"{out_root}/keys"
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_ingest_batch(batch, batch_id, raw_root, rejects_root, ids_root, on_raw, keys_root)

    query = (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
