"""RAW to the feature table as a checkpointed stream.

The stream reads RAW in arrival order and applies the saved feature state
to each micro-batch, so every RAW row gets exactly one feature row whatever
its event time: late, tied and NULL times included, which a newer-than-mark
batch load would skip.  Each batch overwrites its own folder, so a replay
after a failure never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake import spec
from churnlake.operators.state import FeatureState
from churnlake.plans.features import build_features
from churnlake.streaming.ingest import batch_path


def feature_stream(spark: SparkSession, raw_source: str, state: FeatureState, out_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Run until RAW is drained (``availableNow``), appending one folder per batch."""
    reader = spark.readStream.schema(spec.raw_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(raw_source)

    def run(batch: DataFrame, batch_id: int) -> None:
        build_features(batch, state).write.mode("overwrite").parquet(batch_path(out_root, batch_id))

    query = raw.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
