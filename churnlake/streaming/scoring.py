"""Live scoring: topic messages to readable GOLD rows as they arrive.

Ingest validates and numbers each micro-batch as ``streaming.ingest`` does;
the batch's new RAW rows are then featurised with the model's saved state,
scored, decoded, and written to that batch's GOLD folder.  Replays overwrite
their own folders, so the GOLD table holds each accepted message once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.plans import gold
from churnlake.plans import model as mdl
from churnlake.streaming.ingest import batch_path, ingest_stream


def score_batch(raw: DataFrame, model: mdl.ChurnModel, run_time: datetime) -> DataFrame:
    """GOLD rows of one batch of RAW rows; row ids follow the serial event ids."""
    feats = model.state.transform(raw, before=[spec.EVENT_ID], after=[F.col(spec.EVENT_TIME).alias("uploaded_date")])
    scored = mdl.score_features(feats, model, keep=[spec.EVENT_ID, "uploaded_date"])
    with_ids = scored.withColumn("row_id", F.col(spec.EVENT_ID) - F.lit(1))
    return gold.build_gold(with_ids, model.state, run_time)


def scoring_stream(spark: SparkSession, source: str | dict, model: mdl.ChurnModel, out_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Ingest the topic into ``<out_root>/raw`` and append GOLD rows to ``<out_root>/gold``."""
    gold_root = f"{out_root}/gold"

    def on_raw(raw: DataFrame, batch_id: int) -> None:
        score_batch(raw, model, datetime.now(timezone.utc)).write.mode("overwrite").parquet(batch_path(gold_root, batch_id))

    ingest_stream(spark, source, out_root, checkpoint, on_raw=on_raw, max_files_per_trigger=max_files_per_trigger)
