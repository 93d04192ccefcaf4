"""Publishing events to the topic.

Messages are unkeyed: only the JSON ``value`` is sent.  The sink is Kafka
when given Kafka options, otherwise Parquet files under a path with the same
``value`` column, which the file stream source can read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(events: DataFrame, sink: str | dict, mode: str = "append") -> None:
    """Send every row's ``value`` to the topic."""
    values = events.select(F.col("value").cast("string").alias("value"))
    if isinstance(sink, dict):
        w = values.write.format("kafka")
        for k, v in sink.items():
            w = w.option(k, v)
        w.save()
        return
    values.write.mode(mode).parquet(sink)
