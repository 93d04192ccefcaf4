"""Message fields that RAW has no column for, kept with their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions import messages as msg
from churnlake.plans import ingest as ing


def _json_type(value: Column) -> Column:
    """JSON's own name for the type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array").when(F.coalesce(kind, F.lit("VOID")) == "VOID", "null").otherwise("number"))


def unknown_fields(topic: DataFrame) -> DataFrame:
    """One row per distinct message and top-level key that is none of the known ones.

    Of a key repeated within a message the last value counts.  ``accepted`` tells
    whether the message became an event.
    """
    known = F.array(*[F.lit(display) for _, display in msg.FIELDS])
    checked = ing.checked_messages(topic).where("parsed").select(*ing.MESSAGE_KEY, "published_at", "accepted", F.col("value").cast("string").alias("json"))
    entries = checked.withColumn("entries", F.map_entries(F.from_json("json", "map<string,variant>"))).drop("json")
    keys = F.reverse(F.col("entries.key"))
    last = F.filter("entries", lambda e, i: ~F.array_contains(known, e["key"]) & (F.array_position(keys, e["key"]) == F.size(keys) - i))
    return entries.select(*ing.MESSAGE_KEY, "published_at", "accepted", F.inline(last)).withColumnRenamed("key", "field").withColumn("json_type", _json_type(F.col("value")))


def field_report(unknown: DataFrame) -> DataFrame:
    """How often and when each unknown field was sent, by type, and which column a misspelt one probably means."""
    meant = F.create_map(*[F.lit(x) for name, display in msg.FIELDS for x in (display.lower(), name)])
    return unknown.groupBy("field", "json_type").agg(
        F.count("*").alias("messages"), F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"),
    ).withColumn("meant_column", F.try_element_at(meant, F.lower(F.trim("field"))))
