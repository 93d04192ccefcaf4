"""Renaming and dropping columns by name, tolerant of absent names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from churnlake import spec


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str] = (), suffix: str | None = None) -> DataFrame:
    """Drop the named columns and, when given, every column ending with ``suffix``."""
    doomed = set(names) | ({c for c in df.columns if c.endswith(suffix)} if suffix else set())
    return df.drop(*[c for c in df.columns if c in doomed])


def display_to_raw_names() -> dict[str, str]:
    """Display names of the extract and the topic mapped to the snake-case table names."""
    return {display: name for name, display in spec.DISPLAY_NAMES.items()}


# Identifier, geography and the label-leaking churn reason and category: never model inputs.
NON_FEATURE_COLUMNS = ["customer_id", "city", "zip_code", "latitude", "longitude", "churn_reason", "churn_category"]
