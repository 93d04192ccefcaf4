"""Reading the project's tables.

All tables are Parquet by default.  Reads are lazy and select only the
columns a job uses, so Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from churnlake import spec

CUSTOMERS = "telecom_customers"
RAW = "customer_events_raw"
MESSAGES = "event_messages"
SCORED = "scored_events"
FEATURE_STATS = "feature_stats"
CATEGORY_LEVELS = "category_levels"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table of a data folder, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def null_tokens(column: Column, tokens: Iterable[str]) -> Column:
    """NULL where the text equals one of ``tokens`` exactly, else the text."""
    return F.when(column.isin(list(tokens)), F.lit(None).cast("string")).otherwise(column)


def clean_missing_text(df: DataFrame, tokens: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Turn exporter missing-value tokens into NULL in the text columns."""
    names = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and (names is None or field.name in names):
            out.append(null_tokens(c, tokens).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def read_customer_extract(df: DataFrame, tokens: Sequence[str] = spec.EXPORT_MISSING_TOKENS) -> DataFrame:
    """The 31 profile attributes of the customer extract, missing tokens as NULL.

    Identifier, geography and the label-leaking churn category and reason are
    not read.  Matching of the tokens is exact: ' NA' and 'none' stay text.
    """
    return clean_missing_text(df.select(*spec.ATTRIBUTE_NAMES), tokens)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a customer extract exported as CSV with display-name headers.

    Headers are mapped to the snake-case names of the tables; with no schema,
    every column is read as text and the caller casts.  Edge white space is
    kept, so case and space variants stay visible to the quality reports.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    by_display = {d.lower(): n for n, d in spec.DISPLAY_NAMES.items()}
    extra = {"customer id": "customer_id", "city": "city", "zip code": "zip_code", "latitude": "latitude",
             "longitude": "longitude", "churn category": "churn_category", "churn reason": "churn_reason"}
    mapping = {}
    for c in df.columns:
        key = c.strip().lower()
        target = by_display.get(key) or extra.get(key)
        if target and target != c:
            mapping[c] = target
    return df.withColumnsRenamed(mapping) if mapping else df
