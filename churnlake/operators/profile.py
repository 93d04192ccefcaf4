"""Profiling operators: frequencies, vocabularies, medians, moments, anomalies.

Each one is a single aggregate over the input (plus, where noted, a small
aggregate over its result).  Wide rows are turned into one row per column
with ``explode`` over an array of structs, so every column is profiled in the
same scan.  Grouped counts use Spark's partial aggregation, so a value held
by a third of all rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import spec
from churnlake.functions import encoding as enc
from churnlake.functions import text as tx
from churnlake.operators.sequence import sum_before


def _stack(df: DataFrame, columns: Sequence[str], value: callable, value_name: str = "value") -> DataFrame:
    """One row per (input row, column): column_name and value(column)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias(value_name)) for c in columns])
        ).alias("_s")
    ).select("_s.*")


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value); missing is the NULL value.

    Values are texts: integers plainly, doubles as their shortest decimal,
    text exactly as stored.  Cells are counted as typed values (doubles in a
    double slot, everything else as text) and only the distinct values are
    rendered, so the formatting cost does not grow with the row count.
    """
    types = dict(df.dtypes)
    doubles = {c for c in columns if types[c] in ("double", "float")}
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(None).cast("string") if c in doubles else tx.value_text(enc.col(c), types[c])).alias("t"),
                (enc.col(c).cast("double") if c in doubles else F.lit(None).cast("double")).alias("d"),
            )
            for c in columns
        ])).alias("_s")
    ).select("_s.*")
    counted = stacked.groupBy("column_name", "t", "d").agg(F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("d").isNotNull(), tx.shortest_double_text(F.col("d"))).otherwise(F.col("t"))
    return counted.select("column_name", value.alias("value"), "n")


def category_vocabulary(df: DataFrame, columns: Sequence[str] = spec.CATEGORIES) -> DataFrame:
    """Distinct values per column with their row counts and code-point position (NULL last)."""
    counts = _stack(df, columns, lambda c: enc.col(c).cast("string")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    return counts.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("position"), "rows"
    )


def column_medians_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower and interpolated medians of each column's non-NULL values.

    Equal values are counted first; the middle ranks are then found with a
    prefix sum over the distinct values, so no task holds all of them.
    """
    counted = _stack(df, columns, lambda c: enc.col(c).cast("double")).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = sum_before(counted, [F.col("column_name").asc(), F.col("value").asc()], "n", "before", reuse_input=True)
    totals = placed.groupBy("column_name").agg(F.min("before").alias("start"), F.sum("n").alias("non_null"))
    below = F.col("before") - F.col("start")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((below < rank) & (rank <= below + F.col("n")), F.col("value")))

    middle = placed.join(totals, "column_name").groupBy("column_name", "non_null").agg(
        value_at(F.ceil(F.col("non_null") / 2)).alias("lower"), value_at(F.floor(F.col("non_null") / 2) + 1).alias("upper"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(middle, "column_name", "left").select(
        "column_name", F.coalesce("non_null", F.lit(0)).alias("non_null"), F.col("lower").alias("median_lower"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_interpolated"),
    )


def column_medians_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate medians (rank error 1/accuracy, default 0.01%)."""
    aggs = []
    for c in columns:
        d = enc.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(d).alias("non_null"),
                F.percentile_approx(d, 0.5, accuracy).cast("double").alias("median_approx"),
            )
        )
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean and sample and population deviations of each column."""
    aggs = []
    for c in columns:
        d = enc.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(d).alias("non_null"),
                F.avg(d).alias("mean"),
                F.stddev_samp(d).alias("std_sample"),
                F.stddev_pop(d).alias("std_population"),
            )
        )
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def missing_value_profile(df: DataFrame, tokens: Sequence[str] = spec.EXPORT_MISSING_TOKENS) -> DataFrame:
    """Per column: rows, NULLs, missing-value tokens and edge-padded texts."""
    aggs = []
    for field in df.schema.fields:
        c = enc.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        aggs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).alias("nulls"),
                (F.count_if(c.isin(list(tokens))) if is_text else F.lit(0).cast("long")).alias("tokens"),
                (F.count_if(c != tx.strip_space(c)) if is_text else F.lit(0).cast("long")).alias("blank_padded"),
            )
        )
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def allowed_values(category_levels: dict[str, list[str]]) -> dict[str, list[str]]:
    """The exact texts each encoder accepts: flags, status and category levels."""
    allowed = {name: [spec.FLAG_POSITIVE[name], spec.FLAG_NEGATIVE[name]] for name in spec.FLAGS}
    allowed[spec.LABEL_SOURCE] = list(spec.STATUS_VALUES)
    for c in spec.CATEGORIES:
        allowed[c] = list(category_levels.get(c, []))
    return allowed


def value_anomalies(df: DataFrame, allowed: dict[str, list[str]]) -> DataFrame:
    """Non-NULL values not allowed exactly, as (column_name, value, kind, rows).

    kind is 'variant' when the value, stripped of edge white space and lower
    cased, equals an allowed value, else 'unknown'.  Values are counted first
    so the classification runs over distinct values only.
    """
    columns = list(allowed)
    counts = (
        _stack(df, columns, lambda c: enc.col(c).cast("string"))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    exact = F.create_map(*[x for c in columns for x in (F.lit(c), F.array(*[F.lit(v) for v in allowed[c]]))])
    lowered = F.create_map(
        *[x for c in columns for x in (F.lit(c), F.array(*[F.lit(v.lower()) for v in allowed[c]]))]
    )
    ok = F.array_contains(F.element_at(exact, F.col("column_name")), F.col("value"))
    near = F.array_contains(F.element_at(lowered, F.col("column_name")), F.lower(tx.strip_space(F.col("value"))))
    return counts.where(~ok).select(
        "column_name", "value", F.when(near, F.lit("variant")).otherwise(F.lit("unknown")).alias("kind"), "rows"
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of rows holding each (column_name, value), NULL a value."""
    total = df.count()
    counts = _stack(df, columns, lambda c: enc.col(c).cast("string")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("column_name", "value", (F.col("n") / F.lit(float(max(total, 1)))).alias("share"))


def share_difference(customers: DataFrame, events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value shares in two tables side by side, absent values as share 0."""
    a = value_shares(customers, columns).withColumnRenamed("share", "share_customers")
    b = value_shares(events, columns).withColumnRenamed("share", "share_events")
    joined = a.join(
        b,
        (a["column_name"] == b["column_name"]) & a["value"].eqNullSafe(b["value"]),
        "full_outer",
    )
    sc = F.coalesce(a["share_customers"], F.lit(0.0))
    se = F.coalesce(b["share_events"], F.lit(0.0))
    return joined.select(
        F.coalesce(a["column_name"], b["column_name"]).alias("column_name"),
        F.when(a["column_name"].isNotNull(), a["value"]).otherwise(b["value"]).alias("value"),
        sc.alias("share_customers"),
        se.alias("share_events"),
        (se - sc).alias("difference"),
    )
