"""Column expressions that turn raw attributes into model features.

Every expression is a built-in Spark function, so a whole feature row is one
code-generated projection with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake import spec


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def flag_code(c: Column, positive: str) -> Column:
    """1 for exactly ``positive``; 0 for anything else, NULL and case or space variants included."""
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def flag_codes(flags: dict[str, str] = spec.FLAG_POSITIVE) -> dict[str, Column]:
    return {name: flag_code(col(name), positive) for name, positive in flags.items()}


def churn_label(c: Column, positive: str = spec.CHURNED) -> Column:
    """1 when the status is exactly 'Churned', else 0 (NULL included)."""
    return flag_code(c, positive)


def indicator(c: Column, level: str | None) -> Column:
    """0/1 membership of one category level; the NULL level matches NULL."""
    if level is None:
        return c.isNull().cast("int")
    return F.coalesce(c == F.lit(level), F.lit(False)).cast("int")


def clean_amount(c: Column) -> Column:
    """The amount as a double, with NULL, NaN and negative values raised to 0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit(0.0)).otherwise(d)


def log_amount(c: Column) -> Column:
    """ln(1 + cleaned amount)."""
    return F.log1p(clean_amount(c))


def impute(c: Column, median: float | None) -> Column:
    """The value as a double, or the median where NULL (0 when no median exists)."""
    fill = 0.0 if median is None else float(median)
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(fill)).otherwise(d)


def zscore(c: Column, mean: float | None, std: float | None) -> Column:
    """(v - mean) / std; 0 where the deviation is 0 or undefined; NULL stays NULL."""
    if mean is None or std is None or std != std or std <= 0:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (c.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def zscore_columns(value: Column, mean: Column, std: Column) -> Column:
    """z-score with statistics held in columns (for per-group statistics)."""
    ok = std.isNotNull() & ~F.isnan(std) & (std > 0)
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(ok, (value.cast("double") - mean) / std)
        .otherwise(F.lit(0.0))
    )
