"""Column expressions that turn model features back into readable values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as rint(x * 10^d) / 10^d
    (adding 0.0 turns a negative zero into zero)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def decode_group(indicators: Sequence[tuple[Column | None, str | None]], on_empty: str = "null") -> Column:
    """The level of the largest indicator of a category group.

    ``indicators`` lists (indicator column or None when absent, level) in
    vocabulary order.  NULL indicators are skipped and the first largest wins.
    The result is NULL when the winner is the missing level, when every
    indicator is 0 or NULL, or when no indicator exists.  ``on_empty="first"``
    instead gives the first level for an all-zero group, and the text 'nan'
    for a winning missing level.
    """
    present = [(c, lvl) for c, lvl in indicators if c is not None]
    if not present:
        return F.lit(None).cast("string")
    cols = [c.cast("double") for c, _ in present]
    top = F.greatest(*cols) if len(cols) > 1 else cols[0]
    first_level = present[0][1]
    pick = None
    for c, (_, lvl) in zip(cols, present):
        if lvl is None and on_empty == "first":
            value = F.lit("nan")
        else:
            value = F.lit(lvl).cast("string")
        pick = F.when(c == top, value) if pick is None else pick.when(c == top, value)
    pick = pick.otherwise(F.lit(None).cast("string"))
    all_zero = None
    for c in cols:
        cond = c.isNull() | (c == 0)
        all_zero = cond if all_zero is None else (all_zero & cond)
    if on_empty == "first":
        empty_value = F.lit("nan") if first_level is None else F.lit(first_level)
        return F.when(all_zero, empty_value).otherwise(pick)
    return F.when(top.isNull() | all_zero, F.lit(None).cast("string")).otherwise(pick)


def inverse_value(z: Column, mean: float, std: float, transform: str) -> Column:
    """Undo a z-score and its transform: expm1 for log1p, exp for the legacy
    decoding, nothing for identity."""
    x = z.cast("double") * F.lit(float(std)) + F.lit(float(mean))
    if transform == "log1p":
        return F.expm1(x)
    if transform == "exp":
        return F.exp(x)
    if transform == "identity":
        return x
    raise ValueError(f"unknown transform {transform}")


def label(code: Column, mapping: dict[int, str]) -> Column:
    """Map integer codes to labels; any other code or NULL gives NULL."""
    out = None
    for k, v in mapping.items():
        out = F.when(code == F.lit(k), F.lit(v)) if out is None else out.when(code == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(None).cast("string"))


def percent(p: Column) -> Column:
    """Probability as a percentage with two decimals, halves to even; NULL and NaN stay."""
    return round_half_even(p.cast("double") * F.lit(100.0), 2)
