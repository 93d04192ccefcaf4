"""Packing ordered feature columns into one array column, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.encoding import col


def pack(columns: Sequence[str]) -> Column:
    """The columns, in order, as an array of doubles."""
    return F.array(*[col(c).cast("double") for c in columns])


def unpack(df: DataFrame, array_col: str, names: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Element i of ``array_col`` as column ``names[i]``, cast back to its type when given."""
    types = types or {}
    out = []
    for i, n in enumerate(names):
        e = F.col(array_col)[i]
        out.append((e.cast(types[n]) if n in types else e).alias(n))
    return df.select(*[c for c in df.columns if c != array_col], *out)
