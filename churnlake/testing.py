"""Checking a job's result against reference SQL run by DuckDB.

DuckDB sees every Parquet table of the data folder as a view under its own
name.  Both results are brought to pandas, ordered the same way, and
compared column by column: floating values within a tolerance, timestamps
as UTC instants, everything else exactly.  Meant for tests on small tables.
"""

from __future__ import annotations

import datetime
import glob
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(pdf)))
    for c in pdf.columns:
        s = pdf[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize("UTC")
            s = s.dt.tz_convert("UTC").dt.as_unit("us")
            s = pd.Series([None if pd.isna(x) else int(x.value // 1000) for x in s], dtype="object")
        else:
            s = pd.Series([_plain(x) for x in s.astype("object")], dtype="object")
        out[c] = s
    return out


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")).value // 1000
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize("UTC").value // 1000
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool):
        return (1, float(v))
    return (2, str(v))


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, keys: Sequence[str] | None = None,
                   rel: float = 1e-6, abs_tol: float = 1e-6) -> list[str]:
    """Differences between two results, as readable messages (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in expected.columns if c in actual.columns]
        actual, expected = actual[common], expected[common]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
        return problems
    a, e = _normalise(actual), _normalise(expected)
    order = list(keys) if keys else list(a.columns)
    def sort(df):
        idx = sorted(range(len(df)), key=lambda i: tuple(_sort_key(df.at[i, c]) for c in order))
        return df.iloc[idx].reset_index(drop=True)
    a, e = sort(a), sort(e)
    for c in a.columns:
        for i in range(len(a)):
            x, y = a.at[i, c], e.at[i, c]
            if x is None or y is None or (isinstance(x, float) and np.isnan(x)) or (isinstance(y, float) and np.isnan(y)):
                xn = x is None or (isinstance(x, float) and np.isnan(x))
                yn = y is None or (isinstance(y, float) and np.isnan(y))
                if xn != yn:
                    problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not np.isclose(float(x), float(y), rtol=rel, atol=abs_tol):
                    problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            elif x != y:
                problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            if len(problems) > 20:
                return problems
    return problems


def check_against_sql(df: DataFrame, data_dir: str, sql: str, keys: Sequence[str] | None = None,
                      rel: float = 1e-6, abs_tol: float = 1e-6) -> list[str]:
    """Run ``df`` and ``sql`` and return their differences."""
    actual = df.toPandas()
    expected = duckdb_result(data_dir, sql)
    return compare_frames(actual, expected, keys, rel, abs_tol)
