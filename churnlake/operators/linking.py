"""Accounts that probably belong to one person despite small differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest differences between two accounts of one person.
YEARS, DEGREES, CITY_EDITS = 1, 0.0003, 1
_REACH = DEGREES * 1.01  # a little further, so that rounding cannot part neighbours
_CELL = 8 * DEGREES  # so wide that few accounts lie near the edge of a cell, so narrow that few share one


def _cells(degrees: Column) -> Column:
    """Every cell that an account near this place may lie in: mostly one, two near an edge."""
    return F.explode(F.sequence(F.floor((degrees - _REACH) / _CELL), F.floor((degrees + _REACH) / _CELL)))


def link_accounts(accounts: DataFrame) -> DataFrame:
    """``first_id``, ``second_id`` and ``same_city`` of every pair of accounts that agree but for small differences.

    ``accounts`` has customer_id, gender, age, city, latitude and longitude; rows
    with a NULL among them are linked with nothing.  Two accounts are compared
    only if they share gender and age group and one of them lies in a cell of a
    fine grid that the other is in or near, so no pair is missed and towns are
    never compared as a whole.  The younger account of a pair is the one that is
    looked for around its own place and age.
    """
    columns = ("customer_id", "gender", "age", "city", "latitude", "longitude")
    rows = accounts.select(*columns).dropna().select(
        "customer_id", "gender", "age", F.lower("city").alias("town"), "latitude", "longitude",
        F.floor(F.col("latitude") / _CELL).alias("row"), F.floor(F.col("longitude") / _CELL).alias("column"))
    around = rows.withColumn("row", _cells(F.col("latitude"))).withColumn("column", _cells(F.col("longitude")))
    around = around.withColumn("group", F.explode(F.array(*[F.col("age") + d for d in range(YEARS + 1)])))
    a, b = rows.alias("a"), around.alias("b")
    same_block = (F.col("a.gender") == F.col("b.gender")) & (F.col("a.age") == F.col("b.group")) & (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
    close = F.lit(True)
    for c in ("latitude", "longitude"):
        close &= F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= DEGREES
    alike = F.levenshtein("a.town", "b.town", CITY_EDITS) >= 0  # -1 beyond the limit
    first, second = F.col("a.customer_id"), F.col("b.customer_id")
    once = (first < second) | ((first > second) & (F.col("a.age") > F.col("b.age")))
    found = a.join(b, same_block & once & close & alike)
    return found.select(F.least(first, second).alias("first_id"), F.greatest(first, second).alias("second_id"), (F.col("a.town") == F.col("b.town")).alias("same_city"))
