"""What retention offers can aim at: who churns more than expected, and what offers change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import encoding as enc
from churnlake.plans.reports import churned, tenure_cohort

#: A pattern's item numbers are packed into one long, so many bits each.
ITEM_BITS = 12


def _frequent_items(master: DataFrame, columns: Sequence[str], least: int) -> list[tuple[str, str]]:
    """(column, value) of every value that at least ``least`` customers have, ordered by its text.

    A column has at most customers / least of them, whatever the size of the table.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), enc.col(c).alias("value")) for c in columns])).alias("cell")
    counts = master.select(cells).select("cell.*").where("value is not null").groupBy("name", "value").agg(F.count("*").alias("n"))
    return sorted(((r["name"], r["value"]) for r in counts.where(F.col("n") >= least).collect()), key="=".join)


def _item_number(c: str, items: list[tuple[str, str]]) -> Column:
    """The number, from 1, of a customer's item in column ``c``; NULL without a frequent one."""
    own = [F.lit(x) for i, (name, value) in enumerate(items, 1) if name == c for x in (value, i)]
    return F.try_element_at(F.create_map(*own), enc.col(c)) if own else F.lit(None).cast("int")


def churn_patterns(master: DataFrame, columns: Sequence[str] = (*spec.FLAGS, *spec.CATEGORIES), most_items: int = 3, percent: int = 1) -> DataFrame:
    """Combinations of up to ``most_items`` values whose customers churn more than any part of it explains.

    ``master`` has one row per customer.  A pattern is kept when at least
    ``percent`` of 100 customers have it, and its churn rate is above the overall
    rate and above that of every smaller pattern within it.  Only values that are
    frequent enough on their own are combined.  Every customer's patterns are
    counted before the shuffle, so what is shuffled depends on the number of
    patterns and not on that of customers.
    """
    total = master.count()
    least = max(1, -(-percent * total // 100))
    items = _frequent_items(master, columns, least)
    if len(items) >= 1 << ITEM_BITS or most_items * ITEM_BITS > 62:
        raise ValueError(f"{len(items)} frequent values in patterns of {most_items} do not fit into a number")
    numbers = F.array_sort(F.array_compact(F.array(*[_item_number(c, items) for c in columns])))
    grown = master.select(F.coalesce(churned(), F.lit(False)).alias("churned"), F.lit(0).cast("long").alias("code"), numbers.alias("rest"))
    for _ in range(most_items):  # at place 0 a pattern ends, else it takes the item at that place and goes on behind it
        grown = grown.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("rest")))).select(
            "churned",
            F.when(F.col("place") == 0, F.col("code")).otherwise(F.shiftleft("code", ITEM_BITS) + F.get("rest", F.col("place") - 1)).alias("code"),
            F.when(F.col("place") == 0, F.slice("rest", 1, 0)).otherwise(F.slice("rest", F.col("place") + 1, F.size("rest"))).alias("rest"),
        )
    counted = grown.groupBy("code").agg(F.count("*").alias("customers"), F.count_if("churned").alias("churned")).where(F.col("customers") >= least)
    rated = counted.checkpoint().withColumn("churn_rate", F.col("churned") / F.col("customers"))

    held = F.filter(
        F.array(*[F.shiftright("code", ITEM_BITS * i).bitwiseAND((1 << ITEM_BITS) - 1) for i in reversed(range(most_items))]), lambda i: i > 0)
    parts = F.aggregate(
        held, F.array(F.lit(0).cast("long")), lambda found, i: F.concat(found, F.transform(found, lambda part: F.shiftleft(part, ITEM_BITS) + i)))
    smaller = rated.where("code != 0").select("*", held.alias("items"), F.explode(F.array_except(parts, F.array("code"))).alias("part"))
    rates = rated.select(F.col("code").alias("part"), F.col("churn_rate").alias("part_rate"), F.lit(1).alias("one"))
    judged = smaller.join(rates, "part").groupBy("items", "customers", "churned", "churn_rate").agg(
        F.max("part_rate").alias("highest"), F.max(F.when(F.col("part") == 0, F.col("part_rate"))).alias("overall"))
    texts = F.array(*[F.lit("=".join(item)) for item in items]) if items else F.array().cast("array<string>")
    return judged.where("churn_rate > highest").select(
        F.array_join(F.transform("items", lambda i: F.get(texts, i.cast("int") - 1)), " & ").alias("pattern"),
        "customers", "churned", "churn_rate", F.try_divide("churn_rate", "overall").alias("lift"))


def offer_effects(master: DataFrame) -> DataFrame:
    """Every offer's churn rate beside that of similar customers without an offer.

    Customers are similar when contract, internet type and yearly tenure cohort
    agree.  ``compared`` counts an offer's customers who have a similar one
    without an offer; the rates are theirs, and NULL when there are none.
    """
    kind = ["contract", "internet_type", "cohort"]
    cells = master.withColumn("cohort", tenure_cohort()).groupBy(*kind, "offer").agg(
        F.count("*").alias("n"), F.count_if(churned()).alias("left"))
    similar = Window.partitionBy(*kind)  # one row per offer
    without = F.col("offer").isNull()
    rated = cells.withColumn("usual", F.max(F.when(without, F.col("left") / F.col("n"))).over(similar)).where(~without)
    known = F.col("usual").isNotNull()
    sums = rated.groupBy("offer").agg(
        F.sum("n").alias("customers"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("compared"),
        F.sum(F.when(known, F.col("left"))).alias("left"), F.sum(F.col("n") * F.col("usual")).alias("expected"))
    return sums.select(
        "offer", "customers", "compared", F.try_divide("left", "compared").alias("churn_rate"),
        F.try_divide("expected", "compared").alias("expected_rate"), F.try_divide("left", "expected").alias("ratio"))
