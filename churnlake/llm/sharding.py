"""Balanced shards that keep linked documents together, by label propagation.

Documents with equal links start in shards drawn by hash and move, over a few
joins, towards the shard that already holds most of their neighbours, as long
as that shard has room.  Documents without neighbours go wherever they even out
the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.running import running_total
from churnlake.llm.storage import pinned

UNITS_PER_SHARD = 8
ROUNDS = 8
QUOTA_STEPS = 64


def _propagate(units: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Move units (link, unit, n, shard) towards their link's fullest shards within the capacity."""
    spark = units.sparkSession
    for turn in range(rounds):
        held = {r.shard: r.n for r in units.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = spark.createDataFrame([(s, max(capacity - held.get(s, 0), 0)) for s in range(shards)], "shard int, room long")
        crowd = units.groupBy("link", "shard").agg(F.sum("n").alias("n")).join(F.broadcast(room), "shard")
        order = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard", "room")), asc=False)
        wanted = crowd.groupBy("link").agg(order.alias("order"), F.sum("n").alias("size"))
        fullest = F.slice("order", F.lit(1), F.greatest(F.ceil(F.col("size") / capacity), F.lit(1)).cast("int"))
        open_shards = F.filter("order", lambda x: x.room > 0)
        wanted = wanted.select("link", fullest.alias("fullest"), F.slice(open_shards, F.lit(1), F.size(fullest)).alias("targets"))
        pick = F.get("targets", F.pmod(F.xxhash64("link", "unit", F.lit(turn)), F.greatest(F.size("targets"), F.lit(1))).cast("int"))
        moves = (
            units.join(wanted, "link")
            .where(~F.exists("fullest", lambda x: x.shard == F.col("shard")))
            .withColumn("to", pick.shard)
            .where("to is not null and to != shard")
            .select("link", "unit", "n", "to", F.pmod(F.xxhash64("link", "unit"), F.lit(QUOTA_STEPS)).cast("int").alias("step"))
        )
        moves = pinned(moves, "moves")
        asked = moves.groupBy("to", "step").agg(F.sum("n").alias("n")).orderBy("to", "step").collect()
        free, steps = {r.shard: r.room for r in room.collect()}, []
        for to, step, n in asked:  # at most shards x QUOTA_STEPS rows
            if n <= free[to]:
                free[to] -= n
                steps.append((to, step))
        if not steps:
            return units
        allowed = spark.createDataFrame(steps, "to int, step int")
        accepted = moves.join(F.broadcast(allowed), ["to", "step"]).select("link", "unit", "to")
        units = pinned(units.join(accepted, ["link", "unit"], "left").select("link", "unit", "n", F.coalesce("to", "shard").alias("shard")), "units")
    return units


def balanced_shards(docs: DataFrame, link: Column, shards: int, id_column: str = "doc_id", rounds: int = ROUNDS) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by at most one.

    Rows with an equal, non-NULL ``link`` are neighbours and share a shard where
    the counts allow; a group larger than a shard fills several.  Returns
    ``id_column``, ``link``, ``shard`` (from 0) and ``slot`` (from 0, without
    gaps in each shard).  Ids may repeat or be NULL; an empty table stays empty.
    """
    rows = pinned(docs.select(F.col(id_column).alias("id"), link.alias("link")), "links")
    rows = rows.withColumn("unit", F.pmod(F.xxhash64("id", "link"), F.lit(shards * UNITS_PER_SHARD)).cast("int"))
    total = rows.count()
    if not total:
        return rows.select(F.col("id").alias(id_column), "link", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    counts = rows.where("link is not null").groupBy("link", "unit").agg(F.count("*").alias("n"))
    groups = counts.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1").select("link")
    units = pinned(counts.join(groups, "link").withColumn("shard", F.col("unit") % shards), "units")
    units = _propagate(units, shards, total // shards, rounds)
    settled = rows.join(units.select("link", "unit", F.col("shard").alias("linked")), ["link", "unit"], "left")
    settled = settled.select("id", "link", F.coalesce("linked", F.col("unit") % shards).alias("shard"), F.when(F.col("linked").isNull(), 1).otherwise(0).alias("alone"))
    return _even_out(pinned(settled, "settled"), shards, total).withColumnRenamed("id", id_column)


def _even_out(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Number the rows of each shard, free ones last, and hand the surplus of full shards to the others."""
    numbered = running_total(rows, ["shard", "alone"], ["id", "link"], F.lit(1), "rank")
    counts = {(r.shard, r.alone): r.n for r in rows.groupBy("shard", "alone").agg(F.count("*").alias("n")).collect()}
    places, gaps, surplus, filled = [], [], 0, 0
    for shard in range(shards):
        linked, alone = counts.get((shard, 0), 0), counts.get((shard, 1), 0)
        target = total // shards + (shard < total % shards)
        places.append((shard, linked, target, surplus))
        surplus += max(linked + alone - target, 0)
        if linked + alone < target:
            gaps.append((filled, shard, linked + alone))
            filled += target - linked - alone
    spark = rows.sparkSession
    places = spark.createDataFrame(places, "shard int, linked long, target long, surplus long")
    slot = F.col("rank") + F.when(F.col("alone") == 1, F.col("linked")).otherwise(0)
    moved = F.col("surplus") + F.col("slot") - F.col("target")
    placed = numbered.join(F.broadcast(places), "shard").withColumn("slot", slot).withColumn("moved", F.when(F.col("slot") >= F.col("target"), moved))
    if gaps:
        literal = F.array(*[F.struct(F.lit(a).cast("long").alias("first"), F.lit(s).alias("shard"), F.lit(n).cast("long").alias("held")) for a, s, n in gaps])
        gap = F.element_at(F.filter(literal, lambda g: g.first <= F.col("moved")), -1)
        placed = placed.withColumn("gap", F.when(F.col("moved").isNotNull(), gap))
        placed = placed.withColumn("shard", F.coalesce("gap.shard", "shard")).withColumn("slot", F.coalesce(F.col("gap.held") + F.col("moved") - F.col("gap.first"), "slot"))
    return placed.select("id", "link", "shard", "slot")
