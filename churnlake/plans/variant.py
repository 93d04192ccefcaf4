"""The legacy per-batch transform, kept for parity checks.

The legacy job ran every few minutes on the rows newer than its mark, and
refitted everything on that batch: it discovered the category values present
in the batch, took approximate medians (1% rank error) and sample deviations
of the batch, and its missing-level indicators were always 0.  Here each
batch is an event-time window of RAW (NULL times form their own batch), and
all batches are transformed in one job: the per-batch statistics are two
grouped aggregates joined back on the batch key.

Indicator columns are named ``<column>_<value>`` from the values discovered
in any batch; in a batch where a value was not discovered the indicator is
NULL, as the legacy append stored it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import encoding as enc
from churnlake.operators.state import MAX_LEVELS

BATCH = "batch"


def batch_key(ts: str, seconds: int) -> F.Column:
    """Start of the ``seconds``-wide event-time window holding ``ts``; NULL times give NULL."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)) * F.lit(seconds))


def _indicator_names(pairs: list[tuple[str, str | None]]) -> dict[tuple[str, str | None], str]:
    names, seen = {}, {}
    for column, value in pairs:
        base = f"{column}_{'nan' if value is None else value}"
        key = base.lower()
        seen[key] = seen.get(key, 0) + 1
        names[(column, value)] = base if seen[key] == 1 else f"{base}__{seen[key]}"
    return names


def _join_on_batch(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the batch key, NULL batch matching NULL batch.

    ``right`` has one row per batch, so it is broadcast and a busy day is not
    gathered in one task.
    """
    r = right.withColumnRenamed(BATCH, "_b")
    return left.join(F.broadcast(r), F.col(BATCH).eqNullSafe(F.col("_b")), "left").drop("_b")


def per_batch_transform(raw: DataFrame, batch_seconds: int = 86_400, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Every RAW row transformed with the statistics of its own batch.

    Raises when there are more than ``max_levels`` category values.
    """
    keyed = raw.withColumn(BATCH, batch_key(spec.EVENT_TIME, batch_seconds))
    present = keyed.select(
        BATCH, F.explode(F.array(*[F.struct(F.lit(c).alias("c"), enc.col(c).alias("v")) for c in spec.CATEGORIES])).alias("p")
    ).select(BATCH, "p.c", "p.v").distinct()
    vocab = present.select("c", "v").distinct().limit(max_levels + 1).collect()
    if len(vocab) > max_levels:
        raise ValueError(f"category vocabulary exceeds {max_levels} levels")
    order = {c: i for i, c in enumerate(spec.CATEGORIES)}
    pairs = sorted({(r["c"], r["v"]) for r in vocab}, key=lambda p: (order[p[0]], p[1] is None, p[1] or ""))
    names = _indicator_names(pairs)
    tag = F.concat_ws("|", F.col("c"), F.coalesce(F.col("v"), F.lit("\u0000")))
    seen = present.groupBy(BATCH).agg(F.collect_set(tag).alias("_seen"))

    medians = keyed.groupBy(BATCH).agg(
        *[F.percentile_approx(enc.col(n).cast("double"), 0.5, 100).alias(f"_med_{n}") for n in spec.PLAIN_NUMERICS]
    )
    with_med = _join_on_batch(keyed, medians)
    values = {a: enc.log_amount(enc.col(a)) for a in spec.AMOUNTS}
    values.update({n: F.coalesce(enc.col(n).cast("double"), F.col(f"_med_{n}"), F.lit(0.0)) for n in spec.PLAIN_NUMERICS})
    valued = with_med.withColumns({f"_v_{k}": v for k, v in values.items()})
    moments = valued.groupBy(BATCH).agg(
        *[x for k in values for x in (F.avg(f"_v_{k}").alias(f"_m_{k}"), F.stddev_samp(f"_v_{k}").alias(f"_s_{k}"))]
    )
    stats = _join_on_batch(moments, seen)
    full = _join_on_batch(valued, stats)

    out = [enc.col(spec.EVENT_ID), F.col(BATCH)]
    codes = enc.flag_codes()
    for f in spec.LEADING_INT_FEATURES:
        out.append(codes[f].alias(f) if f in codes else F.coalesce(enc.col(f).cast("int"), F.lit(0)).alias(f))
    for (c, v), name in names.items():
        key = f"{c}|{v if v is not None else chr(0)}"
        hit = F.lit(0) if v is None else enc.indicator(enc.col(c), v)
        out.append(F.when(F.array_contains(F.col("_seen"), F.lit(key)), hit).alias(name))
    for k in values:
        suffix = "_log_scaled" if k in spec.AMOUNTS else "_scaled"
        out.append(enc.zscore_columns(F.col(f"_v_{k}"), F.col(f"_m_{k}"), F.col(f"_s_{k}")).alias(k + suffix))
    out += [enc.churn_label(enc.col(spec.LABEL_SOURCE)).alias(spec.LABEL_SOURCE), enc.col(spec.EVENT_TIME)]
    return full.select(*out)
