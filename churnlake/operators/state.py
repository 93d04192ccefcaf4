"""The fitted feature state: category vocabulary and scaling statistics.

Training, scoring and decoding share one state so that they agree.  The
state is small (one row per category level and one per scaled feature) and
is stored in two tables with the layouts of ``category_levels`` and
``feature_stats``.  Fitting is one aggregate pass over the data (the moments
of imputed values are derived from the non-NULL moments and the median), and
only those few numbers reach the driver.  Applying it is one projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import spec
from churnlake.functions import encoding as enc

# A vocabulary larger than this is not a category column; the default bound on what is collected.
MAX_LEVELS = 10_000

LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("level", T.StringType(), True),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("indicator", T.StringType(), False),
    ]
)
STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("output_column", T.StringType(), False),
        T.StructField("transform", T.StringType(), False),
        T.StructField("median", T.DoubleType(), True),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("std", T.DoubleType(), False),
        T.StructField("ddof", T.IntegerType(), False),
    ]
)


@dataclass(frozen=True)
class Level:
    column_name: str
    level: str | None
    position: int
    indicator: str


@dataclass(frozen=True)
class Stat:
    feature: str
    output_column: str
    transform: str
    median: float | None
    mean: float
    std: float
    ddof: int


def median_expr(c: Column, name: str, method: str) -> Column:
    """Median of the non-NULL values.

    ``lower``: the smallest value with at least half the values at or below it
    (``percentile_disc``, over the column ``name``; NaN counts as missing).  ``interpolated``: the mean of the two middle values
    for an even count.  ``approx``: within a 1% rank error, in one sketch.
    """
    d = c.cast("double")
    if method == "lower":
        v = f"CAST(`{name}` AS DOUBLE)"
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN isnan({v}) THEN NULL ELSE {v} END)")
    if method == "interpolated":
        return F.median(d)
    if method == "approx":
        return F.percentile_approx(d, 0.5, 100)
    raise ValueError(f"unknown median method {method}")


def discover_levels(df: DataFrame, columns: list[str] = spec.CATEGORIES, max_levels: int = MAX_LEVELS) -> list[Level]:
    """Distinct values of each category column, NULL included, sorted by code
    point with NULL last.  Raises when there are more than ``max_levels`` of
    them, since every level becomes a feature column."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), enc.col(c).cast("string").alias("level"))
                            for c in columns])).alias("v")
    ).select("v.*").distinct()
    rows = stacked.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"category vocabulary exceeds {max_levels} levels")
    levels = []
    for c in columns:
        values = sorted({r["level"] for r in rows if r["column_name"] == c and r["level"] is not None})
        has_null = any(r["level"] is None for r in rows if r["column_name"] == c)
        ordered = values + ([None] if has_null else [])
        for i, v in enumerate(ordered):
            levels.append(Level(c, v, i, spec.indicator_name(c, v)))
    check_levels(levels)
    return levels


def check_levels(levels: list[Level]) -> None:
    """Indicator names must be unique, also ignoring case."""
    seen = set()
    for lvl in levels:
        key = lvl.indicator.lower()
        if key in seen:
            raise ValueError(f"indicator name collides: {lvl.indicator}")
        seen.add(key)


@dataclass
class FeatureState:
    levels: list[Level]
    stats: list[Stat]
    null_indicator: bool = True
    extra: dict = field(default_factory=dict)

    # ----------------------------------------------------------------- build
    @classmethod
    def from_frames(cls, levels_df: DataFrame, stats_df: DataFrame | None = None, max_levels: int = MAX_LEVELS) -> FeatureState:
        """Load a saved state from its two small tables; raises above ``max_levels`` levels."""
        lv = levels_df.select("column_name", "level", "position", "indicator").limit(max_levels + 1).collect()
        if len(lv) > max_levels:
            raise ValueError(f"category vocabulary exceeds {max_levels} levels")
        order = {c: i for i, c in enumerate(spec.CATEGORIES)}
        levels = sorted(
            {Level(r["column_name"], r["level"], int(r["position"]), r["indicator"]) for r in lv},
            key=lambda x: (order.get(x.column_name, len(order)), x.column_name, x.position),
        )
        check_levels(levels)
        stats = []
        if stats_df is not None:
            for r in stats_df.collect():
                stats.append(
                    Stat(r["feature"], r["output_column"], r["transform"],
                         None if r["median"] is None else float(r["median"]),
                         float(r["mean"]), float(r["std"]), int(r["ddof"]))
                )
        return cls(levels, stats)

    @classmethod
    def fit(cls, df: DataFrame, levels: list[Level] | None = None, median: str = "lower", ddof: int = 1,
            amounts: list[str] = spec.AMOUNTS, numerics: list[str] = spec.PLAIN_NUMERICS) -> FeatureState:
        """Fit medians and moments on ``df``; discover the vocabulary unless given."""
        if levels is None:
            levels = discover_levels(df)
        return cls(levels, fit_stats(df, amounts, numerics, median, ddof))

    # ------------------------------------------------------------- accessors
    def indicator_columns(self) -> list[str]:
        return [lvl.indicator for lvl in self.levels]

    def scaled_columns(self) -> list[str]:
        return [s.output_column for s in self.ordered_stats()]

    def feature_columns(self) -> list[str]:
        """All model features in vector order."""
        return spec.LEADING_INT_FEATURES + self.indicator_columns() + self.scaled_columns()

    def ordered_stats(self) -> list[Stat]:
        by_feature = {s.feature: s for s in self.stats}
        order = [a for a in spec.AMOUNTS if a in by_feature] + [n for n in spec.PLAIN_NUMERICS if n in by_feature]
        order += [s.feature for s in self.stats if s.feature not in order]
        return [by_feature[f] for f in order]

    def stat(self, feature: str) -> Stat | None:
        for s in self.stats:
            if s.feature == feature:
                return s
        return None

    def medians(self) -> dict[str, float | None]:
        return {s.feature: s.median for s in self.stats if s.transform == "identity"}

    def levels_of(self, column: str) -> list[Level]:
        return sorted([lvl for lvl in self.levels if lvl.column_name == column], key=lambda x: x.position)

    # ----------------------------------------------------------------- apply
    def feature_exprs(self) -> list[Column]:
        """The feature columns as expressions over RAW attribute columns."""
        out = []
        for name in spec.LEADING_INT_FEATURES:
            if name in spec.FLAG_POSITIVE:
                out.append(enc.flag_code(enc.col(name), spec.FLAG_POSITIVE[name]).alias(name))
            else:
                out.append(F.coalesce(enc.col(name).cast("int"), F.lit(0)).alias(name))
        for lvl in self.levels:
            if lvl.level is None and not self.null_indicator:
                out.append(F.lit(0).alias(lvl.indicator))
            else:
                out.append(enc.indicator(enc.col(lvl.column_name), lvl.level).alias(lvl.indicator))
        for s in self.ordered_stats():
            out.append(enc.zscore(transformed_value(s, s.median), s.mean, s.std).alias(s.output_column))
        return out

    def transform(self, df: DataFrame, before: list[str] | None = None, after: list[Column] | None = None) -> DataFrame:
        """One projection: ``before`` columns, the features, then ``after``."""
        lead = [enc.col(c) for c in (before or [])]
        return df.select(*lead, *self.feature_exprs(), *(after or []))

    # --------------------------------------------------------------- storage
    def levels_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(lv.column_name, lv.level, lv.position, lv.indicator) for lv in self.levels]
        return spark.createDataFrame(rows, LEVELS_SCHEMA)

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s.feature, s.output_column, s.transform, s.median, s.mean, s.std, s.ddof) for s in self.ordered_stats()]
        return spark.createDataFrame(rows, STATS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.levels_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/category_levels")
        self.stats_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/feature_stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        return cls.from_frames(spark.read.parquet(f"{path}/category_levels"), spark.read.parquet(f"{path}/feature_stats"))


def transformed_value(s: Stat | str, median: float | None = None, transform: str | None = None) -> Column:
    """The value a scaled feature standardises: ln(1+clean amount) or the imputed numeric."""
    if isinstance(s, Stat):
        name, transform = s.feature, s.transform
    else:
        name = s
    if transform == "log1p":
        return enc.log_amount(enc.col(name))
    return enc.impute(enc.col(name), median)


def fit_stats(df: DataFrame, amounts: list[str], numerics: list[str], method: str, ddof: int) -> list[Stat]:
    """Medians and moments in one aggregate pass.

    The moments of an imputed column follow from its non-NULL count, mean
    and population variance and the median that fills the n0 NULLs:
    mean = (n1 * mean1 + n0 * m) / n and
    M2 = n1 * var1 + n1 * (mean1 - mean)^2 + n0 * (m - mean)^2,
    the pairwise combination of two groups' moments, so imputation needs no
    second pass over the data.
    """
    std_fn = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in amounts:
        v = enc.log_amount(enc.col(a))
        aggs += [F.avg(v).alias(f"m_{a}"), std_fn(v).alias(f"s_{a}")]
    for c in numerics:
        d = enc.col(c).cast("double")
        d = F.when(~F.isnan(d), d)
        aggs += [median_expr(enc.col(c), c, method).alias(f"med_{c}"), F.count(d).alias(f"n_{c}"),
                 F.avg(d).alias(f"a_{c}"), F.var_pop(d).alias(f"v_{c}")]
    row = df.agg(*aggs).collect()[0]
    n = int(row["_n"])
    stats = []
    for a in amounts:
        mean, std = row[f"m_{a}"], row[f"s_{a}"]
        stats.append(Stat(a, f"{a}_log_scaled", "log1p", None, 0.0 if mean is None else float(mean),
                          0.0 if std is None or std != std else float(std), ddof))
    for c in numerics:
        med = 0.0 if row[f"med_{c}"] is None else float(row[f"med_{c}"])
        n1 = int(row[f"n_{c}"])
        n0 = n - n1
        mean1 = float(row[f"a_{c}"]) if n1 else 0.0
        var1 = float(row[f"v_{c}"]) if n1 else 0.0
        if n == 0:
            mean, std = 0.0, 0.0
        else:
            mean = (n1 * mean1 + n0 * med) / n
            m2 = n1 * var1 + n1 * (mean1 - mean) ** 2 + n0 * (med - mean) ** 2
            denom = n - ddof
            std = math.sqrt(max(m2, 0.0) / denom) if denom > 0 else 0.0
        stats.append(Stat(c, f"{c}_scaled", "identity", med, mean, std, ddof))
    return stats
