"""One clean row per customer, and what follows from it: survival curves and segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import encoding as enc
from churnlake.functions import vectors as vec
from churnlake.operators.state import FeatureState, Level
from churnlake.plans.reports import churned

TENURE = "tenure_in_months"
#: Customers whose feature vectors one task holds at most; a vector is many times larger than the stored row.
VECTORS_PER_TASK = 100_000


def _clean_text(c: Column) -> Column:
    """Text without outer spaces; what then reads as a missing value is NULL."""
    trimmed = F.trim(c)
    return F.when(~trimmed.isin(spec.TRAINING_MISSING_TOKENS), trimmed)


def _usual_spelling(c: Column, values: list[str]) -> Column:
    """The allowed value that equals the text but for case, else the text itself."""
    if not values:
        return c
    spellings = F.create_map(*[F.lit(x) for v in values for x in (v.lower(), v)])
    return F.coalesce(F.try_element_at(spellings, F.lower(c)), c)


def _rare_city_spellings(customers: DataFrame) -> DataFrame:
    """(city, spelling) for every spelling that differs from its city's most frequent one."""
    counts = customers.where("city is not null").groupBy("city").agg(F.count("*").alias("n"))
    usual = counts.groupBy(F.lower("city").alias("name")).agg(F.min(F.struct(-F.col("n"), "city")).getField("city").alias("spelling"))
    return counts.join(usual, F.lower("city") == F.col("name")).where("city != spelling").select("city", "spelling")


def customer_master(customers: DataFrame, allowed: dict[str, list[str]]) -> DataFrame:
    """The extract cleaned and reduced to one row per customer_id, with ``source_rows``.

    The row with the longest tenure stays; of equal ones the row that is larger
    in the first differing column.  ``allowed`` gives the proper spellings of
    flags, categories and status; cities take their most frequent spelling.
    """
    texts = {f.name for f in customers.schema if f.dataType.typeName() == "string"} - {spec.CUSTOMER_ID}
    cleaned = customers.select(*[
        _usual_spelling(_clean_text(enc.col(c)), allowed.get(c, [])).alias(c) if c in texts else enc.col(c) for c in customers.columns])
    spelled = cleaned.join(_rare_city_spellings(cleaned), "city", "left").withColumn("city", F.coalesce("spelling", "city"))
    row = F.struct(*[enc.col(c) for c in customers.columns])
    latest = F.max(F.struct(enc.col(TENURE).alias("tenure"), row.alias("row"))).getField("row")
    return spelled.groupBy(F.col(spec.CUSTOMER_ID).alias("_id")).agg(latest.alias("_row"), F.count("*").alias("source_rows")).select("_row.*", "source_rows")


def survival_curves(master: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still there after each tenure, per contract.

    Churned customers left at their tenure; all others were still there then.
    The windows run over one row per contract and tenure.
    """
    each = master.where(F.col(TENURE).isNotNull()).groupBy("contract", TENURE).agg(
        F.count("*").alias("customers"), F.count_if(churned()).alias("churned"))
    by_contract = Window.partitionBy("contract")
    longer = by_contract.orderBy(F.desc(TENURE)).rowsBetween(Window.unboundedPreceding, 0)
    shorter = by_contract.orderBy(TENURE).rowsBetween(Window.unboundedPreceding, 0)
    return each.withColumn("at_risk", F.sum("customers").over(longer)).select(
        "contract", TENURE, "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter).alias("survival"))


def segments(master: DataFrame, levels: list[Level], k: int = 5, seed: int = 0) -> DataFrame:
    """Every customer's segment out of ``k`` by k-means over the model features.

    ``distance`` is measured to the mean of the segment's customers.  There are
    fewer segments when fewer than ``k`` customers differ in their features.
    """
    state = FeatureState.fit(master, levels=levels, median="interpolated", ddof=0)
    names = state.feature_columns()
    tasks = -(-master.count() // VECTORS_PER_TASK)
    if tasks > master.rdd.getNumPartitions():
        master = master.repartition(tasks, spec.CUSTOMER_ID)
    rows = state.transform(master, before=[spec.CUSTOMER_ID], after=[F.coalesce(churned(), F.lit(False)).alias("_churned")]).select(
        spec.CUSTOMER_ID, "_churned", vec.pack(names).alias("features"))
    rows = rows.withColumn("vector", array_to_vector("features"))
    points = rows.select("vector").persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="vector", predictionCol="segment").fit(points)
    finally:
        points.unpersist()
    placed = model.transform(rows).drop("vector")
    centres = placed.groupBy("segment").agg(
        F.array(*[F.avg(F.get("features", F.lit(i))) for i in range(len(names))]).alias("centre"),
        F.count("*").alias("segment_customers"), F.avg(F.col("_churned").cast("double")).alias("segment_churn_rate"))
    squares = F.aggregate(F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return placed.join(F.broadcast(centres), "segment").select(  # at most k rows
        spec.CUSTOMER_ID, "segment", F.sqrt(squares).alias("distance"), "segment_customers", "segment_churn_rate")
