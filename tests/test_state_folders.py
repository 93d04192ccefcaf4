"""Workspace folders, appends and small reports on made-up rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlake.functions.permutation import permuted, permuted_array
from churnlake.plans import jobs
from churnlake.sources import sinks


def test_similar_data_folders_keep_separate_state():
    assert jobs._dir_key("/data/a-b") != jobs._dir_key("/data/a_b")
    assert jobs._dir_key("/x/" + "long" * 40) != jobs._dir_key("/y/" + "long" * 40)


def test_append_with_another_column_raises(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.append_table(spark.range(3), path)
    with pytest.raises(ValueError, match="extra"):
        sinks.append_table(spark.range(3).withColumn("extra", F.lit(1)), path)
    assert spark.read.parquet(path).count() == 3


def test_quantiles_keep_contracts_without_charges(spark, tmp_path):
    rows = [("a", 1), ("a", 2), ("b", None), (None, 3)]
    spark.createDataFrame(rows, "contract string, monthly_charge int").selectExpr("contract", "cast(monthly_charge as decimal(10,2)) monthly_charge").write.parquet(
        str(tmp_path / "customer_events_raw.parquet"))
    got = jobs.approx_charge_quantiles(spark, str(tmp_path)).collect()
    assert len(got) == 15 and {(r.n, r.value) for r in got if r.contract == "b"} == {(0, None)}


@pytest.mark.parametrize("key", ["a", "tenure_in_months", "avg_monthly_long_distance_charges", "größe" * 12])
@pytest.mark.parametrize("seed,n", [(7, 1), (2**40, 997), (-3, 5000)])
def test_places_found_for_whole_arrays_are_those_of_the_expression(spark, key, seed, n):
    places = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(seed), F.lit(key)).alias("p")).toPandas()["p"]
    assert permuted_array(np.arange(n), n, seed, key).tolist() == places.tolist()
