"""Reading a CSV extract with display-name headers, and the column helpers."""

import tempfile

from pyspark.sql import functions as F

from churnlake import spec
from churnlake.operators.columns import NON_FEATURE_COLUMNS, drop_columns, rename_columns
from churnlake.sources import sinks
from churnlake.sources import tables as tb
from churnlake.testing import compare_frames


def test_csv_extract_round_trip(spark, odd):
    customers = spark.read.parquet(f"{odd}/telecom_customers.parquet")
    display = {n: d for n, d in spec.DISPLAY_NAMES.items()}
    exported = customers.select(*[F.col(c).alias(display.get(c, c.replace("_", " ").title())) for c in customers.columns])
    path = tempfile.mkdtemp(prefix="csv-test-") + "/extract"
    (exported.write.option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = tb.read_csv_extract(spark, path, schema=exported.schema)
    assert set(spec.ATTRIBUTE_NAMES) <= set(back.columns)
    got = tb.read_customer_extract(back)
    want = tb.read_customer_extract(customers)
    assert compare_frames(got.toPandas(), want.toPandas()) == []


def test_append_and_overwrite(spark):
    path = tempfile.mkdtemp(prefix="sink-test-") + "/t"
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    sinks.append_table(a, path)
    sinks.append_table(spark.createDataFrame([("y", 2)], "v string, k int"), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "x"), (2, "y")]
    sinks.overwrite_table(a, path)
    assert spark.read.parquet(path).count() == 1


def test_rename_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "customer_id int, `Monthly Charge` int, a_scaled int, city int")
    renamed = rename_columns(df, {"Monthly Charge": "monthly_charge", "Absent": "x"})
    assert renamed.columns == ["customer_id", "monthly_charge", "a_scaled", "city"]
    assert drop_columns(renamed, NON_FEATURE_COLUMNS, suffix="_scaled").columns == ["monthly_charge"]
