"""Daily profiles, unknown message fields and linked accounts against plain versions."""

import bisect
import itertools
import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from churnlake import spec
from churnlake.operators import linking
from churnlake.operators.linking import link_accounts
from churnlake.plans import daily_profiles, jobs, unknown_fields


def test_a_range_is_answered_from_stored_days(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/customer_events_raw.parquet")
    path, (first, last) = str(tmp_path / "days"), jobs.PROFILE_DATES
    day = F.to_date("event_timestamp")
    daily_profiles.store_profiles(raw.where(day < "2025-02-15"), path)
    daily_profiles.store_profiles(raw.where((day >= "2025-02-14") | day.isNull()), path)  # the 14th is replaced, not doubled
    got = {r.column_name: r for r in daily_profiles.profile_range(spark, path, first, last).collect()}
    inside = raw.where(day.between(F.lit(first), F.lit(last))).select(*[F.col(c).cast("double") for c in daily_profiles.COLUMNS]).toPandas()
    assert set(got) == set(daily_profiles.COLUMNS)
    for name, row in got.items():
        values = sorted(inside[name].dropna())
        assert (row.non_null, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert abs(row.mean - sum(values) / len(values)) < 1e-6
        assert abs(row.distinct_approx - len(set(values))) <= 0.05 * len(set(values)) + 2
        for q in (0.1, 0.5, 0.9):
            found, wanted, slack = row[f"p{int(q * 100)}"], q * len(values), max(0.01 * len(values), 1)
            assert bisect.bisect_left(values, found) + 1 <= wanted + slack and bisect.bisect_right(values, found) >= wanted - slack


def test_empty_ranges_and_columns(spark, tmp_path):
    row = {c: None for c in daily_profiles.COLUMNS} | {"age": 5, "event_timestamp": datetime(2025, 2, 1, tzinfo=timezone.utc)}
    schema = ", ".join(f"{c} {'decimal(10,2)' if c in spec.AMOUNTS else 'int'}" for c in daily_profiles.COLUMNS) + ", event_timestamp timestamp"
    path = str(tmp_path / "days")
    daily_profiles.store_profiles(spark.createDataFrame([row], schema), path)
    for day, ages in ((date(2025, 2, 1), 1), (date(2025, 3, 1), 0)):
        rows = {r.column_name: r for r in daily_profiles.profile_range(spark, path, day, day).collect()}
        assert len(rows) == 12 and (rows["age"].non_null, rows["age"].p50) == (ages, 5.0 if ages else None)
        assert tuple(rows["monthly_charge"])[1:] == (0, None, None, None, 0, None, None, None)


def test_unknown_fields_are_kept_with_their_types(spark):
    # Made-up messages with misspelt, new and repeated keys; the last two are no objects.
    values = [b'{"AGE": 4, "Age": 5, "note": "x", "tags": [1], "Note": null}', b'{"note": 1, "note": {"a": "\xc3\xa9"}, "ok": true}',
              b'{"Age": "old", " timestamp ": "t"}', b'{"Age": 4}', b"[1]", b'{"note": 1']
    rows = [(i, 0, "t", v, datetime(2025, 2, 1, 0, i, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    unknown = unknown_fields.unknown_fields(spark.createDataFrame(rows + rows[:1], spec.topic_schema()))
    got = {(r.field, r.json_type): (r.messages, r.meant_column) for r in unknown_fields.field_report(unknown).collect()}
    assert got == {("AGE", "number"): (1, "age"), ("note", "string"): (1, None), ("tags", "array"): (1, None), ("Note", "null"): (1, None),
                   ("note", "object"): (1, None), ("ok", "boolean"): (1, None), (" timestamp ", "string"): (1, "event_timestamp")}
    assert unknown.where("offset = 2 and accepted").count() == 0


def test_linked_accounts_equal_a_comparison_of_all_pairs(spark):
    # Made-up customers crowded into a few places.
    rng = random.Random(8)
    rows = [(f"{i:03}", rng.choice(["Male", "Female", None]), rng.randint(30, 34), rng.choice(["Lyon", "lyon", "Lyn", "Lion", "Paris", "L", "", None]),
             45 + rng.randint(0, 12) * 0.0001, -0.0004 + rng.randint(0, 12) * 0.0001) for i in range(250)]

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = set()
    for a, b in itertools.combinations([r for r in rows if None not in r], 2):
        if a[1] == b[1] and abs(a[2] - b[2]) <= 1 and abs(a[4] - b[4]) <= 0.0003 and abs(a[5] - b[5]) <= 0.0003 and one_edit(a[3].lower(), b[3].lower()):
            expected.add((a[0], b[0], a[3].lower() == b[3].lower()))
    accounts = spark.createDataFrame(rows, "customer_id string, gender string, age int, city string, latitude double, longitude double")
    got = [tuple(r) for r in link_accounts(accounts).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 50


def test_accounts_are_listed_in_few_cells(spark):
    # Made-up accounts spread evenly over a region.
    spread = spark.range(10_000).select(F.lit(45.0) + F.col("id") * 0.0001237)
    listed = spread.toDF("latitude").select(linking._cells(F.col("latitude")))
    assert 10_000 < listed.count() < 13_000
