"""Churn patterns and offer effects against plain versions over the customer master."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from churnlake import spec
from churnlake.plans import jobs, retention


def plain_patterns(rows, columns):
    have, left = Counter(), Counter()
    for row in rows:
        items = sorted(f"{c}={row[c]}" for c in columns if row[c] is not None)
        for size in range(4):
            for pattern in combinations(items, size):
                have[pattern] += 1
                left[pattern] += row["customer_status"] == "Churned"
    overall = left[()] / len(rows)
    found = {}
    for pattern, n in have.items():
        rate = left[pattern] / n
        smaller = [p for size in range(len(pattern)) for p in combinations(pattern, size)]
        if pattern and 100 * n >= len(rows) and all(rate > left[p] / have[p] for p in smaller):
            found[" & ".join(pattern)] = (n, left[pattern], rate, pytest.approx(rate / overall))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_patterns_match_a_plain_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["pattern"]: tuple(r)[1:] for r in jobs.find_churn_patterns(spark, data_dir).collect()}
    want = plain_patterns(jobs.build_customer_master(spark, data_dir).collect(), (*spec.FLAGS, *spec.CATEGORIES))
    assert got == want and got


def test_no_pattern_without_churn(spark):
    schema = "contract string, offer string, customer_status string"
    stayed = spark.createDataFrame([("A", "x", "Stayed"), ("B", None, None)], schema)
    for master in (stayed, stayed.limit(0)):
        assert retention.churn_patterns(master, ["contract", "offer"]).collect() == []


def plain_effects(rows):
    def kind(r):
        t = r["tenure_in_months"]
        return r["contract"], r["internet_type"], -(-t // 12) if t is not None and 1 <= t <= 72 else 0

    usual, offers = defaultdict(list), defaultdict(list)
    for r in rows:
        (usual[kind(r)] if r["offer"] is None else offers[r["offer"]]).append((kind(r), r["customer_status"] == "Churned"))
    found = {}
    for offer, held in offers.items():
        compared = [(sum(x for _, x in usual[k]) / len(usual[k]), left) for k, left in held if usual.get(k)]
        rate = sum(left for _, left in compared) / len(compared) if compared else None
        expected = sum(e for e, _ in compared) / len(compared) if compared else None
        found[offer] = [len(held), len(compared), rate, expected, rate / expected if expected else None]
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_offer_effects_match_a_plain_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["offer"]: list(r)[1:] for r in jobs.compare_offer_churn(spark, data_dir).collect()}
    want = plain_effects(jobs.build_customer_master(spark, data_dir).collect())
    assert got.keys() == want.keys() and got
    for offer, values in want.items():
        assert [v is None for v in got[offer]] == [v is None for v in values]
        assert [v for v in got[offer] if v is not None] == pytest.approx([v for v in values if v is not None])


def test_offer_example(spark):
    rows = [("x", "A", "Churned"), ("x", "B", "Stayed"), ("y", "C", "Churned")]
    rows += [(None, "A", "Churned" if i < 1 else "Stayed") for i in range(5)] + [(None, "B", "Churned" if i < 3 else "Stayed") for i in range(10)]
    master = spark.createDataFrame([(*r, None, 5) for r in rows], "offer string, contract string, customer_status string, internet_type string, tenure_in_months int")
    got = {r["offer"]: tuple(r)[1:] for r in retention.offer_effects(master).collect()}
    assert got == {"x": (2, 2, 0.5, pytest.approx(0.25), pytest.approx(2.0)), "y": (1, 0, None, None, None)}
