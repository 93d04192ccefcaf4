"""Source mixing, sharding and the whole pipeline on small, made-up rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlake.functions.permutation import permuted
from churnlake.llm.mixing import mix_sources, words_taken
from churnlake.llm.sharding import balanced_shards


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_keeps_every_number_once(spark, size):
    places = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit("key")).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(size))


def share_by_weight(sizes, weights, total, most):
    """Targets by the rule as stated: share by weight, cut at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        unit = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and unit * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * weight[s] for s in names}
        full |= over


def test_mix_meets_its_targets_and_repeats_itself(documents):
    rng = random.Random(6)
    rows = [(i, " ".join("w" for _ in range(rng.randint(0, 300))), None, rng.choice(["a", "a", "a", "b", "é", None])) for i in range(400)]
    rows += [(500, None, None, "a"), (500, None, None, "a"), (501, "x " * 20000, None, "b")]
    pieces = mix_sources(documents(rows), block_words=16)
    got = words_taken(pieces).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    targets = share_by_weight(sizes, (3, 1, 2), 1.5 * sum(sizes.values()), 2)
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in targets.items()}
    assert all(abs(taken[s] - t) <= 0.02 * t + 16 for s, t in targets.items())
    again = words_taken(mix_sources(documents(rows), block_words=16)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix_sources(documents([])).count() == 0


def test_shards_are_even_gapless_and_keep_links(spark):
    rng = random.Random(7)
    links = ["hot"] * 400 + [f"g{i // 3}" for i in range(300)] + [f"s{i}" for i in range(500)] + [None] * 7
    rng.shuffle(links)
    rows = [(i if i % 50 else None, link) for i, link in enumerate(links)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), F.col("link"), 10).collect()
    assert Counter((r.doc_id, r.link) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(slots) == 10 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shards = defaultdict(set)
    for r in got:
        shards[r.link].add(r.shard)
    assert len(shards["hot"]) <= 6  # 400 rows in shards of about 120
    assert sum(len(shards[f"g{i}"]) > 1 for i in range(100)) <= 5
    few = balanced_shards(spark.createDataFrame(rows[1:4], "doc_id long, link string"), F.col("link"), 10).collect()
    assert len({r.shard for r in few}) == 3


def test_pipeline_runs_over_clean_and_odd_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        result = corpus_pipeline.run(spark, folder)
        ids = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert 0 < result.select("doc_id").distinct().count() <= len(ids)
        assert {r.doc_id for r in result.select("doc_id").distinct().collect()} <= ids
