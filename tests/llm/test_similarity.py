"""Near-duplicate groups against brute force over small, made-up rows."""

import random
import re

import numpy as np
import pytest

from churnlake.llm.components import connected_components
from churnlake.llm.jaccard import near_duplicate_groups
from churnlake.llm.vectors import choose_pivots, near_duplicate_vectors, pivot_count


def brute_force_groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(documents, width, percent):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "中文"]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 50))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    texts += [None, "", " \t ", "one", "ONE", "one two", "one two"]
    rows = list(enumerate(texts, start=5))
    sets = {i: shingles(t, width) for i, t in rows}
    expected = brute_force_groups(sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r.doc_id: r for r in near_duplicate_groups(documents(rows), width, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_near_copies_among_many_texts_of_one_template(documents):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(80)]
    texts = []
    for i in range(2000):
        own = [f"o{i}x{k}" for k in range(40)]
        texts += [" ".join(template + own), " ".join(template + own[:-5] + [f"c{i}x{k}" for k in range(5)])]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(rows)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_ids_missing_ids_and_no_rows(documents):
    text = " ".join(f"a{i}" for i in range(40))
    rows = [(1, text), (1, "other words that are not near at all"), (None, text), (2, text), (2, text)]
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (2, 1), (2, 1)]
    assert near_duplicate_groups(documents([])).count() == 0


def test_components_of_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for crowd in range(20):
        centre = rng.normal(size=24)
        for _ in range(int(rng.integers(1, 40))):
            rows.append((len(rows), crowd % 3, (centre + rng.normal(size=24) * 0.12).tolist()))
    rows.append((len(rows), 0, rows[0][2]))
    usable = len(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24]
    rows += [(usable + i, 0, v) for i, v in enumerate(odd)] + [(usable + 9, None, rows[0][2])]
    points = np.array([r[2] for r in rows[:usable]])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[1] for r in rows[:usable]])
    linked = (points @ points.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    found = np.array([got[i].n_links for i in range(usable)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.9 * linked.sum()
    if found.sum() == linked.sum():
        assert {i: got[i].component_id for i in range(usable)} == brute_force_groups(range(usable), lambda a, b: linked[a, b])
    assert all(got[i].n_links == 0 and got[i].kept for i in list(got)[usable:] if i >= usable)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_that_all_point_one_way_keep_their_links(spark):
    rng = np.random.default_rng(11)
    points = 2 * np.ones(48) / 48**0.5 + rng.normal(size=(1500, 48)) / 48**0.5
    points = np.concatenate([points, points + rng.normal(size=points.shape) * rng.uniform(0.01, 0.07, (1500, 1))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    assert 0.75 < cosines.mean() < 0.85
    table = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(points)], "vec_id long, label int, embedding array<double>")
    linked = cosines >= 0.98
    np.fill_diagonal(linked, False)
    pivots = choose_pivots(table, pivot_count(len(points))).directions
    assert len(pivots) == pivot_count(len(points)) == 128 and pivot_count(10**9) == 3500
    found = sum(r.n_links for r in near_duplicate_vectors(table).collect())
    assert linked.sum() > 1000 and 0.9 * linked.sum() <= found <= linked.sum()
