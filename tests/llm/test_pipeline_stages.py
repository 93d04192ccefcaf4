"""What each stage of the document pipeline keeps and drops, on made-up documents."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, syllables, n=40):
    return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two invented languages, one benchmark question and the odd cases."""
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    question = "A train travels 60 miles in 2 hours. How many miles does it travel in 5 hours?"
    rows = [(i, _text(rng, ["ka", "ru", "mi"] if i % 2 else ["sho", "wen", "plu"]), "x" if i % 2 else "y", f"s{i % 3}", 1) for i in range(200)]
    rows += [(300, rows[0][1], "y", "s0", 1), (301, rows[0][1] + " more", "y", "s0", 1)]  # an exact and a near copy
    rows += [(302, f"{rows[1][1]} {question}", "x", "s1", 1), (303, None, None, None, None), (304, "", "x", None, 0), (305, "12 ++ 34", "x", "s1", 8), rows[5]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_and_drop_the_right_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(name):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        return sorted(r.doc_id for r in kept.collect())

    everything = sorted([*range(200), 5, 300, 301, 302, 303, 304, 305])
    assert ids("language_id") == [i for i in everything if i not in (303, 304, 305)]
    assert ids("decontamination") == [i for i in everything if i != 302]
    kept = ids("near_duplicates")
    assert len({0, 300, 301} & set(kept)) == 1 and kept.count(5) == 1 and {303, 304, 305, *range(6, 200)} <= set(kept)
    assert set(ids("source_mix")) == set(everything)
    for name, stage in stages.items():
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_the_whole_pipeline_gives_even_shards_and_leaves_one_table(spark, folder):
    shards = corpus_pipeline.run(spark, folder).collect()
    assert {302, 303, 304, 305}.isdisjoint(r.doc_id for r in shards)
    sizes = [sum(r.shard == s for r in shards) for s in range(40)]
    assert max(sizes) - min(sizes) <= 1
