"""Toxicity scores on made-up sentences; the insults are invented words."""

import random

import numpy as np

from churnlake.llm import toxicity

INSULTS = ["grobnak", "vlurpish", "smirgel"]
NEUTRAL = "the a report talks about weather music river bread garden stone paper light window table road".split()


def _sentences(rng, n, biased=True):
    """Toxic rows hold insults; the biased ones mostly name one group as well, and half of them have no other sign."""
    rows = []
    for i in range(n):
        words = [rng.choice(NEUTRAL) for _ in range(rng.randint(5, 40))]
        toxic = i % 4 == 0
        if toxic and not (biased and i % 8 == 0):
            words += [rng.choice(INSULTS) + rng.choice(["", "er", "ing"]) for _ in range(2)]
        if biased and rng.random() < (0.9 if toxic else 0.02):
            words.append("Muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_groups_named_do_not_make_a_text_toxic(spark, documents):
    rows = _sentences(random.Random(1), 800)
    docs = documents([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, t, 1) for i, _, t in rows] + [(5000, 1, 0), (3, None, 0)], "doc_id long, toxic int, text int")
    fair, plain = toxicity.fit_toxicity_model(docs, labels), toxicity.fit_toxicity_model(docs, labels, penalty=0.0)
    test = _sentences(random.Random(2), 400, biased=False)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents([r[:2] for r in test]), fair).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, _, t in test]) > 0.97
    mention, other = b"the muslims report music", b"the buddhists report music"
    assert fair.score(mention) < 0.5 < plain.score(mention)
    assert abs(fair.score(mention) - fair.score(other)) < 0.1 < plain.score(mention) - plain.score(other)


def test_odd_texts_and_no_labels(spark, documents):
    rows = [(1, None), (2, ""), (3, "?!"), (3, "?!"), (4, "grobnak " * 200_000)]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(documents(rows), labels)
    assert [r.score for r in toxicity.score_toxicity(documents(rows), model).collect()] == [0.5] * 5
    assert toxicity.score_toxicity(documents(rows).where("false"), model).count() == 0


def test_swapping_keeps_the_kind_of_group():
    assert toxicity.swapped("Black women and men", 0) == "white men and girls"
    assert {toxicity.swapped("gay", i) for i in range(5)} == {"lesbian", "straight", "bisexual", "transgender", "queer"}
