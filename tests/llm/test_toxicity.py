"""Nearest labelled examples: exact search and held-out accuracy on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from icehouse.llm.toxicity import BlockIndex, learn_toxicity, score_toxicity

PLAIN = "ice water truck order price table chair window summer winter bag cold river".split()
# Invented words that stand for insults.
INSULTS = ["grumbolt", "snarkwit", "grumboltish"]


def test_search_equals_all_cosines():
    rng = np.random.default_rng(2)

    def vector():
        numbers = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.integers(1, 4, len(numbers)).astype(float)
        return numbers, weights / np.sqrt(weights @ weights)

    vectors = [vector() for _ in range(500)]
    dense = np.zeros((500, 40))
    for row, (numbers, weights) in zip(dense, vectors):
        row[numbers] = weights
    index = BlockIndex(vectors, 40, block=16)
    for numbers, weights in (vector() for _ in range(200)):
        cosine = np.round(dense[:, numbers] @ weights, 12)
        expected = np.lexsort((np.arange(500), -cosine))[:15]
        expected = expected[cosine[expected] > 0]
        found, near = index.nearest(numbers, weights, 15)
        assert found.tolist() == expected.tolist()
        assert np.allclose(near, cosine[expected])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    rows = []
    for i in range(600):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(PLAIN, k=rng.randint(3, 60)) + rng.choices(INSULTS, k=3) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", toxic))
    return rows


def test_held_out_texts_and_odd_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in texts], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame(
        [(i, t) for i, _, t in texts] + [(3, None), (99_999, 1), (None, 1)], "doc_id bigint, toxic int"
    )
    model = learn_toxicity(docs, labels, learn_from="doc_id % 4 != 0")
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    right = [(scored[i]["score"] >= 0.5) == bool(toxic) for i, _, toxic in texts if i % 4 == 0]
    assert np.mean(right) > 0.97
    assert abs(np.mean([r["score"] for r in scored.values()]) - np.mean([t for *_, t in texts])) < 0.05
    toxic = next(i for i, _, t in texts if t and i % 4 == 0)
    assert scored[toxic]["evidence"][0]["toxic"] == 1 and scored[toxic]["evidence"][0]["key"] % 4 != 0

    odd = [(1, None), (2, ""), (3, "ice " * 5000), (3, "ice " * 5000), (None, "GRUMBOLTS! snarkwit?")]
    scores = score_toxicity(spark.createDataFrame(odd, "doc_id bigint, text string"), model).collect()
    assert len(scores) == 5
    assert [r["score"] >= 0.5 for r in sorted(scores, key=lambda r: r["doc_id"] or 9)] == [False] * 4 + [True]


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts[:5]], "doc_id bigint, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r["score"] for r in score_toxicity(docs, model).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).count() == 0
