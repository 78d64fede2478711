"""Periodic runs against a plain search over every period, on words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from icehouse.llm.periodic_runs import MIN_WORDS, _search_together, find_runs, periodic_runs


def plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_words, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng: random.Random, size: int, letters: int) -> list[bytes]:
    """Random words with repeated passages inside repeated passages."""
    words: list[bytes] = []
    while len(words) < size:
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            words += words[start : start + rng.randint(1, 60)] * rng.randint(1, 6)
        else:
            words += [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 12))]
    return words[:size]


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
@pytest.mark.parametrize("min_words", [3, MIN_WORDS])
def test_runs_equal_a_plain_search(letters, min_words):
    rng = random.Random(letters)
    texts = [repetitive(rng, rng.choice([0, 1, 5, 40, 300, 900]), letters) for _ in range(60)]
    found, collapsed = _search_together(texts, min_words)
    for words, own, rest in zip(texts, found, collapsed):
        expected = plain_runs(words, min_words)
        assert [tuple(r) for r in own.tolist()] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert rest == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_of_a_very_long_text():
    rng = np.random.default_rng(3)
    period = rng.integers(0, 9, 40_000).astype(np.uint64)
    text = np.concatenate((rng.integers(10, 19, 1234).astype(np.uint64), np.tile(period, 4), [np.uint64(99)]))
    runs = find_runs(text, len(text))
    assert [1234, 1234 + 160_000, 40_000] in runs.tolist()


def test_rows_and_odd_texts(spark):
    passage = "ice is cut and kept under straw "
    rows = [(1, passage * 5, "x"), (1, passage * 5, "x"), (None, None, None), (3, "", "y"), (4, " one\ttwo\n", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == 5
    assert [tuple(r) for r in got[1]["runs"]] == [(0, 35, 7)]
    assert got[1]["collapsed"] == passage.strip()
    assert (got[None]["runs"], got[None]["collapsed"]) == ([], "")
    assert (got[3]["runs"], got[3]["collapsed"]) == ([], "")
    assert got[4]["collapsed"] == "one two"
    assert periodic_runs(docs.limit(0)).count() == 0
