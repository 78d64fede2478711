"""Admission by phases and by the vectorised fold equals a plain request-by-request loop."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from icehouse.plans import admission
from icehouse.plans.admission import decide_run
from icehouse.sources.tables import Tables
from tests.oracle import assert_same, duck


def _one_by_one(qty, left):
    accepted, before = [], []
    for q in qty:
        before.append(left)
        if q == q and q > 0 and q <= left:
            accepted.append(True)
            left -= int(q)
        else:
            accepted.append(False)
    return np.array(accepted, dtype=bool), np.array(before, dtype=np.int64), left


def test_matches_one_by_one_on_random_requests():
    rng = np.random.default_rng(20250905)
    for _ in range(1500):
        n = int(rng.integers(0, 500))
        qty = rng.integers(-3, int(rng.integers(2, 60)), n).astype(float)
        qty[rng.random(n) < 0.1] = np.nan
        left = int(rng.integers(0, 400))
        got, want = decide_run(qty, left), _one_by_one(qty, left)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all() and got[2] == want[2]


def test_skip_example():
    accepted, before, left = decide_run(np.array([6.0, 5.0, 4.0]), 10)
    assert accepted.tolist() == [True, False, True] and before.tolist() == [10, 4, 4] and left == 0


@pytest.mark.parametrize("at_once", [0, 40])
def test_phases_match_one_by_one(spark, monkeypatch, at_once):
    """Each cell holds a kind of requests of its own, some ending a phase at its very edge."""
    monkeypatch.setattr(admission, "FOLD_REQUESTS", at_once)
    rng = np.random.default_rng(7)
    stocks = {1: 1, 3: 64, 5: 1000, 15: 2**31 + 5}
    kinds = {1: (1, 2), 3: (1, 65), 5: (3, 900), 15: (2**20, 2**31 - 1)}
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows, want = [], {}
    for size, left in stocks.items():
        asked = np.minimum(rng.integers(*kinds[size], 120), left)
        accepted, _, _ = _one_by_one(asked.astype(float), left)
        for i, (bags, yes) in enumerate(zip(asked.tolist(), accepted.tolist())):
            at = start + dt.timedelta(hours=i // 2)
            rows.append((size * 1000 + i, "general", size, bags, left, at, at.date()))
            if yes:
                want[size * 1000 + i] = bags
    schema = "request_id bigint, pool string, tamano_kg int, cantidad_bolsas int, opening bigint, solicitado timestamp, _day date"
    taken = admission.accepted_requests(spark.createDataFrame(rows, schema), ["solicitado", "request_id"])
    assert {r["request_id"]: r["_acc"] for r in taken.collect()} == want


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_decisions_without_a_fold_match_reference_sql(spark, request, folder, monkeypatch):
    monkeypatch.setattr(admission, "FOLD_REQUESTS", 0)
    path = request.getfixturevalue(folder)
    assert_same(admission.admission_decisions(Tables(spark, path)), duck(path), admission.SHRINKAGE_ADMISSION_SQL)
