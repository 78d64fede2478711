"""The two-phase numbering and running sums equal a plain sort on random data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from icehouse.functions.numbering import ordered_number, ordered_sum


def _frame(spark, seed: int, n: int = 2000):
    # Random rows made up for the test: groups (one of them very busy), a
    # bucket that agrees with the order, a unique tie-break and a value.
    rng = np.random.default_rng(seed)
    group = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", "c", None], n))
    ts = rng.integers(0, 10_000, n)
    rows = pd.DataFrame(
        {
            "g": group,
            "ts": ts,
            "bucket": ts // 500,
            "id": np.arange(n),
            "v": rng.integers(-5, 20, n),
        }
    )
    return rows, spark.createDataFrame(rows.astype(object).where(rows.notna(), None))


def test_ordered_number_is_a_gap_free_rank(spark):
    rows, frame = _frame(spark, 7)
    got = ordered_number(frame, ["g"], ["bucket"], [F.col("ts"), F.col("id")]).toPandas()
    want = rows.sort_values(["ts", "id"]).copy()
    want["seq"] = want.groupby(want["g"].fillna("<null>")).cumcount() + 1
    merged = got.merge(want[["id", "seq"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(rows) and (merged["seq"] == merged["seq_want"]).all()


def test_ordered_sum_is_a_running_total(spark):
    rows, frame = _frame(spark, 11)
    got = ordered_sum(frame, ["g"], ["bucket"], [F.col("ts"), F.col("id")], "v", "run").toPandas()
    want = rows.sort_values(["ts", "id"]).copy()
    want["run"] = want.groupby(want["g"].fillna("<null>"))["v"].cumsum()
    merged = got.merge(want[["id", "run"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(rows) and (merged["run"] == merged["run_want"]).all()


def test_global_numbering_without_groups(spark):
    rows, frame = _frame(spark, 3, n=500)
    got = ordered_number(frame, [], ["bucket"], [F.col("ts"), F.col("id")]).toPandas()
    want = rows.sort_values(["ts", "id"]).reset_index(drop=True)
    order = dict(zip(want["id"], range(1, len(want) + 1)))
    assert all(order[i] == s for i, s in zip(got["id"], got["seq"]))
