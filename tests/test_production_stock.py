"""Production, shrinkage and stock queries against reference SQL, plus stock laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from icehouse.operators import production, stock
from icehouse.params import DEFAULT_DAY, DEFAULT_MONTH, render_sql
from tests.oracle import assert_same, duck

CASES = {
    "daily_production": (production.daily_production, production.DAILY_PRODUCTION_SQL, {"month": DEFAULT_MONTH}),
    "production_vs_deliveries": (
        production.production_vs_deliveries,
        production.PRODUCTION_VS_DELIVERIES_SQL,
        {"month": DEFAULT_MONTH},
    ),
    "production_vs_deliveries_feb": (
        production.production_vs_deliveries,
        production.PRODUCTION_VS_DELIVERIES_SQL,
        {"month": "2025-02"},
    ),
    "production_by_pool_size": (
        production.production_by_pool_size,
        production.PRODUCTION_BY_POOL_SIZE_SQL,
        {"scope": "month", "month": DEFAULT_MONTH},
    ),
    "production_by_pool_size_overall": (
        production.production_by_pool_size,
        production.PRODUCTION_BY_POOL_SIZE_SQL,
        {"scope": "overall", "month": DEFAULT_MONTH},
    ),
    "shift_production": (production.shift_production, production.SHIFT_PRODUCTION_SQL, {}),
    "freeze_time_by_shift": (production.freeze_time_by_shift, production.FREEZE_TIME_BY_SHIFT_SQL, {}),
    "lots_of_day": (production.lots_of_day, production.LOTS_OF_DAY_SQL, {"dia": DEFAULT_DAY}),
    "lots_of_day_totals": (production.lots_of_day_totals, production.LOTS_OF_DAY_TOTALS_SQL, {"dia": DEFAULT_DAY}),
    "pool_split": (production.pool_split, production.POOL_SPLIT_SQL, {}),
    "shrinkage_of_month": (production.shrinkage_of_month, production.SHRINKAGE_OF_MONTH_SQL, {"month": DEFAULT_MONTH}),
    "shrinkage_rate_by_month": (production.shrinkage_rate_by_month, production.SHRINKAGE_RATE_BY_MONTH_SQL, {}),
    "stock_movements": (stock.stock_movements, stock.STOCK_MOVEMENTS_SQL, {}),
    "stock_snapshot": (stock.stock_snapshot, stock.STOCK_SNAPSHOT_SQL, {}),
    "stock_snapshot_wide": (stock.stock_snapshot_wide, stock.STOCK_SNAPSHOT_WIDE_SQL, {}),
    "stock_running_balance": (stock.stock_running_balance, stock.STOCK_RUNNING_BALANCE_SQL, {}),
    "month_end_stock": (stock.month_end_stock, stock.MONTH_END_STOCK_SQL, {}),
}

ORDERED = {"lots_of_day", "shrinkage_of_month"}


def _sql_params(params):
    out = dict(params)
    if "dia" in out:
        out["day"] = out.pop("dia")
    return out


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql, params = CASES[name]
    con = duck(path)
    assert_same(fn(spark, path, **params), con, render_sql(sql, **_sql_params(params)), ordered=name in ORDERED)


def test_last_balance_equals_snapshot(spark, odd_dir):
    bal = stock.stock_running_balance(spark, odd_dir)
    last = {
        (r["pool"], r["tamano_kg"]): r["balance"]
        for r in bal.orderBy(F.asc_nulls_first("at"), "source", "row_id").collect()
    }
    snap = {(r["pool"], r["tamano_kg"]): r["stock"] for r in stock.stock_snapshot(spark, odd_dir).collect()}
    for cell, value in last.items():
        assert snap[cell] == value


def test_day_follows_plant_zone(spark):
    # Two lots made up for the test: 2025-09-06 03:00 UTC is 2025-09-05 21:00 in the plant.
    import datetime as dt

    from icehouse.sources.tables import Tables

    rows = [
        ("250905-01", "V", 0, 0, 2, 1, 25, None, dt.datetime(2025, 9, 6, 3, 0, tzinfo=dt.timezone.utc), 0, 0),
        ("250906-01", "M", 0, 0, 1, 0, 5, "Diego", dt.datetime(2025, 9, 6, 13, 0, tzinfo=dt.timezone.utc), 0, 0),
    ]
    from icehouse.schemas import PRODUCCION_LOTES

    lots = spark.createDataFrame(rows, PRODUCCION_LOTES)
    t = Tables(spark, frames={"produccion_lotes": lots})
    got = [r["id_lote"] for r in production.lots_of_day(spark, t, dt.date(2025, 9, 5)).collect()]
    assert got == ["250905-01"]
    shifts = {r["turno"]: r["lots"] for r in production.shift_production(spark, t).collect()}
    assert shifts == {"V": 1, "M": 1}
