"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from icehouse.operators import audit, production, stock
from icehouse.params import DEFAULT_DAY, DEFAULT_MONTH, render_sql
from tests.oracle import assert_same, duck

CASES = [
    (production.lots_of_day, production.LOTS_OF_DAY_SQL, {"dia": DEFAULT_DAY}, {"day": DEFAULT_DAY}, True),
    (production.daily_production, production.DAILY_PRODUCTION_SQL, {"month": DEFAULT_MONTH}, {"month": DEFAULT_MONTH}, False),
    (production.shift_production, production.SHIFT_PRODUCTION_SQL, {}, {}, False),
    (stock.stock_movements, stock.STOCK_MOVEMENTS_SQL, {}, {}, False),
    (stock.month_end_stock, stock.MONTH_END_STOCK_SQL, {}, {}, False),
    (audit.arrival_lag_report, audit.ARRIVAL_LAG_REPORT_SQL, {}, {}, False),
]


@pytest.fixture
def tokyo(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "Asia/Tokyo")
    yield spark
    spark.conf.set(key, before)


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0].__name__)
def test_same_result_in_another_session_zone(tokyo, odd_dir, case):
    fn, sql, params, sql_params, ordered = case
    assert_same(fn(tokyo, odd_dir, **params), duck(odd_dir), render_sql(sql, **sql_params), ordered=ordered)
