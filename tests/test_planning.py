"""Dispatch and follow-up views against reference SQL."""

from __future__ import annotations

import pytest

from icehouse.operators import planning
from icehouse.params import DEFAULT_AS_OF, DEFAULT_MONTH, render_sql
from tests.oracle import assert_same, duck

CASES = {
    "delivery_load_by_zone": (planning.delivery_load_by_zone, planning.DELIVERY_LOAD_BY_ZONE_SQL, {"month": DEFAULT_MONTH}),
    "stock_cover_days": (planning.stock_cover_days, planning.STOCK_COVER_DAYS_SQL, {"as_of": DEFAULT_AS_OF}),
    "client_churn": (planning.client_churn, planning.CLIENT_CHURN_SQL, {"as_of": DEFAULT_AS_OF}),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql, params = CASES[name]
    assert_same(fn(spark, path, **params), duck(path), render_sql(sql, **params))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_lot_age_stock(spark, request, folder):
    path = request.getfixturevalue(folder)
    params = {"as_of": DEFAULT_AS_OF}
    got = planning.lot_age_stock(spark, path, **params)
    assert_same(got, duck(path), render_sql(planning.LOT_AGE_STOCK_SQL, **params))
