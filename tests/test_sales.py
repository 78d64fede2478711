"""Sales queries against reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from icehouse.operators import sales
from icehouse.params import DEFAULT_AS_OF, DEFAULT_MONTH, render_sql
from tests.oracle import assert_same, duck

CASES = {
    "delivered_lines": (sales.delivered_lines, sales.DELIVERED_LINES_SQL, {}),
    "kpi_income_month": (sales.kpi_income_month, sales.KPI_INCOME_MONTH_SQL, {"month": DEFAULT_MONTH}),
    "kpi_income_overall": (sales.kpi_income_overall, sales.KPI_INCOME_OVERALL_SQL, {}),
    "kpi_shrinkage_month": (sales.kpi_shrinkage_month, sales.KPI_SHRINKAGE_MONTH_SQL, {"month": DEFAULT_MONTH}),
    "dashboard_kpis_month": (
        sales.dashboard_kpis,
        sales.DASHBOARD_KPIS_SQL,
        {"scope": "month", "month": DEFAULT_MONTH},
    ),
    "dashboard_kpis_overall": (
        sales.dashboard_kpis,
        sales.DASHBOARD_KPIS_SQL,
        {"scope": "overall", "month": DEFAULT_MONTH},
    ),
    "sales_units_kg": (sales.sales_units_kg, sales.SALES_UNITS_KG_SQL, {"scope": "month", "month": "2025-03"}),
    "avg_price_by_size": (sales.avg_price_by_size, sales.AVG_PRICE_BY_SIZE_SQL, {"scope": "overall", "month": DEFAULT_MONTH}),
    "avg_price_per_kg": (sales.avg_price_per_kg, sales.AVG_PRICE_PER_KG_SQL, {"scope": "month", "month": DEFAULT_MONTH}),
    "monthly_kpis": (sales.monthly_kpis, sales.MONTHLY_KPIS_SQL, {}),
    "daily_deliveries": (sales.daily_deliveries, sales.DAILY_DELIVERIES_SQL, {"month": DEFAULT_MONTH}),
    "monthly_revenue_last12": (sales.monthly_revenue_last12, sales.MONTHLY_REVENUE_LAST12_SQL, {}),
    "top_clients": (sales.top_clients, sales.TOP_CLIENTS_SQL, {}),
    "product_mix": (sales.product_mix, sales.PRODUCT_MIX_SQL, {}),
    "client_revenue_by_month": (sales.client_revenue_by_month, sales.CLIENT_REVENUE_BY_MONTH_SQL, {}),
    "revenue_by_category": (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL, {}),
    "price_vs_suggested": (sales.price_vs_suggested, sales.PRICE_VS_SUGGESTED_SQL, {}),
    "employee_sales": (sales.employee_sales, sales.EMPLOYEE_SALES_SQL, {}),
    "client_rfm": (sales.client_rfm, sales.CLIENT_RFM_SQL, {"as_of": DEFAULT_AS_OF}),
    "delivery_lead_time": (sales.delivery_lead_time, sales.DELIVERY_LEAD_TIME_SQL, {}),
    "conversion_rate": (sales.conversion_rate, sales.CONVERSION_RATE_SQL, {}),
}

ORDERED = {"monthly_revenue_last12", "top_clients"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql, params = CASES[name]
    con = duck(path)
    assert_same(fn(spark, path, **params), con, render_sql(sql, **params), ordered=name in ORDERED)


def test_bad_scope_is_an_error(spark, sf_small):
    with pytest.raises(ValueError):
        sales.dashboard_kpis(spark, sf_small, scope="week")
