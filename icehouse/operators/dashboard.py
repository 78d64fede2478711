"""The dashboard page as one set of lazy frames.

The page shows the dispatch list of a day, the month or overall figures,
average prices, production per pool and size, the stock grid and two charts.
Every frame is a plan over the same tables; nothing runs until a frame is
used, and each frame sums lines per quotation before it touches headers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from icehouse.operators import production, quotes, sales, stock
from icehouse.params import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_SCOPE, check_scope
from icehouse.sources.tables import as_tables


def dashboard(
    spark: SparkSession,
    source,
    scope: str = DEFAULT_SCOPE,
    month: str = DEFAULT_MONTH,
    dia: dt.date = DEFAULT_DAY,
) -> dict[str, DataFrame]:
    """All frames of the dashboard for ``scope`` / ``month`` and dispatch day ``dia``."""
    check_scope(scope)
    t = as_tables(spark, source)
    return {
        "orders_of_day": quotes.orders_of_day(spark, t, dia),
        "kpis": sales.dashboard_kpis(spark, t, scope, month),
        "sales_units_kg": sales.sales_units_kg(spark, t, scope, month),
        "avg_price_by_size": sales.avg_price_by_size(spark, t, scope, month),
        "production_by_pool_size": production.production_by_pool_size(spark, t, scope, month),
        "stock": stock.stock_snapshot_wide(spark, t),
        "monthly_revenue_last12": sales.monthly_revenue_last12(spark, t),
        "top_clients": sales.top_clients(spark, t),
    }
