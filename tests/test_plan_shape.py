"""Physical plans keep their scale properties: pushed ranges, no nested loops."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from icehouse.operators import approx, audit, clients, dispatch, documents, matching, planning, production, quotes, sales, stock
from icehouse.plans import admission
from icehouse.plans import clients as client_jobs
from icehouse.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filters_reach_the_scan(spark, sf_mid):
    plan = _formatted(sales.kpi_income_month(spark, sf_mid, "2025-08"))
    assert "GreaterThanOrEqual(fecha_entrega,2025-08-01)" in plan
    assert "LessThan(fecha_entrega,2025-09-01)" in plan
    plan = _formatted(production.daily_production(spark, sf_mid, "2025-08"))
    assert "GreaterThanOrEqual(fecha_hora_registro,2025-08-01 06:00:00.0)" in plan
    plan = _formatted(production.lots_of_day(spark, sf_mid, dt.date(2025, 8, 6)))
    assert "LessThan(fecha_hora_registro,2025-08-07 06:00:00.0)" in plan
    plan = _formatted(production.shrinkage_of_month(spark, sf_mid, "2025-08"))
    assert "GreaterThanOrEqual(fecha_hora,2025-08-01T00:00)" in plan


def test_only_needed_columns_are_read(spark, sf_mid):
    plan = _formatted(sales.kpi_income_overall(spark, sf_mid))
    assert "ReadSchema: struct<id_cotizacion:bigint,total:decimal(12,2)>" in plan


READ_ONLY = [
    sales.dashboard_kpis,
    sales.monthly_kpis,
    sales.top_clients,
    sales.product_mix,
    sales.client_rfm,
    sales.employee_sales,
    stock.stock_snapshot,
    stock.stock_running_balance,
    stock.month_end_stock,
    quotes.quote_detail,
    quotes.orders_of_day,
    audit.integrity_audit,
    audit.orphan_audit,
    approx.approx_heavy_clients,
    planning.lot_age_stock,
    dispatch.lot_shrinkage_fifo,
    dispatch.lot_delivery_trace,
    dispatch.open_order_promise,
]


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda f: f.__name__)
def test_no_nested_loop_or_cartesian_join(spark, sf_mid, query):
    plan = _plan(query(spark, sf_mid))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_lines_are_summed_before_meeting_headers(spark, sf_mid):
    plan = _plan(sales.monthly_kpis(spark, sf_mid))
    # The partial sum over lines sits below the join with the headers.
    join = plan.index("Join")
    assert "partial_sum" in plan[join:]


def test_standing_quotation_is_joined_by_many_tasks(spark, monkeypatch):
    # One made-up quotation that holds all lines.
    monkeypatch.setattr(quotes, "LINES_PER_BLOCK", 500)
    lines = spark.range(20000).selectExpr(
        "id AS id_detalle", "1L AS id_cotizacion", "'Bolsa' AS descripcion", "1 AS cantidad",
        "CAST(2 AS DECIMAL(10,2)) AS precio_unitario", "CAST(2 AS DECIMAL(12,2)) AS total",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = quotes.with_lines(Tables(spark, frames={"detalle_cotizacion": lines}), spark.range(1, 3).toDF("id_cotizacion"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        totals = {r["id_cotizacion"]: r["gran_total"] for r in joined.select("id_cotizacion", "gran_total").distinct().collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20001 and max(sizes) < 8000
    assert totals == {1: 40000, 2: 0}


@pytest.mark.parametrize("query", [matching.registration_client_search, clients.client_contact_groups], ids=lambda f: f.__name__)
def test_client_register_stays_out_of_the_driver(spark, sf_mid, query):
    """Small registers count too: a table broadcast here would be broadcast at any size."""
    found = query(spark, sf_mid)
    found.collect()  # joins are chosen anew while it runs
    assert "BroadcastExchange" not in _plan(found)


def test_merging_clients_broadcasts_no_table(spark, sf_small, monkeypatch, tmp_path):
    plans = []

    def noting(frame, path, *args, **kwargs):
        plans.append(_plan(frame))
        return write_table(frame, path, *args, **kwargs)

    write_table = client_jobs.write_table
    monkeypatch.setattr(client_jobs, "write_table", noting)
    client_jobs.client_register_merge(spark, sf_small, out_dir=str(tmp_path / "out"))
    assert len(plans) == 4 and not any("BroadcastExchange" in plan for plan in plans)


def test_order_notes_join_headers_by_block(spark, sf_mid):
    """The client block of a standing order meets its lines in many tasks."""
    plan = documents.order_note_rows(Tables(spark, sf_mid))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "id_cotizacion" in last_join and "_block" in last_join


def test_numbered_order_lines_meet_headers_where_they_are(spark, sf_mid):
    """Lines of an order in one block are neither moved nor sorted again after their numbering."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        steps = _plan(documents.order_note_rows(Tables(spark, sf_mid))).splitlines()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    met = next(i for i, step in enumerate(steps) if "SortMergeJoin" in step)
    numbered = next(i for i, step in enumerate(steps) if i > met and "Window [" in step)
    assert not any("Exchange" in step or "Sort [" in step for step in steps[met + 1 : numbered])


def test_subtotals_sort_lines_at_most_once(spark, sf_mid):
    """Orders are counted by sums, from one numbering of each quotation's products."""
    plan = sales.sales_subtotals(spark, sf_mid)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert "distinct" not in plan
    assert sum("id_producto" in line for line in windows) == 1


def test_deliveries_are_traced_in_one_pass(spark, sf_mid):
    """Bags with and without a lot come from one running sum, which is not shuffled again for its totals."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(dispatch.lot_delivery_trace(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum("FileScan" in line and "id_detalle" in line for line in plan.splitlines()) == 3
    assert "hashpartitioning(coalesce(" not in plan


def test_stock_is_summed_once_for_all_requests(spark, sf_mid):
    t = Tables(spark, sf_mid)
    plan = _plan(admission.with_opening_stock(t, t.solicitudes_merma))
    assert plan.count("FileScan") == 1 and "request_id" in plan
