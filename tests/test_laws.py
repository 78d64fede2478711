"""Laws that tie queries together, checked on the sample tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from icehouse.operators import production, quotes, sales, stock
from icehouse.plans import clients, lots
from icehouse.plans import quotes as quote_jobs
from icehouse.sources.tables import Tables
from tests.oracle import duck


def test_income_overall_is_months_plus_undated(spark, sf_mid):
    overall = sales.kpi_income_overall(spark, sf_mid).first()["ingresos"]
    months = sum((r["ingresos"] for r in sales.monthly_kpis(spark, sf_mid).collect()), Decimal(0))
    undated = duck(sf_mid).execute(
        """SELECT COALESCE(SUM(d.total), 0) FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
           WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NULL"""
    ).fetchone()[0]
    assert overall == months + undated


def test_mix_adds_up_to_income_and_100(spark, sf_mid):
    rows = sales.product_mix(spark, sf_mid).collect()
    assert sum(r["ingresos"] for r in rows) == sales.kpi_income_overall(spark, sf_mid).first()["ingresos"]
    assert abs(sum(r["share_pct"] for r in rows) - 100.0) < 1e-9


def test_pools_partition_production(spark, sf_mid):
    by_pool = production.production_by_pool_size(spark, sf_mid, scope="overall").collect()
    totals = duck(sf_mid).execute(
        "SELECT SUM(bolsas_1kg), SUM(bolsas_3kg), SUM(bolsas_5kg), SUM(bolsas_15kg) FROM produccion_lotes"
    ).fetchone()
    for size, total in zip((1, 3, 5, 15), totals):
        assert sum(r["bolsas"] for r in by_pool if r["tamano_kg"] == size) == total


def test_movements_sum_to_snapshot(spark, odd_dir):
    moves = stock.stock_movements(spark, odd_dir).where(F.col("tamano_kg").isin(1, 3, 5, 15))
    sums = {(r["pool"], r["tamano_kg"]): r["s"] for r in moves.groupBy("pool", "tamano_kg").agg(F.sum("delta").alias("s")).collect()}
    for r in stock.stock_snapshot(spark, odd_dir).collect():
        assert sums.get((r["pool"], r["tamano_kg"]), 0) == r["stock"]


def test_status_counts_add_up(spark, odd_dir):
    total = sum(r["headers"] for r in quotes.quote_status_summary(spark, odd_dir).collect())
    assert total == duck(odd_dir).execute("SELECT COUNT(*) FROM cotizaciones").fetchone()[0]


def test_unknown_plus_known_lines_are_all_lines(spark, odd_dir):
    unknown = quotes.unknown_sku_lines(spark, odd_dir).count()
    known = duck(odd_dir).execute(
        "SELECT COUNT(*) FROM detalle_cotizacion WHERE id_producto IN (SELECT id_producto FROM productos)"
    ).fetchone()[0]
    assert unknown + known == duck(odd_dir).execute("SELECT COUNT(*) FROM detalle_cotizacion").fetchone()[0]


def test_accepted_plus_refused_is_every_input(spark, odd_dir):
    t = Tables(spark, odd_dir)
    con = duck(odd_dir)
    forms = con.execute("SELECT COUNT(DISTINCT form_id) FROM formularios_lote").fetchone()[0]
    assert lots.registered_lots(t).count() + lots.refused_forms(t).count() == forms
    requests = con.execute("SELECT COUNT(DISTINCT request_id) FROM solicitudes_cotizacion").fetchone()[0]
    accepted = quote_jobs.registered_quote_lines(t).select("request_id").distinct().count()
    assert accepted + quote_jobs.refused_requests(t).count() == requests


def test_new_ids_never_collide(spark, odd_dir):
    t = Tables(spark, odd_dir)
    con = duck(odd_dir)
    stored_lots = {r[0] for r in con.execute("SELECT id_lote FROM produccion_lotes").fetchall()}
    new_lots = [r[0] for r in lots.allocate_lot_ids(spark, odd_dir).select("id_lote").collect()]
    assert len(new_lots) == len(set(new_lots)) and not stored_lots & set(new_lots)
    stored_clients = {r[0] for r in con.execute("SELECT id_cliente FROM clientes").fetchall()}
    new_clients = [r[0] for r in clients.allocate_client_ids(spark, odd_dir).select("id_cliente").collect()]
    assert len(new_clients) == len(set(new_clients)) and not stored_clients & set(new_clients)
    stored_quotes = {r[0] for r in con.execute("SELECT id_cotizacion FROM cotizaciones").fetchall()}
    per_request = quote_jobs.registered_quote_lines(t).select("request_id", "id_cotizacion").distinct().collect()
    ids = [r[1] for r in per_request]
    assert len(ids) == len(set(ids)) and not stored_quotes & set(ids)


def test_merge_and_cascade_are_idempotent(spark, odd_dir):
    t = Tables(spark, odd_dir)
    once = quote_jobs.merged_headers(t)
    twice = quote_jobs.merged_headers(t.with_frames(cotizaciones=once))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    lines = quote_jobs.remaining_lines(t)
    again = quote_jobs.remaining_lines(t.with_frames(detalle_cotizacion=lines))
    assert lines.exceptAll(again).count() == 0 and again.exceptAll(lines).count() == 0


def test_dashboard_frames_agree_with_queries(spark, sf_mid):
    from icehouse.operators.dashboard import dashboard

    frames = dashboard(spark, sf_mid, scope="month", month="2025-08")
    assert set(frames) >= {"kpis", "stock", "orders_of_day"}
    kpis = frames["kpis"].first()
    assert kpis["ingresos"] == sales.kpi_income_month(spark, sf_mid, "2025-08").first()["ingresos"]
    assert frames["stock"].count() == 2
