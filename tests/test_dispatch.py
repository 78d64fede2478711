"""Lot traces, stock promises, truck loads, status history and client merging."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from icehouse.operators import dispatch
from icehouse.operators.clients import client_contact_groups
from icehouse.operators.stock import STOCK_MOVEMENTS_SQL
from icehouse.plans import clients, quotes
from icehouse.sources.tables import Tables
from tests.oracle import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])


def _bags_one_by_one(con) -> dict:
    """(source, row id, lot) -> bags, taking the oldest lots first in a plain loop."""
    rows = con.execute(
        f"SELECT source, row_id, pool, tamano_kg, delta, \"at\" FROM ({STOCK_MOVEMENTS_SQL}) m "
        "WHERE tamano_kg IN (1, 3, 5, 15) AND (source = 'lot') = (delta > 0) AND delta <> 0"
    ).fetchall()
    cells = defaultdict(lambda: ([], []))
    for source, row_id, pool, size, delta, at in rows:
        if source == "lot":
            cells[(pool, size)][0].append((at, row_id, delta))
        else:
            cells[(pool, size)][1].append((at is None, at or 0, source != "sale", int(row_id), -delta))
    taken = Counter()
    for lots, outs in cells.values():
        queue = [[lot, bags] for _, lot, bags in sorted(lots)][::-1]
        for _, _, shrinkage, row_id, bags in sorted(outs):
            while bags:
                lot, held = queue[-1] if queue else (None, bags)
                part = min(bags, held)
                taken[("shrinkage" if shrinkage else "sale", row_id, lot)] += part
                bags -= part
                if queue:
                    queue[-1][1] -= part
                    if queue[-1][1] == 0:
                        queue.pop()
    return dict(taken)


@FOLDERS
@pytest.mark.parametrize("block", [7, 4096])
def test_bags_are_traced_to_their_lots(spark, request, folder, block, monkeypatch):
    monkeypatch.setattr(dispatch, "AXIS_BLOCK_BAGS", block)
    path = request.getfixturevalue(folder)
    want = _bags_one_by_one(duck(path))
    sold = {("sale", r["id_detalle"], r["id_lote"]): r["bolsas"] for r in dispatch.lot_delivery_trace(spark, path).collect()}
    lost = {("shrinkage", r["id_merma"], r["id_lote"]): r["bolsas"] for r in dispatch.lot_shrinkage_fifo(spark, path).collect()}
    assert sold and lost and sold | lost == want


def test_bags_beyond_production_have_no_lot(spark, sf_mid):
    """Only the morning's lots are left, and none of them has bags of 15 kg."""
    con = duck(sf_mid)
    lots = con.execute("SELECT sql FROM duckdb_views() WHERE view_name = 'produccion_lotes'").fetchone()[0].partition(" AS ")[2].rstrip(";")
    con.execute(f"CREATE OR REPLACE VIEW produccion_lotes AS SELECT * REPLACE (NULL::INTEGER AS bolsas_15kg) FROM ({lots}) WHERE turno = 'M'")
    t = Tables(spark, sf_mid)
    few = t.produccion_lotes.where("turno = 'M'").withColumn("bolsas_15kg", F.lit(None).cast("int"))
    want = {key: bags for key, bags in _bags_one_by_one(con).items() if key[0] == "sale"}
    rows = dispatch.lot_delivery_trace(spark, t.with_frames(produccion_lotes=few)).collect()
    assert len(rows) == len(want) and {("sale", r["id_detalle"], r["id_lote"]): r["bolsas"] for r in rows} == want
    assert {r["tamano_kg"] for r in rows if r["id_lote"] is None} > {15}


@FOLDERS
def test_promises_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(dispatch.open_order_promise(spark, path), duck(path), dispatch.OPEN_ORDER_PROMISE_SQL)


@FOLDERS
def test_history_matches_reference_sql_and_merge(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = quotes.quote_status_history(spark, path)
    assert_same(history, duck(path), quotes.QUOTE_STATUS_HISTORY_SQL)
    now = history.where("hasta IS NULL").select("id_cotizacion", "tipo", "estatus", "fecha_entrega")
    assert_same(now, duck(path), f"SELECT id_cotizacion, tipo, estatus, fecha_entrega FROM ({quotes.QUOTE_STATUS_MERGE_SQL})")


@FOLDERS
def test_trucks_keep_their_limits_and_leave_no_room_unused(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    trucks = {i: (kg or 0, place) for i, kg, place in con.execute("SELECT id_vehiculo, capacidad_kg, municipio FROM vehiculos").fetchall()}
    orders = dispatch.delivery_route_capacity(spark, path).collect()
    want = con.execute(
        """SELECT COUNT(*) FROM (
             SELECT c.id_cotizacion FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
             JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
             WHERE c.tipo = 'Pedido' AND c.fecha_entrega IS NOT NULL
             GROUP BY 1 HAVING SUM(d.cantidad * CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3
               WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END) > 0)"""
    ).fetchone()[0]
    assert len(orders) == len({o["id_cotizacion"] for o in orders}) == want
    load = Counter()
    for o in orders:
        if o["id_vehiculo"] is not None:
            assert trucks[o["id_vehiculo"]][1] == o["municipio"]
            load[(o["fecha_entrega"], o["id_vehiculo"])] += o["kg"]
    assert load and all(kg <= trucks[truck][0] for (_, truck), kg in load.items())
    for o in orders:
        if o["id_vehiculo"] is None and o["municipio"] is not None:
            room = [kg - load[(o["fecha_entrega"], i)] for i, (kg, place) in trucks.items() if place == o["municipio"]]
            assert max(room, default=0) < o["kg"]


@FOLDERS
def test_merged_clients_keep_first_usable_values(spark, request, folder):
    path = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = {r["id_cliente"]: r for r in clients.client_register_merge(spark, path, out_dir=out).collect()}
    con = duck(path)
    group_of = {r["id_cliente"]: r["group_id"] for r in client_contact_groups(spark, path).collect()}
    stored = con.execute("SELECT * FROM clientes").fetchdf().astype(object)
    members = defaultdict(list)
    for row in stored.where(stored.notna(), None).to_dict("records"):
        members[group_of.get(row["id_cliente"], row["id_cliente"])].append(row)
    orders = dict(con.execute("SELECT cliente_id, COUNT(*) FROM cotizaciones GROUP BY 1").fetchall())
    assert merged.keys() == members.keys()
    for survivor, rows in members.items():
        rows.sort(key=lambda r: r["id_cliente"])
        got = merged[survivor]
        for name in ("nombre", "categoria", "telefono", "correo", "rfc", "notas"):
            assert got[name] == next((r[name] for r in rows if (r[name] or "").strip(" ")), None)
        home = next((r for r in rows if (r["calle"] or "").strip(" ")), rows[0])
        for name in ("calle", "numero_exterior", "colonia", "codigo_postal", "municipio", "estado"):
            assert got[name] == home[name]
        assert got["merged_ids"] == len(rows)
        assert got["quotes"] == sum(orders.get(r["id_cliente"], 0) for r in rows)
    moved = spark.read.parquet(f"{out}/cotizaciones")
    assert moved.count() == sum(orders.values())
    assert moved.where(F.col("cliente_id").isin([i for i, g in group_of.items() if i != g])).count() == 0
