"""Hand-made cases for the business rules, on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from icehouse.functions.rules import shift_of_hour
from icehouse.functions.text import int_or_zero, normalize_sku, zero_pad
from icehouse.operators import documents, production, quotes, sales, stock
from icehouse.plans import admission, clients, lots
from icehouse.plans import quotes as quote_jobs
from icehouse.schemas import (
    ALTAS_CLIENTE,
    CAMBIOS_COTIZACION,
    CLIENTES,
    COTIZACIONES,
    DETALLE_COTIZACION,
    EMPLEADOS,
    FORMULARIOS_LOTE,
    MERMAS_REGISTROS,
    PRODUCCION_LOTES,
    PRODUCTOS,
    SOLICITUDES_COTIZACION,
    SOLICITUDES_MERMA,
)
from icehouse.sources.tables import Tables

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 10, 18, 0, tzinfo=UTC)


def _client(cid, name="Cliente", **extra):
    row = {c.split(" ")[0]: None for c in CLIENTES.split(", ")}
    row.update(id_cliente=cid, nombre=name, **extra)
    return row


@pytest.fixture(scope="module")
def plant(spark):
    """A small plant made up for the tests: three lots, five orders, three shrinkage rows."""
    lots_rows = [
        ("250310-01", "M", 10, 0, 5, 1, 50, None, T0, 0, 0),
        ("250310-02", "M", 4, 2, 0, 0, 10, "Para DIEGO", T0, 0, 0),
        ("250310-03", "M", 0, 3, 1, 0, 14, "", T0, 0, 0),
    ]
    heads = [
        (1, dt.date(2025, 3, 1), dt.date(2025, 3, 8), "ICE001", "M1", None, None, "M1", "Pedido", "Entregado", dt.date(2025, 3, 5)),
        (2, dt.date(2025, 3, 1), dt.date(2025, 3, 8), "ICE000", "M1", None, None, "M1", "Pedido", "Entregado", dt.date(2025, 3, 5)),
        (3, dt.date(2025, 3, 1), dt.date(2025, 3, 8), None, "M1", None, None, "M1", "Pedido", "Entregado", dt.date(2025, 3, 5)),
        (4, dt.date(2025, 3, 1), dt.date(2025, 3, 8), "ICE001", "M1", None, None, "M1", "Pedido", "En proceso", None),
        (5, dt.date(2025, 3, 1), dt.date(2025, 3, 8), "ICE001", "M1", None, None, "M9", "Pedido", "Entregado", dt.date(2025, 3, 6)),
    ]
    lines = [
        (1, 1, "BR1KG", "a", 3, Decimal("10.00"), Decimal("30.00"), None),
        (2, 1, "BR5KG", "b", 2, Decimal("25.00"), Decimal("50.00"), None),
        (3, 2, "BR1KG", "a", 1, Decimal("10.00"), Decimal("10.00"), None),
        (4, 3, "BR1KG", "a", 2, Decimal("10.00"), Decimal("20.00"), None),
        (5, 4, "BR1KG", "a", 9, Decimal("10.00"), Decimal("90.00"), None),
        (6, 5, "X", "x", 4, Decimal("10.00"), Decimal("40.00"), None),
    ]
    shrink = [
        (1, 1, 2, Decimal("2.00"), None, dt.datetime(2025, 3, 11, 9, 0)),
        (2, 1, 1, Decimal("1.00"), "diego", dt.datetime(2025, 3, 11, 9, 0)),
        (3, 5, 1, Decimal("5.00"), "", dt.datetime(2025, 3, 11, 9, 0)),
    ]
    products = [
        ("BR1KG", "Bolsa 1", "Bolsa de 1 kg", Decimal("10.00")),
        ("BR3KG", "Bolsa 3", "Bolsa de 3 kg", Decimal("20.00")),
        ("BR5KG", "Bolsa 5", None, Decimal("25.00")),
        ("BR15KG", "Bolsa 15", "Bolsa de 15 kg", Decimal("40.00")),
    ]
    frames = {
        "produccion_lotes": spark.createDataFrame(lots_rows, PRODUCCION_LOTES),
        "cotizaciones": spark.createDataFrame(heads, COTIZACIONES),
        "detalle_cotizacion": spark.createDataFrame(lines, DETALLE_COTIZACION),
        "mermas_registros": spark.createDataFrame(shrink, MERMAS_REGISTROS),
        "productos": spark.createDataFrame(products, PRODUCTOS),
        "empleados": spark.createDataFrame([("M1", "Ana", None, True)], EMPLEADOS),
        "clientes": spark.createDataFrame(
            [_client("ICE000"), _client("ICE001", calle="Reforma ", numero_exterior="12", colonia="Centro")], CLIENTES
        ),
    }
    return Tables(spark, frames=frames)


def test_stock_of_the_small_plant(spark, plant):
    got = {(r["pool"], r["tamano_kg"]): r["stock"] for r in stock.stock_snapshot(spark, plant).collect()}
    assert [got[("general", s)] for s in (1, 3, 5, 15)] == [5, 3, 3, 1]
    assert [got[("consigned", s)] for s in (1, 3, 5, 15)] == [2, 2, 0, 0]


def test_income_units_and_price(spark, plant):
    kpis = sales.dashboard_kpis(spark, plant, scope="overall").first()
    assert (kpis["ingresos"], kpis["bolsas"], kpis["kg"]) == (Decimal("150.00"), 12, 16)
    assert kpis["precio_kg"] == pytest.approx(9.375)
    by_size = {r["tamano_kg"]: r["precio_promedio"] for r in sales.avg_price_by_size(spark, plant, scope="overall").collect()}
    assert by_size == {1: 10.0, 3: 0.0, 5: 25.0, 15: 0.0}
    mix = {r["producto"]: (r["ingresos"], round(r["share_pct"], 1)) for r in sales.product_mix(spark, plant).collect()}
    assert mix == {
        "Bolsa 1kg": (Decimal("60.00"), 40.0),
        "Bolsa 5kg": (Decimal("50.00"), 33.3),
        "Otros": (Decimal("40.00"), 26.7),
    }


def test_admission_is_greedy_with_skip(spark, plant):
    # Requests made up for the test: general 1 kg stock is 5.
    reqs = [
        (1, 1, 4, None, T0, T0),
        (2, 1, 3, None, T0 + dt.timedelta(minutes=1), T0),
        (3, 1, 1, None, T0 + dt.timedelta(minutes=2), T0),
        (4, 7, 1, None, T0, T0),
        (5, 1, 0, None, T0, T0),
        (6, None, 1, None, T0, T0),
    ]
    t = plant.with_frames(solicitudes_merma=spark.createDataFrame(reqs, SOLICITUDES_MERMA))
    got = {r["request_id"]: (r["accepted"], r["stock_before"]) for r in admission.admission_decisions(t).collect()}
    assert got[1] == (True, 5)
    assert got[2] == (False, 1)
    assert got[3] == (True, 1)
    assert got[4] == (False, 0)
    assert got[5][0] is False
    assert got[6] == (False, None)


def test_shift_boundaries(spark):
    hours = [5, 6, 13, 14, 21, 22]
    frame = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r[0] for r in frame.select(shift_of_hour(F.col("h"))).collect()] == ["N", "M", "M", "V", "V", "N"]


def test_text_parsing(spark):
    frame = spark.createDataFrame(
        [(" bolsa 5kg ",), ("\t15",), ("zz",), (None,), ("15 kilogramos\n",), ("Bolsa de hielo de 1 kilogramo",)], "s string"
    )
    assert [r[0] for r in frame.select(normalize_sku(F.col("s"))).collect()] == [
        "BR5KG", "BR15KG", "ZZ", "", "BR15KG", "BR1KG"
    ]
    ints = spark.createDataFrame([(" 12 ",), ("-4",), ("3.5",), ("x",), ("",), (None,), ("1 2",)], "s string")
    assert [r[0] for r in ints.select(int_or_zero(F.col("s"))).collect()] == [12, -4, None, None, 0, 0, None]
    pads = spark.createDataFrame([(1,), (99,), (1000,)], "n int")
    assert [r[0] for r in pads.select(zero_pad(F.col("n"), 3)).collect()] == ["001", "099", "1000"]


def test_lot_ids_continue_the_day(spark):
    base = dt.datetime(2025, 9, 5, 18, 0, tzinfo=UTC)
    stored = [(f"250905-{n:02d}", "M", 0, 0, 1, 0, 5, None, base, 0, 0) for n in (1, 99)]
    stored.append(("250905-7a", "M", 0, 0, 1, 0, 5, None, base, 0, 0))
    # Forms made up for the test: seconds and bag texts as typed.
    forms = [
        (1, base, base, "", None, " 2 ", "", None, "x", "-5"),
        (2, base + dt.timedelta(minutes=1), base, "3.5", None, None, None, None, "7", "7"),
        (3, base + dt.timedelta(minutes=2), base, "-4", "1", None, None, "diego", " 30 ", None),
        (3, base + dt.timedelta(minutes=2), base, "-4", "1", None, None, "diego", " 30 ", None),
    ]
    t = Tables(
        spark,
        frames={
            "produccion_lotes": spark.createDataFrame(stored, PRODUCCION_LOTES),
            "formularios_lote": spark.createDataFrame(forms, FORMULARIOS_LOTE),
        },
    )
    got = {r["form_id"]: r for r in lots.registered_lots(t).collect()}
    assert set(got) == {1, 3}
    assert got[1]["id_lote"] == "250905-100" and got[3]["id_lote"] == "250905-101"
    assert (got[1]["bolsas_5kg"], got[1]["total_kg"], got[1]["turno"]) == (2, 10, "M")
    assert (got[1]["tiempo_congelacion_s"], got[1]["tiempo_defrost_s"]) == (0, 0)
    assert (got[3]["total_kg"], got[3]["tiempo_congelacion_s"]) == (-1, 30)
    refused = {r["form_id"]: r["bad_fields"] for r in lots.refused_forms(t).collect()}
    assert refused == {2: ["bolsas_1kg"]}


def test_client_numbers_pass_999(spark):
    stored = [_client("ICE999"), _client("ICE1000"), _client("ICE12B")]
    regs = [(10, T0, "Nuevo", None), (11, T0 + dt.timedelta(seconds=1), "  ", None), (12, T0, "Otro", "Evento")]
    frames = {
        "clientes": spark.createDataFrame(stored, CLIENTES),
        "altas_cliente": spark.createDataFrame(
            [(a, r, n, c, *([None] * 11)) for a, r, n, c in regs], ALTAS_CLIENTE
        ),
    }
    t = Tables(spark, frames=frames)
    got = {r["alta_id"]: r["id_cliente"] for r in clients.new_clients(t).collect()}
    assert got == {10: "ICE1001", 12: "ICE1002"}
    empty = Tables(spark, frames={**frames, "clientes": spark.createDataFrame([], CLIENTES)})
    assert {r["alta_id"]: r["id_cliente"] for r in clients.new_clients(empty).collect()} == {10: "ICE001", 12: "ICE002"}


def test_change_log_dates_and_deletes(spark, plant):
    changes = [
        (1, 1, "actualizar", "Pedido", "Entregado", "2025-13-01", T0, T0),
        (2, 2, "actualizar", "Pedido", "Nuevo", " 2025-03-04", T0, T0),
        (3, 4, "actualizar", "Pedido", "Entregado", "2025-03-07", T0, T0),
        (4, 4, "actualizar", "Cotización", "Nuevo", "", T0 - dt.timedelta(days=1), T0),
        (5, 5, "eliminar", None, None, None, T0 - dt.timedelta(days=2), T0),
        (6, 5, "actualizar", "Pedido", "Entregado", "2025-03-07", T0, T0),
        (7, 99, "eliminar", None, None, None, T0, T0),
    ]
    t = plant.with_frames(cambios_cotizacion=spark.createDataFrame(changes, CAMBIOS_COTIZACION))
    got = {r["id_cotizacion"]: r for r in quote_jobs.merged_headers(t).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["fecha_entrega"] is None and got[2]["fecha_entrega"] is None
    assert (got[4]["estatus"], got[4]["fecha_entrega"]) == ("Entregado", dt.date(2025, 3, 7))
    assert got[3]["estatus"] == "Entregado"
    remaining = {r["id_detalle"] for r in quote_jobs.remaining_lines(t).collect()}
    assert remaining == {1, 2, 3, 4, 5}


def test_quote_request_all_or_nothing(spark, plant):
    reqs = [
        (1, "ICE001", "M1", dt.date(2025, 3, 1), [(" bolsa 5kg ", " 2 ", "25.005"), (" ", "x", "y")], T0),
        (2, "ICE001", "M1", dt.date(2025, 3, 1), [("BR5KG", "1", "1"), ("zz", "1", "1")], T0),
        (3, " ", "M1", dt.date(2025, 3, 1), [("BR5KG", "1", "1")], T0),
        (4, "ICE001", "M1", dt.date(2025, 3, 1), [("  ", "1", "1")], T0),
        (5, "ICE404", "M1", dt.date(2025, 3, 1), [("BR5KG", "1", "1")], T0),
        (6, "ICE001", "M1", dt.date(2025, 3, 1), [("BR5KG", "1.5", "$ 25"), ("3", "2", "")], T0),
    ]
    t = plant.with_frames(solicitudes_cotizacion=spark.createDataFrame(reqs, SOLICITUDES_COTIZACION))
    refused = {r["request_id"]: (r["reason"], r["bad_lines"]) for r in quote_jobs.refused_requests(t).collect()}
    assert refused == {
        2: ("unknown_product", 1),
        3: ("client_missing", 0),
        4: ("no_lines", 0),
        5: ("client_unknown", 0),
        6: ("bad_quantity", 1),
    }
    rows = quote_jobs.registered_quote_lines(t).collect()
    assert [(r["request_id"], r["line_no"], r["id_producto"], r["cantidad"], r["precio_unitario"], r["total"]) for r in rows] == [
        (1, 1, "BR5KG", 2, Decimal("25.01"), Decimal("50.02"))
    ]
    assert rows[0]["valido_hasta"] == dt.date(2025, 3, 8) and rows[0]["id_cotizacion"] == 6
    assert rows[0]["descripcion"] is None


def test_validity_lookups_address_and_month_length(spark, plant):
    valid = {r["id_cotizacion"]: r["vigente"] for r in quotes.quote_validity(spark, plant, dt.date(2025, 3, 8)).collect()}
    assert valid[1] is True
    assert {r["vigente"] for r in quotes.quote_validity(spark, plant, dt.date(2025, 3, 9)).collect()} == {False}
    enriched = {r["id_detalle"]: (r["empleado"], r["producto_desc"]) for r in quotes.enrich_with_defaults(spark, plant).collect()}
    assert enriched[6] == ("Desconocido", "X") and enriched[2] == ("Ana", None) and enriched[1] == ("Ana", "Bolsa de 1 kg")
    notes = {r["id_detalle"]: r for r in documents.order_note_rows(plant).collect()}
    assert notes[1]["direccion"] == "Dirección: Reforma  12"
    assert notes[1]["localidad"] == "Centro, , , "
    assert notes[6]["entrega"] == "Entregado por: Desconocido"
    days = production.production_vs_deliveries(spark, plant, "2025-02").collect()
    assert len(days) == 56 and {r["kilogramos"] for r in days} == {0}
