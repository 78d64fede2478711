"""Lookups of many texts at once against reference SQL and single lookups."""

from __future__ import annotations

import pytest

from icehouse.operators import matching, sales
from icehouse.operators.clients import client_search
from icehouse.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = {
    "sales_subtotals": (sales.sales_subtotals, sales.SALES_SUBTOTALS_SQL),
    "product_text_suggestions": (matching.product_text_suggestions, matching.PRODUCT_TEXT_SUGGESTIONS_SQL),
    "registration_client_search": (matching.registration_client_search, matching.REGISTRATION_CLIENT_SEARCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, path), duck(path), sql)


def test_subtotals_count_a_repeated_header_once_per_group(spark, sf_small):
    """Made up for the test: quotation 1 is stored for two months, once of them twice."""
    t = Tables(spark, sf_small)
    header = t.cotizaciones.limit(1).drop("id_cotizacion", "cliente_id", "tipo", "estatus", "fecha_entrega")
    stored = spark.sql(
        "select * from values (1L, 'A', date'2025-01-05'), (1L, 'A', date'2025-01-05'), (1L, 'A', date'2025-02-05'), "
        "(2L, 'B', date'2025-01-07') as v(id_cotizacion, cliente_id, fecha_entrega)"
    ).selectExpr("*", "'Pedido' as tipo", "'Entregado' as estatus")
    lines = t.detalle_cotizacion.limit(1).drop("id_cotizacion", "id_producto", "cantidad").crossJoin(
        spark.sql("select * from values (1L, 'P', 2), (1L, null, 3), (2L, 'P', 10) as v(id_cotizacion, id_producto, cantidad)")
    )
    source = t.with_frames(cotizaciones=header.crossJoin(stored), detalle_cotizacion=lines)
    rows = sales.sales_subtotals(spark, source).where("all_municipio").collect()
    got = {(r["mes"], r["id_producto"], r["all_mes"], r["all_producto"]): (r["orders"], r["bolsas"]) for r in rows}
    assert got == {
        (None, None, True, True): (2, 25),
        (None, "P", True, False): (2, 16),
        (None, None, True, False): (1, 9),
        ("2025-01", None, False, True): (2, 20),
        ("2025-02", None, False, True): (1, 5),
        ("2025-01", "P", False, False): (2, 14),
        ("2025-01", None, False, False): (1, 6),
        ("2025-02", "P", False, False): (1, 2),
        ("2025-02", None, False, False): (1, 3),
    }


def test_many_searches_equal_single_ones(spark, sf_small):
    """Short texts, wildcards, an escape character and a text that nobody has."""
    texts = ["a", "ar", "55", "%", "_", "b%r", "ICE", "001", "r _", "\\", "zzzz", "restaurante", "%(555)%", "é"]
    searches = spark.createDataFrame([(t,) for t in texts], "texto string")
    found = matching.find_clients(searches, Tables(spark, sf_small).clientes).collect()
    expected = {(t, r["id_cliente"]) for t in texts if t != "ICE" for r in client_search(spark, sf_small, t).collect()}
    # ``client_search`` lower-cases its text; here the caller has done so.
    assert {(r["texto"], r["id_cliente"]) for r in found if r["texto"] != "ICE"} == expected
    assert len(found) == len({(r["texto"], r["id_cliente"]) for r in found})


def test_suggestions_for_typing_errors(spark, sf_small):
    """Product texts made up for the test."""
    typed = ["BR5K", "br 5kg", "BRR15KG", "B2KG", "X", "bolsa  3", "", None, "BR5KG", "Z" * 5000]
    lines = Tables(spark, sf_small).detalle_cotizacion.limit(1).drop("id_producto")
    lines = lines.crossJoin(spark.createDataFrame([(t,) for t in typed], "id_producto string"))
    requests = Tables(spark, sf_small).solicitudes_cotizacion.limit(0)
    got = matching.product_text_suggestions(
        spark, Tables(spark, sf_small).with_frames(detalle_cotizacion=lines, solicitudes_cotizacion=requests)
    )
    found = {r["texto"]: (r["lines"], r["distance"], r["suggestion"]) for r in got.collect()}
    assert found["BR5K"] == (1, 1, "BR5KG") and found["BRR15KG"] == (1, 1, "BR15KG")
    # As near to one bag as to another.
    assert found["B2KG"] == found["BR 5KG"] == (1, 1, None)
    assert found["BOLSA  3"] == (1, 1, "BR3KG")
    assert found["Z" * 5000] == (1, None, None)
    assert "BR5KG" not in found and "" not in found


def test_grand_total_without_sales(spark, sf_small):
    t = Tables(spark, sf_small)
    rows = sales.sales_subtotals(spark, t.with_frames(detalle_cotizacion=t.detalle_cotizacion.limit(0))).collect()
    assert [tuple(r)[:8] for r in rows] == [(None, None, None, True, True, True, 0, 0)]
