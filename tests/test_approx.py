"""Approximate queries checked against exact answers within their allowed error."""

from __future__ import annotations

import math

import pytest

from icehouse.operators import approx
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_clients_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(duck(path).execute(approx.APPROX_DISTINCT_CLIENTS_MONTH_SQL).fetchall())
    got = {r["mes"]: r["clients"] for r in approx.approx_distinct_clients_month(spark, path).collect()}
    assert set(got) == set(exact)
    for mes, true in exact.items():
        if true < 100:
            assert got[mes] == true
        else:
            assert abs(got[mes] - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_quantiles_are_values_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    rows = con.execute(
        """SELECT d.id_producto, list(d.total ORDER BY d.total) FROM detalle_cotizacion d
           JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
           WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND d.total IS NOT NULL GROUP BY 1"""
    ).fetchall()
    exact = {k: v for k, v in rows}
    got = approx.approx_line_total_quantiles(spark, path).collect()
    assert {r["id_producto"] for r in got} == set(exact)
    for r in got:
        values = exact[r["id_producto"]]
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, f"{name} is not a value of the product"
            assert min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_heavy_clients(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    counts = dict(
        con.execute(
            """SELECT c.cliente_id, COUNT(*) FROM detalle_cotizacion d JOIN cotizaciones c
               ON c.id_cotizacion = d.id_cotizacion WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
               AND c.cliente_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r["cliente_id"]: r["lines"] for r in approx.approx_heavy_clients(spark, path).collect()}
    for client, true in counts.items():
        if true >= 0.01 * n:
            assert client in got
        if true < 0.009 * n:
            assert client not in got
    for client, est in got.items():
        assert counts[client] - 0.001 * n <= est <= counts[client]


def test_sample_is_reproducible_and_sized(spark, sf_mid):
    a = {r["id_detalle"] for r in approx.sample_delivered_lines(spark, sf_mid, 0.2, 7).collect()}
    b = {r["id_detalle"] for r in approx.sample_delivered_lines(spark, sf_mid, 0.2, 7).repartition(3).collect()}
    assert a == b
    full = approx.sample_delivered_lines(spark, sf_mid, 1.0, 7).count()
    n = duck(sf_mid).execute(
        """SELECT COUNT(*) FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
           WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'"""
    ).fetchone()[0]
    assert full == n
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(0.2 * 0.8 * n)
    other = {r["id_detalle"] for r in approx.sample_delivered_lines(spark, sf_mid, 0.2, 8).collect()}
    assert other != a
