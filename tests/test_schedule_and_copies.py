"""Production plan, punctuality of orders, and the analysts' copy of the tables."""

from __future__ import annotations

import hashlib
import hmac
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from icehouse.operators import dispatch, sales, stock
from icehouse.params import DEFAULT_AS_OF, render_sql
from icehouse.plans import analysts, quotes, schedule
from tests.oracle import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
SECRET = "made up for this test"


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@FOLDERS
@pytest.mark.parametrize("capacity", [97, 6000])
def test_schedule_and_daily_plan(spark, request, folder, capacity):
    path, out = request.getfixturevalue(folder), _new_dir()
    lines = schedule.production_schedule(spark, path, capacity=capacity, out_dir=out)
    sql = render_sql(schedule.PRODUCTION_SCHEDULE_SQL, inicio=DEFAULT_AS_OF, capacity=capacity)
    assert_same(lines, duck(path), sql)

    # Every bag on the day on which its last kilogram is made, one by one.
    want, made = Counter(), 0
    missing = dispatch.open_order_promise(spark, path).where("missing > 0")
    for r in missing.orderBy(F.asc_nulls_last("fecha_entrega"), "id_cotizacion", "id_detalle").collect():
        for _ in range(r["missing"]):
            made += r["tamano_kg"]
            want[(-(-made // capacity) - 1, r["pool"], r["tamano_kg"])] += 1
    plan = spark.read.parquet(f"{out}/plan_produccion").collect()
    assert want and {((r["dia"] - DEFAULT_AS_OF).days, r["pool"], r["tamano_kg"]): r["bolsas"] for r in plan} == dict(want)


@FOLDERS
def test_punctuality_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(quotes.delivery_punctuality(spark, path), duck(path), quotes.DELIVERY_PUNCTUALITY_SQL)


@FOLDERS
def test_copy_gives_the_same_figures_and_names_nobody(spark, request, folder):
    path, out = request.getfixturevalue(folder), _new_dir()
    copied = analysts.analyst_copy(spark, path, SECRET, out)

    def key(value):
        return value if value in (None, "ICE000") else hmac.new(SECRET.encode(), value.encode(), hashlib.sha256).hexdigest()

    def rows(df):
        return Counter(map(tuple, df.collect()))

    stored = spark.read.parquet(f"{path}/cotizaciones.parquet")
    want = Counter((r["id_cotizacion"], key(r["cliente_id"]), key(r["atendido_por"]), key(r["creado_por"])) for r in stored.collect())
    assert rows(copied.select("id_cotizacion", "cliente_id", "atendido_por", "creado_por")) == want
    assert rows(stock.stock_snapshot(spark, out)) == rows(stock.stock_snapshot(spark, path))
    assert rows(sales.dashboard_kpis(spark, out)) == rows(sales.dashboard_kpis(spark, path))
    revenue = [Counter(tuple(key(v) if c == "cliente_id" else v for c, v in r.asDict().items())
                       for r in sales.client_revenue_by_month(spark, path).collect())]
    assert revenue == [rows(sales.client_revenue_by_month(spark, out))]
    clients = spark.read.parquet(f"{out}/clientes.parquet")
    assert clients.where(" OR ".join(f"{c} IS NOT NULL" for c in analysts.PERSONAL_FIELDS)).count() == 0
    assert clients.where("NOT nombre <=> id_cliente").count() == 0
    notes = spark.read.parquet(f"{out}/produccion_lotes.parquet").select("observaciones").distinct()
    assert {r[0] for r in notes.collect()} <= {None, "diego"}
