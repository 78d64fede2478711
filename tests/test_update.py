"""Two successive updates of the stored tables."""

from __future__ import annotations

import functools
import tempfile

from pyspark.sql import functions as F

from icehouse.plans import update
from icehouse.plans.quotes import register_quotes
from icehouse.plans.update import FEEDS, UPDATED, update_stored_tables
from icehouse.sources.tables import Tables
from tests.oracle import duck


def test_second_run_builds_on_the_first(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {(r["run"], r["table_name"]): r for r in update_stored_tables(spark, odd_dir, out_dir=out).collect()}
    assert set(rows) == {(run, name) for run in (1, 2) for name in UPDATED}
    con = duck(odd_dir)
    for name in UPDATED:
        one, two = rows[(1, name)], rows[(2, name)]
        assert one["rows_before"] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert two["rows_before"] == one["rows_after"]
        for r in (one, two):
            assert r["removed"] >= 0 and r["rows_after"] == r["rows_before"] + r["added"] - r["removed"]
    assert rows[(1, "clientes")]["added"] + rows[(2, "clientes")]["added"] > 0

    given = {
        r[0]
        for table in ("cotizaciones", "detalle_cotizacion", "cambios_cotizacion")
        for r in con.execute(f"SELECT DISTINCT id_cotizacion FROM {table}").fetchall()
    }
    new = [
        r[0]
        for run in (1, 2)
        for r in spark.read.parquet(f"{out}/run-{run}/register_quotes/cotizaciones").select("id_cotizacion").collect()
    ]
    assert new and len(new) == len(set(new)) and not given & set(new)
    for name, key in (("clientes", "id_cliente"), ("produccion_lotes", "id_lote"), ("detalle_cotizacion", "id_detalle")):
        table = spark.read.parquet(f"{out}/run-2/{name}.parquet")
        assert table.select(key).distinct().count() == table.count()

    again = update_stored_tables(spark, odd_dir, out_dir=out).collect()
    assert {(r["run"], r["table_name"]): r for r in again} == rows


def test_rows_without_receipt_time_enter_the_second_run(spark, sf_small):
    t = Tables(spark, sf_small)
    feeds = {name: t.table(name).limit(0) for name in FEEDS}
    # A client made up for the test.
    feeds["altas_cliente"] = t.altas_cliente.limit(1).withColumns(
        {"nombre": F.lit("Nevería Inventada"), "recibido": F.lit(None).cast("timestamp")}
    )
    rows = update_stored_tables(spark, t.with_frames(**feeds), out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert {r["run"]: r["added"] for r in rows if r["table_name"] == "clientes"} == {1: 0, 2: 1}


def test_quotations_are_numbered_after_one_row(spark, sf_small, monkeypatch):
    """All ids in use are looked through once; the second run goes on from what the first gave."""
    seen = []

    @functools.wraps(register_quotes)
    def noting(session, source, out_dir):
        seen.append([r["id_cotizacion"] for r in source.cotizaciones.collect()])
        return register_quotes(session, source, out_dir=out_dir)

    monkeypatch.setattr(update, "register_quotes", noting)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    update_stored_tables(spark, sf_small, out_dir=out)
    given = spark.read.parquet(f"{out}/run-1/register_quotes/cotizaciones").agg(F.min("id_cotizacion"), F.max("id_cotizacion"))
    first, last = given.first()
    assert seen == [[first - 1], [last]]
