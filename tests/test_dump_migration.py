"""A restored database goes on numbering after the numbers it had given out."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from icehouse.plans.quotes import register_quotes
from icehouse.schemas import TABLE_SCHEMAS
from icehouse.sources.dump_text import migrate_dump, read_dump, restored_tables
from icehouse.sources.tables import Tables

# A small dump made up for the test: the last quotations were deleted, and a client's
# notes hold a tab, a line break, a backslash, the null marker and statements of a dump.
DUMP = r"""SET client_encoding = 'UTF8';
COPY public.clientes (id_cliente, nombre, notas) FROM stdin;
ICE001	Bar	a\tb\nc\\d
ICE002	\\N	\N
ICE003		SELECT pg_catalog.setval('public.cotizaciones_id_cotizacion_seq', 7, true);
\.
COPY public.cotizaciones (id_cotizacion, fecha, tipo) FROM stdin;
3	2025-01-02	Pedido
\.
COPY public.detalle_cotizacion (id_detalle, id_cotizacion, cantidad, aplica_iva) FROM stdin;
5	3	2	t
\.
SELECT pg_catalog.setval('public.cotizaciones_id_cotizacion_seq', 48, true);
SELECT pg_catalog.setval('public.detalle_cotizacion_id_detalle_seq', 50, false);
"""


@pytest.fixture(scope="module")
def restored(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "dump.sql"), "w", encoding="utf-8") as file:
        file.write(DUMP)
    out = os.path.join(folder, "restored")
    schemas = {name: TABLE_SCHEMAS[name] for name in ("clientes", "cotizaciones", "detalle_cotizacion")}
    report = migrate_dump(spark, os.path.join(folder, "dump.sql"), schemas, out)
    return report, restored_tables(spark, out, schemas)


def test_values_and_positions(restored):
    report, tables = restored
    clients = {r["id_cliente"]: (r["nombre"], r["notas"]) for r in tables.clientes.collect()}
    assert clients["ICE001"] == ("Bar", "a\tb\nc\\d")
    assert clients["ICE002"] == ("\\N", None)
    assert clients["ICE003"][0] == ""
    rows = {(r["table_name"], r["column_name"]): r for r in report.collect()}
    name = rows["clientes", "nombre"]
    assert (name["rows"], name["filled"], name["distinct_values"], name["chars"], name["next_id"]) == (3, 3, 3, 5, None)
    assert rows["cotizaciones", "id_cotizacion"]["next_id"] == 49
    assert rows["detalle_cotizacion", "id_detalle"]["next_id"] == 50
    assert rows["cotizaciones", "notas"]["filled"] == 0 and rows["cotizaciones", "fecha"]["chars"] is None


def test_new_quotations_follow_the_sequences(spark, restored, sf_small):
    sample, old = Tables(spark, sf_small), restored[1]
    source = old.with_frames(
        **{name: getattr(sample, name) for name in ("productos", "empleados", "clientes", "solicitudes_cotizacion")}
    )
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    register_quotes(spark, source, out_dir=out)
    lines = spark.read.parquet(f"{out}/detalle_cotizacion").agg(F.min("id_cotizacion"), F.min("id_detalle")).first()
    assert tuple(lines) == (49, 50)


def test_a_table_is_read_from_its_own_files(spark, tmp_path, capsys):
    (tmp_path / "dump.sql").write_text(DUMP, encoding="utf-8")
    read_dump(spark, str(tmp_path))[0]["cotizaciones"].explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(k.f," in plan and "LessThanOrEqual(k.f," in plan


def _rows_scanned(frame):
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


@pytest.mark.parametrize("one_file", [True, False])
def test_a_table_is_read_from_its_own_lines(spark, tmp_path, one_file):
    # Made-up clients and employees, in one file or in two whose names differ only at the end.
    clients = "COPY public.clientes (id_cliente, nombre) FROM stdin;\n" + "ICE001\tBar\n" * 50_000 + "\\.\n"
    staff = "COPY public.empleados (id_empleado, nombre) FROM stdin;\n" + "EMP001\tAna\n" * 50_000 + "\\.\n"
    folder = tmp_path / ("dump-" * 20)
    folder.mkdir()
    for name, text in {"all": clients + staff}.items() if one_file else {"clients": clients, "staff": staff}.items():
        (folder / f"{name}.sql").write_text(text, encoding="utf-8")
    # Both tables share one task, and so one row group, as short tables of a real dump do.
    settings = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tables = read_dump(spark, str(folder))[0]
    finally:
        for key in settings:
            spark.conf.unset(key)
    for name in ("clientes", "empleados"):
        assert tables[name].count() == 50_000
        assert _rows_scanned(tables[name]) < 75_000
