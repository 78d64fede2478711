"""Golden lots of the plant's original database, loaded from a COPY text block."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from icehouse.operators import audit, production
from icehouse.schemas import TABLE_SCHEMAS
from icehouse.sources.dump_text import load_dump_text
from icehouse.sources.tables import Tables

# id_lote, turno, 5 kg bags, 15 kg bags, total_kg, local time on 2025-09-05 (UTC-6).
LOTS = [
    ("250905-02", "M", 7, 2, 65, "12:21:00"),
    ("250905-03", "M", 8, 2, 70, "12:46:00"),
    ("250905-04", "M", 2, 4, 70, "13:17:00"),
    ("250905-05", "M", 10, 1, 65, "13:43:00"),
    ("250905-06", "V", 13, 0, 65, "14:15:00"),
    ("250905-07", "V", 9, 0, 45, "16:30:00"),
    ("250905-08", "V", 10, 0, 50, "16:55:00"),
    ("250905-09", "V", 7, 1, 50, "17:27:00"),
    ("250905-10", "V", 10, 1, 65, "17:50:00"),
    ("250905-11", "V", 5, 3, 70, "18:23:00"),
    ("250905-12", "V", 7, 2, 65, "19:00:00"),
    ("250905-01", "M", 13, 0, 65, "00:15:18.991589"),
]


def _dump(folder: str) -> str:
    path = os.path.join(folder, "dump.sql")
    cols = "id_lote, turno, bolsas_5kg, bolsas_15kg, total_kg, observaciones, fecha_hora_registro, tiempo_congelacion_s, tiempo_defrost_s"
    with open(path, "w", encoding="utf-8") as out:
        out.write("-- database text dump\n")
        out.write(f"COPY public.produccion_lotes ({cols}) FROM stdin;\n")
        for lot, shift, b5, b15, kg, clock in LOTS:
            out.write(f"{lot}\t{shift}\t{b5}\t{b15}\t{kg}\t\\N\t2025-09-05 {clock}-06\t0\t0\n")
        out.write("\\.\n\n")
        out.write("COPY public.productos (id_producto, nombre, descripcion, precio_sugerido) FROM stdin;\n")
        out.write("BR5KG\t\\N\tBolsa de hielo de 5 kilogramos\t25.00\n")
        out.write("BR15KG\t\\N\tBolsa de hielo de 15 kilogramos\t45.00\n")
        out.write("\\.\n")
    return path


def test_golden_lots(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = load_dump_text(spark, _dump(folder), TABLE_SCHEMAS)
    lots = tables["produccion_lotes"]
    assert lots.count() == 12
    assert [r["precio_sugerido"] for r in tables["productos"].orderBy("id_producto").collect()] == [45, 25]

    t = Tables(spark, frames={"produccion_lotes": lots})
    totals = [r for r in production.lots_of_day_totals(spark, t, dt.date(2025, 9, 5)).collect() if r["is_total"]][0]
    assert (totals["bolsas_5kg"], totals["bolsas_15kg"], totals["total_kg"]) == (101, 16, 745)
    assert len(production.lots_of_day(spark, t, dt.date(2025, 9, 5)).collect()) == 12

    utc_days = {
        r["d"]: (r["n"], r["b5"], r["b15"], r["kg"])
        for r in lots.groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), "fecha_hora_registro")).alias("d"))
        .agg(F.count("*").alias("n"), F.sum("bolsas_5kg").alias("b5"), F.sum("bolsas_15kg").alias("b15"), F.sum("total_kg").alias("kg"))
        .collect()
    }
    assert utc_days == {dt.date(2025, 9, 5): (10, 89, 11, 610), dt.date(2025, 9, 6): (2, 12, 5, 135)}


def test_golden_audit_flags_one_shift(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lots = load_dump_text(spark, _dump(folder), TABLE_SCHEMAS)["produccion_lotes"]
    empty = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in audit.STORED_KEYS}
    t = Tables(spark, frames={**empty, "produccion_lotes": lots})
    rules = {r["rule"]: r["violations"] for r in audit.integrity_audit(spark, t).collect()}
    assert rules["lot_shift"] == 1 and rules["lot_kg"] == 0 and rules["pk_produccion_lotes"] == 0
