"""Write jobs against reference SQL, plus their laws and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from icehouse.plans import admission, clients, lots, quotes
from icehouse.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = {
    "allocate_client_ids": (clients.allocate_client_ids, clients.ALLOCATE_CLIENT_IDS_SQL),
    "allocate_lot_ids": (lots.allocate_lot_ids, lots.ALLOCATE_LOT_IDS_SQL),
    "register_lots_rejected": (lots.register_lots_rejected, lots.REGISTER_LOTS_REJECTED_SQL),
    "register_lots": (lambda s, p: lots.registered_lots(Tables(s, p)), lots.REGISTER_LOTS_SQL),
    "normalize_sku": (quotes.normalize_sku_texts, quotes.NORMALIZE_SKU_SQL),
    "register_quotes_rejected": (quotes.register_quotes_rejected, quotes.REGISTER_QUOTES_REJECTED_SQL),
    "register_quotes": (lambda s, p: quotes.registered_quote_lines(Tables(s, p)), quotes.REGISTER_QUOTES_SQL),
    "register_clients": (
        lambda s, p: clients.new_clients(Tables(s, p)).select("alta_id", "id_cliente", "nombre", "categoria"),
        clients.REGISTER_CLIENTS_SQL,
    ),
    "quote_status_merge": (lambda s, p: quotes.merged_headers(Tables(s, p)), quotes.QUOTE_STATUS_MERGE_SQL),
    "quote_delete_cascade": (lambda s, p: quotes.remaining_lines(Tables(s, p)), quotes.QUOTE_DELETE_CASCADE_SQL),
    "shrinkage_admission": (lambda s, p: admission.admission_decisions(Tables(s, p)), admission.SHRINKAGE_ADMISSION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, path), duck(path), sql)


def _scratch():
    import tempfile

    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_register_quotes_job_writes_whole_quotations(spark, sf_mid):
    out = _scratch()
    done = quotes.register_quotes(spark, sf_mid, out_dir=out)
    heads = spark.read.parquet(f"{out}/cotizaciones")
    lines = spark.read.parquet(f"{out}/detalle_cotizacion")
    refused = spark.read.parquet(f"{out}/solicitudes_rechazadas")
    assert heads.count() == done.select("request_id").distinct().count()
    assert lines.count() == done.count()
    assert lines.join(heads, "id_cotizacion", "left_anti").count() == 0
    assert heads.columns[0] == "id_cotizacion" and lines.columns[0] == "id_detalle"
    stored = duck(sf_mid).execute("SELECT (SELECT MAX(id_detalle) FROM detalle_cotizacion), (SELECT MAX(id_cotizacion) FROM cotizaciones)").fetchone()
    assert lines.agg(F.min("id_detalle")).first()[0] > stored[0]
    assert heads.agg(F.min("id_cotizacion")).first()[0] > stored[1]
    assert refused.count() + heads.count() == duck(sf_mid).execute(
        "SELECT COUNT(DISTINCT request_id) FROM solicitudes_cotizacion"
    ).fetchone()[0]


def test_lot_and_admission_jobs_append(spark, sf_mid):
    out = _scratch()
    done = lots.register_lots(spark, sf_mid, out_dir=out)
    appended = spark.read.parquet(f"{out}/produccion_lotes")
    assert appended.count() == done.count() and "form_id" not in appended.columns
    out = _scratch()
    decided = admission.shrinkage_admission(spark, sf_mid, out_dir=out)
    rows = spark.read.parquet(f"{out}/mermas_registros")
    assert rows.count() == decided.where("accepted").count()
    assert rows.where(F.col("kg_merma") != F.col("tamano_kg") * F.col("cantidad_bolsas")).count() == 0
