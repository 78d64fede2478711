"""Streaming jobs end equal to their batch twins, across micro-batches and restarts."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from icehouse.operators.stock import STOCK_SNAPSHOT_SQL
from icehouse.plans.admission import ARRIVAL_ORDER_ADMISSION_SQL
from icehouse.plans.quotes import QUOTE_STATUS_MERGE_SQL, REGISTER_QUOTES_SQL
from icehouse.plans.lots import registered_lots
from icehouse.schemas import TABLE_SCHEMAS
from icehouse.sources.tables import Tables
from icehouse.streaming import jobs
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_feed(spark, folder: str, name: str, parts: int, order: str) -> str:
    """Copy a table into ``parts`` files whose name order follows ``order``."""
    target = os.path.join(scratch(), name)
    frame = spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))
    frame.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(target)
    return target


_CLOCK = [1_700_000_000]


def arrive(path: str, folder: str) -> None:
    """Copy a data file into a watched folder with a later modification time
    than every file before it (the file source takes files in that order)."""
    _CLOCK[0] += 10
    target = os.path.join(folder, os.path.basename(path))
    shutil.copy(path, target)
    os.utime(target, (_CLOCK[0], _CLOCK[0]))


def staged_copy(src: str, first: int) -> tuple[str, list[str]]:
    """A folder holding the first ``first`` data files of ``src``, and the rest's paths."""
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    dst = os.path.join(scratch(), os.path.basename(src))
    os.makedirs(dst)
    for f in files[:first]:
        arrive(os.path.join(src, f), dst)
    return dst, [os.path.join(src, f) for f in files[first:]]


def test_daily_production_equals_batch(spark, sf_mid):
    path = split_feed(spark, sf_mid, "produccion_lotes", 4, "id_lote")
    got = jobs.stream_daily_production(spark, sf_mid, out_dir=scratch(), path=path, max_files=1)
    assert_same(got, duck(sf_mid), jobs.DAILY_PRODUCTION_BY_POOL_SQL)


def test_shrinkage_daily_equals_batch(spark, odd_dir):
    got = jobs.stream_shrinkage_daily(spark, odd_dir, out_dir=scratch())
    assert_same(got, duck(odd_dir), jobs.STREAM_SHRINKAGE_DAILY_SQL)


def test_stock_equals_snapshot(spark, sf_mid):
    paths = {
        "detalle_cotizacion": split_feed(spark, sf_mid, "detalle_cotizacion", 3, "id_detalle"),
        "produccion_lotes": split_feed(spark, sf_mid, "produccion_lotes", 2, "fecha_hora_registro"),
    }
    got = jobs.stream_stock(spark, sf_mid, out_dir=scratch(), paths=paths, max_files=1)
    assert_same(got, duck(sf_mid), STOCK_SNAPSHOT_SQL)


def test_admission_survives_restart(spark, sf_mid):
    full = split_feed(spark, sf_mid, "solicitudes_merma", 4, "recibido")
    staged, rest = staged_copy(full, 2)
    out = scratch()
    jobs.stream_admission(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    for f in rest:
        arrive(f, staged)
    got = jobs.stream_admission(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    assert_same(got, duck(sf_mid), ARRIVAL_ORDER_ADMISSION_SQL)


def test_admission_runs_with_the_default_state_store(spark, sf_small):
    """A session that names no state store has Spark's default one, and keeps it."""
    key = "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(key)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, default)
    try:
        got = jobs.stream_admission(spark, sf_small, out_dir=scratch())
        assert_same(got, duck(sf_small), ARRIVAL_ORDER_ADMISSION_SQL)
        assert spark.conf.get(key) == default
    finally:
        spark.conf.set(key, own)


def test_admission_order_does_not_depend_on_files(spark, sf_mid):
    staged, files = staged_copy(split_feed(spark, sf_mid, "solicitudes_merma", 3, "recibido"), 0)
    for f in reversed(files):
        arrive(f, staged)
    # The last file comes first, so a request may come as late as the feed is long.
    got = jobs.stream_admission(spark, sf_mid, out_dir=scratch(), path=staged, max_files=1, delay="1000 days")
    assert_same(got, duck(sf_mid), ARRIVAL_ORDER_ADMISSION_SQL)


def test_admission_decides_while_the_feed_runs(spark, sf_mid):
    """Without an end of the feed only requests within the delay of the last one wait."""
    staged, rest = staged_copy(split_feed(spark, sf_mid, "solicitudes_merma", 5, "recibido"), 4)
    out = scratch()
    first = jobs.stream_admission(spark, sf_mid, out_dir=out, path=staged, max_files=1, delay="3 days", close=False)
    decided = {r["request_id"]: r for r in first.collect()}
    seen = spark.read.schema(TABLE_SCHEMAS["solicitudes_merma"]).parquet(staged)
    last = seen.agg(F.max("recibido")).first()[0]
    sure = {r[0] for r in seen.where(F.col("recibido") < F.lit(last) - F.expr("INTERVAL 3 DAYS")).select("request_id").collect()}
    every = {r[0] for r in seen.select("request_id").collect()}
    assert sure <= set(decided) and set(decided) < every
    for f in rest:
        arrive(f, staged)
    got = jobs.stream_admission(spark, sf_mid, out_dir=out, path=staged, max_files=1, delay="3 days")
    assert_same(got, duck(sf_mid), ARRIVAL_ORDER_ADMISSION_SQL)
    assert {r["request_id"]: r for r in got.collect() if r["request_id"] in decided} == decided
    log = spark.read.parquet(f"{out}/mermas_registros")
    assert log.count() == got.where("accepted").count() == log.select("id_merma").distinct().count()


def test_quote_changes_equal_batch_merge(spark, sf_mid):
    full = split_feed(spark, sf_mid, "cambios_cotizacion", 3, "recibido")
    staged, rest = staged_copy(full, 1)
    out = scratch()
    jobs.stream_quote_changes(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    for f in rest:
        arrive(f, staged)
    got = jobs.stream_quote_changes(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    assert_same(got, duck(sf_mid), QUOTE_STATUS_MERGE_SQL)


def test_lot_ingest_exactly_once(spark, sf_mid):
    full = split_feed(spark, sf_mid, "formularios_lote", 4, "recibido")
    staged, rest = staged_copy(full, 2)
    out = scratch()
    jobs.stream_lot_ingest(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    for f in rest:
        arrive(f, staged)
    got = jobs.stream_lot_ingest(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    batch = registered_lots(Tables(spark, sf_mid))
    cols = [c for c in got.columns if c != "id_lote"]
    assert sorted(rows_of_spark(got.select(*cols))) == sorted(rows_of_spark(batch.select(*cols)))
    ids = [r["id_lote"] for r in got.select("id_lote").collect()]
    assert len(ids) == len(set(ids))
    stored = {r[0] for r in duck(sf_mid).execute("SELECT id_lote FROM produccion_lotes").fetchall()}
    assert not stored & set(ids)
    prefix = got.select(
        "id_lote", F.date_format(F.convert_timezone(None, F.lit("America/Mexico_City"), "fecha_hora_registro"), "yyMMdd").alias("d")
    ).collect()
    assert all(re.fullmatch(r["d"] + r"-\d{2,}", r["id_lote"]) for r in prefix)


def test_quote_requests_register_once(spark, sf_mid):
    full = split_feed(spark, sf_mid, "solicitudes_cotizacion", 3, "recibido")
    staged, rest = staged_copy(full, 1)
    out = scratch()
    jobs.stream_quote_requests(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    for f in rest:
        arrive(f, staged)
    got = jobs.stream_quote_requests(spark, sf_mid, out_dir=out, path=staged, max_files=1)
    cols = [c for c in got.columns if c != "id_cotizacion"]
    want = rows_of_duck(duck(sf_mid), f"SELECT {', '.join(cols)} FROM ({REGISTER_QUOTES_SQL})")
    def key(row):
        return tuple(str(v) for v in row)

    assert sorted(rows_of_spark(got.select(*cols)), key=key) == sorted(want, key=key)
    per_request = got.groupBy("request_id").agg(F.countDistinct("id_cotizacion").alias("n"))
    assert per_request.where("n <> 1").count() == 0
    ids = {r[0] for r in got.select("request_id", "id_cotizacion").distinct().select("id_cotizacion").collect()}
    assert len(ids) == got.select("request_id").distinct().count()
    stored = {r[0] for r in duck(sf_mid).execute("SELECT id_cotizacion FROM cotizaciones").fetchall()}
    assert not stored & ids


@pytest.mark.parametrize("name", ["stream_daily_production", "stream_shrinkage_daily"])
def test_rerun_without_new_files_changes_nothing(spark, odd_dir, name):
    out = scratch()
    first = sorted(rows_of_spark(getattr(jobs, name)(spark, odd_dir, out_dir=out)))
    second = sorted(rows_of_spark(getattr(jobs, name)(spark, odd_dir, out_dir=out)))
    assert first == second


def test_quote_changes_do_not_depend_on_arrival_order(spark, sf_mid):
    full = split_feed(spark, sf_mid, "cambios_cotizacion", 4, "recibido")
    files = sorted(os.path.join(full, f) for f in os.listdir(full) if f.endswith(".parquet"))
    watched = os.path.join(scratch(), "cambios_cotizacion")
    os.makedirs(watched)
    for f in reversed(files):
        arrive(f, watched)
    got = jobs.stream_quote_changes(spark, sf_mid, out_dir=scratch(), path=watched, max_files=1)
    assert_same(got, duck(sf_mid), QUOTE_STATUS_MERGE_SQL)


def test_stock_does_not_depend_on_arrival_order(spark, odd_dir):
    full = split_feed(spark, odd_dir, "mermas_registros", 3, "id_merma")
    files = sorted(os.path.join(full, f) for f in os.listdir(full) if f.endswith(".parquet"))
    watched = os.path.join(scratch(), "mermas_registros")
    os.makedirs(watched)
    for f in reversed(files):
        arrive(f, watched)
    got = jobs.stream_stock(spark, odd_dir, out_dir=scratch(), paths={"mermas_registros": watched}, max_files=1)
    assert_same(got, duck(odd_dir), STOCK_SNAPSHOT_SQL)
