"""Stored sales figures after changes equal figures worked out anew."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from icehouse.params import DEFAULT_CUTOFF, render_sql
from icehouse.plans import figures
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_every_state_equals_a_full_recomputation(spark, request, folder):
    path = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = figures.sales_figures_upkeep(spark, path, out_dir=out)
    assert_same(got, duck(path), render_sql(figures.SALES_FIGURES_UPKEEP_SQL, corte=DEFAULT_CUTOFF))
    again = figures.sales_figures_upkeep(spark, path, out_dir=out)
    assert sorted(map(str, rows_of_spark(again))) == sorted(map(str, rows_of_spark(got)))


def test_update_reads_only_touched_buckets(spark):
    shares = spark.createDataFrame([(i, "BR1KG", 1, 2, 2, 5) for i in range(40)], "id_cotizacion bigint, id_producto string, lines bigint, bolsas bigint, kg bigint, ingresos int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shares"
    shares.withColumn("_bucket", F.pmod(F.xxhash64("id_cotizacion"), F.lit(figures.BUCKETS)).cast("int")).write.partitionBy("_bucket").parquet(path)
    stored = spark.read.parquet(path)
    before = spark.createDataFrame([(i, "2025-01") for i in range(40)], "id_cotizacion bigint, mes string")
    after = before.where("id_cotizacion <> 7").withColumn("mes", F.when(F.col("id_cotizacion") == 9, "2025-02").otherwise(F.col("mes")))
    first = figures.first_figures(stored, before)
    updated = figures.updated_figures(first, stored, before, after)
    assert {(r["mes"], r["lines"], r["bolsas"]) for r in updated.collect()} == {("2025-01", 38, 76), ("2025-02", 1, 2)}
    moved = figures.updated_figures(first.limit(0), stored, before, after)
    touched = {r[0] for r in stored.where("id_cotizacion in (7, 9)").select("_bucket").collect()}
    read = moved.inputFiles()
    assert read and {int(f.split("_bucket=")[1].split("/")[0]) for f in read if "_bucket=" in f} >= touched
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_bucket" in plan


def test_group_without_lines_loses_its_row(spark, sf_small):
    got = figures.sales_figures_upkeep(spark, sf_small, corte=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert got.where("lines <= 0").count() == 0
    state = {n: sorted(map(str, rows_of_spark(got.where(F.col("state") == n).drop("state")))) for n in (1, 2)}
    assert state[1] == state[2]
