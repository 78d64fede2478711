"""Write jobs that are repeated or follow each other, streams that start badly,
and text dumps whose rows look like marks.  All input here is made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from icehouse.plans import lots
from icehouse.sources.dump_text import load_dump_text
from icehouse.sources.tables import Tables
from icehouse.streaming import jobs


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_repeated_run_changes_nothing_and_next_run_continues(spark, sf_small):
    out = _new_dir()
    first = {tuple(r) for r in lots.register_lots(spark, sf_small, out_dir=out).collect()}
    again = {tuple(r) for r in lots.register_lots(spark, sf_small, out_dir=out).collect()}
    assert again == first
    assert spark.read.parquet(f"{out}/produccion_lotes").count() == len(first)
    stored = Tables(spark, sf_small).with_runs(out)
    second = lots.register_lots(spark, stored, out_dir=_new_dir())
    ids = stored.produccion_lotes.select("id_lote").unionByName(second.select("id_lote"))
    assert ids.distinct().count() == ids.count()


def test_stopped_run_is_not_read(spark, sf_small):
    out = _new_dir()
    Tables(spark, sf_small).produccion_lotes.write.parquet(f"{out}/produccion_lotes")
    seen = Tables(spark, sf_small).with_runs(out).produccion_lotes
    assert seen.count() == Tables(spark, sf_small).produccion_lotes.count()


def test_lot_stream_survives_a_first_batch_of_refused_forms(spark, sf_small):
    feed, out = _new_dir(), _new_dir()
    forms = Tables(spark, sf_small).formularios_lote
    good = forms.where(F.coalesce(F.col("bolsas_1kg"), F.lit("1")).rlike("^[0-9]+$")).limit(20)
    good.withColumn("bolsas_1kg", F.lit("x")).withColumn("form_id", -F.col("form_id")).write.mode("append").parquet(feed)
    assert jobs.stream_lot_ingest(spark, sf_small, out_dir=out, path=feed).count() == 0
    good.write.mode("append").parquet(feed)
    assert jobs.stream_lot_ingest(spark, sf_small, out_dir=out, path=feed).count() > 0


def test_running_figures_of_an_empty_feed(spark, sf_small):
    feed = _new_dir()
    Tables(spark, sf_small).produccion_lotes.limit(0).write.mode("overwrite").parquet(feed)
    assert jobs.stream_daily_production(spark, sf_small, out_dir=_new_dir(), path=feed).count() == 0


def test_dump_rows_that_look_like_marks_and_other_splits(spark):
    folder = _new_dir()
    rows = ["COPY me\t1", "COPY public.t (a) FROM stdin;\t2", r"a\tb\bc\fd\ve\\n" + "\t3"] + [f"r{i}\t{i}" for i in range(20_000)]
    with open(os.path.join(folder, "dump.sql"), "w") as dump:
        dump.write("\n".join(["COPY public.t (name, n) FROM stdin;", *rows, "\\.", ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = load_dump_text(spark, folder, {"t": "name string, n int"})["t"]
        spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
        assert table.count() == len(rows)
        assert table.where("n = 3 AND name LIKE 'a%'").first()["name"] == "a\tb\bc\fd\ve\\n"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
