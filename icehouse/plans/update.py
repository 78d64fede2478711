"""Bringing the stored tables up to date from the raw feeds, run after run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.params import DEFAULT_CUTOFF
from icehouse.plans.admission import shrinkage_admission
from icehouse.plans.clients import register_clients
from icehouse.plans.lots import register_lots
from icehouse.plans.quotes import merged_headers, register_quotes, remaining_lines
from icehouse.schemas import TABLE_SCHEMAS
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

FEEDS = ["altas_cliente", "solicitudes_cotizacion", "formularios_lote", "solicitudes_merma", "cambios_cotizacion"]
UPDATED = ["clientes", "cotizaciones", "detalle_cotizacion", "produccion_lotes", "mermas_registros"]

QUOTE_KEYS = {"cotizaciones": "id_cotizacion", "detalle_cotizacion": "id_detalle"}

REPORT_SCHEMA = (
    "run int, table_name string, rows_before bigint, added bigint, removed bigint, changed bigint, rows_after bigint"
)


def _published_versions(t: Tables, out: str) -> Tables:
    """``t`` with the stored tables as a published run left them."""
    return t.with_frames(**{name: published_table(t.spark, out, f"{name}.parquet", TABLE_SCHEMAS[name]) for name in UPDATED})


def _used_ids(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The largest id that a published run found in use, and the ids that it gave itself."""
    added = published_table(spark, f"{out}/register_quotes", name, TABLE_SCHEMAS[name])
    return published_table(spark, out, f"ids_usados/{name}").unionByName(added.select(QUOTE_KEYS[name]))


def update_once(t: Tables, used: Tables, out: str, run: int) -> DataFrame:
    """Apply the feeds of ``t`` to its stored tables and write new versions to ``out``.

    Order: header changes and deletions, clients, quotations, lots, shrinkage.
    ``used`` holds every quotation and line id ever given, deleted ones included,
    so that none is given again; the largest are left as ``ids_usados`` for the
    next run.  The versions can be read once the whole run is
    published; a published run is not repeated.  Returns the row counts per table.
    """
    spark = t.spark
    finished = published_table(spark, out, "report", REPORT_SCHEMA)
    if finished is not None:
        return finished
    kept = {
        "cotizaciones": write_table(merged_headers(t), f"{out}/changes/cotizaciones"),
        "detalle_cotizacion": write_table(remaining_lines(t), f"{out}/changes/detalle_cotizacion"),
    }
    now, added = t.with_frames(**kept), {}
    # Registered quotations are numbered after all ids ever given, not only the kept ones.
    numbering = {
        name: write_table(used.table(name).agg(F.max(key).alias(key)), f"{out}/ids_usados/{name}") for name, key in QUOTE_KEYS.items()
    }
    for job, names in (
        (register_clients, ["clientes"]),
        (register_quotes, ["cotizaciones", "detalle_cotizacion"]),
        (register_lots, ["produccion_lotes"]),
        (shrinkage_admission, ["mermas_registros"]),
    ):
        folder = f"{out}/{job.__name__}"
        job(spark, now.with_frames(**numbering) if job is register_quotes else now, out_dir=folder)
        for name in names:
            added[name] = published_table(spark, folder, name, TABLE_SCHEMAS[name])
            now = now.with_frames(**{name: now.table(name).unionByName(added[name])})

    state = F.struct("tipo", "estatus", "fecha_entrega")
    old = t.cotizaciones.select("id_cotizacion", state.alias("old"))
    changed = (
        kept["cotizaciones"].select("id_cotizacion", state.alias("new")).join(old, "id_cotizacion")
        .where(~F.col("new").eqNullSafe(F.col("old"))).count()
    )
    counts = []
    for name in UPDATED:
        before, new = t.table(name).count(), added[name].count()
        after = write_table(now.table(name), f"{out}/{name}.parquet").count()
        counts.append((run, name, before, new, before + new - after, changed if name == "cotizaciones" else 0, after))
    report = write_table(spark.createDataFrame(counts, REPORT_SCHEMA), f"{out}/report")
    publish_run(spark, out)
    return report


def update_stored_tables(
    spark: SparkSession, source, out_dir: str | None = None, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Update the stored tables in two runs: feed rows received before ``cutoff``, then the rest.

    The second run builds on the tables that the first wrote.  Each leaves the
    new versions as ``<name>.parquet`` under ``<out_dir>/run-1`` and ``run-2``,
    with refused forms and requests beside them in the folder of the job that
    refused them.  Returns the rows before, added, removed, changed and after
    per run and table.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "update_stored_tables")
    # Rows without a time of receipt belong to the second run.
    early = F.coalesce(F.col("recibido") < F.lit(cutoff), F.lit(False))
    first = t.with_frames(**{name: t.table(name).where(early) for name in FEEDS})
    # Ids that only lines or changes mention count as given, too.
    quote_ids = t.cotizaciones.select("id_cotizacion")
    for name in ("detalle_cotizacion", "cambios_cotizacion"):
        quote_ids = quote_ids.unionByName(t.table(name).select("id_cotizacion"))
    used = t.with_frames(cotizaciones=quote_ids, detalle_cotizacion=t.detalle_cotizacion.select("id_detalle"))
    report = update_once(first, used, f"{out}/run-1", 1)

    second = _published_versions(t, f"{out}/run-1").with_frames(**{name: t.table(name).where(~early) for name in FEEDS})
    used = t.with_frames(**{name: _used_ids(spark, f"{out}/run-1", name) for name in QUOTE_KEYS})
    return report.unionByName(update_once(second, used, f"{out}/run-2", 2))
