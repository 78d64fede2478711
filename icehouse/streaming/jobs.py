"""Structured Streaming versions of the ingestion, stock and admission jobs.

Every job reads its feed with the file source (one Parquet folder per feed,
files taken in the order of their modification time), keeps its progress in a checkpoint folder, and
writes to Parquet sinks through ``foreachBatch``:

* keyed running figures (daily production, daily shrinkage, stock) use a
  streaming aggregation in update mode and upsert the changed keys;
* exactly-once ingestion (lots, quotation requests) writes each micro-batch
  as its own partition and skips ids already written by earlier batches;
* admission keeps each cell's stock and undecided requests in the state store
  and decides them in arrival order once the watermark has passed them;
* the quotation change feed keeps the latest change per quotation as a
  streaming aggregate and merges the touched headers.

Each job runs until the feed is caught up (``availableNow``) and returns its
sink as read back.  Rerunning with the same ``out_dir`` resumes from the
checkpoint: new files are processed, processed ones are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.numbering import ordered_number
from icehouse.functions.rules import BAG_SIZES, SKU_BY_SIZE, is_delivered, pool_of_client, pool_of_note, sku_size
from icehouse.operators.production import pool_size_spine
from icehouse.operators.stock import stock_cells
from icehouse.plans import lots as lot_job
from icehouse.plans.admission import DECISION_SCHEMA
from icehouse.plans import quotes as quote_job
from icehouse.schemas import COTIZACIONES, TABLE_SCHEMAS
from icehouse.session import new_output_dir, shared_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import write_table
from icehouse.streaming.admission import ADMISSION_FIELDS, ADMISSION_SCHEMA, AdmissionProcessor, cell_name
from icehouse.streaming.sinks import (
    earlier_batches,
    read_batch,
    read_if_exists,
    rows_in_buckets,
    touched_buckets,
    upsert,
    write_batch,
)


def feed(spark: SparkSession, t: Tables, name: str, path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming read of one table's Parquet files with its explicit schema.

    ``path`` defaults to the table's location in ``t``; a single file is
    turned into a pattern that matches just that file, since the file source
    watches folders.
    """
    location = path or t.path(name)
    if location.endswith(".parquet"):
        location = location[:-1] + "[t]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


# A keyed state of several parts, as admission has, needs this store; Spark's default one refuses it.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(
    writer, checkpoint: str, spark: SparkSession, state_partitions: int | None = None, state_store: str | None = None
) -> None:
    """Run a query until the feed is caught up.

    Stateful operators keep the number of shuffle partitions of their first
    run for the life of the checkpoint.  It is set to ``state_partitions``,
    or by default to the cluster's parallelism, while the query runs, and
    the session's own setting is restored afterwards.  So it is with the class
    of the ``state_store``, if one is given.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if state_store:
        settings["spark.sql.streaming.stateStore.providerClass"] = state_store
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    error = query.exception()
    if error is not None:
        raise error


def _prepare(spark: SparkSession, source, out_dir: str | None, job: str) -> tuple[Tables, str]:
    shared_dir(spark)
    return as_tables(spark, source), out_dir or new_output_dir(spark, job)


# ---------------------------------------------------------------- running figures


def stream_daily_production(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Lots and kilograms per plant-local day and pool, kept up to date as lots arrive.

    No watermark: a late lot updates its own day however late it is.  The
    state holds one row per day and pool, so it grows with the calendar only.
    """
    t, out = _prepare(spark, source, out_dir, "stream_daily_production")
    lots = feed(spark, t, "produccion_lotes", path, max_files)
    running = lots.groupBy(
        F.to_date(local_time(F.col("fecha_hora_registro"))).alias("dia"),
        pool_of_note(F.col("observaciones")).alias("pool"),
    ).agg(F.count(F.lit(1)).alias("lots"), F.coalesce(F.sum("total_kg"), F.lit(0)).cast("bigint").alias("kg"))
    sink = f"{out}/produccion_diaria"
    writer = running.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, ["dia", "pool"], sink)
    )
    _run(writer, f"{out}/_checkpoints/produccion_diaria", spark, state_partitions)
    written = read_if_exists(spark, sink)
    if written is None:  # an empty feed
        written = spark.createDataFrame([], running.schema)
    return written.select("dia", "pool", "lots", "kg")


DAILY_PRODUCTION_BY_POOL_SQL = """
SELECT CAST(timezone('America/Mexico_City', fecha_hora_registro) AS DATE) AS dia,
       CASE WHEN COALESCE(observaciones, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool,
       COUNT(*) AS lots, CAST(COALESCE(SUM(total_kg), 0) AS BIGINT) AS kg
FROM produccion_lotes GROUP BY 1, 2
"""


def stream_shrinkage_daily(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Shrinkage bags and kilograms per wall-clock day, pool and size as records arrive."""
    t, out = _prepare(spark, source, out_dir, "stream_shrinkage_daily")
    rows = feed(spark, t, "mermas_registros", path, max_files)
    running = rows.groupBy(
        F.to_date("fecha_hora").alias("dia"), pool_of_note(F.col("comentarios")).alias("pool"), "tamano_kg"
    ).agg(
        F.sum("cantidad_bolsas").cast("bigint").alias("bolsas"),
        F.sum("kg_merma").cast("decimal(22,2)").alias("kg"),
    )
    sink = f"{out}/merma_diaria"
    writer = running.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, ["dia", "pool", "tamano_kg"], sink)
    )
    _run(writer, f"{out}/_checkpoints/merma_diaria", spark, state_partitions)
    written = read_if_exists(spark, sink)
    if written is None:  # an empty feed
        written = spark.createDataFrame([], running.schema)
    return written.select("dia", "pool", "tamano_kg", "bolsas", "kg")


STREAM_SHRINKAGE_DAILY_SQL = """
SELECT CAST(fecha_hora AS DATE) AS dia,
       CASE WHEN COALESCE(comentarios, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool,
       tamano_kg, CAST(SUM(cantidad_bolsas) AS BIGINT) AS bolsas, CAST(SUM(kg_merma) AS DECIMAL(22,2)) AS kg
FROM mermas_registros GROUP BY 1, 2, 3
"""


def stream_stock(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    paths: dict[str, str] | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stock per pool and size kept up to date from streams of lots, lines and shrinkage.

    Headers are a static lookup (type, status, client).  The three streams
    are reduced to (pool, size, produced, sold, shrunk) rows, unioned and
    summed; the eight cells are upserted after every micro-batch.
    """
    t, out = _prepare(spark, source, out_dir, "stream_stock")
    paths = paths or {}
    lots = feed(spark, t, "produccion_lotes", paths.get("produccion_lotes"), max_files)
    lines = feed(spark, t, "detalle_cotizacion", paths.get("detalle_cotizacion"), max_files)
    shrink = feed(spark, t, "mermas_registros", paths.get("mermas_registros"), max_files)

    cells = F.array(
        *[F.struct(F.lit(s).alias("tamano_kg"), F.coalesce(F.col(f"bolsas_{s}kg"), F.lit(0)).cast("bigint").alias("v")) for s in BAG_SIZES]
    )
    produced = lots.select(pool_of_note(F.col("observaciones")).alias("pool"), F.inline(cells)).select(
        "pool", "tamano_kg", F.col("v").alias("produced"), F.lit(0).cast("bigint").alias("sold"),
        F.lit(0).cast("bigint").alias("shrunk"),
    )
    # The static lookup is joined in every micro-batch; keep its two columns
    # cached rather than scanning the header table each time.
    headers = (
        t.cotizaciones.where(is_delivered(F.col("tipo"), F.col("estatus")) & F.col("cliente_id").isNotNull())
        .select("id_cotizacion", pool_of_client(F.col("cliente_id")).alias("pool"))
        .persist()
    )
    sold = (
        lines.where(F.col("id_producto").isin(*SKU_BY_SIZE.values()))
        .join(headers, "id_cotizacion")
        .select(
            "pool",
            sku_size(F.col("id_producto")).cast("int").alias("tamano_kg"),
            F.lit(0).cast("bigint").alias("produced"),
            F.coalesce(F.col("cantidad"), F.lit(0)).cast("bigint").alias("sold"),
            F.lit(0).cast("bigint").alias("shrunk"),
        )
    )
    shrunk = shrink.where(F.col("tamano_kg").isin(*BAG_SIZES)).select(
        pool_of_note(F.col("comentarios")).alias("pool"),
        F.col("tamano_kg").cast("int").alias("tamano_kg"),
        F.lit(0).cast("bigint").alias("produced"),
        F.lit(0).cast("bigint").alias("sold"),
        F.coalesce(F.col("cantidad_bolsas"), F.lit(0)).cast("bigint").alias("shrunk"),
    )
    running = (
        produced.unionByName(sold)
        .unionByName(shrunk)
        .groupBy("pool", "tamano_kg")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("produced", "sold", "shrunk")])
    )
    sink = f"{out}/stock"
    writer = running.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, ["pool", "tamano_kg"], sink, buckets=1)
    )
    _run(writer, f"{out}/_checkpoints/stock", spark, state_partitions)
    headers.unpersist()
    table = read_if_exists(spark, sink)
    grid = pool_size_spine(spark)
    if table is not None:
        grid = grid.join(table.drop("_bucket"), ["pool", "tamano_kg"], "left")
    else:
        grid = grid.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("produced", "sold", "shrunk")])
    p, s, m = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("produced", "sold", "shrunk"))
    return grid.select("pool", "tamano_kg", p.alias("produced"), s.alias("sold"), m.alias("shrunk"), (p - s - m).alias("stock"))


# ---------------------------------------------------------------- admission


def _write_decisions(t: Tables, out: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch's decisions, and its accepted requests as shrinkage records."""
    spark, shrink_log = t.spark, f"{out}/mermas_registros"
    write_batch(batch, f"{out}/decisiones_merma", batch_id)
    used = t.mermas_registros.select("id_merma")
    earlier = earlier_batches(spark, shrink_log, batch_id)
    if earlier is not None:
        used = used.unionByName(earlier.select("id_merma"))
    top = used.agg(F.coalesce(F.max("id_merma"), F.lit(0)).alias("m")).scalar()
    accepted = read_batch(spark, f"{out}/decisiones_merma", batch.schema, batch_id).where(F.col("accepted"))
    numbered = ordered_number(
        accepted.withColumn("_day", F.to_date("solicitado")), [], ["_day"], [F.col("solicitado"), F.col("request_id")]
    )
    rows = numbered.select(
        (top + F.col("seq")).cast("bigint").alias("id_merma"),
        "tamano_kg",
        "cantidad_bolsas",
        (F.col("tamano_kg").cast("bigint") * F.col("cantidad_bolsas")).try_cast("decimal(12,2)").alias("kg_merma"),
        "comentarios",
        local_time(F.col("solicitado")).alias("fecha_hora"),
        "request_id",
    )
    write_batch(rows, shrink_log, batch_id)


def stream_admission(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
    delay: str = "1 hour",
    close: bool = True,
) -> DataFrame:
    """Admit or refuse shrinkage requests in order of arrival, against remaining stock.

    Files may hold requests in any order as long as none comes more than
    ``delay`` behind the latest ``recibido`` seen: a request waits in the state
    store until the watermark passes it, then the requests of its cell are decided
    in (recibido, request_id) order.  So decisions appear while the stream runs,
    and how files fall into micro-batches changes none of them.  A request that
    comes later than that is decided at once, against the stock then left.
    Once the feed is caught up the waiting requests are decided too, unless
    ``close`` is false; then they wait for the next run.

    The stock of each cell opens as the stock snapshot of ``source`` at the first
    run and is kept in the state store from then on.  Resent copies are dropped
    by request_id.  Accepted requests are appended to ``mermas_registros`` under
    ``out_dir``.
    """
    t, out = _prepare(spark, source, out_dir, "stream_admission")
    orders = f"{out}/ordenes_celda"
    if read_if_exists(spark, orders) is None:
        opening = stock_cells(t).select(cell_name("pool", "tamano_kg").alias("cell"), F.col("stock").alias("opening"))
        write_table(opening, orders)

    requests = feed(spark, t, "solicitudes_merma", path, max_files).withWatermark("recibido", delay)
    requests = requests.dropDuplicates(["request_id"]).withColumn("pool", pool_of_note(F.col("comentarios")))
    # Milliseconds instead of the watermarked column itself, so that late requests are not dropped.
    asked = requests.select(
        cell_name("pool", "tamano_kg").alias("cell"),
        F.unix_micros("recibido").alias("arrived"),
        *[c for c in ADMISSION_FIELDS if c not in ("accepted", "stock_before")],
    )
    told = spark.readStream.schema("cell string, opening bigint").parquet(orders)
    messages = asked.withColumn("opening", F.lit(None).cast("bigint")).withColumn("is_order", F.lit(False)).unionByName(
        told.withColumn("is_order", F.lit(True)), allowMissingColumns=True
    )
    decided = messages.groupBy("cell").transformWithStateInPandas(
        statefulProcessor=AdmissionProcessor(), outputStructType=ADMISSION_SCHEMA, outputMode="Append", timeMode="EventTime"
    )
    writer = decided.writeStream.foreachBatch(lambda batch, batch_id: _write_decisions(t, out, batch, batch_id))
    _run(writer, f"{out}/_checkpoints/admision", spark, state_partitions, ROCKSDB)
    if close:
        # An order without a stock asks the cell to decide all that waits.
        grid = stock_cells(t).select(cell_name("pool", "tamano_kg").alias("cell"), F.lit(None).cast("bigint").alias("opening"))
        grid.coalesce(1).write.mode("append").parquet(orders)
        _run(writer, f"{out}/_checkpoints/admision", spark, state_partitions, ROCKSDB)
    frame = read_if_exists(spark, f"{out}/decisiones_merma")
    if frame is None:
        return spark.createDataFrame([], DECISION_SCHEMA)
    return frame.select("request_id", "pool", "tamano_kg", "cantidad_bolsas", "accepted", "stock_before")


# ---------------------------------------------------------------- quotation changes


def stream_quote_changes(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Apply the quotation change feed continuously to the header table.

    The streaming aggregate keeps, per quotation, whether it was ever deleted
    and its latest update by (cambiado, change_id); both are order-free
    maxima, so late or repeated changes give the same final state.  The
    header table under ``out_dir`` is bucketed by id; after every micro-batch
    only the buckets holding touched quotations are read, the touched rows
    are rebuilt from their current values and the state, and those buckets
    are rewritten.
    """
    t, out = _prepare(spark, source, out_dir, "stream_quote_changes")
    changes = feed(spark, t, "cambios_cotizacion", path, max_files)
    latest = F.struct(
        F.col("cambiado"),
        F.col("change_id"),
        F.col("tipo"),
        F.col("estatus"),
        quote_job.parse_change_date(F.col("fecha_entrega")).alias("fecha_entrega"),
    )
    state = changes.groupBy("id_cotizacion").agg(
        F.max((F.col("accion") == F.lit("eliminar")).cast("int")).alias("deleted"),
        F.max(F.when(F.col("accion") == F.lit("actualizar"), latest)).alias("upd"),
    )
    sink = f"{out}/cotizaciones"
    base = t.cotizaciones
    columns = [c.strip().split(" ")[0] for c in COTIZACIONES.split(", ")]
    buckets = 64

    def merge(batch: DataFrame, _batch_id: int) -> None:
        if read_if_exists(spark, sink) is None:
            upsert(base, ["id_cotizacion"], sink, buckets=buckets)
        # Current rows of the touched quotations, read from their buckets only.
        current = rows_in_buckets(spark, sink, touched_buckets(batch, ["id_cotizacion"], buckets))
        touched = current.drop("_bucket").join(batch, "id_cotizacion")
        has_update = F.col("upd").isNotNull()
        rebuilt = touched.select(
            *[
                (F.when(has_update, F.col(f"upd.{c}")).otherwise(F.col(c)) if c in ("tipo", "estatus", "fecha_entrega") else F.col(c)).alias(c)
                for c in columns
            ],
            (F.coalesce(F.col("deleted"), F.lit(0)) == 1).alias("_deleted"),
        )
        upsert(rebuilt, ["id_cotizacion"], sink, buckets=buckets, deleted="_deleted")

    _run(state.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoints/cambios", spark, state_partitions)
    table = read_if_exists(spark, sink)
    return (table if table is not None else base).select(*columns)


# ---------------------------------------------------------------- exactly-once ingestion


def stream_lot_ingest(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Turn arriving lot forms into lots, each form exactly once, surviving restarts.

    Resent copies are dropped by a streaming de-duplication on form_id (its
    state is committed with each micro-batch).  Per micro-batch, refused
    forms go to quarantine, and accepted ones are appended to the lot table
    under ``out_dir`` with lot ids that continue after
    the largest number stored or handed out for their day.  The stored
    maxima are read once at start (one row per day); each batch also writes
    its own per-day maxima, a table of at most days x batches rows, so no
    batch re-reads earlier output.  Every output is the batch's own
    partition, so a replayed batch overwrites itself.
    """
    t, out = _prepare(spark, source, out_dir, "stream_lot_ingest")
    forms = feed(spark, t, "formularios_lote", path, max_files).dropDuplicates(["form_id"])
    registered = f"{out}/lotes_registrados"
    refused = f"{out}/lotes_rechazados"
    marks = f"{out}/_numeros_por_dia"
    lot_table = f"{out}/produccion_lotes"
    stored = lot_job.stored_day_max(t).persist()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = lot_job.with_validation(batch).persist()
        write_batch(checked.where(F.size("bad_fields") > 0).select("form_id", "bad_fields"), refused, batch_id)
        accepted = lot_job.lots_from_forms(checked.where(F.size("bad_fields") == 0))
        day_max = stored
        earlier = earlier_batches(spark, marks, batch_id)
        if earlier is not None:
            day_max = (
                stored.unionByName(earlier.select("prefix", "day_max"))
                .groupBy("prefix")
                .agg(F.max("day_max").alias("day_max"))
            )
        numbered = lot_job.assign_lot_ids(t, accepted, day_max=day_max).select("form_id", *lot_job.LOT_COLUMNS)
        write_batch(numbered, registered, batch_id)
        written = read_batch(spark, registered, numbered.schema, batch_id)
        write_batch(written.select(*lot_job.LOT_COLUMNS), lot_table, batch_id)
        pattern = r"^([0-9]{6})-([0-9]+)$"
        write_batch(
            written.groupBy(F.regexp_extract("id_lote", pattern, 1).alias("prefix")).agg(
                F.max(F.regexp_extract("id_lote", pattern, 2).cast("bigint")).alias("day_max")
            ),
            marks,
            batch_id,
        )
        checked.unpersist()

    _run(forms.writeStream.foreachBatch(ingest), f"{out}/_checkpoints/formularios", spark, state_partitions)
    stored.unpersist()
    frame = read_if_exists(spark, registered)
    columns = ["form_id", *lot_job.LOT_COLUMNS]
    if frame is None:
        return lot_job.registered_lots(t).limit(0).select(*columns)
    return frame.select(*columns)


def stream_quote_requests(
    spark: SparkSession,
    source,
    out_dir: str | None = None,
    path: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Register quotation requests continuously, all-or-nothing, each request once.

    Resent copies are dropped by a streaming de-duplication on request_id.
    Each micro-batch is validated with the batch job's rules against the
    catalogue, clients and employees (client and employee ids are cached for
    the run).  Accepted requests are appended as headers and lines under
    ``out_dir``.  New quotation and line ids continue after the largest
    stored ids (read once at start) and the largest ids of earlier batches,
    kept as one high-water row per batch.
    """
    t, out = _prepare(spark, source, out_dir, "stream_quote_requests")
    requests = feed(spark, t, "solicitudes_cotizacion", path, max_files).dropDuplicates(["request_id"])
    registered = f"{out}/cotizaciones_registradas"
    refused = f"{out}/solicitudes_rechazadas"
    marks = f"{out}/_ultimos_ids"
    header_table = f"{out}/cotizaciones"
    line_table = f"{out}/detalle_cotizacion"
    base_id = t.cotizaciones.agg(F.coalesce(F.max("id_cotizacion"), F.lit(0))).first()[0]
    base_line = t.detalle_cotizacion.agg(F.coalesce(F.max("id_detalle"), F.lit(0))).first()[0]
    lookups = {
        "clientes": t.clientes.select("id_cliente").persist(),
        "empleados": t.empleados.select("id_empleado").persist(),
    }

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        view = t.with_frames(solicitudes_cotizacion=fresh, **lookups)
        judged, kept = quote_job.checked_requests(view)
        checked = (judged.persist(), kept.persist())
        write_batch(quote_job.refused_requests(view, checked), refused, batch_id)
        taken = earlier_batches(spark, marks, batch_id)
        line_base = base_line
        if taken is not None:
            line_base = max([base_line, *[r[0] for r in taken.agg(F.max("id_detalle")).collect() if r[0] is not None]])
        lines = quote_job.with_line_ids(
            view, quote_job.accepted_quote_lines(view, taken, checked, base_id), line_base
        )
        write_batch(lines, registered, batch_id)
        written = read_batch(spark, registered, lines.schema, batch_id).drop("_batch")
        header_rows, line_rows = quote_job.as_stored_rows(written)
        write_batch(header_rows, header_table, batch_id)
        write_batch(line_rows, line_table, batch_id)
        write_batch(
            written.agg(F.max("id_cotizacion").alias("id_cotizacion"), F.max("id_detalle").alias("id_detalle")).where(
                F.col("id_cotizacion").isNotNull()
            ),
            marks,
            batch_id,
        )
        for frame in (fresh, *checked):
            frame.unpersist()

    _run(requests.writeStream.foreachBatch(ingest), f"{out}/_checkpoints/solicitudes", spark, state_partitions)
    for frame in lookups.values():
        frame.unpersist()
    frame = read_if_exists(spark, registered)
    if frame is None:
        return quote_job.registered_quote_lines(t).limit(0)
    return frame.select(*quote_job.REGISTERED_COLUMNS)
