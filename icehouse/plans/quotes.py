"""Quotation write jobs: registration of requests, change-log merge, deletes.

Registration is all-or-nothing per request: lines are checked one by one
(product known after alias normalisation, quantity an integer, price a
decimal), the findings are summed per request, and a request with any failing
line (or a missing or unknown client or author) is quarantined with the first
reason that applies.  Lines of one request come from one input row, so the
per-request sums are complete after the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.numbering import neighbour_value, ordered_number
from icehouse.functions.rules import is_delivered
from icehouse.functions.text import (
    is_blank,
    is_decimal_text,
    is_int_text,
    money_or_zero,
    int_or_zero,
    normalize_sku,
    strip_text,
)
from icehouse.schemas import COTIZACIONES, DETALLE_COTIZACION
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

# Refusal reasons, in the order in which they are tested.
REASONS = (
    "client_missing",
    "author_missing",
    "no_lines",
    "client_unknown",
    "author_unknown",
    "bad_quantity",
    "bad_price",
    "unknown_product",
)

REGISTERED_COLUMNS = [
    "request_id",
    "line_no",
    "cliente_id",
    "atendido_por",
    "fecha",
    "valido_hasta",
    "tipo",
    "estatus",
    "id_producto",
    "descripcion",
    "cantidad",
    "precio_unitario",
    "total",
    "id_cotizacion",
]


def _columns(ddl: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in ddl.split(", ")]


# ---------------------------------------------------------------- product texts


def normalize_sku_texts(spark: SparkSession, source) -> DataFrame:
    """Every distinct typed product text with its catalogue id and whether it is known."""
    t = as_tables(spark, source)
    raw = (
        t.solicitudes_cotizacion.select(F.explode("lineas").alias("l"))
        .select(F.col("l.id_producto").alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    ids = t.productos.select(F.col("id_producto").alias("normalizado"), F.lit(True).alias("known"))
    return raw.withColumn("normalizado", normalize_sku(F.col("raw"))).join(ids, "normalizado", "left").select(
        "raw", "normalizado", F.coalesce("known", F.lit(False)).alias("known")
    )


def _sku_alias_sql() -> str:
    from icehouse.functions.text import SKU_ALIASES

    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SKU_ALIASES.items())
    return f"CASE {{0}} {whens} ELSE {{0}} END"


_STRIP_SQL = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_NORM_SQL = _sku_alias_sql().format(f"upper(COALESCE({_STRIP_SQL.format('{0}')}, ''))")

NORMALIZE_SKU_SQL = f"""
WITH r AS (SELECT DISTINCT l.id_producto AS raw FROM (SELECT unnest(lineas) AS l FROM solicitudes_cotizacion)
           WHERE l.id_producto IS NOT NULL),
n AS (SELECT raw, {_NORM_SQL.format('raw')} AS normalizado FROM r)
SELECT n.raw, n.normalizado, p.id_producto IS NOT NULL AS known
FROM n LEFT JOIN productos p ON p.id_producto = n.normalizado
"""

# ---------------------------------------------------------------- registration


def distinct_requests(t: Tables) -> DataFrame:
    return t.solicitudes_cotizacion.dropDuplicates(["request_id"])


def _request_lines(t: Tables, requests: DataFrame) -> DataFrame:
    """Kept lines (non-blank product text) with per-line findings."""
    exploded = requests.select("request_id", F.posexplode("lineas").alias("pos", "l"))
    kept = exploded.where(~is_blank(F.col("l.id_producto")))
    products = t.productos.select(F.col("id_producto").alias("sku"), F.col("descripcion"), F.lit(True).alias("known"))
    qty_text, price_text = F.col("l.cantidad"), F.col("l.precio_unitario")
    lines = kept.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        normalize_sku(F.col("l.id_producto")).alias("sku"),
        (is_blank(qty_text) | is_int_text(qty_text)).alias("qty_ok"),
        (is_blank(price_text) | is_decimal_text(price_text)).alias("price_ok"),
        int_or_zero(qty_text).alias("cantidad"),
        money_or_zero(price_text).alias("precio_unitario"),
    )
    lines = lines.join(products, "sku", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    # A price that is a decimal but too large for the column is not a usable price.
    return lines.withColumn("price_ok", F.col("price_ok") & F.col("precio_unitario").isNotNull())


def _line_summary(lines: DataFrame) -> DataFrame:
    bad = ~(F.col("qty_ok") & F.col("price_ok") & F.col("known"))
    return lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.max((~F.col("qty_ok")).cast("int")).alias("any_bad_qty"),
        F.max((~F.col("price_ok")).cast("int")).alias("any_bad_price"),
        F.max((~F.col("known")).cast("int")).alias("any_unknown"),
        F.count(F.when(bad, F.lit(1))).cast("int").alias("bad_lines"),
    )


def _reason(client_known: Column, author_known: Column) -> Column:
    return (
        F.when(F.col("client") == "", F.lit("client_missing"))
        .when(F.col("author") == "", F.lit("author_missing"))
        .when(F.coalesce("kept", F.lit(0)) == 0, F.lit("no_lines"))
        .when(~client_known, F.lit("client_unknown"))
        .when(~author_known, F.lit("author_unknown"))
        .when(F.col("any_bad_qty") == 1, F.lit("bad_quantity"))
        .when(F.col("any_bad_price") == 1, F.lit("bad_price"))
        .when(F.col("any_unknown") == 1, F.lit("unknown_product"))
    )


def checked_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(requests with their refusal reason or null, their kept lines)."""
    requests = distinct_requests(t)
    lines = _request_lines(t, requests)
    summary = _line_summary(lines)
    clients = t.clientes.select(F.col("id_cliente").alias("client"), F.lit(True).alias("client_known"))
    authors = t.empleados.select(F.col("id_empleado").alias("author"), F.lit(True).alias("author_known"))
    heads = requests.select(
        "request_id",
        "fecha",
        "recibido",
        F.coalesce(strip_text(F.col("cliente_id")), F.lit("")).alias("client"),
        F.coalesce(strip_text(F.col("matricula")), F.lit("")).alias("author"),
    )
    judged = (
        heads.join(summary, "request_id", "left")
        .join(clients, "client", "left")
        .join(authors, "author", "left")
        .withColumn(
            "reason",
            _reason(F.coalesce("client_known", F.lit(False)), F.coalesce("author_known", F.lit(False))),
        )
    )
    return judged, lines


def next_quote_ids(
    t: Tables, accepted: DataFrame, taken: DataFrame | None = None, base_id: int | None = None
) -> DataFrame:
    """One new id_cotizacion per accepted request, after the largest id in use.

    Ids in use are the stored headers' ids (or ``base_id`` when the caller
    already knows their maximum) plus, when given, the ``id_cotizacion``
    column of ``taken`` (ids handed out earlier).
    """
    staged = accepted.withColumn("_day", F.to_date("recibido"))
    numbered = ordered_number(staged, [], ["_day"], [F.col("recibido"), F.col("request_id")])
    if base_id is None:
        used = t.cotizaciones.select("id_cotizacion")
    else:
        used = t.spark.createDataFrame([(int(base_id),)], "id_cotizacion bigint")
    if taken is not None:
        used = used.unionByName(taken.select("id_cotizacion"))
    top = F.greatest(
        used.agg(F.coalesce(F.max("id_cotizacion"), F.lit(0)).alias("m")).scalar(), t.last_number("cotizaciones", "id_cotizacion")
    )
    return numbered.withColumn("id_cotizacion", (top + F.col("seq")).cast("bigint")).drop("_day", "seq")


def accepted_quote_lines(
    t: Tables,
    taken: DataFrame | None = None,
    checked: tuple[DataFrame, DataFrame] | None = None,
    base_id: int | None = None,
) -> DataFrame:
    """Kept lines of accepted requests with header fields, new quotation ids and
    the arrival time of the request (lazy, nothing written).  ``checked`` may
    pass the result of ``checked_requests`` when it is already at hand."""
    judged, lines = checked or checked_requests(t)
    accepted = next_quote_ids(
        t,
        judged.where(F.col("reason").isNull()).select("request_id", "recibido", "fecha", "client", "author"),
        taken,
        base_id,
    )
    joined = accepted.join(lines, "request_id")
    return joined.select(
        "request_id",
        "line_no",
        F.col("client").alias("cliente_id"),
        F.col("author").alias("atendido_por"),
        "fecha",
        F.date_add("fecha", 7).alias("valido_hasta"),
        F.lit("Cotización").alias("tipo"),
        F.lit("Nuevo").alias("estatus"),
        F.col("sku").alias("id_producto"),
        "descripcion",
        F.col("cantidad").cast("int").alias("cantidad"),
        F.col("precio_unitario").cast("decimal(10,2)").alias("precio_unitario"),
        (F.col("cantidad") * F.col("precio_unitario")).try_cast("decimal(12,2)").alias("total"),
        "id_cotizacion",
        "recibido",
    )


def registered_quote_lines(t: Tables) -> DataFrame:
    """One row per kept line of every accepted request (lazy, nothing written)."""
    return accepted_quote_lines(t).select(*REGISTERED_COLUMNS)


def refused_requests(t: Tables, checked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    judged, _ = checked or checked_requests(t)
    return judged.where(F.col("reason").isNotNull()).select(
        "request_id", "reason", F.coalesce("bad_lines", F.lit(0)).cast("int").alias("bad_lines")
    )


def register_quotes(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Register quotation requests all-or-nothing; append headers and lines.

    Under ``out_dir`` (a fresh folder under the shared folder by default) the
    job writes ``cotizaciones_registradas`` (the accepted lines with their new
    quotation and line ids), appends headers to ``cotizaciones`` and lines to
    ``detalle_cotizacion``, and writes refused requests to
    ``solicitudes_rechazadas``.  Headers and lines are both derived from the
    one written table, and count only once the run is published, so no partial quotation is ever read.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "register_quotes")
    finished = published_table(spark, out, "cotizaciones_registradas")
    if finished is not None:
        return finished.select(*REGISTERED_COLUMNS)
    # Validation feeds both the quarantine and the accepted lines: keep it
    # for the two writes instead of computing it twice.
    judged, kept = checked_requests(t)
    checked = (judged.persist(), kept.persist())
    write_table(refused_requests(t, checked), f"{out}/solicitudes_rechazadas")
    lines = accepted_quote_lines(t, checked=checked)
    done = write_table(with_line_ids(t, lines), f"{out}/cotizaciones_registradas")
    header_rows, line_rows = as_stored_rows(done)
    write_table(header_rows, f"{out}/cotizaciones")
    write_table(line_rows, f"{out}/detalle_cotizacion")
    for frame in checked:
        frame.unpersist()
    publish_run(spark, out)
    return done.select(*REGISTERED_COLUMNS)


def with_line_ids(t: Tables, lines: DataFrame, base_line_id: int | None = None) -> DataFrame:
    """Give accepted lines new id_detalle values after the largest id in use,
    in (recibido, request_id, line_no) order, numbered per arrival day."""
    staged = lines.withColumn("_day", F.to_date("recibido"))
    numbered = ordered_number(staged, [], ["_day"], [F.col("recibido"), F.col("request_id"), F.col("line_no")], name="_k")
    if base_line_id is None:
        stored = t.detalle_cotizacion.agg(F.coalesce(F.max("id_detalle"), F.lit(0)).alias("m")).scalar()
        first = F.greatest(stored, t.last_number("detalle_cotizacion", "id_detalle"))
    else:
        first = F.lit(int(base_line_id)).cast("bigint")
    return numbered.withColumn("id_detalle", (first + F.col("_k")).cast("bigint")).drop("_k", "_day")


def _shaped(df: DataFrame, ddl: str) -> DataFrame:
    fields = [tuple(x.strip().split(" ", 1)) for x in ddl.split(", ")]
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(d).alias(c) for c, d in fields])


def as_stored_rows(registered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header rows and line rows, in the stored tables' columns, of registered lines."""
    headers = registered.select(
        "id_cotizacion", "fecha", "valido_hasta", "cliente_id", "atendido_por", "tipo", "estatus"
    ).dropDuplicates(["id_cotizacion"])
    return _shaped(headers, COTIZACIONES), _shaped(registered, DETALLE_COTIZACION)


def register_quotes_rejected(spark: SparkSession, source) -> DataFrame:
    """Refused quotation requests with the first reason and the count of bad lines."""
    return refused_requests(as_tables(spark, source))


_INT_OK_SQL = (
    "({0} IS NULL OR {s} = '' OR (regexp_matches({s}, '^[+-]?[0-9]+$') AND TRY_CAST({s} AS INTEGER) IS NOT NULL))"
)
_DEC_OK_SQL = "({0} IS NULL OR {s} = '' OR regexp_matches({s}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'))"


def _ok(template: str, col: str) -> str:
    return template.format(col, s=_STRIP_SQL.format(col))


_CHECKED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM solicitudes_cotizacion),
l AS (
  SELECT request_id, CAST(u.pos AS INTEGER) AS line_no, u.l AS l
  FROM r, LATERAL (SELECT unnest(r.lineas) AS l, generate_subscripts(r.lineas, 1) AS pos) u
),
k AS (
  SELECT request_id, line_no, {_NORM_SQL.format('l.id_producto')} AS sku,
         {_ok(_INT_OK_SQL, 'l.cantidad')} AS qty_ok,
         {_ok(_DEC_OK_SQL, 'l.precio_unitario')} AS price_ok,
         CASE WHEN COALESCE({_STRIP_SQL.format('l.cantidad')}, '') = '' THEN 0
              ELSE TRY_CAST({_STRIP_SQL.format('l.cantidad')} AS INTEGER) END AS cantidad,
         CASE WHEN COALESCE({_STRIP_SQL.format('l.precio_unitario')}, '') = '' THEN 0
              ELSE round(TRY_CAST({_STRIP_SQL.format('l.precio_unitario')} AS DECIMAL(30,10)), 2) END AS precio
  FROM l WHERE COALESCE({_STRIP_SQL.format('l.id_producto')}, '') <> ''
),
kp AS (SELECT k.*, p.id_producto IS NOT NULL AS known, p.descripcion FROM k LEFT JOIN productos p ON p.id_producto = k.sku),
s AS (
  SELECT request_id, COUNT(*) AS kept, bool_or(NOT qty_ok) AS bq, bool_or(NOT price_ok) AS bp,
         bool_or(NOT known) AS bu, CAST(COUNT(*) FILTER (WHERE NOT (qty_ok AND price_ok AND known)) AS INTEGER) AS bad_lines
  FROM kp GROUP BY 1
),
h AS (
  SELECT r.request_id, r.fecha, r.recibido, COALESCE({_STRIP_SQL.format('r.cliente_id')}, '') AS client,
         COALESCE({_STRIP_SQL.format('r.matricula')}, '') AS author
  FROM r
),
j AS (
  SELECT h.*, s.kept, s.bq, s.bp, s.bu, s.bad_lines,
         CASE WHEN h.client = '' THEN 'client_missing'
              WHEN h.author = '' THEN 'author_missing'
              WHEN COALESCE(s.kept, 0) = 0 THEN 'no_lines'
              WHEN h.client NOT IN (SELECT id_cliente FROM clientes) THEN 'client_unknown'
              WHEN h.author NOT IN (SELECT id_empleado FROM empleados) THEN 'author_unknown'
              WHEN s.bq THEN 'bad_quantity'
              WHEN s.bp THEN 'bad_price'
              WHEN s.bu THEN 'unknown_product' END AS reason
  FROM h LEFT JOIN s ON s.request_id = h.request_id
)
"""

REGISTER_QUOTES_REJECTED_SQL = (
    _CHECKED_SQL + "SELECT request_id, reason, CAST(COALESCE(bad_lines, 0) AS INTEGER) AS bad_lines FROM j "
    "WHERE reason IS NOT NULL"
)

REGISTER_QUOTES_SQL = _CHECKED_SQL + """
, a AS (
  SELECT j.*, (SELECT COALESCE(MAX(id_cotizacion), 0) FROM cotizaciones)
              + row_number() OVER (ORDER BY recibido, request_id) AS id_cotizacion
  FROM j WHERE reason IS NULL
)
SELECT a.request_id, kp.line_no, a.client AS cliente_id, a.author AS atendido_por, a.fecha,
       CAST(a.fecha + 7 AS DATE) AS valido_hasta, 'Cotización' AS tipo, 'Nuevo' AS estatus,
       kp.sku AS id_producto, kp.descripcion, CAST(kp.cantidad AS INTEGER) AS cantidad,
       CAST(kp.precio AS DECIMAL(10,2)) AS precio_unitario,
       CAST(kp.cantidad * CAST(kp.precio AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS total,
       CAST(a.id_cotizacion AS BIGINT) AS id_cotizacion
FROM a JOIN kp ON kp.request_id = a.request_id
"""

# ---------------------------------------------------------------- change log

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_change_date(text: Column) -> Column:
    """yyyy-MM-dd exactly (no blanks); anything else, or an invalid date, is null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def final_changes(t: Tables) -> DataFrame:
    """Per quotation: deleted or not, and the values of its latest update.

    Copies of a change are identical, so a max over (cambiado, change_id)
    needs no de-duplication; the per-quotation maximum is a plain aggregate
    with a map-side partial step, so a quotation with many changes is fine.
    """
    changes = t.cambios_cotizacion
    latest = F.struct(
        F.col("cambiado"),
        F.col("change_id"),
        F.col("tipo"),
        F.col("estatus"),
        parse_change_date(F.col("fecha_entrega")).alias("fecha_entrega"),
    )
    return changes.groupBy("id_cotizacion").agg(
        F.max((F.col("accion") == F.lit("eliminar")).cast("int")).alias("deleted"),
        F.max(F.when(F.col("accion") == F.lit("actualizar"), latest)).alias("upd"),
    )


def merged_headers(t: Tables) -> DataFrame:
    """The header table after applying the change log (lazy, nothing written)."""
    final = final_changes(t)
    headers = t.cotizaciones.join(final, "id_cotizacion", "left")
    kept = headers.where(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
    has_update = F.col("upd").isNotNull()
    cols = []
    for name in _columns(COTIZACIONES):
        if name in ("tipo", "estatus", "fecha_entrega"):
            cols.append(F.when(has_update, F.col(f"upd.{name}")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return kept.select(*cols)


def quote_status_merge(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply the change log to the headers and write the new header table version.

    The new version is written to ``<out_dir>/cotizaciones`` (a fresh folder
    under the shared folder by default) and returned as read back.  Rerunning
    over the same log gives the same table.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "quote_status_merge")
    return write_table(merged_headers(t), f"{out}/cotizaciones")


QUOTE_STATUS_MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM cambios_cotizacion),
del AS (SELECT DISTINCT id_cotizacion FROM ch WHERE accion = 'eliminar'),
upd AS (
  SELECT id_cotizacion, tipo, estatus,
         CASE WHEN regexp_matches(fecha_entrega, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(fecha_entrega AS DATE) END AS fecha_entrega,
         row_number() OVER (PARTITION BY id_cotizacion ORDER BY cambiado DESC, change_id DESC) AS rn
  FROM ch WHERE accion = 'actualizar'
)
SELECT c.id_cotizacion, c.fecha, c.valido_hasta, c.cliente_id, c.atendido_por, c.notas, c.fecha_hora_creacion,
       c.creado_por,
       CASE WHEN u.id_cotizacion IS NOT NULL THEN u.tipo ELSE c.tipo END AS tipo,
       CASE WHEN u.id_cotizacion IS NOT NULL THEN u.estatus ELSE c.estatus END AS estatus,
       CASE WHEN u.id_cotizacion IS NOT NULL THEN u.fecha_entrega ELSE c.fecha_entrega END AS fecha_entrega
FROM cotizaciones c LEFT JOIN upd u ON u.id_cotizacion = c.id_cotizacion AND u.rn = 1
WHERE c.id_cotizacion NOT IN (SELECT id_cotizacion FROM del)
"""


def deleted_quote_ids(t: Tables) -> DataFrame:
    return t.cambios_cotizacion.where(F.col("accion") == F.lit("eliminar")).select("id_cotizacion").distinct()


def remaining_lines(t: Tables) -> DataFrame:
    return t.detalle_cotizacion.join(deleted_quote_ids(t), "id_cotizacion", "left_anti").select(
        *_columns(DETALLE_COTIZACION)
    )


def quote_delete_cascade(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Delete the quotations marked 'eliminar' together with their lines.

    Writes new versions of ``cotizaciones`` and ``detalle_cotizacion`` under
    ``out_dir`` and returns the remaining lines as read back.  Deleting twice
    gives the same tables.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "quote_delete_cascade")
    gone = deleted_quote_ids(t)
    write_table(t.cotizaciones.join(gone, "id_cotizacion", "left_anti"), f"{out}/cotizaciones")
    return write_table(remaining_lines(t), f"{out}/detalle_cotizacion")


QUOTE_DELETE_CASCADE_SQL = """
SELECT * FROM detalle_cotizacion d
WHERE d.id_cotizacion IS NULL
   OR d.id_cotizacion NOT IN (SELECT id_cotizacion FROM cambios_cotizacion WHERE accion = 'eliminar')
"""

# ---------------------------------------------------------------- history


def quote_status_history(spark: SparkSession, source) -> DataFrame:
    """Every period in which a quotation kept its type, status and delivery date.

    ``desde`` is null for the stored state and ``hasta`` for a state that still
    lasts, so the order book of any moment is the set of periods around it.
    Changes at or after a deletion do nothing, nor do changes to the same values.
    Changes are compared day by day, so a quotation with very many of them is
    spread over many tasks.
    """
    t = as_tables(spark, source)
    state = F.struct("tipo", "estatus", "fecha_entrega")
    deleted = t.cambios_cotizacion.where(F.col("accion") == "eliminar").groupBy("id_cotizacion").agg(
        F.min("cambiado").alias("deleted")
    )
    headers = t.cotizaciones.select("id_cotizacion", state.alias("state")).join(deleted, "id_cotizacion", "left")
    # The last change of an instant gives its state.
    updates = (
        t.cambios_cotizacion.where(F.col("accion") == "actualizar")
        .withColumn("fecha_entrega", parse_change_date(F.col("fecha_entrega")))
        .groupBy("id_cotizacion", F.col("cambiado").alias("desde"))
        .agg(F.max(F.struct("change_id", state.alias("state")))["state"].alias("state"))
        .withColumn("day", F.to_date("desde"))
    )
    # Headers meet the changes once per day with changes, not once per quotation.
    per_day = updates.select("id_cotizacion", "day").distinct().join(headers.drop("state"), "id_cotizacion")
    applied = updates.join(per_day, ["id_cotizacion", "day"]).where(
        F.col("deleted").isNull() | (F.col("desde") < F.col("deleted"))
    )
    stored = headers.select(
        "*", F.lit(None).cast("timestamp").alias("desde"), F.lit("0001-01-01").cast("date").alias("day")
    )
    states = neighbour_value(stored.unionByName(applied), "id_cotizacion", "day", "desde", "state", "before")
    begun = states.where(~F.col("state").eqNullSafe(F.col("before"))).withColumn("start", F.struct("desde"))
    periods = neighbour_value(begun, "id_cotizacion", "day", "desde", "start", "next", following=True)
    return periods.select(
        "id_cotizacion", "desde", F.coalesce("next.desde", "deleted").alias("hasta"), "state.*"
    )


QUOTE_STATUS_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM cambios_cotizacion),
del AS (SELECT id_cotizacion, MIN(cambiado) AS deleted FROM ch WHERE accion = 'eliminar' GROUP BY 1),
s AS (
  SELECT id_cotizacion, NULL AS desde, tipo, estatus, fecha_entrega FROM cotizaciones
  UNION ALL
  SELECT ch.id_cotizacion, cambiado, tipo, estatus,
         CASE WHEN regexp_matches(fecha_entrega, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(fecha_entrega AS DATE) END
  FROM ch LEFT JOIN del ON del.id_cotizacion = ch.id_cotizacion
  WHERE accion = 'actualizar' AND (deleted IS NULL OR cambiado < deleted)
    AND ch.id_cotizacion IN (SELECT id_cotizacion FROM cotizaciones)
  QUALIFY row_number() OVER (PARTITION BY ch.id_cotizacion, cambiado ORDER BY change_id DESC) = 1
), b AS (
  SELECT s.*, row_number() OVER w AS n, lag(tipo) OVER w AS t0, lag(estatus) OVER w AS e0, lag(fecha_entrega) OVER w AS f0
  FROM s WINDOW w AS (PARTITION BY id_cotizacion ORDER BY desde NULLS FIRST)
), p AS (
  SELECT * FROM b
  WHERE n = 1 OR tipo IS DISTINCT FROM t0 OR estatus IS DISTINCT FROM e0 OR fecha_entrega IS DISTINCT FROM f0
)
SELECT p.id_cotizacion, desde,
       COALESCE(lead(desde) OVER (PARTITION BY p.id_cotizacion ORDER BY desde NULLS FIRST), deleted) AS hasta,
       tipo, estatus, fecha_entrega
FROM p LEFT JOIN del ON del.id_cotizacion = p.id_cotizacion
"""


def delivery_punctuality(spark: SparkSession, source) -> DataFrame:
    """How late orders were against their first promised date, and how often it moved.

    One row per quotation that was marked delivered after it was stored.  What
    happens after its first delivery does not count.  Periods are first summed per
    quotation and promised date, so one shuffle serves all figures.
    """
    t = as_tables(spark, source)
    stored = F.lit("0001-01-01").cast("timestamp")
    since = F.coalesce("desde", stored)
    dates = quote_status_history(spark, t).groupBy("id_cotizacion", "fecha_entrega").agg(
        F.min(since).alias("since"), F.min(F.when(is_delivered(F.col("tipo"), F.col("estatus")), since)).alias("delivered")
    )
    dates = dates.withColumn("delivered", F.min("delivered").over(Window.partitionBy("id_cotizacion")))
    promised = F.when(F.col("since") < F.col("delivered"), F.col("fecha_entrega"))
    orders = dates.where(F.col("delivered") > stored).groupBy("id_cotizacion").agg(
        F.min_by(promised, F.when(promised.isNotNull(), F.col("since"))).alias("prometido"),
        F.to_date(local_time(F.first("delivered"))).alias("entregado"),
        F.count(promised).alias("promises"),
    )
    return orders.join(t.cotizaciones.select("id_cotizacion", "cliente_id"), "id_cotizacion").select(
        "id_cotizacion", "cliente_id", "prometido", "entregado", "promises", F.datediff("entregado", "prometido").alias("days_late")
    )


DELIVERY_PUNCTUALITY_SQL = f"""
WITH h AS ({QUOTE_STATUS_HISTORY_SQL}),
d AS (
  SELECT id_cotizacion, MIN(desde) AS delivered FROM h
  WHERE tipo = 'Pedido' AND estatus = 'Entregado'
  GROUP BY 1 HAVING COUNT(*) = COUNT(desde)
), p AS (
  SELECT d.id_cotizacion, CAST(delivered AT TIME ZONE 'America/Mexico_City' AS DATE) AS entregado,
         COUNT(DISTINCT h.fecha_entrega) AS promises,
         FIRST(h.fecha_entrega ORDER BY h.desde NULLS FIRST) FILTER (h.fecha_entrega IS NOT NULL) AS prometido
  FROM d JOIN h ON h.id_cotizacion = d.id_cotizacion AND (h.desde IS NULL OR h.desde < d.delivered)
  GROUP BY d.id_cotizacion, delivered
)
SELECT id_cotizacion, cliente_id, prometido, entregado, promises,
       CAST(entregado - prometido AS INTEGER) AS days_late
FROM p JOIN cotizaciones c USING (id_cotizacion)
"""
