"""Quotation and catalogue views: lists, detail, validity, totals, lookups.

Joins of lines with headers are keyed on ``id_cotizacion``, whose line counts
are heavily skewed.  Inner joins leave the split of the hot partition to
adaptive execution; where headers without lines must stay, ``with_lines`` joins
by quotation and block of line ids, so no key holds more than one block.
Dimension tables (catalogue, employees) are joined without hints: the planner
broadcasts them after checking their size and falls back to a shuffle join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.operators.sales import MONEY, line_sums
from icehouse.params import DEFAULT_AS_OF, DEFAULT_DAY
from icehouse.sources.tables import Tables, as_tables


def scan_products_sorted(spark: SparkSession, source) -> DataFrame:
    """The product catalogue by product id, as offered on the quotation form."""
    t = as_tables(spark, source)
    return t.productos.select("id_producto", "nombre", "descripcion", "precio_sugerido").orderBy("id_producto")


SCAN_PRODUCTS_SORTED_SQL = """
SELECT id_producto, nombre, descripcion, precio_sugerido FROM productos ORDER BY id_producto
"""


def quote_list(spark: SparkSession, source) -> DataFrame:
    """All quotations with a known client and its name, newest id first."""
    t = as_tables(spark, source)
    names = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "nombre")
    return (
        t.cotizaciones.join(names, "cliente_id")
        .select("id_cotizacion", "fecha", "cliente_id", "nombre", "valido_hasta", "tipo", "estatus")
        .orderBy(F.desc("id_cotizacion"))
    )


QUOTE_LIST_SQL = """
SELECT c.id_cotizacion, c.fecha, c.cliente_id, k.nombre, c.valido_hasta, c.tipo, c.estatus
FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
ORDER BY c.id_cotizacion DESC
"""


def _id_frame(spark: SparkSession, ids) -> DataFrame | None:
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias("id_cotizacion")).distinct()
    values = sorted({int(i) for i in ids})
    return spark.createDataFrame([(v,) for v in values], "id_cotizacion bigint")


# Line ids per join key of a quotation with very many lines.
LINES_PER_BLOCK = 65536


def line_block(id_detalle: Column) -> Column:
    """The block of line ids that a line belongs to."""
    return F.coalesce(F.floor(id_detalle / LINES_PER_BLOCK), F.lit(-1))


def with_lines(t: Tables, headers: DataFrame) -> DataFrame:
    """``headers`` with one row per line and the quotation's ``gran_total``.

    A quotation without lines keeps one row with empty line fields.  Headers
    are first repeated once per block of lines that they own, then lines meet
    them by (quotation, block): a standing quotation with a tenth of all lines
    is joined by many tasks.
    """
    lines = t.detalle_cotizacion.select(
        "id_cotizacion", "id_detalle", "descripcion", "cantidad", "precio_unitario", "total",
        line_block(F.col("id_detalle")).alias("_block"),
    )
    per_quote = Window.partitionBy("id_cotizacion")
    blocks = (
        lines.groupBy("id_cotizacion", "_block")
        .agg(F.sum("total").alias("_sum"))
        .select("id_cotizacion", "_block", F.sum("_sum").over(per_quote).alias("_total"))
    )
    return (
        headers.join(blocks, "id_cotizacion", "left")
        .join(lines, ["id_cotizacion", "_block"], "left")
        .withColumn("gran_total", F.coalesce("_total", F.lit(0)).cast(MONEY))
        .drop("_block", "_total")
    )


def quote_detail(spark: SparkSession, source, ids: "Iterable[int] | DataFrame | None" = None) -> DataFrame:
    """Detail of the given quotations (all when ``ids`` is None): header, client
    name, one row per line and the grand total.  A quotation without lines
    gives one row with empty line fields and a grand total of 0.

    ``ids`` may be a list of ids or a one-column DataFrame of ids; a DataFrame
    is joined (a semi join), so the set can be as large as the table.
    """
    t = as_tables(spark, source)
    headers = t.cotizaciones
    wanted = _id_frame(spark, ids)
    if wanted is not None:
        headers = headers.join(wanted, "id_cotizacion", "left_semi")
    names = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "nombre")
    shown = headers.join(names, "cliente_id").select(
        "id_cotizacion", "fecha", "cliente_id", "nombre", "valido_hasta", "tipo", "estatus", "fecha_entrega"
    )
    return with_lines(t, shown).select(
        *shown.columns, "id_detalle", "descripcion", "cantidad", "precio_unitario", "total", "gran_total"
    )


QUOTE_DETAIL_SQL = """
WITH tot AS (SELECT id_cotizacion, SUM(total) AS g FROM detalle_cotizacion GROUP BY 1)
SELECT c.id_cotizacion, c.fecha, c.cliente_id, k.nombre, c.valido_hasta, c.tipo, c.estatus, c.fecha_entrega,
       d.id_detalle, d.descripcion, d.cantidad, d.precio_unitario, d.total,
       CAST(COALESCE(tot.g, 0) AS DECIMAL(22,2)) AS gran_total
FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
LEFT JOIN tot ON tot.id_cotizacion = c.id_cotizacion
LEFT JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
"""


def quote_validity(spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every quotation marked valid (valido_hasta >= as_of) or expired."""
    t = as_tables(spark, source)
    return t.cotizaciones.select(
        "id_cotizacion", "valido_hasta", (F.col("valido_hasta") >= F.lit(as_of)).alias("vigente")
    )


QUOTE_VALIDITY_SQL = """
SELECT id_cotizacion, valido_hasta, valido_hasta >= DATE '$as_of' AS vigente FROM cotizaciones
"""


def quote_status_summary(spark: SparkSession, source) -> DataFrame:
    """Quotation headers per type and status badge."""
    t = as_tables(spark, source)
    estatus = F.col("estatus")
    badge = (
        F.when(estatus == F.lit("Entregado"), F.lit("Entregado"))
        .when(estatus == F.lit("En proceso"), F.lit("En proceso"))
        .otherwise(F.lit("Nuevo"))
    )
    return t.cotizaciones.groupBy("tipo", badge.alias("badge")).agg(F.count(F.lit(1)).alias("headers"))


QUOTE_STATUS_SUMMARY_SQL = """
SELECT tipo, CASE WHEN estatus = 'Entregado' THEN 'Entregado' WHEN estatus = 'En proceso' THEN 'En proceso'
                  ELSE 'Nuevo' END AS badge, COUNT(*) AS headers
FROM cotizaciones GROUP BY 1, 2
"""


def quote_totals(spark: SparkSession, source) -> DataFrame:
    """Grand total and line count of every quotation."""
    t = as_tables(spark, source)
    sums = line_sums(t).select("id_cotizacion", "n_lines", "ingresos")
    return t.cotizaciones.select("id_cotizacion").join(sums, "id_cotizacion", "left").select(
        "id_cotizacion",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("ingresos", F.lit(0)).cast(MONEY).alias("gran_total"),
    )


QUOTE_TOTALS_SQL = """
SELECT c.id_cotizacion, COUNT(d.id_detalle) AS lines, CAST(COALESCE(SUM(d.total), 0) AS DECIMAL(22,2)) AS gran_total
FROM cotizaciones c LEFT JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
GROUP BY c.id_cotizacion
"""


def expired_open_quotes(spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quotations past their validity that never became orders, with client and value."""
    t = as_tables(spark, source)
    headers = t.cotizaciones.where(
        (F.col("tipo") == F.lit("Cotización")) & (F.col("valido_hasta") < F.lit(as_of))
    ).select("id_cotizacion", "cliente_id", "valido_hasta")
    names = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "nombre")
    sums = line_sums(t).select("id_cotizacion", "ingresos")
    return (
        headers.join(names, "cliente_id", "left")
        .join(sums, "id_cotizacion", "left")
        .select(
            "id_cotizacion",
            "cliente_id",
            "nombre",
            "valido_hasta",
            F.datediff(F.lit(as_of), F.col("valido_hasta")).cast("int").alias("days_expired"),
            F.coalesce("ingresos", F.lit(0)).cast(MONEY).alias("gran_total"),
        )
    )


EXPIRED_OPEN_QUOTES_SQL = """
WITH tot AS (SELECT id_cotizacion, SUM(total) AS g FROM detalle_cotizacion GROUP BY 1)
SELECT c.id_cotizacion, c.cliente_id, k.nombre, c.valido_hasta,
       CAST(DATE '$as_of' - c.valido_hasta AS INTEGER) AS days_expired,
       CAST(COALESCE(tot.g, 0) AS DECIMAL(22,2)) AS gran_total
FROM cotizaciones c LEFT JOIN clientes k ON k.id_cliente = c.cliente_id
LEFT JOIN tot ON tot.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Cotización' AND c.valido_hasta < DATE '$as_of'
"""


def orders_of_day(spark: SparkSession, source, dia: dt.date = DEFAULT_DAY) -> DataFrame:
    """Orders to deliver on ``dia`` with client and lines (flat dispatch list)."""
    t = as_tables(spark, source)
    headers = t.cotizaciones.where(
        (F.col("fecha_entrega") == F.lit(dia)) & (F.col("tipo") == F.lit("Pedido"))
    ).select("id_cotizacion", "cliente_id", "estatus")
    names = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "nombre")
    lines = t.detalle_cotizacion.select("id_cotizacion", "id_detalle", "descripcion", "cantidad")
    return (
        headers.join(names, "cliente_id")
        .join(lines, "id_cotizacion")
        .select(
            "id_cotizacion",
            F.concat(F.col("id_cotizacion").cast("string"), F.lit(" - "), F.col("nombre")).alias("encabezado"),
            "estatus",
            "id_detalle",
            "descripcion",
            "cantidad",
        )
    )


def orders_of_day_nested(spark: SparkSession, source, dia: dt.date = DEFAULT_DAY) -> DataFrame:
    """The dispatch list nested: one row per order with its lines sorted by line id.

    Each row holds all lines of its order, so a very large standing order is
    one large row; the flat form ``orders_of_day`` has no such limit.
    """
    flat = orders_of_day(spark, source, dia)
    return flat.groupBy("id_cotizacion", "encabezado", "estatus").agg(
        F.array_sort(F.collect_list(F.struct("id_detalle", "descripcion", "cantidad"))).alias("lineas")
    )


ORDERS_OF_DAY_SQL = """
SELECT c.id_cotizacion, CAST(c.id_cotizacion AS VARCHAR) || ' - ' || k.nombre AS encabezado, c.estatus,
       d.id_detalle, d.descripcion, d.cantidad
FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
WHERE c.fecha_entrega = DATE '$day' AND c.tipo = 'Pedido'
"""


def enrich_with_defaults(spark: SparkSession, source) -> DataFrame:
    """Lines with the quotation author's name and the product description.

    Unknown or missing authors read 'Desconocido'; unknown products show
    their own id.
    """
    t = as_tables(spark, source)
    headers = t.cotizaciones.select("id_cotizacion", "creado_por")
    lines = t.detalle_cotizacion.select("id_detalle", "id_cotizacion", "id_producto")
    emp = t.empleados.select(F.col("id_empleado").alias("creado_por"), F.col("nombre").alias("empleado"))
    prod = t.productos.select("id_producto", F.col("descripcion").alias("desc"), F.lit(True).alias("known"))
    return (
        lines.join(headers, "id_cotizacion")
        .join(emp, "creado_por", "left")
        .join(prod, "id_producto", "left")
        .select(
            "id_detalle",
            "id_cotizacion",
            F.coalesce("empleado", F.lit("Desconocido")).alias("empleado"),
            F.when(F.col("known"), F.col("desc")).otherwise(F.col("id_producto")).alias("producto_desc"),
        )
    )


ENRICH_WITH_DEFAULTS_SQL = """
SELECT d.id_detalle, d.id_cotizacion, COALESCE(e.nombre, 'Desconocido') AS empleado,
       CASE WHEN p.id_producto IS NOT NULL THEN p.descripcion ELSE d.id_producto END AS producto_desc
FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
LEFT JOIN empleados e ON e.id_empleado = c.creado_por
LEFT JOIN productos p ON p.id_producto = d.id_producto
"""


def unknown_sku_lines(spark: SparkSession, source) -> DataFrame:
    """Stored lines whose product id is null or not in the catalogue (exact text)."""
    t = as_tables(spark, source)
    return t.detalle_cotizacion.join(t.productos.select("id_producto"), "id_producto", "left_anti").select(
        "id_detalle", "id_cotizacion", "id_producto"
    )


UNKNOWN_SKU_LINES_SQL = """
SELECT d.id_detalle, d.id_cotizacion, d.id_producto FROM detalle_cotizacion d
WHERE d.id_producto IS NULL OR d.id_producto NOT IN (SELECT id_producto FROM productos)
"""


def typed_product_texts(t: Tables) -> DataFrame:
    """Distinct product texts typed on quotation requests (nulls left out)."""
    return (
        t.solicitudes_cotizacion.select(F.explode("lineas").alias("l"))
        .select(F.col("l.id_producto").alias("nombre"))
        .where(F.col("nombre").isNotNull())
        .distinct()
    )


def product_id_by_name(spark: SparkSession, source, names: "Iterable[str] | DataFrame | None" = None) -> DataFrame:
    """Product id of each given name by exact name match (smallest id when several).

    ``names`` may be a list or a one-column DataFrame; by default the product
    texts typed on the quotation requests are resolved.
    """
    t = as_tables(spark, source)
    if names is None:
        wanted = typed_product_texts(t)
    elif isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).cast("string").alias("nombre")).distinct()
    else:
        wanted = spark.createDataFrame([(n,) for n in sorted(set(names))], "nombre string")
    catalogue = (
        t.productos
        .where(F.col("nombre").isNotNull())
        .groupBy("nombre")
        .agg(F.min("id_producto").alias("id_producto"), F.count(F.lit(1)).cast("int").alias("matches"))
    )
    return wanted.join(catalogue, "nombre", "left").select(
        "nombre", "id_producto", F.coalesce("matches", F.lit(0)).cast("int").alias("matches")
    )


PRODUCT_ID_BY_NAME_SQL = """
WITH wanted AS (
  SELECT DISTINCT l.id_producto AS nombre FROM (SELECT unnest(lineas) AS l FROM solicitudes_cotizacion)
  WHERE l.id_producto IS NOT NULL
), cat AS (
  SELECT nombre, MIN(id_producto) AS id_producto, CAST(COUNT(*) AS INTEGER) AS matches
  FROM productos WHERE nombre IS NOT NULL GROUP BY nombre
)
SELECT w.nombre, cat.id_producto, CAST(COALESCE(cat.matches, 0) AS INTEGER) AS matches
FROM wanted w LEFT JOIN cat ON cat.nombre = w.nombre
"""
