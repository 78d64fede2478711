"""Datasets behind the printed documents: quotation sheets and delivery notes.

The layout of a sheet is left to whoever prints it; these jobs produce one
record per document line with every text already formatted, for all
documents in one pass, and write them to a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.numbering import ordered_number
from icehouse.functions.text import zero_pad
from icehouse.operators.quotes import line_block, with_lines
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import write_table


def _employee_name(t: Tables, key: str) -> DataFrame:
    return t.empleados.select(F.col("id_empleado").alias(key), F.col("nombre").alias("_emp"))


def quote_document_rows(t: Tables) -> DataFrame:
    """One row per line of every quotation with a known client (lazy)."""
    clients = t.clientes.select(F.col("id_cliente").alias("cliente_id"), F.col("nombre").alias("nombre_cliente"))
    heads = (
        t.cotizaciones.join(clients, "cliente_id")
        .join(_employee_name(t, "creado_por"), "creado_por", "left")
        .select("id_cotizacion", "fecha", "valido_hasta", "cliente_id", "nombre_cliente", "_emp")
    )
    return with_lines(t, heads).select(
        "id_cotizacion",
        zero_pad(F.col("id_cotizacion"), 5).alias("folio"),
        F.date_format("fecha", "dd/MM/yyyy").alias("fecha_txt"),
        F.date_format("valido_hasta", "dd/MM/yyyy").alias("valido_txt"),
        "cliente_id",
        "nombre_cliente",
        F.concat(F.lit("Le atiende: "), F.coalesce("_emp", F.lit("Desconocido"))).alias("atiende"),
        "id_detalle",
        "descripcion",
        "cantidad",
        "precio_unitario",
        "total",
        F.col("gran_total").alias("subtotal"),
    )


def export_quote_documents(
    spark: SparkSession, source, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the data of every quotation document and return it as written.

    The records go to ``<out_dir>/documentos_cotizacion`` (a fresh folder
    under the shared folder by default), one record per quotation line, or
    one per quotation without lines, as Parquet or (``fmt="json"``) JSON lines.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "export_quote_documents")
    return write_table(quote_document_rows(t), f"{out}/documentos_cotizacion", fmt=fmt)


EXPORT_QUOTE_DOCUMENTS_SQL = """
WITH tot AS (SELECT id_cotizacion, SUM(total) AS g FROM detalle_cotizacion GROUP BY 1)
SELECT c.id_cotizacion, lpad(CAST(c.id_cotizacion AS VARCHAR), CAST(GREATEST(5, length(CAST(c.id_cotizacion AS VARCHAR))) AS INTEGER), '0') AS folio,
       strftime(c.fecha, '%d/%m/%Y') AS fecha_txt, strftime(c.valido_hasta, '%d/%m/%Y') AS valido_txt,
       c.cliente_id, k.nombre AS nombre_cliente, 'Le atiende: ' || COALESCE(e.nombre, 'Desconocido') AS atiende,
       d.id_detalle, d.descripcion, d.cantidad, d.precio_unitario, d.total,
       CAST(COALESCE(tot.g, 0) AS DECIMAL(22,2)) AS subtotal
FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
LEFT JOIN empleados e ON e.id_empleado = c.creado_por
LEFT JOIN tot ON tot.id_cotizacion = c.id_cotizacion
LEFT JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
"""


def _txt(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def order_note_rows(t: Tables) -> DataFrame:
    """One row per line of every order with a known client (lazy).

    Lines are numbered within their order by (id_producto, id_detalle).  Headers
    are repeated once per block of line ids that they own and meet the lines by
    (quotation, block).  An order that lies in one block is numbered in the same
    place, so its lines are moved and sorted once.  A large standing order is
    numbered in buckets of (product, block), each small enough for one task.
    """
    clients = t.clientes.select(
        F.col("id_cliente").alias("cliente_id"),
        "nombre",
        "calle",
        "numero_exterior",
        "numero_interior",
        "colonia",
        "codigo_postal",
        "municipio",
        "estado",
        "telefono",
        "correo",
        "rfc",
    )
    heads = (
        t.cotizaciones.where(F.col("tipo") == F.lit("Pedido"))
        .select("id_cotizacion", "cliente_id", "creado_por")
        .join(clients, "cliente_id")
        .join(_employee_name(t, "creado_por"), "creado_por", "left")
    )
    products = t.productos.select("id_producto", F.col("descripcion").alias("_desc"), F.lit(True).alias("_known"))
    lines = (
        t.detalle_cotizacion.select("id_cotizacion", "id_detalle", "id_producto", "cantidad", "precio_unitario", "total")
        .join(products, "id_producto", "left")
        .withColumn("_block", line_block(F.col("id_detalle")))
    )
    place = ["id_cotizacion", "_block"]
    blocks = t.detalle_cotizacion.select("id_cotizacion", line_block(F.col("id_detalle")).alias("_block")).distinct()
    owned = heads.join(
        blocks.withColumn("_spread", F.count(F.lit(1)).over(Window.partitionBy("id_cotizacion")) > 1), "id_cotizacion"
    )
    # Lines without a product id come last, as in an ascending SQL sort.
    by_product = [F.col("id_producto").asc_nulls_last(), F.col("id_detalle")]
    in_one_block = lines.withColumn("line_no", F.row_number().over(Window.partitionBy(*place).orderBy(*by_product)))
    in_many = ordered_number(
        lines.join(owned.where("_spread").select(*place), place, "left_semi").withColumn(
            "_no_product", F.col("id_producto").isNull()
        ),
        ["id_cotizacion"],
        ["_no_product", "id_producto", "_block"],
        by_product,
        name="line_no",
        broadcast_offsets=False,
    ).drop("_no_product")
    # The lines come first: a sort-merge join holds all right-hand rows of a key in memory.
    notes = in_one_block.join(owned.where("NOT _spread"), place).unionByName(in_many.join(owned.where("_spread"), place))
    street = F.rtrim(F.concat(F.lit("Dirección: "), _txt("calle"), F.lit(" "), _txt("numero_exterior")))
    interior = F.when(
        F.coalesce(F.col("numero_interior"), F.lit("")) != "", F.concat(F.lit(", Int. "), F.col("numero_interior"))
    ).otherwise(F.lit(""))
    return notes.select(
        "id_cotizacion",
        zero_pad(F.col("id_cotizacion"), 5).alias("folio"),
        F.concat(F.lit("Nombre: "), F.col("nombre")).alias("nombre_txt"),
        F.concat(street, interior).alias("direccion"),
        F.concat_ws(", ", _txt("colonia"), _txt("codigo_postal"), _txt("municipio"), _txt("estado")).alias("localidad"),
        F.concat(F.lit("Teléfono: "), _txt("telefono")).alias("telefono_txt"),
        F.concat(F.lit("Correo: "), _txt("correo")).alias("correo_txt"),
        F.concat(F.lit("RFC: "), _txt("rfc")).alias("rfc_txt"),
        F.concat(F.lit("Entregado por: "), F.coalesce("_emp", F.lit("Desconocido"))).alias("entrega"),
        F.col("line_no").cast("int").alias("line_no"),
        "id_detalle",
        F.when(F.col("_known"), F.col("_desc")).otherwise(F.col("id_producto")).alias("descripcion"),
        "cantidad",
        "precio_unitario",
        "total",
    )


def order_note_documents(
    spark: SparkSession, source, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the data of every delivery note and return it as written.

    Records go to ``<out_dir>/notas_pedido`` (a fresh folder under the shared
    folder by default), as Parquet or (``fmt="json"``) JSON lines.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "order_note_documents")
    return write_table(order_note_rows(t), f"{out}/notas_pedido", fmt=fmt)


ORDER_NOTE_DOCUMENTS_SQL = """
SELECT c.id_cotizacion,
       lpad(CAST(c.id_cotizacion AS VARCHAR), CAST(GREATEST(5, length(CAST(c.id_cotizacion AS VARCHAR))) AS INTEGER), '0') AS folio,
       'Nombre: ' || k.nombre AS nombre_txt,
       rtrim('Dirección: ' || COALESCE(k.calle, '') || ' ' || COALESCE(k.numero_exterior, ''))
         || CASE WHEN COALESCE(k.numero_interior, '') <> '' THEN ', Int. ' || k.numero_interior ELSE '' END AS direccion,
       COALESCE(k.colonia, '') || ', ' || COALESCE(k.codigo_postal, '') || ', ' || COALESCE(k.municipio, '') || ', '
         || COALESCE(k.estado, '') AS localidad,
       'Teléfono: ' || COALESCE(k.telefono, '') AS telefono_txt,
       'Correo: ' || COALESCE(k.correo, '') AS correo_txt,
       'RFC: ' || COALESCE(k.rfc, '') AS rfc_txt,
       'Entregado por: ' || COALESCE(e.nombre, 'Desconocido') AS entrega,
       CAST(row_number() OVER (PARTITION BY c.id_cotizacion ORDER BY d.id_producto ASC NULLS LAST, d.id_detalle) AS INTEGER) AS line_no,
       d.id_detalle,
       CASE WHEN p.id_producto IS NOT NULL THEN p.descripcion ELSE d.id_producto END AS descripcion,
       d.cantidad, d.precio_unitario, d.total
FROM cotizaciones c JOIN clientes k ON k.id_cliente = c.cliente_id
JOIN detalle_cotizacion d ON d.id_cotizacion = c.id_cotizacion
LEFT JOIN empleados e ON e.id_empleado = c.creado_por
LEFT JOIN productos p ON p.id_producto = d.id_producto
WHERE c.tipo = 'Pedido'
"""
