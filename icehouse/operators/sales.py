"""Sales figures over delivered orders.

A line is sold when its header is an order that was delivered (tipo 'Pedido',
estatus 'Entregado', exact text).  Lines are heavily skewed towards a few
headers (one standing order holds about a tenth of all lines), so every
figure that groups by header attributes first sums the lines per quotation.
The map-side partial aggregate collapses the hot quotation to one row per
task before the shuffle, and the join with the headers then moves one row per
quotation instead of one row per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import month_bounds, month_text
from icehouse.functions.rules import BAG_SIZES, SKU_BY_SIZE, is_delivered, sku_weight
from icehouse.params import DEFAULT_AS_OF, DEFAULT_MONTH, DEFAULT_SCOPE, check_scope
from icehouse.sources.tables import Tables, as_tables

MONEY = "decimal(22,2)"


def _sum0(col: Column) -> Column:
    """Sum that is 0 instead of null over an empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))


def delivered_headers(t: Tables, scope: str = "overall", month: str | None = None) -> DataFrame:
    """Headers of delivered orders; in month scope only those delivered in it.

    The month is a half-open range on ``fecha_entrega`` so that it reaches
    the Parquet scan as pushed filters.
    """
    headers = t.cotizaciones.where(is_delivered(F.col("tipo"), F.col("estatus")))
    if check_scope(scope) == "month":
        start, end = month_bounds(month or DEFAULT_MONTH)
        headers = headers.where(
            (F.col("fecha_entrega") >= F.lit(start)) & (F.col("fecha_entrega") < F.lit(end))
        )
    return headers.select("id_cotizacion", "cliente_id", "fecha", "fecha_entrega")


def line_sums(t: Tables, headers: DataFrame | None = None) -> DataFrame:
    """Per quotation: line count, income, bags, kilograms and per-size sums.

    One grouped pass over the lines; every sales figure is derived from it.
    With ``headers``, a selection such as one month's orders, only their lines
    are summed; figures over all time sum first and join the headers after.
    """
    lines = t.detalle_cotizacion
    if headers is not None:
        lines = lines.join(headers.select("id_cotizacion"), "id_cotizacion", "left_semi")
    qty = F.col("cantidad").cast("bigint")
    aggs = [
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total").alias("ingresos"),
        F.sum(qty).alias("bolsas"),
        F.sum(qty * sku_weight(F.col("id_producto"))).alias("kg"),
    ]
    for size, sku in SKU_BY_SIZE.items():
        is_sku = F.col("id_producto") == F.lit(sku)
        aggs.append(F.sum(F.when(is_sku, qty)).alias(f"qty_{size}"))
        aggs.append(F.sum(F.when(is_sku, F.col("total"))).alias(f"total_{size}"))
    return lines.groupBy("id_cotizacion").agg(*aggs)


def _scoped_totals(t: Tables, scope: str, month: str | None) -> DataFrame:
    """One row with the sums of all delivered lines in the scope."""
    headers = delivered_headers(t, scope, month).select("id_cotizacion")
    joined = line_sums(t, headers) if scope == "month" else line_sums(t).join(headers, "id_cotizacion")
    aggs = [
        _sum0(F.col("ingresos")).cast(MONEY).alias("ingresos"),
        _sum0(F.col("bolsas")).cast("bigint").alias("bolsas"),
        _sum0(F.col("kg")).cast("bigint").alias("kg"),
    ]
    for size in BAG_SIZES:
        aggs.append(_sum0(F.col(f"qty_{size}")).cast("bigint").alias(f"qty_{size}"))
        aggs.append(_sum0(F.col(f"total_{size}")).cast(MONEY).alias(f"total_{size}"))
    return joined.agg(*aggs)


def _price_per_kg(ingresos: Column, kg: Column) -> Column:
    return F.when(kg == 0, F.lit(0.0)).otherwise(ingresos.cast("double") / kg)


# ---------------------------------------------------------------- delivered lines


def delivered_lines(spark: SparkSession, source) -> DataFrame:
    """Lines of delivered orders with the header's client and dates, plus kg."""
    t = as_tables(spark, source)
    lines = t.detalle_cotizacion.select("id_detalle", "id_cotizacion", "id_producto", "cantidad", "total")
    return lines.join(delivered_headers(t), "id_cotizacion").select(
        "id_detalle",
        "id_cotizacion",
        "id_producto",
        "cantidad",
        "total",
        "cliente_id",
        "fecha",
        "fecha_entrega",
        (F.col("cantidad") * sku_weight(F.col("id_producto"))).cast("int").alias("kg"),
    )


DELIVERED_LINES_SQL = """
SELECT d.id_detalle, d.id_cotizacion, d.id_producto, d.cantidad, d.total,
       c.cliente_id, c.fecha, c.fecha_entrega,
       CAST(d.cantidad * CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3
            WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END AS INTEGER) AS kg
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
"""

# Weight of a line in kilograms, shared by several reference SQL texts.
_KG = (
    "CAST(d.cantidad AS BIGINT) * CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3 "
    "WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END"
)

# ---------------------------------------------------------------- income KPIs


def kpi_income_month(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Income of the orders delivered in ``month`` (0.00 when none)."""
    t = as_tables(spark, source)
    return _scoped_totals(t, "month", month).select("ingresos")


KPI_INCOME_MONTH_SQL = """
SELECT CAST(COALESCE(SUM(d.total), 0) AS DECIMAL(22,2)) AS ingresos
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  AND c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'
"""


def kpi_income_overall(spark: SparkSession, source) -> DataFrame:
    """Income of all delivered orders over all time."""
    t = as_tables(spark, source)
    return _scoped_totals(t, "overall", None).select("ingresos")


KPI_INCOME_OVERALL_SQL = """
SELECT CAST(COALESCE(SUM(d.total), 0) AS DECIMAL(22,2)) AS ingresos
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
"""


def _shrinkage_rows(t: Tables, scope: str, month: str | None) -> DataFrame:
    """Shrinkage records of the scope; the month is a wall-clock range."""
    rows = t.mermas_registros
    if scope == "month":
        start, end = month_bounds(month or DEFAULT_MONTH)
        rows = rows.where(
            (F.col("fecha_hora") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("fecha_hora") < F.lit(end).cast("timestamp_ntz"))
        )
    return rows


def _shrinkage_kg(t: Tables, scope: str, month: str | None) -> DataFrame:
    return _shrinkage_rows(t, scope, month).agg(_sum0(F.col("kg_merma")).cast(MONEY).alias("merma_kg"))


def dashboard_kpis(
    spark: SparkSession, source, scope: str = DEFAULT_SCOPE, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Headline figures of the dashboard: income, shrinkage kg, bags, kg, price/kg.

    Sales per quotation and shrinkage rows are stacked into one frame and
    summed by a single aggregate, instead of joining two one-row results.
    """
    t = as_tables(spark, source)
    check_scope(scope)
    headers = delivered_headers(t, scope, month).select("id_cotizacion")
    sales = line_sums(t, headers) if scope == "month" else line_sums(t).join(headers, "id_cotizacion")
    shrink = _shrinkage_rows(t, scope, month)
    stacked = sales.select(
        "ingresos", "bolsas", "kg", F.lit(None).cast("decimal(12,2)").alias("kg_merma")
    ).unionByName(
        shrink.select(
            F.lit(None).cast("decimal(22,2)").alias("ingresos"),
            F.lit(None).cast("bigint").alias("bolsas"),
            F.lit(None).cast("bigint").alias("kg"),
            "kg_merma",
        )
    )
    totals = stacked.agg(
        _sum0(F.col("ingresos")).cast(MONEY).alias("ingresos"),
        _sum0(F.col("kg_merma")).cast(MONEY).alias("merma_kg"),
        _sum0(F.col("bolsas")).cast("bigint").alias("bolsas"),
        _sum0(F.col("kg")).cast("bigint").alias("kg"),
    )
    return totals.select(
        "ingresos",
        "merma_kg",
        "bolsas",
        "kg",
        _price_per_kg(F.col("ingresos"), F.col("kg")).alias("precio_kg"),
    )


DASHBOARD_KPIS_SQL = f"""
WITH s AS (
  SELECT COALESCE(SUM(d.total), 0) AS ingresos, COALESCE(SUM(d.cantidad), 0) AS bolsas,
         COALESCE(SUM({_KG}), 0) AS kg
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
    AND ('$scope' = 'overall' OR (c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'))
), m AS (
  SELECT COALESCE(SUM(kg_merma), 0) AS merma_kg FROM mermas_registros
  WHERE '$scope' = 'overall' OR (fecha_hora >= TIMESTAMP '$month_start' AND fecha_hora < TIMESTAMP '$month_end')
)
SELECT CAST(ingresos AS DECIMAL(22,2)) AS ingresos, CAST(merma_kg AS DECIMAL(22,2)) AS merma_kg,
       CAST(bolsas AS BIGINT) AS bolsas, CAST(kg AS BIGINT) AS kg,
       CASE WHEN kg = 0 THEN 0.0 ELSE CAST(ingresos AS DOUBLE) / kg END AS precio_kg
FROM s, m
"""


def kpi_shrinkage_month(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Shrinkage kilograms recorded in ``month`` (wall clock), all pools and sizes."""
    t = as_tables(spark, source)
    return _shrinkage_kg(t, "month", month)


KPI_SHRINKAGE_MONTH_SQL = """
SELECT CAST(COALESCE(SUM(kg_merma), 0) AS DECIMAL(22,2)) AS merma_kg FROM mermas_registros
WHERE fecha_hora >= TIMESTAMP '$month_start' AND fecha_hora < TIMESTAMP '$month_end'
"""


def sales_units_kg(
    spark: SparkSession, source, scope: str = DEFAULT_SCOPE, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Bags and kilograms sold, in total and per standard bag size."""
    t = as_tables(spark, source)
    totals = _scoped_totals(t, scope, month)
    return totals.select(
        "bolsas", "kg", *[F.col(f"qty_{s}").alias(f"bolsas_{s}kg") for s in BAG_SIZES]
    )


SALES_UNITS_KG_SQL = f"""
SELECT CAST(COALESCE(SUM(d.cantidad), 0) AS BIGINT) AS bolsas,
       CAST(COALESCE(SUM({_KG}), 0) AS BIGINT) AS kg,
       CAST(COALESCE(SUM(d.cantidad) FILTER (WHERE d.id_producto = 'BR1KG'), 0) AS BIGINT) AS bolsas_1kg,
       CAST(COALESCE(SUM(d.cantidad) FILTER (WHERE d.id_producto = 'BR3KG'), 0) AS BIGINT) AS bolsas_3kg,
       CAST(COALESCE(SUM(d.cantidad) FILTER (WHERE d.id_producto = 'BR5KG'), 0) AS BIGINT) AS bolsas_5kg,
       CAST(COALESCE(SUM(d.cantidad) FILTER (WHERE d.id_producto = 'BR15KG'), 0) AS BIGINT) AS bolsas_15kg
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  AND ('$scope' = 'overall' OR (c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'))
"""


def avg_price_by_size(
    spark: SparkSession, source, scope: str = DEFAULT_SCOPE, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Average price per bag of each standard size; 0 where nothing sold."""
    t = as_tables(spark, source)
    totals = _scoped_totals(t, scope, month)
    pairs = ", ".join(f"{s}, total_{s}, qty_{s}" for s in BAG_SIZES)
    long = totals.selectExpr(f"stack({len(BAG_SIZES)}, {pairs}) AS (tamano_kg, total, qty)")
    return long.select(
        F.col("tamano_kg").cast("int").alias("tamano_kg"),
        F.when(F.col("qty") == 0, F.lit(0.0))
        .otherwise(F.col("total").cast("double") / F.col("qty"))
        .alias("precio_promedio"),
    )


AVG_PRICE_BY_SIZE_SQL = """
WITH sizes(tamano_kg, sku) AS (VALUES (1, 'BR1KG'), (3, 'BR3KG'), (5, 'BR5KG'), (15, 'BR15KG')),
dl AS (
  SELECT d.id_producto, d.cantidad, d.total
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
    AND ('$scope' = 'overall' OR (c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'))
), g AS (
  SELECT s.tamano_kg, COALESCE(SUM(dl.total), 0) AS t, COALESCE(SUM(dl.cantidad), 0) AS q
  FROM sizes s LEFT JOIN dl ON dl.id_producto = s.sku GROUP BY s.tamano_kg
)
SELECT CAST(tamano_kg AS INTEGER) AS tamano_kg,
       CASE WHEN q = 0 THEN 0.0 ELSE CAST(t AS DOUBLE) / q END AS precio_promedio
FROM g
"""


def avg_price_per_kg(
    spark: SparkSession, source, scope: str = DEFAULT_SCOPE, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Delivered income divided by delivered kilograms (0 when no kilograms)."""
    t = as_tables(spark, source)
    totals = _scoped_totals(t, scope, month)
    return totals.select(_price_per_kg(F.col("ingresos"), F.col("kg")).alias("precio_kg"))


AVG_PRICE_PER_KG_SQL = f"""
WITH s AS (
  SELECT COALESCE(SUM(d.total), 0) AS ingresos, COALESCE(SUM({_KG}), 0) AS kg
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
    AND ('$scope' = 'overall' OR (c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'))
)
SELECT CASE WHEN kg = 0 THEN 0.0 ELSE CAST(ingresos AS DOUBLE) / kg END AS precio_kg FROM s
"""


def monthly_kpis(spark: SparkSession, source) -> DataFrame:
    """The dashboard's month figures for every month at once."""
    t = as_tables(spark, source)
    headers = delivered_headers(t).where(F.col("fecha_entrega").isNotNull())
    sales = (
        line_sums(t)
        .join(headers.select("id_cotizacion", month_text(F.col("fecha_entrega")).alias("mes")), "id_cotizacion")
        .groupBy("mes")
        .agg(
            _sum0(F.col("ingresos")).cast(MONEY).alias("ingresos"),
            _sum0(F.col("bolsas")).cast("bigint").alias("bolsas"),
            _sum0(F.col("kg")).cast("bigint").alias("kg"),
        )
    )
    shrink = (
        t.mermas_registros.groupBy(month_text(F.col("fecha_hora")).alias("mes"))
        .agg(_sum0(F.col("kg_merma")).cast(MONEY).alias("merma_kg"))
    )
    both = sales.join(shrink, "mes", "full")
    zero_money = F.lit(0).cast(MONEY)
    return both.select(
        "mes",
        F.coalesce("ingresos", zero_money).alias("ingresos"),
        F.coalesce("bolsas", F.lit(0).cast("bigint")).alias("bolsas"),
        F.coalesce("kg", F.lit(0).cast("bigint")).alias("kg"),
        _price_per_kg(F.coalesce("ingresos", zero_money), F.coalesce("kg", F.lit(0))).alias("precio_kg"),
        F.coalesce("merma_kg", zero_money).alias("merma_kg"),
    )


MONTHLY_KPIS_SQL = f"""
WITH s AS (
  SELECT strftime(c.fecha_entrega, '%Y-%m') AS mes, COALESCE(SUM(d.total), 0) AS ingresos,
         COALESCE(SUM(d.cantidad), 0) AS bolsas, COALESCE(SUM({_KG}), 0) AS kg
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NOT NULL
  GROUP BY 1
), m AS (
  SELECT strftime(fecha_hora, '%Y-%m') AS mes, COALESCE(SUM(kg_merma), 0) AS merma_kg
  FROM mermas_registros GROUP BY 1
)
SELECT COALESCE(s.mes, m.mes) AS mes,
       CAST(COALESCE(s.ingresos, 0) AS DECIMAL(22,2)) AS ingresos,
       CAST(COALESCE(s.bolsas, 0) AS BIGINT) AS bolsas,
       CAST(COALESCE(s.kg, 0) AS BIGINT) AS kg,
       CASE WHEN COALESCE(s.kg, 0) = 0 THEN 0.0 ELSE CAST(s.ingresos AS DOUBLE) / s.kg END AS precio_kg,
       CAST(COALESCE(m.merma_kg, 0) AS DECIMAL(22,2)) AS merma_kg
FROM s FULL OUTER JOIN m ON s.mes = m.mes
"""


def daily_deliveries(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Kilograms delivered on each day of ``month`` that has delivered lines."""
    t = as_tables(spark, source)
    headers = delivered_headers(t, "month", month).select(
        "id_cotizacion", F.dayofmonth("fecha_entrega").alias("dia")
    )
    return (
        line_sums(t, headers)
        .join(headers, "id_cotizacion")
        .groupBy("dia")
        .agg(_sum0(F.col("kg")).cast("bigint").alias("kg"))
    )


DAILY_DELIVERIES_SQL = f"""
SELECT CAST(day(c.fecha_entrega) AS INTEGER) AS dia, CAST(COALESCE(SUM({_KG}), 0) AS BIGINT) AS kg
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  AND c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'
GROUP BY 1
"""

# ---------------------------------------------------------------- charts


def monthly_revenue_last12(spark: SparkSession, source) -> DataFrame:
    """Delivered income per quotation month, latest twelve months, oldest first."""
    t = as_tables(spark, source)
    headers = delivered_headers(t).select("id_cotizacion", month_text(F.col("fecha")).alias("mes"))
    per_month = (
        line_sums(t).join(headers, "id_cotizacion").groupBy("mes").agg(F.sum("ingresos").cast(MONEY).alias("ingresos"))
    )
    return per_month.orderBy(F.desc("mes")).limit(12).orderBy("mes")


MONTHLY_REVENUE_LAST12_SQL = """
SELECT * FROM (
  SELECT strftime(c.fecha, '%Y-%m') AS mes, CAST(SUM(d.total) AS DECIMAL(22,2)) AS ingresos
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  GROUP BY 1 ORDER BY 1 DESC LIMIT 12
) ORDER BY mes
"""


def top_clients(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` client names with the highest delivered income over all time.

    Income is summed per quotation, then per client id, and only then joined
    to the client names, so the name join moves one row per client.
    """
    t = as_tables(spark, source)
    per_client = (
        line_sums(t)
        .join(delivered_headers(t).select("id_cotizacion", "cliente_id"), "id_cotizacion")
        .groupBy("cliente_id")
        .agg(F.sum("ingresos").alias("total"))
    )
    names = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "nombre")
    per_name = per_client.join(names, "cliente_id").groupBy("nombre").agg(F.sum("total").cast(MONEY).alias("total"))
    top = per_name.orderBy(F.desc_nulls_last("total"), F.asc("nombre")).limit(k)
    # The window below runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("total"), F.asc("nombre")))
    return top.select(rank.cast("int").alias("rank"), "nombre", "total")


TOP_CLIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, nombre) AS INTEGER) AS rank, nombre, total
FROM (
  SELECT k.nombre, CAST(SUM(d.total) AS DECIMAL(22,2)) AS total
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  JOIN clientes k ON k.id_cliente = c.cliente_id
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  GROUP BY k.nombre
)
ORDER BY total DESC NULLS LAST, nombre LIMIT 5
"""


def _product_label(id_producto: Column) -> Column:
    expr = F
    for size, sku in SKU_BY_SIZE.items():
        expr = expr.when(id_producto == F.lit(sku), F.lit(f"Bolsa {size}kg"))
    return expr.otherwise(F.lit("Otros"))


def product_mix(spark: SparkSession, source) -> DataFrame:
    """Delivered income per product label with its share of the total."""
    t = as_tables(spark, source)
    lines = t.detalle_cotizacion.select("id_cotizacion", _product_label(F.col("id_producto")).alias("producto"), "total")
    # Partial sums per (quotation, label) before joining the headers.
    per_quote = lines.groupBy("id_cotizacion", "producto").agg(F.sum("total").alias("ingresos"))
    per_label = (
        per_quote.join(delivered_headers(t).select("id_cotizacion"), "id_cotizacion")
        .groupBy("producto")
        .agg(F.sum("ingresos").cast(MONEY).alias("ingresos"))
    )
    # At most five labels: the share window is tiny.
    grand = F.sum("ingresos").over(Window.partitionBy())
    return per_label.select(
        "producto",
        "ingresos",
        F.when(grand != 0, F.col("ingresos").cast("double") * 100.0 / grand.cast("double")).alias("share_pct"),
    )


PRODUCT_MIX_SQL = """
WITH g AS (
  SELECT CASE d.id_producto WHEN 'BR1KG' THEN 'Bolsa 1kg' WHEN 'BR3KG' THEN 'Bolsa 3kg'
              WHEN 'BR5KG' THEN 'Bolsa 5kg' WHEN 'BR15KG' THEN 'Bolsa 15kg' ELSE 'Otros' END AS producto,
         SUM(d.total) AS ingresos
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
  GROUP BY 1
)
SELECT producto, CAST(ingresos AS DECIMAL(22,2)) AS ingresos,
       CASE WHEN SUM(ingresos) OVER () <> 0
            THEN CAST(ingresos AS DOUBLE) * 100.0 / CAST(SUM(ingresos) OVER () AS DOUBLE) END AS share_pct
FROM g
"""

# ---------------------------------------------------------------- per client / month


def client_revenue_by_month(spark: SparkSession, source) -> DataFrame:
    """Delivered income and orders per client id and delivery month."""
    t = as_tables(spark, source)
    headers = delivered_headers(t).where(F.col("fecha_entrega").isNotNull()).select(
        "id_cotizacion", "cliente_id", month_text(F.col("fecha_entrega")).alias("mes")
    )
    return (
        line_sums(t)
        .join(headers, "id_cotizacion")
        .groupBy("cliente_id", "mes")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("ingresos").cast(MONEY).alias("ingresos"))
    )


CLIENT_REVENUE_BY_MONTH_SQL = """
SELECT c.cliente_id, strftime(c.fecha_entrega, '%Y-%m') AS mes,
       COUNT(DISTINCT c.id_cotizacion) AS orders, CAST(SUM(d.total) AS DECIMAL(22,2)) AS ingresos
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NOT NULL
GROUP BY 1, 2
"""


def _category_label(categoria: Column) -> Column:
    from icehouse.functions.text import strip_text

    clean = strip_text(categoria)
    return F.concat(F.upper(F.substring(clean, 1, 1)), F.lower(F.substring(clean, 2, 1 << 30)))


def revenue_by_category(spark: SparkSession, source) -> DataFrame:
    """Delivered income and distinct clients per client category and delivery month."""
    t = as_tables(spark, source)
    headers = delivered_headers(t).where(F.col("fecha_entrega").isNotNull()).select(
        "id_cotizacion", "cliente_id", month_text(F.col("fecha_entrega")).alias("mes")
    )
    per_client = (
        line_sums(t)
        .join(headers, "id_cotizacion")
        .groupBy("cliente_id", "mes")
        .agg(F.sum("ingresos").alias("ingresos"))
    )
    cats = t.clientes.select(F.col("id_cliente").alias("cliente_id"), _category_label(F.col("categoria")).alias("categoria"))
    return (
        per_client.join(cats, "cliente_id", "left")
        .groupBy("categoria", "mes")
        .agg(F.sum("ingresos").cast(MONEY).alias("ingresos"), F.countDistinct("cliente_id").alias("clients"))
    )


REVENUE_BY_CATEGORY_SQL = r"""
SELECT upper(left(regexp_replace(k.categoria, '^\s+|\s+$', '', 'g'), 1)) ||
       lower(substr(regexp_replace(k.categoria, '^\s+|\s+$', '', 'g'), 2)) AS categoria,
       strftime(c.fecha_entrega, '%Y-%m') AS mes,
       CAST(SUM(d.total) AS DECIMAL(22,2)) AS ingresos, COUNT(DISTINCT c.cliente_id) AS clients
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
LEFT JOIN clientes k ON k.id_cliente = c.cliente_id
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NOT NULL
GROUP BY 1, 2
"""


def price_vs_suggested(spark: SparkSession, source) -> DataFrame:
    """Average delivered unit price per catalogue product and month against its suggested price."""
    t = as_tables(spark, source)
    products = t.productos.select("id_producto", "precio_sugerido")
    per_quote = (
        t.detalle_cotizacion.join(products.select("id_producto"), "id_producto", "left_semi")
        .groupBy("id_cotizacion", "id_producto")
        .agg(F.sum("cantidad").alias("qty"), F.sum("total").alias("tot"))
    )
    headers = delivered_headers(t).where(F.col("fecha_entrega").isNotNull()).select(
        "id_cotizacion", month_text(F.col("fecha_entrega")).alias("mes")
    )
    grouped = (
        per_quote.join(headers, "id_cotizacion")
        .groupBy("id_producto", "mes")
        .agg(F.sum("qty").cast("bigint").alias("units"), F.sum("tot").alias("tot"))
        .join(products, "id_producto")
    )
    avg_price = F.when(F.col("units") != 0, F.col("tot").cast("double") / F.col("units"))
    sugg = F.col("precio_sugerido")
    return grouped.select(
        "id_producto",
        "mes",
        "units",
        avg_price.alias("avg_price"),
        "precio_sugerido",
        F.when(sugg != 0, F.lit(100.0) * (avg_price - sugg.cast("double")) / sugg.cast("double")).alias(
            "deviation_pct"
        ),
    )


PRICE_VS_SUGGESTED_SQL = """
WITH g AS (
  SELECT d.id_producto, strftime(c.fecha_entrega, '%Y-%m') AS mes,
         SUM(d.cantidad) AS units, SUM(d.total) AS tot
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  JOIN productos p ON p.id_producto = d.id_producto
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NOT NULL
  GROUP BY 1, 2
)
SELECT g.id_producto, g.mes, CAST(g.units AS BIGINT) AS units,
       CASE WHEN g.units <> 0 THEN CAST(g.tot AS DOUBLE) / g.units END AS avg_price,
       p.precio_sugerido,
       CASE WHEN p.precio_sugerido <> 0
            THEN 100.0 * (CAST(g.tot AS DOUBLE) / NULLIF(g.units, 0) - CAST(p.precio_sugerido AS DOUBLE))
                 / CAST(p.precio_sugerido AS DOUBLE) END AS deviation_pct
FROM g JOIN productos p ON p.id_producto = g.id_producto
"""


def employee_sales(spark: SparkSession, source) -> DataFrame:
    """Quotations written, orders delivered and delivered income per attending employee."""
    t = as_tables(spark, source)
    income = line_sums(t).select("id_cotizacion", "ingresos")
    headers = t.cotizaciones.select(
        "id_cotizacion", "atendido_por", is_delivered(F.col("tipo"), F.col("estatus")).alias("entregado")
    )
    per_author = (
        headers.join(income, "id_cotizacion", "left")
        .groupBy("atendido_por")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count(F.when(F.col("entregado"), F.lit(1))).alias("delivered"),
            _sum0(F.when(F.col("entregado"), F.col("ingresos"))).cast(MONEY).alias("ingresos"),
        )
    )
    names = t.empleados.select(F.col("id_empleado").alias("atendido_por"), F.col("nombre"))
    return per_author.join(names, "atendido_por", "left").select(
        "atendido_por",
        F.coalesce("nombre", F.lit("Desconocido")).alias("nombre"),
        "quotes",
        "delivered",
        "ingresos",
    )


EMPLOYEE_SALES_SQL = """
WITH inc AS (SELECT id_cotizacion, SUM(total) AS ingresos FROM detalle_cotizacion GROUP BY 1),
g AS (
  SELECT c.atendido_por, COUNT(*) AS quotes,
         COUNT(*) FILTER (WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado') AS delivered,
         COALESCE(SUM(i.ingresos) FILTER (WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'), 0) AS ingresos
  FROM cotizaciones c LEFT JOIN inc i ON i.id_cotizacion = c.id_cotizacion
  GROUP BY 1
)
SELECT g.atendido_por, COALESCE(e.nombre, 'Desconocido') AS nombre, g.quotes, g.delivered,
       CAST(g.ingresos AS DECIMAL(22,2)) AS ingresos
FROM g LEFT JOIN empleados e ON e.id_empleado = g.atendido_por
"""


def client_rfm(spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every client as of ``as_of``."""
    t = as_tables(spark, source)
    headers = delivered_headers(t).where(F.col("fecha_entrega") <= F.lit(as_of))
    income = line_sums(t).select("id_cotizacion", "ingresos")
    per_client = (
        headers.join(income, "id_cotizacion", "left")
        .groupBy("cliente_id")
        .agg(
            F.max("fecha_entrega").alias("last_delivery"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("ingresos").alias("monetary"),
        )
        .withColumnRenamed("cliente_id", "id_cliente")
    )
    return t.clientes.select("id_cliente").join(per_client, "id_cliente", "left").select(
        "id_cliente",
        "last_delivery",
        F.datediff(F.lit(as_of), F.col("last_delivery")).cast("int").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0)).cast(MONEY).alias("monetary"),
    )


CLIENT_RFM_SQL = """
WITH inc AS (SELECT id_cotizacion, SUM(total) AS ingresos FROM detalle_cotizacion GROUP BY 1),
h AS (
  SELECT c.cliente_id, MAX(c.fecha_entrega) AS last_delivery, COUNT(*) AS frequency, SUM(i.ingresos) AS monetary
  FROM cotizaciones c LEFT JOIN inc i ON i.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega <= DATE '$as_of'
  GROUP BY 1
)
SELECT k.id_cliente, h.last_delivery,
       CAST(DATE '$as_of' - h.last_delivery AS INTEGER) AS recency_days,
       CAST(COALESCE(h.frequency, 0) AS BIGINT) AS frequency,
       CAST(COALESCE(h.monetary, 0) AS DECIMAL(22,2)) AS monetary
FROM clientes k LEFT JOIN h ON h.cliente_id = k.id_cliente
"""


def delivery_lead_time(spark: SparkSession, source) -> DataFrame:
    """Days from quotation to delivery of delivered orders, per quotation month.

    The lower median comes from a histogram of lead days per month (count per
    distinct lead) and its running total, so no group's values are ever held
    in one buffer: the histogram is bounded by the number of distinct leads.
    """
    t = as_tables(spark, source)
    leads = (
        delivered_headers(t)
        .where(F.col("fecha_entrega").isNotNull())
        .select(
            month_text(F.col("fecha")).alias("mes"),
            F.datediff("fecha_entrega", "fecha").cast("int").alias("lead"),
        )
    )
    hist = leads.groupBy("mes", "lead").agg(F.count(F.lit(1)).alias("n"))
    by_lead = Window.partitionBy("mes").orderBy("lead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_month = Window.partitionBy("mes")
    ranked = hist.select(
        "mes",
        "lead",
        "n",
        F.sum("n").over(by_lead).alias("cum"),
        F.sum("n").over(per_month).alias("total"),
    )
    return ranked.groupBy("mes").agg(
        F.first("total").alias("orders"),
        F.min("lead").alias("min_days"),
        F.max("lead").alias("max_days"),
        (F.sum(F.col("lead").cast("bigint") * F.col("n")) / F.first("total")).cast("double").alias("avg_days"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") / 2), F.col("lead"))).alias("median_days"),
    )


DELIVERY_LEAD_TIME_SQL = """
WITH l AS (
  SELECT strftime(fecha, '%Y-%m') AS mes, CAST(fecha_entrega - fecha AS INTEGER) AS lead,
         row_number() OVER (PARTITION BY strftime(fecha, '%Y-%m') ORDER BY fecha_entrega - fecha) AS pos,
         COUNT(*) OVER (PARTITION BY strftime(fecha, '%Y-%m')) AS n
  FROM cotizaciones
  WHERE tipo = 'Pedido' AND estatus = 'Entregado' AND fecha_entrega IS NOT NULL
)
SELECT mes, COUNT(*) AS orders, MIN(lead) AS min_days, MAX(lead) AS max_days,
       AVG(lead) AS avg_days, CAST(MIN(lead) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS INTEGER) AS median_days
FROM l GROUP BY mes
"""


def conversion_rate(spark: SparkSession, source) -> DataFrame:
    """Share of quotation headers that are orders, per quotation month and overall."""
    t = as_tables(spark, source)
    monthly = t.cotizaciones.groupBy(month_text(F.col("fecha")).alias("mes")).agg(
        F.count(F.lit(1)).alias("headers"),
        F.count(F.when(F.col("tipo") == F.lit("Pedido"), F.lit(1))).alias("orders"),
    )
    # The overall row is summed from the monthly rows, not from a second scan.
    overall = monthly.agg(
        F.lit("overall").alias("mes"),
        _sum0(F.col("headers")).cast("bigint").alias("headers"),
        _sum0(F.col("orders")).cast("bigint").alias("orders"),
    )
    both = monthly.unionByName(overall)
    return both.select(
        "mes", "headers", "orders", F.try_divide(F.col("orders").cast("double"), F.col("headers")).alias("rate")
    )


CONVERSION_RATE_SQL = """
WITH g AS (
  SELECT strftime(fecha, '%Y-%m') AS mes, COUNT(*) AS headers, COUNT(*) FILTER (WHERE tipo = 'Pedido') AS orders
  FROM cotizaciones GROUP BY 1
  UNION ALL
  SELECT 'overall', COUNT(*), COUNT(*) FILTER (WHERE tipo = 'Pedido') FROM cotizaciones
)
SELECT mes, headers, orders, CAST(orders AS DOUBLE) / headers AS rate FROM g
"""


# ---------------------------------------------------------------- subtotals


_DIMENSIONS = ["mes", "municipio", "id_producto"]


def sales_subtotals(spark: SparkSession, source) -> DataFrame:
    """Delivered sales by delivery month, client municipality and product with all subtotals.

    Each quotation is marked once in every group that it belongs to, so that its
    orders are counted by sums; the eight groupings are then made from the few
    combinations of month, municipality and product, not from the quotations.
    The marks come from the headers and from one numbering of a quotation's
    products, so lines are not sorted for every grouping.
    The flags ``all_*`` tell a dimension that was summed over from a group whose
    value is null.  The grand total is there even without delivered lines.
    """
    t = as_tables(spark, source)
    per_product = t.detalle_cotizacion.groupBy("id_cotizacion", "id_producto").agg(
        F.sum(F.col("cantidad").cast("bigint")).alias("_bolsas"), F.sum("total").alias("_ingresos")
    )
    nth_product = F.row_number().over(Window.partitionBy("id_cotizacion").orderBy("id_producto"))
    per_product = per_product.withColumn("_one", (nth_product == 1).cast("int"))
    homes = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "municipio")
    headers = (
        delivered_headers(t)
        .join(homes, "cliente_id", "left")
        .groupBy("id_cotizacion", F.date_format("fecha_entrega", "yyyy-MM").alias("mes"), "municipio")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    # A quotation counts once per group, also if it has several months or municipalities.
    nth = {
        "": Window.partitionBy("id_cotizacion").orderBy("mes", "municipio"),
        "mes": Window.partitionBy("id_cotizacion", "mes").orderBy("municipio"),
        "municipio": Window.partitionBy("id_cotizacion", "municipio").orderBy("mes"),
    }
    marks = {name: (F.row_number().over(place) == 1).cast("int") for name, place in nth.items()}
    marks["mes_municipio"] = F.lit(1)
    headers = headers.select("*", *(mark.alias(f"_first_{name}") for name, mark in marks.items()))
    # ``first_<kept>`` adds up to the orders of a group of the kept dimensions.
    firsts = {}
    for name in marks:
        firsts[name] = F.col(f"_first_{name}") * F.col("_one")
        firsts["_".join(filter(None, (name, "id_producto")))] = F.col(f"_first_{name}")
    counts = [f"first_{name}" for name in firsts]
    cells = (
        per_product.join(headers, "id_cotizacion")
        .groupBy(*_DIMENSIONS)
        .agg(
            *(F.sum(mark).alias(f"first_{name}") for name, mark in firsts.items()),
            F.sum(F.col("_bolsas") * F.col("_times")).alias("bolsas"),
            F.sum(F.col("_ingresos") * F.col("_times")).alias("ingresos"),
        )
        .withColumn("real", F.lit(1))
    )
    # A row without a sale keeps the grand total where nothing was delivered.
    nothing = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in cells.schema.fields[:-1]), F.lit(0).alias("real"))
    groups = cells.unionByName(nothing).cube(*_DIMENSIONS).agg(
        *(F.sum(c).alias(c) for c in counts),
        _sum0(F.col("bolsas")).cast("bigint").alias("bolsas"),
        _sum0(F.col("ingresos")).cast(MONEY).alias("ingresos"),
        F.max("real").alias("real"),
        *((F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("mes", "mes"), ("municipio", "municipio"), ("id_producto", "producto"))),
    )
    kept_now = F.concat_ws("_", *(F.when(~F.col(f"all_{c.removeprefix('id_')}"), F.lit(c)) for c in _DIMENSIONS))
    orders = F.coalesce(*(F.when(kept_now == name, F.col(f"first_{name}")) for name in firsts), F.lit(0))
    groups = groups.withColumn("orders", orders.cast("bigint"))
    kept = groups.where((F.col("real") == 1) | (F.col("all_mes") & F.col("all_municipio") & F.col("all_producto")))
    return kept.select(
        "mes", "municipio", "id_producto", "all_mes", "all_municipio", "all_producto", "orders", "bolsas", "ingresos"
    )


SALES_SUBTOTALS_SQL = """
SELECT strftime(c.fecha_entrega, '%Y-%m') AS mes, k.municipio, d.id_producto,
       GROUPING(strftime(c.fecha_entrega, '%Y-%m')) = 1 AS all_mes, GROUPING(k.municipio) = 1 AS all_municipio,
       GROUPING(d.id_producto) = 1 AS all_producto,
       COUNT(DISTINCT d.id_cotizacion) AS orders, COALESCE(SUM(CAST(d.cantidad AS BIGINT)), 0)::BIGINT AS bolsas,
       COALESCE(SUM(d.total), 0)::DECIMAL(22,2) AS ingresos
FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
LEFT JOIN clientes k ON k.id_cliente = c.cliente_id
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
GROUP BY CUBE (strftime(c.fecha_entrega, '%Y-%m'), k.municipio, d.id_producto)
"""
