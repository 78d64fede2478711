"""Bag stock per inventory pool and bag size.

Stock is produced minus delivered minus shrinkage.  The grid has only eight
cells (two pools x four sizes), so a naive plan would funnel whole tables into
eight tasks.  The snapshot therefore sums each source map-side down to a few
rows per task before any shuffle, and the per-movement running balance is
computed in time buckets (plant days) whose offsets come from a small table of
bucket totals, so that one busy cell is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time, month_text, plant_instant
from icehouse.functions.numbering import ordered_sum
from icehouse.functions.rules import BAG_SIZES, SKU_BY_SIZE, is_delivered, pool_of_client, pool_of_note, sku_size
from icehouse.operators.production import _stack_sizes, pool_size_spine
from icehouse.operators.sales import line_sums
from icehouse.sources.tables import Tables, as_tables


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


# ---------------------------------------------------------------- movements


def lot_movements(t: Tables) -> DataFrame:
    """One +bags movement per lot and size with a non-null, non-zero count."""
    lots = t.produccion_lotes.select(
        "id_lote",
        "fecha_hora_registro",
        pool_of_note(F.col("observaciones")).alias("pool"),
        *[F.col(f"bolsas_{s}kg").alias(f"b{s}") for s in BAG_SIZES],
    )
    long = _stack_sizes(lots, "b", "bags", ["id_lote", "fecha_hora_registro", "pool"])
    return long.where(F.col("bags").isNotNull() & (F.col("bags") != 0)).select(
        F.lit("lot").alias("source"),
        F.col("id_lote").alias("row_id"),
        "pool",
        "tamano_kg",
        F.col("bags").cast("bigint").alias("delta"),
        F.col("fecha_hora_registro").alias("at"),
    )


def _delivered_clients(t: Tables) -> DataFrame:
    return t.cotizaciones.where(
        is_delivered(F.col("tipo"), F.col("estatus")) & F.col("cliente_id").isNotNull()
    ).select("id_cotizacion", "cliente_id", "fecha_entrega")


def sale_movements(t: Tables) -> DataFrame:
    """One -bags movement per delivered standard-bag line with a client."""
    lines = t.detalle_cotizacion.where(
        F.col("id_producto").isin(*SKU_BY_SIZE.values()) & F.col("cantidad").isNotNull()
    ).select("id_detalle", "id_cotizacion", "id_producto", "cantidad")
    joined = lines.join(_delivered_clients(t), "id_cotizacion")
    return joined.select(
        F.lit("sale").alias("source"),
        F.col("id_detalle").cast("string").alias("row_id"),
        pool_of_client(F.col("cliente_id")).alias("pool"),
        sku_size(F.col("id_producto")).cast("int").alias("tamano_kg"),
        (-F.col("cantidad").cast("bigint")).alias("delta"),
        plant_instant(F.col("fecha_entrega")).alias("at"),
    )


def shrinkage_movements(t: Tables) -> DataFrame:
    """One -bags movement per shrinkage record, size as recorded."""
    return t.mermas_registros.select(
        F.lit("shrinkage").alias("source"),
        F.col("id_merma").cast("string").alias("row_id"),
        pool_of_note(F.col("comentarios")).alias("pool"),
        F.col("tamano_kg"),
        (-F.col("cantidad_bolsas").cast("bigint")).alias("delta"),
        plant_instant(F.col("fecha_hora")).alias("at"),
    )


def movements(t: Tables) -> DataFrame:
    return lot_movements(t).unionByName(sale_movements(t)).unionByName(shrinkage_movements(t))


def stock_movements(spark: SparkSession, source) -> DataFrame:
    """All stock movements as signed bag counts per pool and size."""
    return movements(as_tables(spark, source))


_POOL_NOTE_SQL = "CASE WHEN COALESCE({0}, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END"

STOCK_MOVEMENTS_SQL = f"""
WITH l AS (
  SELECT id_lote, fecha_hora_registro, {_POOL_NOTE_SQL.format('observaciones')} AS pool,
         bolsas_1kg, bolsas_3kg, bolsas_5kg, bolsas_15kg
  FROM produccion_lotes
), lots AS (
  SELECT 'lot' AS source, id_lote AS row_id, pool, 1 AS tamano_kg, bolsas_1kg AS bags, fecha_hora_registro AS "at" FROM l
  UNION ALL SELECT 'lot', id_lote, pool, 3, bolsas_3kg, fecha_hora_registro FROM l
  UNION ALL SELECT 'lot', id_lote, pool, 5, bolsas_5kg, fecha_hora_registro FROM l
  UNION ALL SELECT 'lot', id_lote, pool, 15, bolsas_15kg, fecha_hora_registro FROM l
)
SELECT source, row_id, pool, CAST(tamano_kg AS INTEGER) AS tamano_kg, CAST(bags AS BIGINT) AS delta, "at"
FROM lots WHERE bags IS NOT NULL AND bags <> 0
UNION ALL
SELECT 'sale', CAST(d.id_detalle AS VARCHAR), CASE WHEN c.cliente_id = 'ICE000' THEN 'consigned' ELSE 'general' END,
       CAST(CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3 WHEN 'BR5KG' THEN 5 ELSE 15 END AS INTEGER),
       -CAST(d.cantidad AS BIGINT),
       timezone('America/Mexico_City', CAST(c.fecha_entrega AS TIMESTAMP))
FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.cliente_id IS NOT NULL
  AND d.id_producto IN ('BR1KG', 'BR3KG', 'BR5KG', 'BR15KG') AND d.cantidad IS NOT NULL
UNION ALL
SELECT 'shrinkage', CAST(id_merma AS VARCHAR), {_POOL_NOTE_SQL.format('comentarios')}, tamano_kg,
       -CAST(cantidad_bolsas AS BIGINT), timezone('America/Mexico_City', fecha_hora)
FROM mermas_registros
"""

# ---------------------------------------------------------------- snapshot


def stock_cells(t: Tables) -> DataFrame:
    """produced, sold, shrunk and stock for the eight pool x size cells.

    Each source is reduced to a handful of rows by a map-side partial
    aggregate (lots per pool, sales per quotation then per pool, shrinkage per
    pool and size) before the rows meet in one small union.
    """
    spark = t.spark
    lots = t.produccion_lotes.groupBy(pool_of_note(F.col("observaciones")).alias("pool")).agg(
        *[_sum0(F.col(f"bolsas_{s}kg")).alias(f"b{s}") for s in BAG_SIZES]
    )
    produced = _stack_sizes(lots, "b", "produced", ["pool"])

    sums = line_sums(t).select("id_cotizacion", *[f"qty_{s}" for s in BAG_SIZES])
    headers = _delivered_clients(t).select("id_cotizacion", pool_of_client(F.col("cliente_id")).alias("pool"))
    per_pool = sums.join(headers, "id_cotizacion").groupBy("pool").agg(
        *[_sum0(F.col(f"qty_{s}")).alias(f"q{s}") for s in BAG_SIZES]
    )
    sold = _stack_sizes(per_pool, "q", "sold", ["pool"])

    shrunk = (
        t.mermas_registros.where(F.col("tamano_kg").isin(*BAG_SIZES))
        .groupBy(pool_of_note(F.col("comentarios")).alias("pool"), "tamano_kg")
        .agg(_sum0(F.col("cantidad_bolsas")).alias("shrunk"))
    )
    grid = (
        pool_size_spine(spark)
        .join(produced, ["pool", "tamano_kg"], "left")
        .join(sold, ["pool", "tamano_kg"], "left")
        .join(shrunk, ["pool", "tamano_kg"], "left")
    )
    p = F.coalesce("produced", F.lit(0)).cast("bigint")
    s = F.coalesce("sold", F.lit(0)).cast("bigint")
    m = F.coalesce("shrunk", F.lit(0)).cast("bigint")
    return grid.select("pool", "tamano_kg", p.alias("produced"), s.alias("sold"), m.alias("shrunk"), (p - s - m).alias("stock"))


def stock_snapshot(spark: SparkSession, source) -> DataFrame:
    """Current stock per pool and bag size over all time (eight rows)."""
    return stock_cells(as_tables(spark, source))


STOCK_SNAPSHOT_SQL = f"""
WITH spine AS (
  SELECT * FROM (VALUES ('general'), ('consigned')) p(pool), (VALUES (1), (3), (5), (15)) s(tamano_kg)
), l AS (
  SELECT {_POOL_NOTE_SQL.format('observaciones')} AS pool, bolsas_1kg, bolsas_3kg, bolsas_5kg, bolsas_15kg
  FROM produccion_lotes
), prod AS (
  SELECT pool, 1 AS tamano_kg, SUM(bolsas_1kg) AS v FROM l GROUP BY pool
  UNION ALL SELECT pool, 3, SUM(bolsas_3kg) FROM l GROUP BY pool
  UNION ALL SELECT pool, 5, SUM(bolsas_5kg) FROM l GROUP BY pool
  UNION ALL SELECT pool, 15, SUM(bolsas_15kg) FROM l GROUP BY pool
), sold AS (
  SELECT CASE WHEN c.cliente_id = 'ICE000' THEN 'consigned' ELSE 'general' END AS pool,
         CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3 WHEN 'BR5KG' THEN 5 ELSE 15 END AS tamano_kg,
         SUM(d.cantidad) AS v
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.cliente_id IS NOT NULL
    AND d.id_producto IN ('BR1KG', 'BR3KG', 'BR5KG', 'BR15KG')
  GROUP BY 1, 2
), shr AS (
  SELECT {_POOL_NOTE_SQL.format('comentarios')} AS pool, tamano_kg, SUM(cantidad_bolsas) AS v
  FROM mermas_registros GROUP BY 1, 2
)
SELECT spine.pool, CAST(spine.tamano_kg AS INTEGER) AS tamano_kg,
       CAST(COALESCE(prod.v, 0) AS BIGINT) AS produced, CAST(COALESCE(sold.v, 0) AS BIGINT) AS sold,
       CAST(COALESCE(shr.v, 0) AS BIGINT) AS shrunk,
       CAST(COALESCE(prod.v, 0) - COALESCE(sold.v, 0) - COALESCE(shr.v, 0) AS BIGINT) AS stock
FROM spine
LEFT JOIN prod ON prod.pool = spine.pool AND prod.tamano_kg = spine.tamano_kg
LEFT JOIN sold ON sold.pool = spine.pool AND sold.tamano_kg = spine.tamano_kg
LEFT JOIN shr ON shr.pool = spine.pool AND shr.tamano_kg = spine.tamano_kg
"""


def stock_snapshot_wide(spark: SparkSession, source) -> DataFrame:
    """The snapshot as one row per pool with one stock column per bag size."""
    cells = stock_cells(as_tables(spark, source))
    return cells.groupBy("pool").agg(
        *[
            _sum0(F.when(F.col("tamano_kg") == s, F.col("stock"))).cast("bigint").alias(f"stock_{s}kg")
            for s in BAG_SIZES
        ]
    )


STOCK_SNAPSHOT_WIDE_SQL = f"""
WITH snap AS ({STOCK_SNAPSHOT_SQL})
SELECT pool,
       CAST(SUM(stock) FILTER (WHERE tamano_kg = 1) AS BIGINT) AS stock_1kg,
       CAST(SUM(stock) FILTER (WHERE tamano_kg = 3) AS BIGINT) AS stock_3kg,
       CAST(SUM(stock) FILTER (WHERE tamano_kg = 5) AS BIGINT) AS stock_5kg,
       CAST(SUM(stock) FILTER (WHERE tamano_kg = 15) AS BIGINT) AS stock_15kg
FROM snap GROUP BY pool
"""

# ---------------------------------------------------------------- balances over time

def _source_rank() -> Column:
    """Order of sources at equal times: lot, sale, shrinkage."""
    return F.when(F.col("source") == "lot", 0).when(F.col("source") == "sale", 1).otherwise(2)


MOVEMENT_BUCKET = ["b_day", "b_later", "b_source", "b_prefix"]


def in_time_order(moves: DataFrame, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` per pool and size after every movement.

    Order: ``at`` (nulls first), then source (lot, sale, shrinkage), then row
    id as text.  All deliveries of a day share its first instant and undated
    movements share none, so these are cut further, by source and the leading
    characters of the row id; the rest of a day is one bucket.
    """
    day = F.to_date(local_time(F.col("at")))
    later = F.coalesce(F.col("at") > plant_instant(day), F.lit(False))
    bucketed = moves.select(
        "*",
        F.coalesce(day, F.lit("0001-01-01").cast("date")).alias("b_day"),
        later.cast("int").alias("b_later"),
        F.when(later, F.lit(0)).otherwise(_source_rank()).alias("b_source"),
        F.when(later, F.lit("")).otherwise(F.substring("row_id", 1, 3)).alias("b_prefix"),
    )
    summed = ordered_sum(
        bucketed,
        ["pool", "tamano_kg"],
        MOVEMENT_BUCKET,
        [F.asc_nulls_first("at"), _source_rank(), F.col("row_id")],
        value,
        name,
        broadcast_offsets=False,
    )
    return summed.drop(*MOVEMENT_BUCKET)


def stock_running_balance(spark: SparkSession, source) -> DataFrame:
    """Stock after every movement per pool and size, in time order (``in_time_order``)."""
    t = as_tables(spark, source)
    moves = movements(t).where(F.col("tamano_kg").isin(*BAG_SIZES))
    return in_time_order(moves, "delta", "balance").select(
        "source", "row_id", "pool", "tamano_kg", "at", "delta", F.col("balance").cast("bigint").alias("balance")
    )


STOCK_RUNNING_BALANCE_SQL = f"""
WITH m AS ({STOCK_MOVEMENTS_SQL})
SELECT source, row_id, pool, tamano_kg, "at", delta,
       CAST(SUM(delta) OVER (PARTITION BY pool, tamano_kg
            ORDER BY "at" ASC NULLS FIRST, CASE source WHEN 'lot' THEN 0 WHEN 'sale' THEN 1 ELSE 2 END, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM m WHERE tamano_kg IN (1, 3, 5, 15)
"""


def _stack_moves(df: DataFrame, keys: list[str]) -> DataFrame:
    """Columns mv<size> and n<size> to rows (keys..., tamano_kg, moved, n)."""
    cells = F.array(
        *[F.struct(F.lit(s).alias("tamano_kg"), F.col(f"mv{s}").alias("moved"), F.col(f"n{s}").alias("n")) for s in BAG_SIZES]
    )
    return df.select(*keys, F.inline(cells))


def monthly_moves(t: Tables) -> DataFrame:
    """Signed bags moved per (plant month, pool, size) for sizes 1, 3, 5, 15,
    with the number of movements behind each sum.

    Each source is summed before anything meets: lots per (month, pool),
    sales per quotation and then per (delivery month, pool), shrinkage per
    (month, pool, size).  A delivery counts at 00:00 plant time of its date,
    so its month is the month of the date; undated movements are left out.
    """
    lot_month = F.trunc(F.to_date(local_time(F.col("fecha_hora_registro"))), "month")
    lots = t.produccion_lotes.where(F.col("fecha_hora_registro").isNotNull()).groupBy(
        lot_month.alias("m"), pool_of_note(F.col("observaciones")).alias("pool")
    ).agg(
        *[_sum0(F.col(f"bolsas_{s}kg")).alias(f"mv{s}") for s in BAG_SIZES],
        *[F.count(F.when(F.col(f"bolsas_{s}kg") != 0, F.lit(1))).alias(f"n{s}") for s in BAG_SIZES],
    )
    produced = _stack_moves(lots, ["m", "pool"])

    headers = _delivered_clients(t).where(F.col("fecha_entrega").isNotNull()).select(
        "id_cotizacion", F.trunc("fecha_entrega", "month").alias("m"), pool_of_client(F.col("cliente_id")).alias("pool")
    )
    sums = line_sums(t).select("id_cotizacion", *[f"qty_{s}" for s in BAG_SIZES])
    per_month = sums.join(headers, "id_cotizacion").groupBy("m", "pool").agg(
        *[(-_sum0(F.col(f"qty_{s}"))).alias(f"mv{s}") for s in BAG_SIZES],
        *[F.count(f"qty_{s}").alias(f"n{s}") for s in BAG_SIZES],
    )
    sold = _stack_moves(per_month, ["m", "pool"])

    shrunk = (
        t.mermas_registros.where(F.col("tamano_kg").isin(*BAG_SIZES) & F.col("fecha_hora").isNotNull())
        .groupBy(F.trunc(F.to_date("fecha_hora"), "month").alias("m"), pool_of_note(F.col("comentarios")).alias("pool"), "tamano_kg")
        .agg((-_sum0(F.col("cantidad_bolsas"))).alias("moved"), F.count(F.lit(1)).alias("n"))
    )
    return (
        produced.unionByName(sold)
        .unionByName(shrunk.select("m", "pool", F.col("tamano_kg").cast("int").alias("tamano_kg"), "moved", "n"))
        .groupBy("m", "pool", "tamano_kg")
        .agg(F.sum("moved").cast("bigint").alias("moved"), F.sum("n").alias("n"))
    )


def month_end_stock(spark: SparkSession, source) -> DataFrame:
    """Stock per pool and size at the end of every month, months without gaps.

    Works on monthly sums (at most 8 x months rows after the first
    aggregation); the month spine and the running total are small.
    """
    t = as_tables(spark, source)
    per_month = monthly_moves(t)
    bounds = per_month.where(F.col("n") > 0).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    cells = F.array(
        *[F.struct(F.lit(p).alias("pool"), F.lit(s).alias("tamano_kg")) for p in ("general", "consigned") for s in BAG_SIZES]
    )
    spine = (
        bounds.where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select("m", F.inline(cells))
    )
    grid = spine.join(per_month.drop("n"), ["m", "pool", "tamano_kg"], "left").withColumn(
        "moved", F.coalesce("moved", F.lit(0)).cast("bigint")
    )
    upto = Window.partitionBy("pool", "tamano_kg").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(
        month_text(F.col("m")).alias("mes"),
        "pool",
        F.col("tamano_kg").cast("int").alias("tamano_kg"),
        "moved",
        F.sum("moved").over(upto).cast("bigint").alias("stock"),
    )


MONTH_END_STOCK_SQL = f"""
WITH m AS (
  SELECT * FROM ({STOCK_MOVEMENTS_SQL}) x WHERE tamano_kg IN (1, 3, 5, 15) AND "at" IS NOT NULL
), pm AS (
  SELECT date_trunc('month', timezone('America/Mexico_City', "at"))::DATE AS m, pool, tamano_kg, SUM(delta) AS moved
  FROM m GROUP BY 1, 2, 3
), months AS (
  SELECT CAST(g AS DATE) AS m FROM (SELECT MIN(m) AS lo, MAX(m) AS hi FROM pm) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)
), spine AS (
  SELECT months.m, p.pool, s.tamano_kg
  FROM months, (VALUES ('general'), ('consigned')) p(pool), (VALUES (1), (3), (5), (15)) s(tamano_kg)
)
SELECT strftime(spine.m, '%Y-%m') AS mes, spine.pool, CAST(spine.tamano_kg AS INTEGER) AS tamano_kg,
       CAST(COALESCE(pm.moved, 0) AS BIGINT) AS moved,
       CAST(SUM(COALESCE(pm.moved, 0)) OVER (PARTITION BY spine.pool, spine.tamano_kg ORDER BY spine.m) AS BIGINT) AS stock
FROM spine LEFT JOIN pm ON pm.m = spine.m AND pm.pool = spine.pool AND pm.tamano_kg = spine.tamano_kg
"""
