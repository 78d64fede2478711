"""Planning views for dispatch and sales follow-up.

* delivery_load_by_zone: what has to leave the plant per delivery day and
  municipality, for route planning.
* stock_cover_days: how many days of recent demand the current stock of each
  pool and size covers.
* client_churn: clients whose silence since the last delivery is long
  compared with their own usual gap between deliveries.
* lot_age_stock: the stock on hand split by the age of the lots it comes
  from, first in, first out, for rotating old ice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import month_bounds
from icehouse.functions.rules import BAG_SIZES, pool_of_client
from icehouse.operators.sales import delivered_headers, line_sums
from icehouse.operators.stock import stock_cells
from icehouse.params import DEFAULT_AS_OF, DEFAULT_MONTH
from icehouse.sources.tables import as_tables


def delivery_load_by_zone(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Orders, bags and kilograms per delivery day of ``month`` and client municipality.

    Orders are headers with tipo 'Pedido' (any status) and a delivery date in
    the month; lines are summed per order first, the municipality comes from
    the client (null when the client is unknown or has none).
    """
    t = as_tables(spark, source)
    start, end = month_bounds(month)
    orders = t.cotizaciones.where(
        (F.col("tipo") == F.lit("Pedido"))
        & (F.col("fecha_entrega") >= F.lit(start))
        & (F.col("fecha_entrega") < F.lit(end))
    ).select("id_cotizacion", "cliente_id", "fecha_entrega")
    zones = t.clientes.select(F.col("id_cliente").alias("cliente_id"), "municipio")
    sums = line_sums(t, orders).select("id_cotizacion", "bolsas", "kg")
    return (
        orders.join(sums, "id_cotizacion", "left")
        .join(zones, "cliente_id", "left")
        .groupBy(F.col("fecha_entrega").alias("dia"), "municipio")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("bolsas"), F.lit(0)).cast("bigint").alias("bolsas"),
            F.coalesce(F.sum("kg"), F.lit(0)).cast("bigint").alias("kg"),
        )
    )


DELIVERY_LOAD_BY_ZONE_SQL = """
WITH s AS (
  SELECT id_cotizacion, SUM(cantidad) AS bolsas,
         SUM(CAST(cantidad AS BIGINT) * CASE id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3
             WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END) AS kg
  FROM detalle_cotizacion GROUP BY 1
)
SELECT c.fecha_entrega AS dia, k.municipio, COUNT(*) AS orders,
       CAST(COALESCE(SUM(s.bolsas), 0) AS BIGINT) AS bolsas, CAST(COALESCE(SUM(s.kg), 0) AS BIGINT) AS kg
FROM cotizaciones c LEFT JOIN s ON s.id_cotizacion = c.id_cotizacion
LEFT JOIN clientes k ON k.id_cliente = c.cliente_id
WHERE c.tipo = 'Pedido' AND c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'
GROUP BY 1, 2
"""


def stock_cover_days(
    spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 28
) -> DataFrame:
    """Days of demand the current stock covers, per pool and bag size.

    Demand is the mean of delivered bags per day over the ``window_days``
    days before ``as_of`` (delivered orders with a client, as in the stock
    ledger).  cover_days is stock / demand, null when there was no demand.
    """
    t = as_tables(spark, source)
    start = as_of - dt.timedelta(days=window_days)
    headers = delivered_headers(t).where(
        F.col("cliente_id").isNotNull()
        & (F.col("fecha_entrega") >= F.lit(start))
        & (F.col("fecha_entrega") < F.lit(as_of))
    ).select("id_cotizacion", pool_of_client(F.col("cliente_id")).alias("pool"))
    per_pool = (
        line_sums(t, headers)
        .join(headers, "id_cotizacion")
        .groupBy("pool")
        .agg(*[F.coalesce(F.sum(f"qty_{s}"), F.lit(0)).alias(f"q{s}") for s in BAG_SIZES])
    )
    pairs = ", ".join(f"{s}, q{s}" for s in BAG_SIZES)
    demand = per_pool.selectExpr("pool", f"stack({len(BAG_SIZES)}, {pairs}) AS (tamano_kg, bags)").select(
        "pool", F.col("tamano_kg").cast("int").alias("tamano_kg"), (F.col("bags") / F.lit(window_days)).alias("per_day")
    )
    cells = stock_cells(t).select("pool", "tamano_kg", "stock")
    joined = cells.join(demand, ["pool", "tamano_kg"], "left")
    per_day = F.coalesce(F.col("per_day"), F.lit(0.0))
    return joined.select(
        "pool",
        "tamano_kg",
        "stock",
        F.round(per_day, 4).alias("bolsas_dia"),
        F.when(per_day > 0, F.round(F.col("stock") / per_day, 2)).alias("cover_days"),
    )


def _stock_cover_sql() -> str:
    from icehouse.operators.stock import STOCK_SNAPSHOT_SQL

    return f"""
WITH snap AS ({STOCK_SNAPSHOT_SQL}),
d AS (
  SELECT CASE WHEN c.cliente_id = 'ICE000' THEN 'consigned' ELSE 'general' END AS pool,
         CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3 WHEN 'BR5KG' THEN 5 ELSE 15 END AS tamano_kg,
         SUM(d.cantidad) AS bags
  FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.cliente_id IS NOT NULL
    AND d.id_producto IN ('BR1KG', 'BR3KG', 'BR5KG', 'BR15KG')
    AND c.fecha_entrega >= DATE '$as_of' - INTERVAL 28 DAY AND c.fecha_entrega < DATE '$as_of'
  GROUP BY 1, 2
)
SELECT snap.pool, snap.tamano_kg, snap.stock, round(COALESCE(d.bags, 0) / 28.0, 4) AS bolsas_dia,
       CASE WHEN COALESCE(d.bags, 0) > 0 THEN round(snap.stock / (d.bags / 28.0), 2) END AS cover_days
FROM snap LEFT JOIN d ON d.pool = snap.pool AND d.tamano_kg = snap.tamano_kg
"""


STOCK_COVER_DAYS_SQL = _stock_cover_sql()


def client_churn(spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF, factor: float = 3.0) -> DataFrame:
    """Clients silent for more than ``factor`` times their median gap between deliveries.

    Delivery days of a client are made distinct first, so a client's rows
    are bounded by the calendar (one per day) before the gap window runs.
    Only clients with at least three delivery days up to ``as_of`` are
    judged.  median_gap is the lower median of the gaps in days.
    """
    t = as_tables(spark, source)
    days = (
        delivered_headers(t)
        .where(F.col("cliente_id").isNotNull() & (F.col("fecha_entrega") <= F.lit(as_of)))
        .select("cliente_id", F.col("fecha_entrega").alias("dia"))
        .distinct()
    )
    by_day = Window.partitionBy("cliente_id").orderBy("dia")
    gaps = days.select("cliente_id", "dia", F.datediff("dia", F.lag("dia").over(by_day)).alias("gap"))
    ranked = gaps.where(F.col("gap").isNotNull()).select(
        "cliente_id",
        "gap",
        F.row_number().over(Window.partitionBy("cliente_id").orderBy("gap")).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("cliente_id")).alias("n_gaps"),
    )
    medians = ranked.where(F.col("pos") == F.ceil(F.col("n_gaps") / 2)).select(
        "cliente_id", F.col("gap").alias("median_gap"), "n_gaps"
    )
    last = days.groupBy("cliente_id").agg(F.max("dia").alias("last_delivery"))
    judged = medians.where(F.col("n_gaps") >= 2).join(last, "cliente_id")
    silence = F.datediff(F.lit(as_of), F.col("last_delivery"))
    return judged.where(silence > F.lit(factor) * F.col("median_gap")).select(
        F.col("cliente_id").alias("id_cliente"),
        "last_delivery",
        silence.cast("int").alias("days_silent"),
        F.col("median_gap").cast("int").alias("median_gap"),
    )


CLIENT_CHURN_SQL = """
WITH d AS (
  SELECT DISTINCT cliente_id, fecha_entrega AS dia FROM cotizaciones
  WHERE tipo = 'Pedido' AND estatus = 'Entregado' AND cliente_id IS NOT NULL AND fecha_entrega <= DATE '$as_of'
), g AS (
  SELECT cliente_id, dia - lag(dia) OVER (PARTITION BY cliente_id ORDER BY dia) AS gap FROM d
), r AS (
  SELECT cliente_id, gap, row_number() OVER (PARTITION BY cliente_id ORDER BY gap) AS pos,
         COUNT(*) OVER (PARTITION BY cliente_id) AS n FROM g WHERE gap IS NOT NULL
), m AS (SELECT cliente_id, gap AS median_gap, n FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)),
l AS (SELECT cliente_id, MAX(dia) AS last_delivery FROM d GROUP BY 1)
SELECT m.cliente_id AS id_cliente, l.last_delivery, CAST(DATE '$as_of' - l.last_delivery AS INTEGER) AS days_silent,
       CAST(m.median_gap AS INTEGER) AS median_gap
FROM m JOIN l ON l.cliente_id = m.cliente_id
WHERE m.n >= 2 AND (DATE '$as_of' - l.last_delivery) > 3.0 * m.median_gap
"""


AGE_BANDS = ((0, 1, "0-1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, None, "8+"))


def lot_age_stock(spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bags still on hand per pool, size and lot age band, first in, first out.

    All deliveries and shrinkage of a cell up to the end of ``as_of`` (plant
    time) are taken from its oldest lots first: a lot still holds
    min(bags, produced up to and including it - total out) when positive.
    Lots are ordered by time and id; the running total of produced bags is
    computed per (cell, plant day) with offsets from a table of day totals,
    so a busy cell is spread over many tasks.  Age is as_of minus the lot's
    plant-local date, in bands 0-1, 2-3, 4-7 and 8+ days.
    """
    from icehouse.functions.calendar import day_bounds_utc, local_time
    from icehouse.functions.numbering import ordered_sum
    from icehouse.operators.stock import lot_movements, sale_movements, shrinkage_movements

    t = as_tables(spark, source)
    _, end = day_bounds_utc(as_of)
    lots = lot_movements(t).where(F.col("at") < F.lit(end)).withColumn("dia", F.to_date(local_time(F.col("at"))))
    out = (
        sale_movements(t)
        .unionByName(shrinkage_movements(t))
        .where(F.col("at") < F.lit(end))
        .groupBy("pool", "tamano_kg")
        .agg((-F.sum("delta")).alias("out_bags"))
    )
    cell = ["pool", "tamano_kg"]
    running = ordered_sum(lots, cell, ["dia"], [F.col("at"), F.col("row_id")], "delta", "upto").join(out, cell, "left")
    gone = F.coalesce(F.col("out_bags"), F.lit(0))
    left = F.least(F.col("delta"), F.col("upto") - gone)
    age = F.datediff(F.lit(as_of), F.col("dia"))
    band = F
    for lo, hi, label in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        band = band.when(cond, F.lit(label))
    return (
        running.where(left > 0)
        .groupBy("pool", "tamano_kg", band.alias("edad_dias"))
        .agg(F.sum(left).cast("bigint").alias("bolsas"), F.count(F.lit(1)).alias("lots"))
    )


def _lot_age_sql() -> str:
    from icehouse.operators.stock import STOCK_MOVEMENTS_SQL

    return f"""
WITH m AS ({STOCK_MOVEMENTS_SQL}),
lim AS (SELECT timezone('America/Mexico_City', CAST(DATE '$as_of' + 1 AS TIMESTAMP)) AS t),
l AS (
  SELECT m.*, CAST(timezone('America/Mexico_City', "at") AS DATE) AS dia,
         SUM(delta) OVER (PARTITION BY pool, tamano_kg ORDER BY "at", row_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM m, lim WHERE source = 'lot' AND "at" < lim.t
),
o AS (
  SELECT pool, tamano_kg, -SUM(delta) AS out_bags FROM m, lim
  WHERE source <> 'lot' AND "at" < lim.t GROUP BY 1, 2
),
r AS (
  SELECT l.*, least(l.delta, l.upto - COALESCE(o.out_bags, 0)) AS left_bags,
         DATE '$as_of' - l.dia AS age
  FROM l LEFT JOIN o ON o.pool = l.pool AND o.tamano_kg = l.tamano_kg
)
SELECT pool, tamano_kg,
       CASE WHEN age BETWEEN 0 AND 1 THEN '0-1' WHEN age BETWEEN 2 AND 3 THEN '2-3'
            WHEN age BETWEEN 4 AND 7 THEN '4-7' WHEN age >= 8 THEN '8+' END AS edad_dias,
       CAST(SUM(left_bags) AS BIGINT) AS bolsas, COUNT(*) AS lots
FROM r WHERE left_bags > 0 GROUP BY 1, 2, 3
"""


LOT_AGE_STOCK_SQL = _lot_age_sql()
