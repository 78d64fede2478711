"""Where delivered bags came from, what open orders can get, and which truck takes them.

* lot_delivery_trace: the production lots behind every delivered line, for recalls.
* lot_shrinkage_fifo: the production lots behind every shrinkage record.
* open_order_promise: the stock on hand promised to open orders.
* delivery_route_capacity: orders of a day on the trucks of their municipality.

A pool and bag size can hold a large share of all lines, and so can a single
quotation.  Running totals are therefore taken in blocks, never over a whole
pool and size in one task.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time, plant_instant
from icehouse.functions.numbering import ordered_sum
from icehouse.functions.rules import BAG_SIZES, SKU_BY_SIZE, pool_of_client, sku_size, sku_weight
from icehouse.operators.quotes import line_block
from icehouse.operators.stock import STOCK_SNAPSHOT_SQL, lot_movements, sale_movements, shrinkage_movements, stock_cells
from icehouse.sources.tables import Tables, as_tables

CELL = ["pool", "tamano_kg"]

# Width, in bags, of the blocks that cut the cumulative axis for the range join.
AXIS_BLOCK_BAGS = 4096

# Quotation ids per bucket of a running total over orders.
ORDERS_PER_BUCKET = 65536


def _axis_blocks(start: Column, end: Column) -> Column:
    """Block numbers covered by the non-empty bag interval [start, end)."""
    return F.sequence(F.floor(start / AXIS_BLOCK_BAGS), F.floor((end - 1) / AXIS_BLOCK_BAGS))


def bags_by_lot(t: Tables) -> DataFrame:
    """The lots that every delivery and shrinkage record took its bags from.

    Per pool and size the n-th bag out is the n-th bag produced.  Lots fill a
    cumulative bag axis by (at, id_lote); outflows empty it by time (undated
    ones last), deliveries before shrinkage, then by id.  Returned deliveries
    and negative lots move no bags, so no bag leaves twice.  Overlaps are found
    by an equi-join on blocks of the axis, each pair in the block that holds its
    first common bag.  Bags beyond all production have a null ``id_lote``; they
    go through the same join, under negative block numbers, which hold no lots.

    Columns: source, row_id (bigint), at, pool, tamano_kg, id_lote, lot_at, bolsas.
    """
    standard = F.col("tamano_kg").isin(*BAG_SIZES)
    lots = lot_movements(t).where(standard & (F.col("delta") > 0)).withColumn("_day", F.to_date(local_time(F.col("at"))))
    produced = lots.groupBy(*CELL).agg(F.sum("delta").alias("produced"))  # at most eight rows
    lots = ordered_sum(lots, CELL, ["_day"], [F.col("at"), F.col("row_id")], "delta", "lot_end").select(
        *CELL,
        F.col("row_id").alias("id_lote"),
        F.col("at").alias("lot_at"),
        (F.col("lot_end") - F.col("delta")).alias("lot_start"),
        "lot_end",
    )

    day = F.to_date(local_time(F.col("at")))
    later = F.coalesce(F.col("at") > plant_instant(day), F.lit(False))
    is_shrinkage = (F.col("source") == "shrinkage").cast("int")
    outs = (
        sale_movements(t)
        .unionByName(shrinkage_movements(t))
        .where(standard & (F.col("delta") < 0))
        .select("source", F.col("row_id").cast("bigint").alias("row_id"), *CELL, "at", (-F.col("delta")).alias("bags"))
        .select(
            "*",
            F.coalesce(day, F.lit("9999-12-31").cast("date")).alias("_day"),
            later.cast("int").alias("_later"),
            # All deliveries of a day share its first instant: cut them by id.
            F.when(later, F.lit(0)).otherwise(is_shrinkage).alias("_source"),
            F.when(later, F.lit(0)).otherwise(line_block(F.col("row_id"))).alias("_block"),
        )
    )
    outs = ordered_sum(
        outs,
        CELL,
        ["_day", "_later", "_source", "_block"],
        [F.asc_nulls_last("at"), is_shrinkage, F.col("row_id")],
        "bags",
        "out_end",
        broadcast_offsets=False,
        null_keys=False,
    ).select("source", "row_id", "at", *CELL, (F.col("out_end") - F.col("bags")).alias("out_start"), "out_end")

    produced_bags = F.coalesce("produced", F.lit(0))
    covered_end = F.least("out_end", produced_bags)
    short_start = F.greatest("out_start", produced_bags)
    covered = F.when(covered_end > F.col("out_start"), _axis_blocks(F.col("out_start"), covered_end))
    short = F.when(F.col("out_end") > short_start, F.array(-1 - F.floor(short_start / AXIS_BLOCK_BAGS)))
    none = F.array().cast("array<bigint>")
    outs = outs.join(F.broadcast(produced), CELL, "left").select(
        "source", "row_id", "at", *CELL, "out_start", "out_end",
        F.greatest(F.col("out_end") - short_start, F.lit(0)).alias("missing"),
        F.explode(F.concat(F.coalesce(covered, none), F.coalesce(short, none))).alias("block"),
    )
    lots = lots.select(
        F.col("pool").alias("lot_pool"),
        F.col("tamano_kg").alias("lot_kg"),
        "id_lote", "lot_at", "lot_start", "lot_end",
        F.explode(_axis_blocks(F.col("lot_start"), F.col("lot_end"))).alias("lot_block"),
    )

    first = F.greatest("out_start", "lot_start")
    last = F.least("out_end", "lot_end")
    same_block = (F.col("pool") == F.col("lot_pool")) & (F.col("tamano_kg") == F.col("lot_kg")) & (F.col("block") == F.col("lot_block"))
    overlap = (last > first) & (F.floor(first / AXIS_BLOCK_BAGS) == F.col("block"))
    is_short = F.col("block") < 0
    return (
        outs.join(lots, same_block & overlap, "left")
        .where(is_short | F.col("lot_end").isNotNull())
        .select(
            "source", "row_id", "at", *CELL, "id_lote", "lot_at",
            F.when(is_short, F.col("missing")).otherwise(last - first).cast("bigint").alias("bolsas"),
        )
    )


def lot_delivery_trace(spark: SparkSession, source) -> DataFrame:
    """Lots behind every delivered line: whom to call when a lot is faulty.

    One row per line and lot with the bags taken; see ``bags_by_lot``.
    """
    t = as_tables(spark, source)
    sold = bags_by_lot(t).where(F.col("source") == "sale").withColumnRenamed("row_id", "id_detalle")
    lines = t.detalle_cotizacion.select("id_detalle", "id_cotizacion")
    clients = t.cotizaciones.select("id_cotizacion", "cliente_id")
    return (
        sold.join(lines.join(clients, "id_cotizacion"), "id_detalle")
        .select("id_detalle", "id_lote", "id_cotizacion", "cliente_id", *CELL, "bolsas")
    )


def lot_shrinkage_fifo(spark: SparkSession, source) -> DataFrame:
    """Lots behind every shrinkage record, with the lot's age in plant days."""
    t = as_tables(spark, source)
    return bags_by_lot(t).where(F.col("source") == "shrinkage").select(
        F.col("row_id").alias("id_merma"),
        "id_lote",
        *CELL,
        "bolsas",
        F.datediff(F.to_date(local_time(F.col("at"))), F.to_date(local_time(F.col("lot_at")))).alias("edad_dias"),
    )


# ---------------------------------------------------------------- open orders


def sum_by_due_date(lines: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the running sum of ``value`` over order lines within ``group``.

    Lines go by fecha_entrega (nulls last), id_cotizacion, id_detalle.  They are
    summed per quotation and block of lines before the running total, so neither
    a busy pool nor a standing order fills one task.
    """
    lines = lines.withColumn("_block", line_block(F.col("id_detalle")))
    block = [*group, "id_cotizacion", "_block"]
    blocks = lines.groupBy(*block).agg(F.sum(value).alias("_sum"), F.first("fecha_entrega").alias("_fecha"))
    blocks = blocks.select(
        "*",
        F.coalesce("_fecha", F.lit("9999-12-31").cast("date")).alias("_due"),
        F.floor(F.col("id_cotizacion") / ORDERS_PER_BUCKET).alias("_bucket"),
    )
    order = [F.col("id_cotizacion"), F.col("_block")]
    blocks = ordered_sum(blocks, group, ["_due", "_bucket"], order, "_sum", "_end", broadcast_offsets=False)
    earlier = blocks.select(*block, (F.col("_end") - F.col("_sum")).alias("_earlier"))
    within = Window.partitionBy(*block).orderBy("id_detalle").rowsBetween(Window.unboundedPreceding, 0)
    summed = lines.withColumn("_within", F.sum(value).over(within)).join(earlier, block)
    return summed.withColumn(name, F.col("_earlier") + F.col("_within")).drop("_earlier", "_within", "_block")


def open_order_promise(spark: SparkSession, source) -> DataFrame:
    """Current stock promised to open orders, earliest delivery first.

    Each line gets what it asks for or what is left of its pool and size;
    ``missing`` bags still have to be produced.  A negative stock promises
    nothing.
    """
    t = as_tables(spark, source)
    orders = t.cotizaciones.where(
        (F.col("tipo") == "Pedido") & F.col("cliente_id").isNotNull() & ~F.col("estatus").eqNullSafe("Entregado")
    ).select("id_cotizacion", "fecha_entrega", pool_of_client(F.col("cliente_id")).alias("pool"))
    lines = (
        t.detalle_cotizacion.where(F.col("id_producto").isin(*SKU_BY_SIZE.values()) & (F.col("cantidad") > 0))
        .select("id_detalle", "id_cotizacion", sku_size(F.col("id_producto")).cast("int").alias("tamano_kg"), "cantidad")
        .join(orders, "id_cotizacion")
    )

    stock = stock_cells(t).select(*CELL, F.greatest("stock", F.lit(0)).alias("_stock"))  # eight rows
    left = F.col("_stock") - F.col("_upto") + F.col("cantidad")
    promised = F.greatest(F.lit(0), F.least(F.col("cantidad"), left)).cast("bigint")
    return (
        sum_by_due_date(lines, CELL, "cantidad", "_upto")
        .join(F.broadcast(stock), CELL)
        .select("id_detalle", "id_cotizacion", "fecha_entrega", *CELL, "cantidad", promised.alias("promised"))
        .withColumn("missing", F.col("cantidad") - F.col("promised"))
    )


OPEN_ORDER_PROMISE_SQL = f"""
WITH l AS (
  SELECT d.id_detalle, d.id_cotizacion, c.fecha_entrega,
         CASE WHEN c.cliente_id = 'ICE000' THEN 'consigned' ELSE 'general' END AS pool,
         CAST(CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3 WHEN 'BR5KG' THEN 5 ELSE 15 END AS INTEGER) AS tamano_kg,
         d.cantidad
  FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.cliente_id IS NOT NULL AND c.estatus IS DISTINCT FROM 'Entregado'
    AND d.id_producto IN ('BR1KG', 'BR3KG', 'BR5KG', 'BR15KG') AND d.cantidad > 0
), r AS (
  SELECT *, SUM(cantidad) OVER (PARTITION BY pool, tamano_kg ORDER BY fecha_entrega NULLS LAST, id_cotizacion, id_detalle
                                ROWS UNBOUNDED PRECEDING) - cantidad AS earlier
  FROM l
), p AS (
  SELECT r.*, GREATEST(0, LEAST(cantidad, GREATEST(stock, 0) - earlier)) AS promised
  FROM r JOIN ({STOCK_SNAPSHOT_SQL}) s USING (pool, tamano_kg)
)
SELECT id_detalle, id_cotizacion, fecha_entrega, pool, tamano_kg, cantidad,
       CAST(promised AS BIGINT) AS promised, CAST(cantidad - promised AS BIGINT) AS missing
FROM p
"""


# ---------------------------------------------------------------- trucks


def _load_trucks(key, orders: pd.DataFrame, trucks: pd.DataFrame) -> pd.DataFrame:
    """Put the orders of one day and municipality on trucks, lightest order first.

    Every order goes to the truck with the least room that still takes it.  Once an
    order fits nowhere, no later one does either, because they weigh at least as much.
    """
    free = sorted(zip(trucks["capacidad_kg"], trucks["id_vehiculo"]))
    orders = orders.sort_values(["kg", "id_cotizacion"])
    chosen = []
    for kg in orders["kg"]:
        at = bisect.bisect_left(free, (kg,))
        if at == len(free):
            break
        room, truck = free.pop(at)
        chosen.append(truck)
        bisect.insort(free, (room - kg, truck))
    return pd.DataFrame({"id_cotizacion": orders["id_cotizacion"].iloc[: len(chosen)], "id_vehiculo": chosen})


def delivery_route_capacity(spark: SparkSession, source) -> DataFrame:
    """The truck that carries each order on its delivery day, null if none can.

    Orders ride whole, on trucks of the client's municipality.  Light orders are
    loaded first, which serves the most clients; an order is left behind only if
    no truck of its municipality has room for it.  Orders whose running weight
    exceeds the fleet's capacity cannot ride, so a task loads at most as many
    orders as its trucks carry kilograms, however many orders a day has.
    """
    t = as_tables(spark, source)
    weight = F.col("cantidad").cast("bigint") * sku_weight(F.col("id_producto"))
    orders = t.cotizaciones.where((F.col("tipo") == "Pedido") & F.col("fecha_entrega").isNotNull()).select(
        "id_cotizacion", "fecha_entrega", "cliente_id"
    )
    loads = (
        orders.join(t.detalle_cotizacion.groupBy("id_cotizacion").agg(F.sum(weight).alias("kg")), "id_cotizacion")
        .where(F.col("kg") > 0)
        .join(t.clientes.select(F.col("id_cliente").alias("cliente_id"), "municipio"), "cliente_id")
        .select("id_cotizacion", "fecha_entrega", "municipio", F.col("kg").cast("bigint").alias("kg"))
    )
    trucks = t.vehiculos.where((F.col("capacidad_kg") > 0) & F.col("municipio").isNotNull())
    fleet = trucks.groupBy("municipio").agg(F.sum("capacidad_kg").alias("_fleet"), F.max("capacidad_kg").alias("_largest"))
    day = ["fecha_entrega", "municipio"]
    possible = loads.join(fleet, "municipio").where("kg <= _largest").withColumn(
        "_bucket", F.floor(F.col("id_cotizacion") / ORDERS_PER_BUCKET)
    )
    running = ordered_sum(possible, day, ["kg", "_bucket"], [F.col("id_cotizacion")], "kg", "_upto", broadcast_offsets=False)
    candidates = running.where("_upto <= _fleet").select("id_cotizacion", *day, "kg")
    # toDF gives the truck side column ids of its own, which cogroup needs.
    day_trucks = candidates.select(*day).distinct().join(trucks, "municipio").select(*day, "id_vehiculo", "capacidad_kg")
    day_trucks = day_trucks.toDF(*day_trucks.columns)
    loaded = (
        candidates.groupBy(*day)
        .cogroup(day_trucks.groupBy(*day))
        .applyInPandas(_load_trucks, "id_cotizacion bigint, id_vehiculo bigint")
    )
    return loads.join(loaded, "id_cotizacion", "left")
