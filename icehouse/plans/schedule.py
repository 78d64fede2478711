"""The plant's production plan for open orders that stock cannot serve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.operators.dispatch import CELL, OPEN_ORDER_PROMISE_SQL, open_order_promise, sum_by_due_date
from icehouse.params import DEFAULT_AS_OF
from icehouse.session import new_output_dir
from icehouse.sources.tables import as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

# Kilograms that the plant makes in a day.
DEFAULT_CAPACITY = 6000


def production_schedule(
    spark: SparkSession,
    source,
    inicio: dt.date = DEFAULT_AS_OF,
    capacity: int = DEFAULT_CAPACITY,
    out_dir: str | None = None,
) -> DataFrame:
    """The day on which every open order line that lacks bags will be ready.

    From ``inicio`` on the plant makes the missing bags of ``open_order_promise``,
    ``capacity`` kilograms a day, in the order in which they are due.  Writes the
    lines to ``<out_dir>/pedidos_por_producir`` and the bags to finish per day,
    pool and size to ``<out_dir>/plan_produccion``; returns the lines as read back.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be above 0, got {capacity}")
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "production_schedule")
    finished = published_table(spark, out, "pedidos_por_producir")
    if finished is not None:
        return finished.drop("upto_kg")
    lacking = open_order_promise(spark, t).where("missing > 0").withColumn("kg", F.expr("missing * tamano_kg"))
    listo = F.date_add(F.lit(inicio), F.expr(f"cast((upto_kg - 1) div {capacity} AS int)"))
    lines = sum_by_due_date(lacking, [], "kg", "upto_kg").withColumn("listo", listo)
    written = write_table(
        lines.select(
            "id_detalle", "id_cotizacion", "fecha_entrega", *CELL, "missing", "kg", "listo",
            F.greatest(F.datediff("listo", "fecha_entrega"), F.when(F.col("fecha_entrega").isNotNull(), 0)).alias("days_late"),
            "upto_kg",
        ),
        f"{out}/pedidos_por_producir",
    )
    # A line's bags are finished one after another; by the end of a day those
    # whose last kilogram the plant has made by then.
    days = written.withColumn("day", F.explode(F.expr(f"sequence((upto_kg - kg) div {capacity}, (upto_kg - 1) div {capacity})")))
    made = "least(missing, greatest(0L, ((day + {0}) * {1} - upto_kg + kg) div tamano_kg))"
    plan = days.withColumn("bolsas", F.expr(f"{made.format(1, capacity)} - {made.format(0, capacity)}"))
    dia = F.date_add(F.lit(inicio), F.col("day").cast("int")).alias("dia")
    write_table(plan.groupBy(dia, *CELL).agg(F.sum("bolsas").alias("bolsas")).where("bolsas > 0"), f"{out}/plan_produccion")
    publish_run(spark, out)
    return written.drop("upto_kg")


PRODUCTION_SCHEDULE_SQL = f"""
WITH p AS ({OPEN_ORDER_PROMISE_SQL}),
k AS (
  SELECT *, missing * tamano_kg AS kg,
         SUM(missing * tamano_kg) OVER (ORDER BY fecha_entrega NULLS LAST, id_cotizacion, id_detalle ROWS UNBOUNDED PRECEDING) AS upto
  FROM p WHERE missing > 0
), d AS (SELECT *, DATE '$inicio' + CAST(CEIL(upto / $capacity) - 1 AS INTEGER) AS listo FROM k)
SELECT id_detalle, id_cotizacion, fecha_entrega, pool, tamano_kg, missing, CAST(kg AS BIGINT) AS kg, listo,
       CASE WHEN fecha_entrega IS NOT NULL THEN GREATEST(0, listo - fecha_entrega) END AS days_late
FROM d
"""
