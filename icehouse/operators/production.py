"""Production and shrinkage queries.

Lots are stamped as instants; their day, hour and month are the plant's
(America/Mexico_City).  Day and month filters are turned into half-open UTC
ranges on ``fecha_hora_registro`` so Parquet row groups are pruned.
Shrinkage records carry a plant wall-clock time and are filtered on it as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import (
    day_bounds_utc,
    local_time,
    month_bounds,
    month_bounds_utc,
    month_text,
)
from icehouse.functions.rules import BAG_SIZES, pool_of_note, shift_of_hour
from icehouse.params import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_SCOPE, check_scope
from icehouse.sources.tables import Tables, as_tables

MONEY = "decimal(22,2)"
POOLS = ("general", "consigned")


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def lots_in_month(t: Tables, month: str) -> DataFrame:
    start, end = month_bounds_utc(month)
    ts = F.col("fecha_hora_registro")
    return t.produccion_lotes.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def lots_on_day(t: Tables, day: dt.date) -> DataFrame:
    start, end = day_bounds_utc(day)
    ts = F.col("fecha_hora_registro")
    return t.produccion_lotes.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def shrinkage_in_month(t: Tables, month: str) -> DataFrame:
    start, end = month_bounds(month)
    ts = F.col("fecha_hora")
    return t.mermas_registros.where(
        (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    )


def pool_size_spine(spark: SparkSession) -> DataFrame:
    """The eight (pool, tamano_kg) cells of the stock grid."""
    cells = F.array(*[F.struct(F.lit(p).alias("pool"), F.lit(s).alias("tamano_kg")) for p in POOLS for s in BAG_SIZES])
    return spark.range(1).select(F.inline(cells))


def _stack_sizes(df: DataFrame, prefix: str, value: str, keys: list[str]) -> DataFrame:
    """Turn columns <prefix><size> into rows (keys..., tamano_kg, value)."""
    pairs = ", ".join(f"{s}, `{prefix}{s}`" for s in BAG_SIZES)
    return df.selectExpr(*keys, f"stack({len(BAG_SIZES)}, {pairs}) AS (tamano_kg, {value})").withColumn(
        "tamano_kg", F.col("tamano_kg").cast("int")
    )


# ---------------------------------------------------------------- daily figures


def daily_production(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Kilograms produced on each plant-local day of ``month`` that has lots."""
    t = as_tables(spark, source)
    return (
        lots_in_month(t, month)
        .groupBy(F.dayofmonth(local_time(F.col("fecha_hora_registro"))).alias("dia"))
        .agg(_sum0(F.col("total_kg")).cast("bigint").alias("kg"))
    )


DAILY_PRODUCTION_SQL = """
SELECT CAST(day(timezone('America/Mexico_City', fecha_hora_registro)) AS INTEGER) AS dia,
       CAST(COALESCE(SUM(total_kg), 0) AS BIGINT) AS kg
FROM produccion_lotes
WHERE strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') = '$month'
GROUP BY 1
"""


def production_vs_deliveries(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Produced and delivered kilograms for every calendar day of ``month``, zero filled."""
    from icehouse.operators.sales import daily_deliveries

    t = as_tables(spark, source)
    start, _ = month_bounds(month)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.dayofmonth(F.last_day(F.lit(start))))).alias("dia")
    )
    produced = daily_production(spark, t, month).withColumnRenamed("kg", "prod")
    delivered = daily_deliveries(spark, t, month).withColumnRenamed("kg", "entr")
    wide = days.join(produced, "dia", "left").join(delivered, "dia", "left")
    return wide.select(
        "dia",
        F.inline(
            F.array(
                F.struct(F.lit("Producción (kg)").alias("tipo"), F.coalesce("prod", F.lit(0)).cast("bigint").alias("kilogramos")),
                F.struct(F.lit("Entregas (kg)").alias("tipo"), F.coalesce("entr", F.lit(0)).cast("bigint").alias("kilogramos")),
            )
        ),
    )


PRODUCTION_VS_DELIVERIES_SQL = """
WITH days AS (
  SELECT CAST(d AS INTEGER) AS dia
  FROM range(1, day(last_day(DATE '$month_start')) + 1) t(d)
), p AS (
  SELECT day(timezone('America/Mexico_City', fecha_hora_registro)) AS dia, COALESCE(SUM(total_kg), 0) AS kg
  FROM produccion_lotes
  WHERE strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') = '$month'
  GROUP BY 1
), e AS (
  SELECT day(c.fecha_entrega) AS dia,
         COALESCE(SUM(CAST(d.cantidad AS BIGINT) * CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3
              WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END), 0) AS kg
  FROM detalle_cotizacion d JOIN cotizaciones c ON d.id_cotizacion = c.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado'
    AND c.fecha_entrega >= DATE '$month_start' AND c.fecha_entrega < DATE '$month_end'
  GROUP BY 1
)
SELECT days.dia, 'Producción (kg)' AS tipo, CAST(COALESCE(p.kg, 0) AS BIGINT) AS kilogramos
FROM days LEFT JOIN p ON p.dia = days.dia
UNION ALL
SELECT days.dia, 'Entregas (kg)', CAST(COALESCE(e.kg, 0) AS BIGINT)
FROM days LEFT JOIN e ON e.dia = days.dia
"""


def production_by_pool_size(
    spark: SparkSession, source, scope: str = DEFAULT_SCOPE, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Bags produced per inventory pool and bag size (always eight rows)."""
    t = as_tables(spark, source)
    lots = t.produccion_lotes if check_scope(scope) == "overall" else lots_in_month(t, month)
    per_pool = lots.groupBy(pool_of_note(F.col("observaciones")).alias("pool")).agg(
        *[_sum0(F.col(f"bolsas_{s}kg")).alias(f"b{s}") for s in BAG_SIZES]
    )
    long = _stack_sizes(per_pool, "b", "bolsas", ["pool"])
    return pool_size_spine(spark).join(long, ["pool", "tamano_kg"], "left").select(
        "pool", "tamano_kg", F.coalesce("bolsas", F.lit(0)).cast("bigint").alias("bolsas")
    )


PRODUCTION_BY_POOL_SIZE_SQL = """
WITH spine AS (
  SELECT * FROM (VALUES ('general'), ('consigned')) p(pool), (VALUES (1), (3), (5), (15)) s(tamano_kg)
), l AS (
  SELECT CASE WHEN COALESCE(observaciones, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool,
         bolsas_1kg, bolsas_3kg, bolsas_5kg, bolsas_15kg
  FROM produccion_lotes
  WHERE '$scope' = 'overall'
     OR strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') = '$month'
), g AS (
  SELECT pool, 1 AS tamano_kg, SUM(bolsas_1kg) AS b FROM l GROUP BY pool
  UNION ALL SELECT pool, 3, SUM(bolsas_3kg) FROM l GROUP BY pool
  UNION ALL SELECT pool, 5, SUM(bolsas_5kg) FROM l GROUP BY pool
  UNION ALL SELECT pool, 15, SUM(bolsas_15kg) FROM l GROUP BY pool
)
SELECT spine.pool, CAST(spine.tamano_kg AS INTEGER) AS tamano_kg, CAST(COALESCE(g.b, 0) AS BIGINT) AS bolsas
FROM spine LEFT JOIN g ON g.pool = spine.pool AND g.tamano_kg = spine.tamano_kg
"""


def shift_production(spark: SparkSession, source) -> DataFrame:
    """Lots and kilograms per plant-local month and shift (shift from the hour)."""
    t = as_tables(spark, source)
    local = local_time(F.col("fecha_hora_registro"))
    return t.produccion_lotes.groupBy(
        month_text(local).alias("mes"), shift_of_hour(F.hour(local)).alias("turno")
    ).agg(F.count(F.lit(1)).alias("lots"), _sum0(F.col("total_kg")).cast("bigint").alias("kg"))


SHIFT_PRODUCTION_SQL = """
SELECT strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') AS mes,
       CASE WHEN hour(timezone('America/Mexico_City', fecha_hora_registro)) BETWEEN 6 AND 13 THEN 'M'
            WHEN hour(timezone('America/Mexico_City', fecha_hora_registro)) BETWEEN 14 AND 21 THEN 'V'
            ELSE 'N' END AS turno,
       COUNT(*) AS lots, CAST(COALESCE(SUM(total_kg), 0) AS BIGINT) AS kg
FROM produccion_lotes GROUP BY 1, 2
"""


def freeze_time_by_shift(spark: SparkSession, source) -> DataFrame:
    """Freezing and defrost time statistics per plant-local month and recorded shift."""
    t = as_tables(spark, source)
    freeze, defrost = F.col("tiempo_congelacion_s"), F.col("tiempo_defrost_s")
    return t.produccion_lotes.groupBy(
        month_text(local_time(F.col("fecha_hora_registro"))).alias("mes"), F.col("turno")
    ).agg(
        F.count(F.lit(1)).alias("lots"),
        F.count(F.when(freeze == 0, F.lit(1))).alias("zero_freeze"),
        F.avg(F.when(freeze > 0, freeze)).alias("avg_freeze_s"),
        F.avg(F.when(defrost > 0, defrost)).alias("avg_defrost_s"),
        F.max(freeze).alias("max_freeze_s"),
    )


FREEZE_TIME_BY_SHIFT_SQL = """
SELECT strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') AS mes, turno,
       COUNT(*) AS lots, COUNT(*) FILTER (WHERE tiempo_congelacion_s = 0) AS zero_freeze,
       AVG(tiempo_congelacion_s) FILTER (WHERE tiempo_congelacion_s > 0) AS avg_freeze_s,
       AVG(tiempo_defrost_s) FILTER (WHERE tiempo_defrost_s > 0) AS avg_defrost_s,
       MAX(tiempo_congelacion_s) AS max_freeze_s
FROM produccion_lotes GROUP BY 1, 2
"""

# ---------------------------------------------------------------- day listing


_LOT_COLUMNS = [
    "id_lote",
    "fecha_hora_registro",
    "turno",
    "bolsas_1kg",
    "bolsas_3kg",
    "bolsas_5kg",
    "bolsas_15kg",
    "total_kg",
    "tiempo_congelacion_s",
    "tiempo_defrost_s",
    "observaciones",
]


def lots_of_day(spark: SparkSession, source, dia: dt.date = DEFAULT_DAY) -> DataFrame:
    """Lots registered on one plant-local day, newest lot id first."""
    t = as_tables(spark, source)
    return lots_on_day(t, dia).select(*_LOT_COLUMNS).orderBy(F.desc("id_lote"))


LOTS_OF_DAY_SQL = """
SELECT id_lote, fecha_hora_registro, turno, bolsas_1kg, bolsas_3kg, bolsas_5kg, bolsas_15kg, total_kg,
       tiempo_congelacion_s, tiempo_defrost_s, observaciones
FROM produccion_lotes
WHERE CAST(timezone('America/Mexico_City', fecha_hora_registro) AS DATE) = DATE '$day'
ORDER BY id_lote DESC
"""


def lots_of_day_totals(spark: SparkSession, source, dia: dt.date = DEFAULT_DAY) -> DataFrame:
    """The day's lots plus a totals row (always present, zeros on an empty day)."""
    t = as_tables(spark, source)
    lots = lots_on_day(t, dia)
    cols = [f"bolsas_{s}kg" for s in BAG_SIZES] + ["total_kg"]
    rows = lots.select("id_lote", F.lit(False).alias("is_total"), *[F.col(c).cast("bigint").alias(c) for c in cols])
    totals = lots.agg(
        F.lit(None).cast("string").alias("id_lote"),
        F.lit(True).alias("is_total"),
        *[_sum0(F.col(c)).cast("bigint").alias(c) for c in cols],
    )
    return rows.unionByName(totals)


LOTS_OF_DAY_TOTALS_SQL = """
WITH l AS (
  SELECT * FROM produccion_lotes
  WHERE CAST(timezone('America/Mexico_City', fecha_hora_registro) AS DATE) = DATE '$day'
)
SELECT id_lote, false AS is_total, CAST(bolsas_1kg AS BIGINT) AS bolsas_1kg, CAST(bolsas_3kg AS BIGINT) AS bolsas_3kg,
       CAST(bolsas_5kg AS BIGINT) AS bolsas_5kg, CAST(bolsas_15kg AS BIGINT) AS bolsas_15kg,
       CAST(total_kg AS BIGINT) AS total_kg
FROM l
UNION ALL
SELECT NULL, true, CAST(COALESCE(SUM(bolsas_1kg), 0) AS BIGINT), CAST(COALESCE(SUM(bolsas_3kg), 0) AS BIGINT),
       CAST(COALESCE(SUM(bolsas_5kg), 0) AS BIGINT), CAST(COALESCE(SUM(bolsas_15kg), 0) AS BIGINT),
       CAST(COALESCE(SUM(total_kg), 0) AS BIGINT)
FROM l
"""

# ---------------------------------------------------------------- pools and shrinkage


def pool_split(spark: SparkSession, source) -> DataFrame:
    """Every lot and shrinkage record tagged with its inventory pool."""
    t = as_tables(spark, source)
    lots = t.produccion_lotes.select(
        F.lit("lot").alias("source"), F.col("id_lote").alias("row_id"), pool_of_note(F.col("observaciones")).alias("pool")
    )
    shrink = t.mermas_registros.select(
        F.lit("shrinkage").alias("source"),
        F.col("id_merma").cast("string").alias("row_id"),
        pool_of_note(F.col("comentarios")).alias("pool"),
    )
    return lots.unionByName(shrink)


POOL_SPLIT_SQL = """
SELECT 'lot' AS source, id_lote AS row_id,
       CASE WHEN COALESCE(observaciones, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool
FROM produccion_lotes
UNION ALL
SELECT 'shrinkage', CAST(id_merma AS VARCHAR),
       CASE WHEN COALESCE(comentarios, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END
FROM mermas_registros
"""


def shrinkage_of_month(spark: SparkSession, source, month: str = DEFAULT_MONTH) -> DataFrame:
    """Shrinkage records of ``month`` (wall clock), newest first."""
    t = as_tables(spark, source)
    return shrinkage_in_month(t, month).select(
        "id_merma", "fecha_hora", "tamano_kg", "cantidad_bolsas", "kg_merma", "comentarios"
    ).orderBy(F.desc("fecha_hora"), F.desc("id_merma"))


SHRINKAGE_OF_MONTH_SQL = """
SELECT id_merma, fecha_hora, tamano_kg, cantidad_bolsas, kg_merma, comentarios
FROM mermas_registros
WHERE fecha_hora >= TIMESTAMP '$month_start' AND fecha_hora < TIMESTAMP '$month_end'
ORDER BY fecha_hora DESC, id_merma DESC
"""


def shrinkage_rate_by_month(spark: SparkSession, source) -> DataFrame:
    """Shrinkage kilograms as a share of produced kilograms per month and pool."""
    t = as_tables(spark, source)
    produced = t.produccion_lotes.groupBy(
        month_text(local_time(F.col("fecha_hora_registro"))).alias("mes"),
        pool_of_note(F.col("observaciones")).alias("pool"),
    ).agg(F.sum("total_kg").alias("produced_kg"))
    shrunk = t.mermas_registros.groupBy(
        month_text(F.col("fecha_hora")).alias("mes"), pool_of_note(F.col("comentarios")).alias("pool")
    ).agg(F.sum("kg_merma").alias("shrink_kg"))
    both = produced.join(shrunk, ["mes", "pool"], "full")
    prod = F.coalesce("produced_kg", F.lit(0)).cast("bigint")
    shr = F.coalesce("shrink_kg", F.lit(0)).cast(MONEY)
    return both.select(
        "mes",
        "pool",
        prod.alias("produced_kg"),
        shr.alias("shrink_kg"),
        F.when(prod != 0, shr.cast("double") / prod).alias("rate"),
    )


SHRINKAGE_RATE_BY_MONTH_SQL = """
WITH p AS (
  SELECT strftime(timezone('America/Mexico_City', fecha_hora_registro), '%Y-%m') AS mes,
         CASE WHEN COALESCE(observaciones, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool,
         SUM(total_kg) AS produced_kg
  FROM produccion_lotes GROUP BY 1, 2
), m AS (
  SELECT strftime(fecha_hora, '%Y-%m') AS mes,
         CASE WHEN COALESCE(comentarios, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool,
         SUM(kg_merma) AS shrink_kg
  FROM mermas_registros GROUP BY 1, 2
)
SELECT COALESCE(p.mes, m.mes) AS mes, COALESCE(p.pool, m.pool) AS pool,
       CAST(COALESCE(p.produced_kg, 0) AS BIGINT) AS produced_kg,
       CAST(COALESCE(m.shrink_kg, 0) AS DECIMAL(22,2)) AS shrink_kg,
       CASE WHEN COALESCE(p.produced_kg, 0) <> 0
            THEN CAST(COALESCE(m.shrink_kg, 0) AS DOUBLE) / p.produced_kg END AS rate
FROM p FULL OUTER JOIN m ON p.mes = m.mes AND p.pool = m.pool
"""
