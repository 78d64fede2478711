"""Integrity audits of the stored tables and health reports of the raw feeds.

Row rules of a table are conditional counts in one pass.  Reference rules count
the rows per referenced value before they meet the key table, so that a value
held by very many rows never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.rules import shift_of_hour
from icehouse.sources.tables import Tables, as_tables

# Stored tables and their key columns.
STORED_KEYS = {
    "clientes": "id_cliente",
    "productos": "id_producto",
    "empleados": "id_empleado",
    "cotizaciones": "id_cotizacion",
    "detalle_cotizacion": "id_detalle",
    "produccion_lotes": "id_lote",
    "mermas_registros": "id_merma",
}

# Audit rule: table, its reference column and the table that the column points to.
REFERENCES = {
    "line_quote_ref": ("detalle_cotizacion", "id_cotizacion", "cotizaciones"),
    "line_product_ref": ("detalle_cotizacion", "id_producto", "productos"),
    "quote_client_ref": ("cotizaciones", "cliente_id", "clientes"),
    "quote_author_ref": ("cotizaciones", "atendido_por", "empleados"),
}


def _key_violations(t: Tables, table: str, key: str) -> DataFrame:
    counted = t.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))
    return counted.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(f"pk_{table}").alias("rule"), "violations"
    )


def _missing_references(t: Tables, rule: str, table: str, column: str, parent: str) -> DataFrame:
    """Rows of ``table`` whose non-null ``column`` is no key of ``parent``.

    Rows are counted per value first, so a value held by a tenth of the table
    is one row in the join.
    """
    used = t.table(table).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    known = t.table(parent).select(F.col(STORED_KEYS[parent]).alias("_key"))
    return used.join(known, "_key", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit(rule).alias("rule"), "violations")


def _flag(frame: DataFrame, cond, name: str) -> DataFrame:
    return frame.withColumn(name, F.coalesce(cond, F.lit(False)))


def _counts(frame: DataFrame, rules: list[str]) -> DataFrame:
    """Stack conditional counts of boolean columns into (rule, violations) rows."""
    agg = frame.agg(*[F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in rules])
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)").withColumn(
        "violations", F.col("violations").cast("bigint")
    )


def integrity_audit(spark: SparkSession, source) -> DataFrame:
    """One row per rule with the number of rows that break it."""
    t = as_tables(spark, source)
    parts = [_key_violations(t, table, key) for table, key in STORED_KEYS.items()]

    lines = _flag(t.detalle_cotizacion, F.col("total") != F.col("cantidad") * F.col("precio_unitario"), "line_total")
    parts.append(_counts(lines, ["line_total"]))
    for rule, (table, column, parent) in REFERENCES.items():
        parts.append(_missing_references(t, rule, table, column, parent))
    heads = _flag(t.cotizaciones, F.col("cliente_id").isNull(), "quote_no_client")
    parts.append(_counts(heads, ["quote_no_client"]))

    lots = t.produccion_lotes
    kg = sum(
        (F.lit(s) * F.coalesce(F.col(f"bolsas_{s}kg"), F.lit(0)).cast("bigint") for s in (1, 3, 5, 15)), F.lit(0).cast("bigint")
    )
    rule_shift = shift_of_hour(F.hour(local_time(F.col("fecha_hora_registro"))))
    lots = _flag(lots, F.col("total_kg") != kg, "lot_kg")
    lots = _flag(lots, ~F.col("turno").eqNullSafe(rule_shift), "lot_shift")
    lots = _flag(lots, (F.col("tiempo_congelacion_s") < 0) | (F.col("tiempo_defrost_s") < 0), "lot_seconds")
    parts.append(_counts(lots, ["lot_kg", "lot_shift", "lot_seconds"]))

    shrink = _flag(
        t.mermas_registros, F.col("kg_merma") != F.col("tamano_kg").cast("bigint") * F.col("cantidad_bolsas"), "shrink_kg"
    )
    parts.append(_counts(shrink, ["shrink_kg"]))

    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


INTEGRITY_AUDIT_SQL = """
WITH pk AS (
  SELECT 'pk_clientes' AS rule, COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS v
    FROM (SELECT id_cliente AS k, COUNT(*) AS n FROM clientes GROUP BY 1)
  UNION ALL SELECT 'pk_productos', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_producto AS k, COUNT(*) AS n FROM productos GROUP BY 1)
  UNION ALL SELECT 'pk_empleados', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_empleado AS k, COUNT(*) AS n FROM empleados GROUP BY 1)
  UNION ALL SELECT 'pk_cotizaciones', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_cotizacion AS k, COUNT(*) AS n FROM cotizaciones GROUP BY 1)
  UNION ALL SELECT 'pk_detalle_cotizacion', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_detalle AS k, COUNT(*) AS n FROM detalle_cotizacion GROUP BY 1)
  UNION ALL SELECT 'pk_produccion_lotes', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_lote AS k, COUNT(*) AS n FROM produccion_lotes GROUP BY 1)
  UNION ALL SELECT 'pk_mermas_registros', COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0)
    FROM (SELECT id_merma AS k, COUNT(*) AS n FROM mermas_registros GROUP BY 1)
), other AS (
  SELECT 'line_total', COUNT(*) FILTER (WHERE total <> cantidad * precio_unitario) FROM detalle_cotizacion
  UNION ALL SELECT 'line_quote_ref', COUNT(*) FROM detalle_cotizacion
    WHERE id_cotizacion IS NOT NULL AND id_cotizacion NOT IN (SELECT id_cotizacion FROM cotizaciones)
  UNION ALL SELECT 'line_product_ref', COUNT(*) FROM detalle_cotizacion
    WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM productos)
  UNION ALL SELECT 'quote_client_ref', COUNT(*) FROM cotizaciones
    WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT id_cliente FROM clientes)
  UNION ALL SELECT 'quote_author_ref', COUNT(*) FROM cotizaciones
    WHERE atendido_por IS NOT NULL AND atendido_por NOT IN (SELECT id_empleado FROM empleados)
  UNION ALL SELECT 'quote_no_client', COUNT(*) FROM cotizaciones WHERE cliente_id IS NULL
  UNION ALL SELECT 'lot_kg', COUNT(*) FILTER (WHERE total_kg <> COALESCE(bolsas_1kg, 0) + 3 * COALESCE(bolsas_3kg, 0)
    + 5 * COALESCE(bolsas_5kg, 0) + 15 * COALESCE(bolsas_15kg, 0)) FROM produccion_lotes
  UNION ALL SELECT 'lot_shift', COUNT(*) FILTER (WHERE turno IS DISTINCT FROM
      CASE WHEN hour(timezone('America/Mexico_City', fecha_hora_registro)) BETWEEN 6 AND 13 THEN 'M'
           WHEN hour(timezone('America/Mexico_City', fecha_hora_registro)) BETWEEN 14 AND 21 THEN 'V' ELSE 'N' END)
    FROM produccion_lotes
  UNION ALL SELECT 'lot_seconds', COUNT(*) FILTER (WHERE tiempo_congelacion_s < 0 OR tiempo_defrost_s < 0)
    FROM produccion_lotes
  UNION ALL SELECT 'shrink_kg', COUNT(*) FILTER (WHERE kg_merma <> tamano_kg * cantidad_bolsas) FROM mermas_registros
)
SELECT rule, CAST(v AS BIGINT) AS violations FROM pk
UNION ALL SELECT * FROM other
"""


def orphan_audit(spark: SparkSession, source) -> DataFrame:
    """Rows whose reference points to no row (null references are not orphans).

    The key tables enter the anti joins as they are, without a ``distinct``:
    adaptive execution splits a hot key only where the join reads its shuffles directly.
    """
    t = as_tables(spark, source)
    header_ids = t.cotizaciones.select("id_cotizacion")
    product_ids = t.productos.select("id_producto")
    client_ids = t.clientes.select(F.col("id_cliente").alias("cliente_id"))
    employees = t.empleados.select("id_empleado")
    lines = t.detalle_cotizacion
    heads = t.cotizaciones

    def rows(frame: DataFrame, relation: str, row_id: str, value: str) -> DataFrame:
        return frame.select(
            F.lit(relation).alias("relation"),
            F.col(row_id).cast("string").alias("row_id"),
            F.col(value).cast("string").alias("missing_value"),
        )

    parts = [
        rows(lines.where(F.col("id_cotizacion").isNotNull()).join(header_ids, "id_cotizacion", "left_anti"),
             "line_quote", "id_detalle", "id_cotizacion"),
        rows(lines.where(F.col("id_producto").isNotNull()).join(product_ids, "id_producto", "left_anti"),
             "line_product", "id_detalle", "id_producto"),
        rows(heads.where(F.col("cliente_id").isNotNull()).join(client_ids, "cliente_id", "left_anti"),
             "quote_client", "id_cotizacion", "cliente_id"),
        rows(
            heads.where(F.col("atendido_por").isNotNull()).join(
                employees.withColumnRenamed("id_empleado", "atendido_por"), "atendido_por", "left_anti"
            ),
            "quote_author", "id_cotizacion", "atendido_por",
        ),
        rows(
            heads.where(F.col("creado_por").isNotNull()).join(
                employees.withColumnRenamed("id_empleado", "creado_por"), "creado_por", "left_anti"
            ),
            "quote_creator", "id_cotizacion", "creado_por",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ORPHAN_AUDIT_SQL = """
SELECT 'line_quote' AS relation, CAST(id_detalle AS VARCHAR) AS row_id, CAST(id_cotizacion AS VARCHAR) AS missing_value
FROM detalle_cotizacion WHERE id_cotizacion IS NOT NULL AND id_cotizacion NOT IN (SELECT id_cotizacion FROM cotizaciones)
UNION ALL
SELECT 'line_product', CAST(id_detalle AS VARCHAR), id_producto
FROM detalle_cotizacion WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM productos)
UNION ALL
SELECT 'quote_client', CAST(id_cotizacion AS VARCHAR), cliente_id
FROM cotizaciones WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT id_cliente FROM clientes)
UNION ALL
SELECT 'quote_author', CAST(id_cotizacion AS VARCHAR), atendido_por
FROM cotizaciones WHERE atendido_por IS NOT NULL AND atendido_por NOT IN (SELECT id_empleado FROM empleados)
UNION ALL
SELECT 'quote_creator', CAST(id_cotizacion AS VARCHAR), creado_por
FROM cotizaciones WHERE creado_por IS NOT NULL AND creado_por NOT IN (SELECT id_empleado FROM empleados)
"""

# ---------------------------------------------------------------- raw feeds


def raw_feed_validation(spark: SparkSession, source) -> DataFrame:
    """Distinct ids per raw feed and validation outcome, before the write jobs run."""
    from icehouse.plans import lots as lot_job
    from icehouse.plans import quotes as quote_job
    from icehouse.functions.text import is_blank

    t = as_tables(spark, source)

    def counted(frame: DataFrame, feed: str, outcome) -> DataFrame:
        return frame.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "outcome", "rows"
        )

    forms = lot_job.with_validation(lot_job.distinct_forms(t))
    judged, _ = quote_job.checked_requests(t)
    shrink = t.solicitudes_merma.dropDuplicates(["request_id"])
    valid_shrink = F.col("tamano_kg").isin(1, 3, 5, 15) & (F.col("cantidad_bolsas") > 0)
    changes = t.cambios_cotizacion.dropDuplicates(["change_id"]).join(
        t.cotizaciones.select("id_cotizacion", F.lit(True).alias("_known")).dropDuplicates(["id_cotizacion"]),
        "id_cotizacion",
        "left",
    )
    regs = t.altas_cliente.dropDuplicates(["alta_id"])
    parts = [
        counted(forms, "formularios_lote", F.when(F.size("bad_fields") == 0, "accepted").otherwise("refused")),
        counted(judged, "solicitudes_cotizacion", F.coalesce(F.col("reason"), F.lit("accepted"))),
        counted(shrink, "solicitudes_merma", F.when(F.coalesce(valid_shrink, F.lit(False)), "valid").otherwise("invalid")),
        counted(changes, "cambios_cotizacion", F.when(F.col("_known"), "known").otherwise("unknown_quote")),
        counted(regs, "altas_cliente", F.when(is_blank(F.col("nombre")), "no_name").otherwise("accepted")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def arrival_lag_report(spark: SparkSession, source) -> DataFrame:
    """Rows, resent copies, late ids and largest lag per raw feed and UTC arrival day."""
    t = as_tables(spark, source)
    feeds = [
        ("formularios_lote", "form_id", "enviado"),
        ("solicitudes_merma", "request_id", "solicitado"),
        ("cambios_cotizacion", "change_id", "cambiado"),
    ]
    parts = []
    for table, key, event in feeds:
        lag_us = F.unix_micros(F.col("recibido")) - F.unix_micros(F.col(event))
        rows = t.table(table).select(
            F.col(key).alias("id"),
            F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("recibido"))).alias("dia"),
            lag_us.alias("lag_us"),
        )
        parts.append(
            rows.groupBy("dia").agg(
                F.lit(table).alias("feed"),
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) - F.countDistinct("id")).alias("copies"),
                F.countDistinct(F.when(F.col("lag_us") > 3_600_000_000, F.col("id"))).alias("late_rows"),
                F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("feed", "dia", "rows", "copies", "late_rows", "max_lag_s")


def _lag_sql(table: str, key: str, event: str) -> str:
    return f"""
SELECT '{table}' AS feed, CAST(timezone('UTC', recibido) AS DATE) AS dia, COUNT(*) AS rows,
       COUNT(*) - COUNT(DISTINCT {key}) AS copies,
       COUNT(DISTINCT {key}) FILTER (WHERE epoch_us(recibido) - epoch_us({event}) > 3600000000) AS late_rows,
       CAST(floor(MAX(epoch_us(recibido) - epoch_us({event})) / 1000000.0) AS BIGINT) AS max_lag_s
FROM {table} GROUP BY 2"""


ARRIVAL_LAG_REPORT_SQL = " UNION ALL ".join(
    [
        _lag_sql("formularios_lote", "form_id", "enviado"),
        _lag_sql("solicitudes_merma", "request_id", "solicitado"),
        _lag_sql("cambios_cotizacion", "change_id", "cambiado"),
    ]
)


def _raw_feed_sql() -> str:
    from icehouse.plans.lots import _BAG_OK_SQL
    from icehouse.plans.quotes import _CHECKED_SQL

    bags = " AND ".join(_BAG_OK_SQL.format(c) for c in ("bolsas_1kg", "bolsas_3kg", "bolsas_5kg", "bolsas_15kg"))
    return (
        _CHECKED_SQL
        + f"""
, f AS (SELECT DISTINCT ON (form_id) * FROM formularios_lote)
SELECT 'formularios_lote' AS feed, CASE WHEN {bags} THEN 'accepted' ELSE 'refused' END AS outcome, COUNT(*) AS rows
FROM f GROUP BY 2
UNION ALL SELECT 'solicitudes_cotizacion', COALESCE(reason, 'accepted'), COUNT(*) FROM j GROUP BY 2
UNION ALL SELECT 'solicitudes_merma',
  CASE WHEN tamano_kg IN (1, 3, 5, 15) AND cantidad_bolsas > 0 THEN 'valid' ELSE 'invalid' END, COUNT(*)
  FROM (SELECT DISTINCT ON (request_id) * FROM solicitudes_merma) GROUP BY 2
UNION ALL SELECT 'cambios_cotizacion',
  CASE WHEN id_cotizacion IN (SELECT id_cotizacion FROM cotizaciones) THEN 'known' ELSE 'unknown_quote' END, COUNT(*)
  FROM (SELECT DISTINCT ON (change_id) * FROM cambios_cotizacion) GROUP BY 2
UNION ALL SELECT 'altas_cliente',
  CASE WHEN COALESCE(regexp_replace(nombre, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'no_name' ELSE 'accepted' END, COUNT(*)
  FROM (SELECT DISTINCT ON (alta_id) * FROM altas_cliente) GROUP BY 2
"""
    )


RAW_FEED_VALIDATION_SQL = _raw_feed_sql()
