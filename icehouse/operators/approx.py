"""Approximate figures and reproducible samples over delivered lines.

Distinct clients use mergeable HyperLogLog sketches (exact bookkeeping while a
sketch holds few items), quantiles use Spark's Greenwald-Khanna summaries, and
the line sample is decided per line from a hash of (seed, id_detalle), so the
same parameters keep the same lines whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import month_text
from icehouse.operators.sales import delivered_headers, line_sums
from icehouse.sources.tables import as_tables

# log2 of the number of HLL buckets: relative standard error about 0.8 %.
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_clients_month(spark: SparkSession, source) -> DataFrame:
    """Approximate distinct clients with delivered orders per delivery month.

    Headers are reduced to those with at least one line by a semi join with
    the per-quotation line counts, so the hot quotation costs one row.
    """
    t = as_tables(spark, source)
    with_lines = line_sums(t).select("id_cotizacion")
    headers = (
        delivered_headers(t)
        .where(F.col("fecha_entrega").isNotNull() & F.col("cliente_id").isNotNull())
        .join(with_lines, "id_cotizacion", "left_semi")
    )
    sketches = headers.groupBy(month_text(F.col("fecha_entrega")).alias("mes")).agg(
        F.hll_sketch_agg("cliente_id", HLL_LG_K).alias("sketch")
    )
    return sketches.select("mes", F.hll_sketch_estimate("sketch").cast("bigint").alias("clients"))


APPROX_DISTINCT_CLIENTS_MONTH_SQL = """
SELECT strftime(c.fecha_entrega, '%Y-%m') AS mes, COUNT(DISTINCT c.cliente_id) AS clients
FROM cotizaciones c
WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.fecha_entrega IS NOT NULL AND c.cliente_id IS NOT NULL
  AND c.id_cotizacion IN (SELECT id_cotizacion FROM detalle_cotizacion)
GROUP BY 1
"""


def approx_line_total_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered line totals per product."""
    t = as_tables(spark, source)
    lines = t.detalle_cotizacion.where(F.col("total").isNotNull()).select("id_cotizacion", "id_producto", "total")
    delivered = lines.join(delivered_headers(t).select("id_cotizacion"), "id_cotizacion")
    quantiles = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = delivered.groupBy("id_producto").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
    return grouped.select(
        "id_producto",
        "n",
        *[F.col("q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_clients(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of all delivered lines with a client.

    Lines are counted per quotation, then per client; N is a scalar subquery
    over the per-client counts.  The counts are exact, which meets the
    allowed error (never above the true count, never more than 0.1 % of N
    below it) with room to spare.
    """
    t = as_tables(spark, source)
    per_quote = line_sums(t).select("id_cotizacion", "n_lines")
    headers = delivered_headers(t).where(F.col("cliente_id").isNotNull()).select("id_cotizacion", "cliente_id")
    per_client = per_quote.join(headers, "id_cotizacion").groupBy("cliente_id").agg(
        F.sum("n_lines").cast("bigint").alias("lines")
    )
    total = per_client.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("n")).scalar()
    return per_client.where(F.col("lines") >= total * F.lit(share)).select("cliente_id", "lines")


APPROX_HEAVY_CLIENTS_SQL = """
WITH g AS (
  SELECT c.cliente_id, COUNT(*) AS lines
  FROM detalle_cotizacion d JOIN cotizaciones c ON c.id_cotizacion = d.id_cotizacion
  WHERE c.tipo = 'Pedido' AND c.estatus = 'Entregado' AND c.cliente_id IS NOT NULL
  GROUP BY 1
)
SELECT cliente_id, lines FROM g WHERE lines >= 0.01 * (SELECT SUM(lines) FROM g)
"""


def sample_delivered_lines(spark: SparkSession, source, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each delivered line kept with probability ``fraction``, decided by (seed, id_detalle)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    t = as_tables(spark, source)
    # 53 random bits of a 64-bit hash, as a number in [0, 1).
    unit = (F.xxhash64(F.lit(seed), F.col("id_detalle")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    lines = t.detalle_cotizacion.where(unit < F.lit(fraction)).select(
        "id_detalle", "id_cotizacion", "id_producto", "cantidad", "total"
    )
    return lines.join(delivered_headers(t).select("id_cotizacion"), "id_cotizacion", "left_semi")
