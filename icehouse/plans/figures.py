"""Stored monthly sales figures, kept right while quotations change.

The figures are sums, so a quotation that changes takes its old share back and
adds its new one.  Sums per quotation and product are stored in buckets of
quotation ids; an update reads only the buckets of quotations whose state changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.rules import is_delivered, sku_weight
from icehouse.params import DEFAULT_CUTOFF
from icehouse.plans.quotes import QUOTE_STATUS_MERGE_SQL, merged_headers
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

MEASURES = ("lines", "bolsas", "kg", "ingresos")
BUCKETS = 256


def _bucket():
    return F.pmod(F.xxhash64("id_cotizacion"), F.lit(BUCKETS)).cast("int")


def quotation_shares(t: Tables) -> DataFrame:
    """What each quotation would add to the figures of each product."""
    bags = F.col("cantidad").cast("bigint")
    sums = t.detalle_cotizacion.where("id_cotizacion is not null").groupBy("id_cotizacion", "id_producto").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(bags), F.lit(0)).alias("bolsas"),
        F.coalesce(F.sum(bags * sku_weight(F.col("id_producto"))), F.lit(0)).alias("kg"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("ingresos"),
    )
    return sums.withColumn("_bucket", _bucket())


def delivery_months(headers: DataFrame) -> DataFrame:
    """Delivered quotations with the month in which they count."""
    kept = headers.where(is_delivered(F.col("tipo"), F.col("estatus")))
    return kept.select("id_cotizacion", F.date_format("fecha_entrega", "yyyy-MM").alias("mes"))


def _added_up(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("mes", "id_producto").agg(*(F.sum(m).alias(m) for m in MEASURES))
    return totals.where("lines <> 0").select(
        "mes", "id_producto", *(F.col(m).cast("bigint").alias(m) for m in MEASURES[:3]), F.col("ingresos").cast("decimal(22,2)").alias("ingresos")
    )


def first_figures(shares: DataFrame, months: DataFrame) -> DataFrame:
    return _added_up(shares.join(months, "id_cotizacion"))


def updated_figures(figures: DataFrame, shares: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures after the delivered quotations went from ``before`` to ``after``.

    Groups that lose their last line lose their row.
    """
    old = before.select("id_cotizacion", F.struct("mes").alias("old"))
    new = after.select("id_cotizacion", F.struct("mes").alias("new"))
    changed = old.join(new, "id_cotizacion", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    moves = F.filter(
        F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("at")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("at"))),
        lambda m: m["at"].isNotNull(),
    )
    moved = changed.select("id_cotizacion", F.explode(moves).alias("m")).select("id_cotizacion", "m.sign", "m.at.mes")
    # At most BUCKETS numbers; the filter leaves the other folders unread.
    touched = [r[0] for r in moved.select(_bucket().alias("b")).distinct().collect()]
    read = shares.where(F.col("_bucket").isin(touched)).join(moved, "id_cotizacion")
    differences = read.select("mes", "id_producto", *((F.col("sign") * F.col(m)).alias(m) for m in MEASURES))
    return _added_up(figures.select("mes", "id_producto", *MEASURES).unionByName(differences))


def sales_figures_upkeep(
    spark: SparkSession, source, corte: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Monthly sales figures of the stored tables (state 0), after all changes received
    before ``corte`` (state 1), and after all changes (state 2).

    Each state is written under ``out_dir`` before the next one builds on it.
    Repeating a finished run changes nothing.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "sales_figures_upkeep")
    names = ("cifras_0", "cifras_1", "cifras_2")
    if published_table(spark, out, names[0]) is None:
        shares = write_table(quotation_shares(t), f"{out}/por_cotizacion", partition_by=["_bucket"])
        early = t.cambios_cotizacion.where(F.col("recibido") < F.lit(corte))
        states = [t.cotizaciones, merged_headers(t.with_frames(cambios_cotizacion=early)), merged_headers(t)]
        months = write_table(delivery_months(states[0]), f"{out}/entregadas_0")
        figures = write_table(first_figures(shares, months), f"{out}/{names[0]}")
        for number in (1, 2):
            after = write_table(delivery_months(states[number]), f"{out}/entregadas_{number}")
            figures = write_table(updated_figures(figures, shares, months, after), f"{out}/{names[number]}")
            months = after
        publish_run(spark, out)
    found = [published_table(spark, out, name).withColumn("state", F.lit(i)) for i, name in enumerate(names)]
    return found[0].unionByName(found[1]).unionByName(found[2]).select("state", "mes", "id_producto", *MEASURES)


_CUTOFF_CHANGES = "(SELECT * FROM cambios_cotizacion WHERE recibido < TIMESTAMPTZ '$corte')"


def _state_sql(number: int, headers: str) -> str:
    return f"""
SELECT {number} AS state, strftime(h.fecha_entrega, '%Y-%m') AS mes, d.id_producto, COUNT(*) AS lines,
       COALESCE(SUM(CAST(d.cantidad AS BIGINT)), 0)::BIGINT AS bolsas,
       COALESCE(SUM(CAST(d.cantidad AS BIGINT) * CASE d.id_producto WHEN 'BR1KG' THEN 1 WHEN 'BR3KG' THEN 3
                    WHEN 'BR5KG' THEN 5 WHEN 'BR15KG' THEN 15 ELSE 0 END), 0)::BIGINT AS kg,
       COALESCE(SUM(d.total), 0)::DECIMAL(22,2) AS ingresos
FROM detalle_cotizacion d JOIN ({headers}) h ON h.id_cotizacion = d.id_cotizacion
WHERE h.tipo = 'Pedido' AND h.estatus = 'Entregado' GROUP BY ALL"""


# Every state worked out anew from all lines.
SALES_FIGURES_UPKEEP_SQL = " UNION ALL ".join(
    [
        _state_sql(0, "SELECT * FROM cotizaciones"),
        _state_sql(1, QUOTE_STATUS_MERGE_SQL.replace("cambios_cotizacion", _CUTOFF_CHANGES)),
        _state_sql(2, QUOTE_STATUS_MERGE_SQL),
    ]
)
