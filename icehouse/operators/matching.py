"""Lookups of many typed texts at once: products by near spelling, clients by contained text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.text import SKU_ALIASES, normalize_sku, strip_text
from icehouse.sources.tables import as_tables

MAX_EDITS = 2
# Lengths of the pieces of text by which clients are looked up.
PIECES = (1, 2, 4, 8, 16)


def shortened(text: Column, edits: int = MAX_EDITS) -> Column:
    """The text and all texts that leave out up to ``edits`` of its characters.

    Two texts within that many single-character edits share one of these.
    """
    out = F.array(text)
    for _ in range(edits):
        out = F.array_distinct(
            F.flatten(
                F.transform(
                    out,
                    lambda s: F.concat(
                        F.array(s),
                        F.when(
                            F.length(s) > 0,
                            F.transform(
                                F.sequence(F.lit(1), F.length(s)),
                                lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
                            ),
                        ).otherwise(F.array().cast("array<string>")),
                    ),
                )
            )
        )
    return out


def product_text_suggestions(spark: SparkSession, source) -> DataFrame:
    """Unknown product texts of stored lines and of quotation requests, with the product probably meant.

    A text is compared with every catalogue id and alias that it shares a shortened
    form with, so no text meets the whole catalogue.  The suggestion is the
    product of the nearest texts within ``MAX_EDITS`` edits, null if they mean several.
    """
    t = as_tables(spark, source)
    requests = t.solicitudes_cotizacion.dropDuplicates(["request_id"])
    typed = t.detalle_cotizacion.select("id_producto").unionByName(
        requests.select(F.explode("lineas").alias("l")).select("l.id_producto")
    )
    counted = typed.where("id_producto is not null").groupBy("id_producto").agg(F.count(F.lit(1)).alias("n"))
    texts = counted.groupBy(normalize_sku(F.col("id_producto")).alias("texto")).agg(F.sum("n").alias("lines"))
    products = t.productos.select("id_producto")
    unknown = texts.where("texto <> ''").join(products, F.col("texto") == F.col("id_producto"), "left_anti")

    # One row per alias, and one per product.
    aliases = spark.createDataFrame(list(SKU_ALIASES.items()), "known string, id_producto string")
    known = products.select(F.col("id_producto").alias("known"), "id_producto").unionByName(
        aliases.join(products, "id_producto", "left_semi").select("known", "id_producto")
    )
    longest = known.agg(F.max(F.length("known")).alias("m")).scalar()
    forms = known.select("known", "id_producto", F.explode(shortened(F.col("known"))).alias("form"))
    near = (
        unknown.where(F.length("texto") <= longest + MAX_EDITS)
        .select("texto", F.explode(shortened(F.col("texto"))).alias("form"))
        .join(forms, "form")
        .select("texto", "known", "id_producto")
        .distinct()
        .withColumn("distance", F.levenshtein("texto", "known"))
        .where(F.col("distance") <= MAX_EDITS)
    )
    # Per distance the smallest and largest product; they differ if several are meant.
    meant = near.groupBy("texto", "distance").agg(F.min("id_producto").alias("low"), F.max("id_producto").alias("high"))
    nearest = meant.groupBy("texto").agg(F.min(F.struct("distance", "low", "high")).alias("best"))
    return unknown.join(nearest, "texto", "left").select(
        "texto",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("best.distance").cast("int").alias("distance"),
        F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("suggestion"),
    )


def _alias_rows_sql() -> str:
    return ", ".join(f"('{text}', '{product}')" for text, product in SKU_ALIASES.items())


PRODUCT_TEXT_SUGGESTIONS_SQL = rf"""
WITH typed AS (
  SELECT id_producto AS raw FROM detalle_cotizacion
  UNION ALL
  SELECT u.l.id_producto FROM (SELECT DISTINCT ON (request_id) * FROM solicitudes_cotizacion) r,
         LATERAL (SELECT unnest(r.lineas) AS l) u
),
alias(known, id_producto) AS (VALUES {_alias_rows_sql()}),
clean AS (SELECT upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS c FROM typed WHERE raw IS NOT NULL),
texts AS (
  SELECT COALESCE(a.id_producto, c) AS texto, COUNT(*) AS lines FROM clean LEFT JOIN alias a ON a.known = c GROUP BY 1
),
known AS (
  SELECT id_producto AS known, id_producto FROM productos
  UNION ALL SELECT a.known, a.id_producto FROM alias a WHERE a.id_producto IN (SELECT id_producto FROM productos)
),
near AS (
  SELECT texto, levenshtein(texto, known) AS distance, k.id_producto FROM texts, known k WHERE levenshtein(texto, known) <= 2
),
best AS (SELECT texto, MIN(distance) AS distance FROM near GROUP BY 1)
SELECT t.texto, t.lines, CAST(b.distance AS INTEGER) AS distance,
       (SELECT CASE WHEN COUNT(DISTINCT n.id_producto) = 1 THEN MIN(n.id_producto) END
        FROM near n WHERE n.texto = t.texto AND n.distance = b.distance) AS suggestion
FROM texts t LEFT JOIN best b ON b.texto = t.texto
WHERE t.texto <> '' AND t.texto NOT IN (SELECT id_producto FROM productos)
"""


def stretches(text: Column, n: int) -> Column:
    """All stretches of ``n`` characters of a text; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
    cut = F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))
    return F.when(F.length(text) >= n, cut).otherwise(F.array().cast("array<string>"))


def pieces(text: Column) -> Column:
    """All different pieces of a text, the empty one included."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *(stretches(text, n) for n in PIECES)))


def longest_pieces(text: Column) -> Column:
    """The pieces of the greatest length that fits into the text."""
    out = F.array(F.lit(""))
    for n in PIECES:
        out = F.when(F.length(text) >= n, stretches(text, n)).otherwise(out)
    return out


def find_clients(searches: DataFrame, clients: DataFrame) -> DataFrame:
    """(texto, id_cliente, nombre) of every client that each text of ``searches`` finds.

    Clients match as in ``client_search``.  Each text is looked up by the rarest of
    its longest pieces in an index of the clients' pieces, and what that finds is
    compared in full.  A text that holds a piece of no client finds nobody.  Long
    pieces keep the number of comparisons near that of the clients found; merge
    joins keep both tables out of the driver.
    """
    # Wildcards cut a text into literal parts.
    parts = F.transform(F.split("texto", "[%_]"), longest_pieces)
    sought = searches.select("texto", F.explode(F.array_distinct(F.flatten(parts))).alias("piece"))

    fields = F.array(F.lower("nombre"), F.lower("telefono"), F.col("id_cliente"))
    found = F.array_distinct(F.flatten(F.transform(F.filter(fields, lambda f: f.isNotNull()), pieces)))
    index = clients.select("id_cliente", F.explode(found).alias("piece"))
    frequency = index.groupBy("piece").agg(F.count(F.lit(1)).alias("held"))
    ranked = sought.join(frequency.hint("merge"), "piece", "left").groupBy("texto").agg(
        F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), -F.length("piece"), "piece")).alias("rarest")
    )
    candidates = index.join(ranked.select("texto", "rarest.piece").hint("merge"), "piece").select("texto", "id_cliente")
    pattern = F.concat(F.lit("%"), F.replace("texto", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    hits = [F.like(field, pattern) for field in (F.lower("nombre"), F.lower("telefono"), F.col("id_cliente"))]
    matched = candidates.join(clients.select("id_cliente", "nombre", "telefono").hint("merge"), "id_cliente")
    return matched.where(F.coalesce(hits[0], F.lit(False)) | F.coalesce(hits[1], F.lit(False)) | hits[2]).select(
        "texto", "id_cliente", "nombre"
    )


def registration_client_search(spark: SparkSession, source) -> DataFrame:
    """Known clients that the name or phone of any new registration finds, with the registrations that have that text."""
    t = as_tables(spark, source)
    typed = t.altas_cliente.select("alta_id", F.explode(F.array("nombre", "telefono")).alias("typed"))
    texts = typed.select("alta_id", F.lower(strip_text(F.col("typed"))).alias("texto")).where("texto <> ''")
    counted = texts.groupBy("texto").agg(F.countDistinct("alta_id").alias("altas"))
    return find_clients(counted.select("texto"), t.clientes).join(counted.hint("merge"), "texto").select(
        "texto", "id_cliente", "nombre", "altas"
    )


REGISTRATION_CLIENT_SEARCH_SQL = r"""
WITH typed AS (
  SELECT alta_id, lower(regexp_replace(nombre, '^\s+|\s+$', '', 'g')) AS texto FROM altas_cliente
  UNION ALL SELECT alta_id, lower(regexp_replace(telefono, '^\s+|\s+$', '', 'g')) FROM altas_cliente
),
texts AS (SELECT texto, COUNT(DISTINCT alta_id) AS altas FROM typed WHERE texto <> '' GROUP BY 1)
SELECT texto, id_cliente, nombre, altas FROM texts, clientes
WHERE COALESCE(lower(nombre) LIKE '%' || texto || '%', false) OR COALESCE(lower(telefono) LIKE '%' || texto || '%', false)
   OR id_cliente LIKE '%' || texto || '%'
"""
