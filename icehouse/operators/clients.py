"""Client register queries: search, duplicate names, contact groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.text import strip_text
from icehouse.sources.tables import as_tables

DEFAULT_SEARCH = "mar"


def _like_literal(text: str) -> str:
    """Keep '%' and '_' as wildcards; make the escape character literal."""
    return text.replace("\\", "\\\\")


def client_search(spark: SparkSession, source, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Clients whose lower-cased name or phone, or stored id, contains ``q``.

    ``q`` is lower-cased first; '%' and '_' in it act as wildcards.  The id is
    compared as stored, so a lower-case 'ice001' never matches an id.
    """
    if not q:
        raise ValueError("search text must not be empty")
    t = as_tables(spark, source)
    pattern = "%" + _like_literal(q.lower()) + "%"
    hit = (
        F.lower(F.col("nombre")).like(pattern)
        | F.lower(F.col("telefono")).like(pattern)
        | F.col("id_cliente").like(pattern)
    )
    return (
        t.clientes.where(F.coalesce(hit, F.lit(False)))
        .select("id_cliente", "nombre", "telefono", "correo", "codigo_postal", "municipio", "estado")
        .orderBy(F.desc("id_cliente"))
    )


CLIENT_SEARCH_SQL = """
SELECT id_cliente, nombre, telefono, correo, codigo_postal, municipio, estado FROM clientes
WHERE lower(nombre) LIKE '%' || lower('$q') || '%' OR lower(telefono) LIKE '%' || lower('$q') || '%'
   OR id_cliente LIKE '%' || lower('$q') || '%'
ORDER BY id_cliente DESC
"""


def name_key(nombre):
    """Name without outer white space, inner runs of white space as one blank, lower case."""
    return F.lower(F.regexp_replace(strip_text(nombre), r"\s+", " "))


def client_duplicate_names(spark: SparkSession, source) -> DataFrame:
    """Names held by two or more client ids once case and blanks are ignored.

    The id array is the output itself; ids are sorted in binary order.
    """
    t = as_tables(spark, source)
    keyed = t.clientes.select(name_key(F.col("nombre")).alias("name_key"), "id_cliente").where(
        F.col("name_key").isNotNull()
    )
    grouped = keyed.groupBy("name_key").agg(
        F.countDistinct("id_cliente").alias("n"), F.array_sort(F.collect_set("id_cliente")).alias("ids")
    )
    return grouped.where(F.col("n") >= 2).select("name_key", "n", "ids")


CLIENT_DUPLICATE_NAMES_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(nombre, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key,
       COUNT(DISTINCT id_cliente) AS n, list_sort(list(DISTINCT id_cliente)) AS ids
FROM clientes WHERE nombre IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id_cliente) >= 2
"""


def contact_links(spark: SparkSession, source) -> DataFrame:
    """(id_cliente, key) pairs: phone digits (at least 7) and trimmed lower-case mail."""
    t = as_tables(spark, source)
    digits = F.regexp_replace(F.col("telefono"), "[^0-9]", "")
    mail = F.lower(strip_text(F.col("correo")))
    phones = t.clientes.where(F.length(digits) >= 7).select("id_cliente", F.concat(F.lit("tel:"), digits).alias("key"))
    mails = t.clientes.where(F.coalesce(mail, F.lit("")) != "").select(
        "id_cliente", F.concat(F.lit("mail:"), mail).alias("key")
    )
    return phones.unionByName(mails).distinct()


def client_contact_groups(spark: SparkSession, source) -> DataFrame:
    """Clients that share a phone or mail, directly or through a chain.

    Connected components by minimum-label propagation over the bipartite
    graph client - contact key: each round a key takes the smallest label of
    its clients, each client the smallest label of its keys, and then the
    label of that label (pointer jumping), so chains of shared contacts
    shrink geometrically.  Rounds repeat until no label changes; labels are
    checkpointed every round so the lineage stays short.  No pairs of
    clients are ever formed: a key with many clients is one grouped
    minimum.  The group id is the smallest client id of the component.
    All joins are merge joins, as a broadcast would take the register through
    the driver several times a round.
    """
    from icehouse.session import shared_dir

    shared_dir(spark)
    edges = contact_links(spark, source).checkpoint()
    labels = edges.select("id_cliente").distinct().withColumn("label", F.col("id_cliente"))
    while True:
        key_label = edges.join(labels.hint("merge"), "id_cliente").groupBy("key").agg(F.min("label").alias("label"))
        hop = edges.join(key_label.hint("merge"), "key").groupBy("id_cliente").agg(F.min("label").alias("label"))
        # Pointer jumping: a client also takes the label of its label, which
        # halves long chains every round.
        parent = hop.select(F.col("id_cliente").alias("_p"), F.col("label").alias("_pl"))
        fresh = (
            hop.join(parent.hint("merge"), hop["label"] == parent["_p"], "left")
            .select("id_cliente", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            fresh.alias("n")
            .join(labels.alias("o").hint("merge"), "id_cliente")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = fresh
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes.hint("merge"), "label")
        .where(F.col("size") >= 2)
        .select("id_cliente", F.col("label").alias("group_id"), F.col("size").cast("bigint").alias("size"))
    )


CLIENT_CONTACT_GROUPS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT id_cliente, 'tel:' || regexp_replace(telefono, '[^0-9]', '', 'g') AS key FROM clientes
  WHERE length(regexp_replace(telefono, '[^0-9]', '', 'g')) >= 7
  UNION
  SELECT id_cliente, 'mail:' || lower(regexp_replace(correo, '^\s+|\s+$', '', 'g')) FROM clientes
  WHERE COALESCE(regexp_replace(correo, '^\s+|\s+$', '', 'g'), '') <> ''
), pairs AS (
  SELECT DISTINCT a.id_cliente AS src, b.id_cliente AS dst FROM e a JOIN e b ON a.key = b.key
), reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
)
SELECT src AS id_cliente, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS size
FROM reach GROUP BY src HAVING COUNT(DISTINCT dst) >= 2
"""
