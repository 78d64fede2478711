"""Client registration and merging.  Registration forms get the next free ICE numbers.

The largest number is taken numerically from ids of the form ``ICE<digits>``
(a text maximum would put ICE999 after ICE1000 and hand out a duplicate), and
new clients are numbered in (recibido, alta_id) order with the two-phase
numbering, bucketed by the day of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.numbering import ordered_number
from icehouse.functions.text import is_blank, zero_pad
from icehouse.operators.clients import client_contact_groups
from icehouse.schemas import CLIENTES
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

_ICE = r"^ICE([0-9]+)$"


def distinct_registrations(t: Tables) -> DataFrame:
    return t.altas_cliente.dropDuplicates(["alta_id"])


def largest_client_number(t: Tables) -> DataFrame:
    """One row: the largest n of ids 'ICE' + digits, 0 when there is none."""
    numbers = t.clientes.where(F.col("id_cliente").rlike(_ICE)).select(
        F.regexp_extract("id_cliente", _ICE, 1).cast("decimal(38,0)").alias("n")
    )
    return numbers.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("m"))


def number_clients(t: Tables, forms: DataFrame) -> DataFrame:
    """Add ``id_cliente`` = 'ICE' + (m + position in (recibido, alta_id) order)."""
    staged = forms.withColumn("_day", F.to_date("recibido"))
    numbered = ordered_number(staged, [], ["_day"], [F.col("recibido"), F.col("alta_id")])
    # The largest existing number is a scalar subquery, evaluated once.
    top = largest_client_number(t).scalar()
    return numbered.withColumn(
        "id_cliente", F.concat(F.lit("ICE"), zero_pad(top + F.col("seq"), 3))
    ).drop("_day", "seq")


def allocate_client_ids(spark: SparkSession, source) -> DataFrame:
    """The next free ICE number for every distinct registration (no validation)."""
    t = as_tables(spark, source)
    return number_clients(t, distinct_registrations(t)).select("alta_id", "id_cliente")


def accepted_registrations(t: Tables) -> DataFrame:
    return distinct_registrations(t).where(~is_blank(F.col("nombre")))


def new_clients(t: Tables) -> DataFrame:
    """Accepted registrations with their new ids and all form columns."""
    return number_clients(t, accepted_registrations(t))


def register_clients(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Register new clients: refuse blank names, number the rest, append to clientes.

    Writes ``clientes_registrados`` (alta_id, new id and form columns) and
    appends the client rows to ``clientes`` under ``out_dir`` (a fresh folder
    under the shared folder by default).
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "register_clients")
    finished = published_table(spark, out, "clientes_registrados")
    if finished is not None:
        return finished.select("alta_id", "id_cliente", "nombre", "categoria")
    done = write_table(new_clients(t), f"{out}/clientes_registrados")
    client_columns = [c.split(" ")[0] for c in CLIENTES.split(", ")]
    write_table(done.select(*client_columns), f"{out}/clientes")
    publish_run(spark, out)
    return done.select("alta_id", "id_cliente", "nombre", "categoria")


_NEXT_ID_SQL = """
WITH a AS (SELECT DISTINCT * FROM altas_cliente {where}),
m AS (
  SELECT COALESCE(MAX(CAST(regexp_extract(id_cliente, '^ICE([0-9]+)$', 1) AS DECIMAL(38,0))), 0) AS m
  FROM clientes WHERE regexp_matches(id_cliente, '^ICE([0-9]+)$')
), n AS (
  SELECT a.*, CAST(m.m AS BIGINT) + row_number() OVER (ORDER BY a.recibido, a.alta_id) AS k FROM a, m
)
SELECT alta_id, 'ICE' || lpad(CAST(k AS VARCHAR), CAST(GREATEST(3, length(CAST(k AS VARCHAR))) AS INTEGER), '0') AS id_cliente {extra}
FROM n
"""

ALLOCATE_CLIENT_IDS_SQL = _NEXT_ID_SQL.format(where="", extra="")

REGISTER_CLIENTS_SQL = _NEXT_ID_SQL.format(
    where="WHERE COALESCE(regexp_replace(nombre, '^\\s+|\\s+$', '', 'g'), '') <> ''",
    extra=", nombre, categoria",
)

# ---------------------------------------------------------------- merging

# Fields that take their first usable value on their own; the address stays together.
_SINGLE_FIELDS = ["nombre", "categoria", "telefono", "correo", "rfc", "notas"]
_ADDRESS_FIELDS = ["calle", "numero_exterior", "numero_interior", "colonia", "codigo_postal", "municipio", "estado"]


def _first_usable(value: Column, test: Column) -> Column:
    """``value`` of the smallest client id whose ``test`` text holds more than spaces."""
    return F.min_by(value, F.when(F.trim(test) != "", F.col("id_cliente")))


def client_register_merge(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Make one client of all ids that share a phone or mail, and move their quotations.

    Under ``out_dir`` (a fresh folder under the shared folder by default) the job
    writes ``clientes_unidos`` (every old id with its surviving id, the smallest
    of the group), ``cotizaciones`` with surviving ids, and ``clientes`` with one
    record per group.  Single fields take the first usable value in id order, the
    address comes whole from the first id that has a street.  Returns the
    merged records with their number of ids and quotations.  No table is
    broadcast, so none passes through the driver.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "client_register_merge")
    finished = published_table(spark, out, "registro_unido")
    if finished is not None:
        return finished
    groups = client_contact_groups(spark, t).select("id_cliente", "group_id")
    survivors = write_table(
        t.clientes.join(groups.hint("merge"), "id_cliente", "left").select(
            "id_cliente", F.coalesce("group_id", "id_cliente").alias("surviving_id")
        ),
        f"{out}/clientes_unidos",
    )
    old_id = survivors.withColumnRenamed("id_cliente", "cliente_id")
    moved = t.cotizaciones.join(old_id.hint("merge"), "cliente_id", "left")
    write_table(
        moved.withColumn("cliente_id", F.coalesce("surviving_id", "cliente_id")).select(t.cotizaciones.columns),
        f"{out}/cotizaciones",
    )

    address = F.struct(*_ADDRESS_FIELDS)
    quotes = t.cotizaciones.groupBy("cliente_id").agg(F.count(F.lit(1)).alias("_quotes"))
    merged = (
        t.clientes.join(survivors.hint("merge"), "id_cliente")
        .join(quotes.withColumnRenamed("cliente_id", "id_cliente").hint("merge"), "id_cliente", "left")
        .groupBy("surviving_id")
        .agg(
            *[_first_usable(F.col(name), F.col(name)).alias(name) for name in _SINGLE_FIELDS],
            F.coalesce(_first_usable(address, F.col("calle")), F.min_by(address, "id_cliente")).alias("_address"),
            F.count(F.lit(1)).alias("merged_ids"),
            F.coalesce(F.sum("_quotes"), F.lit(0)).alias("quotes"),
        )
        .select(F.col("surviving_id").alias("id_cliente"), "*", "_address.*")
    )
    client_columns = [c.split(" ")[0] for c in CLIENTES.split(", ")]
    result = write_table(merged.select(*client_columns, "merged_ids", "quotes"), f"{out}/registro_unido")
    write_table(result.select(*client_columns), f"{out}/clientes")
    publish_run(spark, out)
    return result
