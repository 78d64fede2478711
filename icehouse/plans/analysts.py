"""A copy of the stored tables for analysts that names no client or employee."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.rules import CONSIGNED_CLIENT, pool_of_note
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import write_table

HASH_BLOCK = 64
PERSONAL_FIELDS = ("telefono", "correo", "rfc", "calle", "numero_exterior", "numero_interior", "notas")


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as hex digits; null stays null."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(HASH_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def anonymous_tables(t: Tables, secret: str) -> dict[str, DataFrame]:
    """The six stored tables with keys for ids and without personal fields.

    The id of the consigned pool's client stays, and notes keep only the word
    that marks this pool, so stock and sales come out as on the stored tables.
    """

    def person(column: str) -> Column:
        return keyed_hash(F.col(column), secret)

    def client(column: str) -> Column:
        return F.when(F.col(column) == CONSIGNED_CLIENT, F.col(column)).otherwise(person(column))

    def marker(column: str) -> Column:
        return F.when(pool_of_note(F.col(column)) == "consigned", F.lit("diego"))

    nothing = F.lit(None).cast("string")
    return {
        "clientes": t.clientes.withColumns(
            {"id_cliente": client("id_cliente"), "nombre": client("id_cliente"), **dict.fromkeys(PERSONAL_FIELDS, nothing)}
        ),
        "empleados": t.empleados.withColumns({"id_empleado": person("id_empleado"), "nombre": person("id_empleado")}),
        "cotizaciones": t.cotizaciones.withColumns(
            {
                "cliente_id": client("cliente_id"),
                "atendido_por": person("atendido_por"),
                "creado_por": person("creado_por"),
                "notas": nothing,
            }
        ),
        "detalle_cotizacion": t.detalle_cotizacion,
        "produccion_lotes": t.produccion_lotes.withColumn("observaciones", marker("observaciones")),
        "mermas_registros": t.mermas_registros.withColumn("comentarios", marker("comentarios")),
    }


def analyst_copy(spark: SparkSession, source, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the anonymous tables to ``<out_dir>/<table>.parquet``; return the quotations.

    One ``secret`` gives the same keys in every copy, so that copies can be
    joined; without one a new secret is drawn and forgotten.  The copy holds no
    secret, but Spark's event log shows query plans and with them the secret, so
    keep that log as safe.
    """
    out = out_dir or new_output_dir(spark, "analyst_copy")
    tables = anonymous_tables(as_tables(spark, source), secret or secrets.token_hex())
    return {name: write_table(rows, f"{out}/{name}.parquet") for name, rows in tables.items()}["cotizaciones"]
