"""Lot registration: lot form posts become production lots.

A form is accepted when every bag text is blank or a signed integer; blank
bags count 0, total kilograms are 1a + 3b + 5c + 15d, the shift comes from the
plant-local hour of the post, seconds fields that are not non-negative
integers become 0.  Lot ids are ``yyMMdd-NN``: the plant day and a running
number that continues after the largest number already stored for that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.numbering import ordered_number
from icehouse.functions.rules import BAG_SIZES, shift_of_hour
from icehouse.functions.text import int_or_zero, is_blank, is_int_text, strip_text, zero_pad
from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

BAG_COLUMNS = [f"bolsas_{s}kg" for s in BAG_SIZES]

LOT_COLUMNS = [
    "id_lote",
    "turno",
    "bolsas_1kg",
    "bolsas_3kg",
    "bolsas_5kg",
    "bolsas_15kg",
    "total_kg",
    "observaciones",
    "fecha_hora_registro",
    "tiempo_congelacion_s",
    "tiempo_defrost_s",
]


def distinct_forms(t: Tables) -> DataFrame:
    """Lot forms with resent copies dropped (copies are identical rows)."""
    return t.formularios_lote.dropDuplicates(["form_id"])


def bag_ok(text: Column) -> Column:
    return is_blank(text) | is_int_text(text)


def with_validation(forms: DataFrame) -> DataFrame:
    """Add ``bad_fields``: names of the bag columns that are not integers, in size order."""
    names = F.array(*[F.when(~bag_ok(F.col(c)), F.lit(c)) for c in BAG_COLUMNS])
    return forms.withColumn("bad_fields", F.filter(names, lambda x: x.isNotNull()))


def _seconds(text: Column) -> Column:
    value = strip_text(text).try_cast("int")
    return F.when(is_int_text(text) & (value >= 0), value).otherwise(F.lit(0))


def stored_day_max(t: Tables, extra_ids: DataFrame | None = None) -> DataFrame:
    """Largest lot number already used per day prefix (yyMMdd) of stored lots.

    Only ids of the form ``yyMMdd-<digits>`` count; new ids have that form, so
    ids of any other form can never collide with them.
    """
    pattern = r"^([0-9]{6})-([0-9]+)$"
    ids = t.produccion_lotes.select("id_lote")
    if extra_ids is not None:
        ids = ids.unionByName(extra_ids.select("id_lote"))
    ids = ids.where(F.col("id_lote").rlike(pattern))
    return ids.groupBy(F.regexp_extract("id_lote", pattern, 1).alias("prefix")).agg(
        F.max(F.regexp_extract("id_lote", pattern, 2).try_cast("bigint")).alias("day_max")
    )


def assign_lot_ids(
    t: Tables, forms: DataFrame, extra_ids: DataFrame | None = None, day_max: DataFrame | None = None
) -> DataFrame:
    """Give each form a lot id continuing its plant day's numbering.

    Numbering follows (enviado, form_id) within the day; the hour of the post
    is the bucket of the two-phase numbering, so one busy day is spread over
    up to 24 tasks.  ``extra_ids`` holds lot ids handed out but not yet in
    the stored table (earlier micro-batches of a stream); ``day_max`` may
    pass a precomputed (prefix, day_max) table instead of scanning the
    stored lots.
    """
    local = local_time(F.col("enviado"))
    staged = forms.withColumn("prefix", F.date_format(local, "yyMMdd")).withColumn("_hour", F.hour(local))
    numbered = ordered_number(staged, ["prefix"], ["_hour"], [F.col("enviado"), F.col("form_id")])
    if day_max is None:
        day_max = stored_day_max(t, extra_ids)
    with_max = numbered.join(day_max, "prefix", "left")
    number = F.coalesce(F.col("day_max"), F.lit(0)) + F.col("seq")
    return with_max.withColumn(
        "id_lote", F.concat(F.col("prefix"), F.lit("-"), zero_pad(number, 2))
    ).drop("prefix", "_hour", "seq", "day_max")


def lots_from_forms(forms: DataFrame) -> DataFrame:
    """Lot rows (without id) from accepted forms: bags, total kg, shift, seconds."""
    bags = {c: int_or_zero(F.col(c)) for c in BAG_COLUMNS}
    total = sum((F.lit(s) * bags[f"bolsas_{s}kg"].cast("bigint") for s in BAG_SIZES), F.lit(0).cast("bigint"))
    return forms.select(
        "form_id",
        "enviado",
        shift_of_hour(F.hour(local_time(F.col("enviado")))).alias("turno"),
        *[bags[c].cast("int").alias(c) for c in BAG_COLUMNS],
        total.try_cast("int").alias("total_kg"),
        "observaciones",
        F.col("enviado").alias("fecha_hora_registro"),
        _seconds(F.col("tiempo_congelacion_s")).alias("tiempo_congelacion_s"),
        _seconds(F.col("tiempo_defrost_s")).alias("tiempo_defrost_s"),
    )


def registered_lots(t: Tables, checked: DataFrame | None = None) -> DataFrame:
    """Accepted forms as lot rows with their new lot ids (lazy, nothing written)."""
    checked = checked if checked is not None else with_validation(distinct_forms(t))
    accepted = lots_from_forms(checked.where(F.size("bad_fields") == 0))
    return assign_lot_ids(t, accepted).select("form_id", *LOT_COLUMNS)


def refused_forms(t: Tables, checked: DataFrame | None = None) -> DataFrame:
    """Forms with a bag text that is not an integer, naming the failing columns."""
    checked = checked if checked is not None else with_validation(distinct_forms(t))
    return checked.where(F.size("bad_fields") > 0).select("form_id", "bad_fields")


def register_lots(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Register the lot forms: append accepted lots, quarantine refused forms.

    Writes under ``out_dir`` (a fresh folder under the session's shared
    folder by default): ``lotes_registrados`` (accepted forms with their lot
    ids), ``produccion_lotes`` (the lots appended, lot-table columns) and
    ``lotes_rechazados`` (quarantine).  Returns the accepted forms as read
    back from the written table.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "register_lots")
    finished = published_table(spark, out, "lotes_registrados")
    if finished is not None:
        return finished
    checked = with_validation(distinct_forms(t)).persist()
    write_table(refused_forms(t, checked), f"{out}/lotes_rechazados")
    done = write_table(registered_lots(t, checked), f"{out}/lotes_registrados")
    write_table(done.select(*LOT_COLUMNS), f"{out}/produccion_lotes")
    checked.unpersist()
    publish_run(spark, out)
    return done


def register_lots_rejected(spark: SparkSession, source) -> DataFrame:
    """Quarantine of lot forms whose bag counts are not integers."""
    return refused_forms(as_tables(spark, source))


def allocate_lot_ids(spark: SparkSession, source) -> DataFrame:
    """Lot ids for all distinct forms (no validation), continuing each day's numbering."""
    t = as_tables(spark, source)
    return assign_lot_ids(t, distinct_forms(t)).select("form_id", "id_lote")


_BAG_OK_SQL = (
    "({0} IS NULL OR regexp_replace({0}, '^\\s+|\\s+$', '', 'g') = '' "
    "OR (regexp_matches(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
    "AND TRY_CAST(regexp_replace({0}, '^\\s+|\\s+$', '', 'g') AS INTEGER) IS NOT NULL))"
)

REGISTER_LOTS_REJECTED_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM formularios_lote),
b AS (
  SELECT form_id, [CASE WHEN NOT {_BAG_OK_SQL.format('bolsas_1kg')} THEN 'bolsas_1kg' END,
                   CASE WHEN NOT {_BAG_OK_SQL.format('bolsas_3kg')} THEN 'bolsas_3kg' END,
                   CASE WHEN NOT {_BAG_OK_SQL.format('bolsas_5kg')} THEN 'bolsas_5kg' END,
                   CASE WHEN NOT {_BAG_OK_SQL.format('bolsas_15kg')} THEN 'bolsas_15kg' END] AS a
  FROM f
)
SELECT form_id, list_filter(a, lambda x: x IS NOT NULL) AS bad_fields FROM b
WHERE len(list_filter(a, lambda x: x IS NOT NULL)) > 0
"""

_LOT_IDS_SQL = """
WITH f AS (SELECT DISTINCT * FROM formularios_lote),
d AS (
  SELECT form_id, enviado, strftime(timezone('America/Mexico_City', enviado), '%y%m%d') AS prefix FROM f {where}
),
m AS (
  SELECT regexp_extract(id_lote, '^([0-9]{{6}})-([0-9]+)$', 1) AS prefix,
         MAX(TRY_CAST(regexp_extract(id_lote, '^([0-9]{{6}})-([0-9]+)$', 2) AS BIGINT)) AS mx
  FROM produccion_lotes WHERE regexp_matches(id_lote, '^([0-9]{{6}})-([0-9]+)$') GROUP BY 1
)
SELECT d.form_id, d.prefix || '-' || lpad(CAST(COALESCE(m.mx, 0)
       + row_number() OVER (PARTITION BY d.prefix ORDER BY d.enviado, d.form_id) AS VARCHAR),
       CAST(GREATEST(2, length(CAST(COALESCE(m.mx, 0)
       + row_number() OVER (PARTITION BY d.prefix ORDER BY d.enviado, d.form_id) AS VARCHAR))) AS INTEGER), '0') AS id_lote
FROM d LEFT JOIN m ON m.prefix = d.prefix
"""

ALLOCATE_LOT_IDS_SQL = _LOT_IDS_SQL.format(where="")


def _int_or_zero_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN COALESCE({stripped}, '') = '' THEN 0 ELSE TRY_CAST({stripped} AS INTEGER) END"


def _seconds_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches(COALESCE({stripped}, ''), '^[+-]?[0-9]+$') AND TRY_CAST({stripped} AS INTEGER) >= 0 "
        f"THEN TRY_CAST({stripped} AS INTEGER) ELSE 0 END"
    )


_ACCEPTED_SQL = " AND ".join(_BAG_OK_SQL.format(c) for c in BAG_COLUMNS)

REGISTER_LOTS_SQL = f"""
WITH ids AS ({_LOT_IDS_SQL.format(where="WHERE " + _ACCEPTED_SQL)}),
f AS (SELECT DISTINCT * FROM formularios_lote)
SELECT f.form_id, ids.id_lote,
       CASE WHEN hour(timezone('America/Mexico_City', f.enviado)) BETWEEN 6 AND 13 THEN 'M'
            WHEN hour(timezone('America/Mexico_City', f.enviado)) BETWEEN 14 AND 21 THEN 'V' ELSE 'N' END AS turno,
       {_int_or_zero_sql('f.bolsas_1kg')} AS bolsas_1kg, {_int_or_zero_sql('f.bolsas_3kg')} AS bolsas_3kg,
       {_int_or_zero_sql('f.bolsas_5kg')} AS bolsas_5kg, {_int_or_zero_sql('f.bolsas_15kg')} AS bolsas_15kg,
       CAST({_int_or_zero_sql('f.bolsas_1kg')} + 3 * {_int_or_zero_sql('f.bolsas_3kg')}
            + 5 * {_int_or_zero_sql('f.bolsas_5kg')} + 15 * {_int_or_zero_sql('f.bolsas_15kg')} AS INTEGER) AS total_kg,
       f.observaciones, f.enviado AS fecha_hora_registro,
       {_seconds_sql('f.tiempo_congelacion_s')} AS tiempo_congelacion_s,
       {_seconds_sql('f.tiempo_defrost_s')} AS tiempo_defrost_s
FROM f JOIN ids ON ids.form_id = f.form_id
"""
