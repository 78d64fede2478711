"""Loader for the table blocks of a PostgreSQL text dump.

A text dump holds, per table, a header line ``COPY <schema>.<table> (<col>,
...) FROM stdin;``, one tab-separated line per row (``\\N`` for NULL,
backslash escapes for tab, newline, carriage return and backslash, ``t``/``f``
for booleans, timestamps with their UTC offset) and an end line ``\\.``.

The dump is read as text by Spark, so a large dump is split over many tasks.
Every line gets an ordering key (file path, start of its file split, position
in the split).  The few header and end lines are collected to the driver; they
are bounded by the number of tables in the dump, not by its size.  Each data
line is then assigned to its block with a plain projection comparing its key
with the block bounds, split into fields and cast with the table's schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType, TimestampType

from icehouse.session import new_output_dir
from icehouse.sources.tables import Tables
from icehouse.sources.writers import publish_run, published_table, write_table

_COPY = re.compile(r"^COPY\s+(?:[\w\"]+\.)?\"?(\w+)\"?\s*\((.*)\)\s+FROM\s+stdin;\s*$")

_SETVAL = re.compile(r"^SELECT\s+pg_catalog\.setval\('(?:[\w\"]+\.)?\"?(\w+)\"?',\s*(\d+),\s*(true|false)\);\s*$")
SEQUENCES_SCHEMA = "table_name string, column_name string, next_id bigint"


def _order_key() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("i"),
    )


def _key_literal(key) -> Column:
    return F.struct(
        F.lit(key["f"]).cast("string").alias("f"),
        F.lit(key["b"]).cast("bigint").alias("b"),
        F.lit(key["i"]).cast("bigint").alias("i"),
    )


def _between_marks(start, end) -> Column:
    """Whether a line's key lies between those of two marks.

    Parquet keeps bounds for single fields, not for structs.  The fields are therefore
    bounded as well, as far as both marks agree on the ones before, so that a table is
    read from its own part of the lines, also when the whole dump is one file.
    """
    inside = (F.col("k") > _key_literal(start)) & (F.col("k") < _key_literal(end))
    for field in ("f", "b", "i"):
        inside &= F.col(f"k.{field}").between(start[field], end[field])
        if start[field] != end[field]:
            break
    return inside


def _unescape(field: Column) -> Column:
    """Undo the single-letter escapes of COPY text and the doubled backslash.

    Few fields hold a backslash at all; the others are taken as they are.
    """
    marker = "\u0000"
    protected = F.regexp_replace(field, r"\\\\", marker)
    for code, char in (("t", "\t"), ("n", "\n"), ("r", "\r"), ("b", "\b"), ("f", "\f"), ("v", "\v")):
        protected = F.regexp_replace(protected, rf"\\{code}", char)
    return F.when(field.contains("\\"), F.regexp_replace(protected, marker, r"\\")).otherwise(field)


def _cast(text: Column, data_type) -> Column:
    if isinstance(data_type, BooleanType):
        return F.when(text == "t", F.lit(True)).when(text == "f", F.lit(False))
    return text.cast(data_type)


def load_dump_text(
    spark: SparkSession, path: str, schemas: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Load every COPY block under ``path`` into a DataFrame per table.

    ``schemas`` maps table names to Spark DDL; columns named in the block
    header and present in the schema are cast to its types (booleans from
    t/f), schema columns missing from the block are null, and block columns
    outside the schema stay strings.  Tables without a schema are all strings.
    """
    return read_dump(spark, path, schemas)[0]


def read_dump(
    spark: SparkSession, path: str, schemas: dict[str, str] | None = None
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The tables of a dump as in ``load_dump_text``, and the next number of each of its sequences."""
    # Written once: Spark may cut the files differently in a later read, which
    # would give the lines other keys.  File names often differ only near their end,
    # which the bounds of a page leave out by default.
    lines = write_table(
        spark.read.option("recursiveFileLookup", "true").text(path).select("value", _order_key().alias("k")),
        new_output_dir(spark, "load_dump_text"),
        options={"parquet.columnindex.truncate.length": "1024"},
    )
    value = F.col("value")
    marks = lines.where(
        value.startswith("COPY ") | value.startswith("SELECT pg_catalog.setval(") | (value == F.lit("\\."))
    ).collect()
    marks.sort(key=lambda r: (r["k"]["f"], r["k"]["b"], r["k"]["i"]))
    blocks = []
    sequences = {}
    open_block = None
    for row in marks:
        if open_block is not None:  # only the end mark ends a block; a data row may start with COPY
            if row["value"] == "\\.":
                blocks.append((*open_block, row["k"]))
                open_block = None
        elif match := _COPY.match(row["value"]):
            columns = [c.strip().strip('"') for c in match.group(2).split(",")]
            open_block = (match.group(1), columns, row["k"])
        elif match := _SETVAL.match(row["value"]):
            sequences[match.group(1)] = int(match.group(2)) + (match.group(3) == "true")
    tables: dict[str, DataFrame] = {}
    for name, columns, start, end in blocks:
        rows = lines.where(_between_marks(start, end)).select(F.split(F.col("value"), "\t", -1).alias("fields"))
        schema = StructType.fromDDL(schemas[name]) if schemas and name in schemas else None
        types = {f.name: f.dataType for f in schema.fields} if schema else {}
        parsed = {}
        for i, col in enumerate(columns):
            raw = F.try_element_at(F.col("fields"), F.lit(i + 1))
            text = F.when(raw == F.lit("\\N"), F.lit(None)).otherwise(_unescape(raw))
            parsed[col] = _cast(text, types[col]) if col in types else text
        # A dump older than the schema lacks newer columns: they come back as
        # nulls, so every table has its full schema in schema order.
        ordered = [parsed.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields] if schema else []
        extra = [parsed[c].alias(c) for c in columns if c not in types]
        tables[name] = rows.select(*ordered, *extra)
    return tables, sequences


def migrate_dump(spark: SparkSession, path: str, schemas: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Restore the dump's tables that ``schemas`` names, and report what they hold.

    Writes each table under ``out_dir`` with its types, and the next number of every
    key column that has a sequence (named ``<table>_<column>_seq``) as ``secuencias``.
    ``restored_tables`` opens the result; jobs that number new rows go on from there.
    Returns one row per table and column: ``rows``, non-null values as ``filled``,
    ``distinct_values``, characters of text columns as ``chars``, and ``next_id``.
    Repeating a finished migration changes nothing.
    """
    out = out_dir or new_output_dir(spark, "migrate_dump")
    report = published_table(spark, out, "contenido")
    if report is not None:
        return report
    tables, sequences = read_dump(spark, path, schemas)
    # One row per sequence of the dump.
    owned = [
        (table, column, sequences[f"{table}_{column}_seq"])
        for table in schemas
        for column in StructType.fromDDL(schemas[table]).names
        if f"{table}_{column}_seq" in sequences
    ]
    positions = write_table(spark.createDataFrame(owned, SEQUENCES_SCHEMA), f"{out}/secuencias")
    contents = [_contents(name, write_table(tables[name], f"{out}/{name}")) for name in schemas if name in tables]
    described = contents[0]
    for part in contents[1:]:
        described = described.unionByName(part)
    report = write_table(described.join(positions, ["table_name", "column_name"], "left"), f"{out}/contenido")
    publish_run(spark, out)
    return report


def _contents(name: str, table: DataFrame) -> DataFrame:
    """Number of rows, values, different values and characters of each column.

    Equal values of a column are counted together first, so that a column with one
    value in most rows costs no more than any other.
    """
    def entry(field) -> Column:
        value = F.unix_micros(field.name) if isinstance(field.dataType, TimestampType) else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"))

    values = table.select(F.explode(F.array(*map(entry, table.schema.fields))).alias("e")).select("e.*")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum(F.length("value") * F.col("n")).alias("chars"),
    )
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    every = table.sparkSession.createDataFrame([(name, c, c in texts) for c in table.columns], "table_name string, column_name string, is_text boolean")
    none = F.lit(0).cast("bigint")
    return every.join(found, "column_name", "left").select(
        "table_name",
        "column_name",
        *(F.coalesce(c, none).alias(c) for c in ("rows", "filled", "distinct_values")),
        F.when(F.col("is_text"), F.coalesce("chars", none)).alias("chars"),
    )


def restored_tables(spark: SparkSession, out_dir: str, schemas: dict[str, str]) -> Tables:
    """The tables of a finished migration, with the numbers that its database had given out."""
    names = {**schemas, "secuencias": SEQUENCES_SCHEMA}
    frames = {name: published_table(spark, out_dir, name, schema) for name, schema in names.items()}
    if frames["secuencias"] is None:
        raise ValueError(f"no finished migration under {out_dir!r}")
    return Tables(spark, frames={name: frame for name, frame in frames.items() if frame is not None})
