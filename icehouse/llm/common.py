"""Helpers shared by the text operators: table access, written intermediate
tables and the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.session import new_output_dir

# A word is a run of characters other than the six ASCII white-space ones.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# White space between words.
BLANKS = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back, so that
    later steps neither recompute it nor depend on a single executor."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spaced(text: Column) -> Column:
    """The text with every white-space character turned into a space; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS.lstrip(" "):
        out = F.replace(out, F.lit(blank), F.lit(" "))
    return out


def words_of(spaced_text: Column) -> Column:
    """The words of a text that went through ``spaced``, in order."""
    return F.filter(F.split(spaced_text, " "), lambda w: w != F.lit(""))


def text_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key's text modulo ``modulus``: a stable fold number."""
    return F.crc32(key.cast("string")) % modulus
