"""URL filtering by host and path rules and a cascade of Bloom filters.

A Bloom filter of the listed hosts also matches some others.  The next level
encodes exactly those, the level after it the listed hosts that the second one
matches by mistake, and so on until a level makes no mistake on any host of
the corpus.  Because the levels were built against the corpus's complete set of
hosts, testing them in turn is exact for every page, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import materialize, read_table

# (verdict, host, path): a rule holds for its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# A host is listed if one of these words is part of its name.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
BITS_PER_KEY = 10
HASHES = 7
# Filters up to this size are sent to the tasks; more keys are dealt into groups.
MAX_FILTER_BYTES = 64 << 20


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...], field: int) -> Column:
    """Verdict (field 0) or text (field 1) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.lit((verdict, name + start)[field])).otherwise(found)
    return found


@dataclass
class Cascade:
    """Levels of filter words; even levels encode listed keys, odd ones others."""

    levels: list[np.ndarray]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys, given as two hashes each, are listed."""
        listed = np.zeros(len(first), dtype=bool)
        left = np.arange(len(first))
        for number, words in enumerate(self.levels):
            inside = _in_filter(words, number, first[left], second[left])
            listed[left] = inside == (number % 2 == 0)
            left = left[inside]
        return listed


def _places(bits: int, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bit numbers of each key, one row per hash function."""
    start = first.astype(np.uint64) + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15)
    step = (second.astype(np.uint64) ^ start >> np.uint64(29)) | np.uint64(1)
    return np.array([(start + np.uint64(i) * step) >> np.uint64(7) for i in range(HASHES)]) % np.uint64(bits)


def _in_filter(words: np.ndarray, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    places = _places(64 * len(words), level, first, second)
    return ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _build_level(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """A filter over the rows' hashes: tasks set bits, equal words are merged by or."""
    size = max(1, -(-count * BITS_PER_KEY // 64))

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = _places(64 * size, level, batch["h1"].to_numpy(), batch["h2"].to_numpy()).ravel()
            bits = np.uint64(1) << (places & np.uint64(63))
            yield pd.DataFrame({"word": (places >> np.uint64(6)).astype(np.int64), "bits": bits.view(np.int64)})

    merged = keys.select("h1", "h2").mapInPandas(set_bits, "word bigint, bits bigint").groupBy("word")
    found = merged.agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(size, dtype=np.uint64)
    words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return words


def _matched(keys: DataFrame, words: np.ndarray, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def inside(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_in_filter(shared.value, level, first.to_numpy(), second.to_numpy()))

    return keys.where(inside("h1", "h2"))


def build_cascade(keys: DataFrame) -> Cascade:
    """Build levels until none errs on the ``keys`` (h1, h2, listed)."""
    encoded, tested = keys.where("listed"), keys.where("NOT listed")
    levels: list[np.ndarray] = []
    while count := encoded.count():
        levels.append(_build_level(encoded, count, len(levels)))
        errors = materialize(_matched(tested, levels[-1], len(levels) - 1), "filter-errors")
        encoded, tested = errors, encoded
    return Cascade(levels)


def _hashes(key: Column) -> dict[str, Column]:
    return {"h1": F.xxhash64(key), "h2": F.xxhash64(F.lit("second"), key)}


def _contains(cascade: Broadcast):
    @F.pandas_udf("boolean")
    def contains(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(cascade.value.contains(first.to_numpy(), second.to_numpy()))

    return contains


def with_membership(
    rows: DataFrame, key: str, listed: Column, name: str = "listed", more: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: whether the row's ``key`` is listed.

    ``listed`` is evaluated once per distinct key; the first column of ``more``
    lists further keys, of any number.  Keys are dealt into groups
    whose filters stay under ``MAX_FILTER_BYTES``; a pass over the rows tests
    one group.  A null key is never listed.
    """
    keys = rows.where(F.col(key).isNotNull()).select(key).distinct()
    keys = keys.withColumn("listed", F.coalesce(listed, F.lit(False)))
    if more is not None:
        others = more.select(F.col(more.columns[0]).alias(key), F.lit(True).alias("listed")).where(F.col(key).isNotNull())
        keys = keys.unionByName(others).groupBy(key).agg(F.bool_or("listed").alias("listed"))
    keys = materialize(keys.withColumns(_hashes(F.col(key))), "filter-keys")
    groups = max(1, -(-keys.where("listed").count() * BITS_PER_KEY // (8 * MAX_FILTER_BYTES)))
    passes = []
    for group in range(groups):
        here = F.pmod(F.xxhash64(F.lit("group"), F.col(key)), F.lit(groups)) == group
        shared = rows.sparkSession.sparkContext.broadcast(build_cascade(keys.where(here)))
        hashes = _hashes(F.col(key))
        member = _contains(shared)(hashes["h1"], hashes["h2"])
        passes.append(rows.where(F.coalesce(here, F.lit(group == 0))).withColumn(name, F.col(key).isNotNull() & member))
    return reduce(DataFrame.unionByName, passes)


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: tuple[tuple[str, str, str], ...] = RULES,
    listed_words: tuple[str, ...] = LISTED_WORDS,
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits a URL decides; without one, ``block`` if the
    host is listed and ``allow`` otherwise.  Hosts with one of ``listed_words`` in
    their name are listed, and those in the first column of ``listed_hosts``, a
    blocklist in lower case (nulls and repeated hosts in it do nothing).  A URL that is null or
    has no ``://`` has an empty host and path and is allowed.  Columns of these
    names are replaced.
    """
    rows = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url)).withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    named = F.col("host").rlike(rf"(^|[.-])({'|'.join(listed_words)})([.-]|$)") if listed_words else F.lit(False)
    judged = with_membership(rows, "host", named, "_listed", listed_hosts)
    host, path = F.col("host"), F.col("path")
    fallback = F.when(F.col("_listed"), "block").otherwise("allow")
    return judged.withColumns(
        {
            "rule": _matching_rule(host, path, rules, 1),
            "verdict": F.coalesce(_matching_rule(host, path, rules, 0), fallback),
        }
    ).drop("_listed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
