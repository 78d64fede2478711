"""Lazy access to the plant's tables by name.

A ``Tables`` object hands out one DataFrame per table.  Backed by a folder it
reads ``<folder>/<name>.parquet`` (a file or a folder of part files) with the
explicit schema of ``icehouse.schemas``; backed by frames (tests, streaming
micro-batches, freshly written versions) it returns those frames.  Every query
takes either a folder path or a ``Tables`` object as its ``source``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.schemas import TABLE_SCHEMAS
from icehouse.sources.writers import published_table


class Tables:
    """Named tables of one data set, read lazily and cached per name."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.base_dir is None:
            raise KeyError(f"table {name!r} has no frame and no folder to read from")
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            schema = TABLE_SCHEMAS.get(name)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            frame = reader.parquet(self.path(name))
            self._frames[name] = frame
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def last_number(self, table: str, column: str) -> Column:
        """Highest number that a restored database had given out for a key column, or 0.

        Restored tables come with a frame ``secuencias``; numbers of deleted rows
        count, so they are never given twice.
        """
        positions = self._frames.get("secuencias")
        if positions is None:
            return F.lit(0).cast("bigint")
        own = positions.where((F.col("table_name") == table) & (F.col("column_name") == column))
        return own.agg(F.coalesce(F.max("next_id") - 1, F.lit(0)).cast("bigint").alias("m")).scalar()

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the given names are replaced by the given frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, merged)

    def with_runs(self, *out_dirs: str) -> "Tables":
        """A copy that also holds the rows added by finished write jobs, so that
        the next run numbers its records after theirs."""
        frames = {}
        for name, schema in TABLE_SCHEMAS.items():
            for out_dir in out_dirs:
                added = published_table(self.spark, out_dir, name, schema)
                if added is not None:
                    frames[name] = frames.get(name, self.table(name)).unionByName(added)
        return self.with_frames(**frames)


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or a ready ``Tables`` object."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
