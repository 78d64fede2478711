"""Writing table versions and the new rows of one run to a shared folder.

Write jobs materialise their result once and hand back a DataFrame read from
the written files.  This cuts the lineage: if an executor is lost later, the
rows are re-read from the shared folder instead of recomputing the whole job.

A run's tables count once the run is marked as published.  Repeating a finished
run returns what it wrote; repeating a stopped one overwrites its remains.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (Parquet, or JSON lines with
    ``fmt="json"``) and return it read back with the same schema.  ``options``
    go to the writer."""
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    writer = df.write.mode("overwrite").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def publish_run(spark: SparkSession, out_dir: str) -> None:
    """Mark everything that a write job left under ``out_dir`` as complete."""
    spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/published")


def published_table(spark: SparkSession, out_dir: str, name: str, schema: str | None = None) -> DataFrame | None:
    """A table written by a complete run; None if the run never finished or has no such table."""
    if read_if_exists(spark, f"{out_dir}/published") is None:
        return None
    return read_if_exists(spark, f"{out_dir}/{name}", schema)
