"""Sinks for streaming jobs: keyed upserts and per-batch appends on Parquet.

Plain Parquet has no MERGE, so a keyed upsert rewrites only the hash buckets
that the micro-batch touches: the table is partitioned by ``_bucket`` and
written with dynamic partition overwrite.  The rewritten buckets are first
materialised with a reliable checkpoint (the table cannot be read and
overwritten in the same job).  Batch rows carry absolute values (the full
current aggregate of a key), so replaying a batch after a failure writes the
same buckets again: the upsert is idempotent.

Per-batch appends write ``_batch=<id>`` partitions with dynamic overwrite, so
a replayed batch replaces its own earlier attempt instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from icehouse.sources.writers import read_if_exists


def _bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def touched_buckets(frame: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """Bucket numbers of the keys in ``frame`` (at most ``buckets`` values)."""
    return [r[0] for r in _bucketed(frame, keys, buckets).select("_bucket").distinct().collect()]


def rows_in_buckets(spark: SparkSession, path: str, bucket_ids: list[int]) -> DataFrame | None:
    """Rows of the bucketed table at ``path`` in the given buckets only.

    The filter is on the partition column, so only those folders are read.
    """
    current = read_if_exists(spark, path)
    if current is None:
        return None
    return current.where(F.col("_bucket").isin(bucket_ids))


def upsert(
    batch: DataFrame,
    keys: Sequence[str],
    path: str,
    buckets: int = 16,
    deleted: str | None = None,
) -> None:
    """Replace the rows of ``path`` whose keys appear in ``batch`` by the batch rows.

    When ``deleted`` names a boolean column, batch rows flagged true remove
    their key instead.  Null keys match null keys.  Only the buckets that
    the batch touches are read and rewritten.
    """
    spark = batch.sparkSession
    fresh = _bucketed(batch, keys, buckets)
    in_touched = rows_in_buckets(spark, path, touched_buckets(batch, keys, buckets))
    incoming = fresh.where(~F.col(deleted)).drop(deleted) if deleted else fresh
    if in_touched is not None:
        cond = F.lit(True)
        renamed = fresh.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        for k in keys:
            cond = cond & in_touched[k].eqNullSafe(renamed[f"_k_{k}"])
        kept = in_touched.join(renamed, cond, "left_anti")
        merged = kept.unionByName(incoming.select(*kept.columns))
    else:
        merged = incoming
    # Reliable checkpoint: the buckets are read above and overwritten below.
    merged = merged.checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch as partition ``_batch=<batch_id>``."""
    (
        df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id`` (None if none yet)."""
    frame = read_if_exists(spark, path)
    if frame is None:
        return None
    return frame.where(F.col("_batch") < batch_id)


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows that ``write_batch`` wrote for one micro-batch, possibly none."""
    named = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return spark.read.schema(f"{named}, _batch bigint").parquet(path).where(F.col("_batch") == batch_id)
