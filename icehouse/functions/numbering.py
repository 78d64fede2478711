"""Gap-free numbering and running sums that do not funnel a group into one task.

A plain ``row_number() over (partition by g order by o)`` sends every row of a
group to one task; with one busy group (one plant day, or a single global
sequence) that task holds a large share of the table.  Here the rows are first
cut into ordered buckets (for example the hour of a timestamp), which must
respect the ordering: every row of an earlier bucket sorts before every row of
a later one.  Counts per (group, bucket) form a small table whose running total
gives each bucket's offset; inside a bucket an ordinary window numbers the
rows.  The small table has one row per group and bucket, so its size is
bounded by the calendar span, not by the number of rows, and it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_number(
    df: DataFrame,
    group: Sequence[str],
    bucket: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... within each ``group`` following ``order``.

    ``bucket`` names columns already on ``df`` whose ascending order agrees
    with ``order``.  Rows of one group are numbered without gaps.  Pass
    ``broadcast_offsets=False`` when the (group, bucket) table is not bounded
    by the calendar; it is then joined by key instead.
    """
    group, bucket = list(group), list(bucket)
    counts = df.groupBy(*group, *bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, *bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group, *bucket).orderBy(*order)
    numbered = df.withColumn("_inner", F.row_number().over(within))
    keys = [*group, *bucket]
    renamed = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_offset")
    cond = F.lit(True)
    for i, key in enumerate(keys):
        cond = cond & numbered[key].eqNullSafe(renamed[f"_k{i}"])
    side = F.broadcast(renamed) if broadcast_offsets else renamed
    joined = numbered.join(side, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    return joined.withColumn(name, (F.col("_offset") + F.col("_inner")).cast("bigint")).drop("_offset", "_inner")


def ordered_sum(
    df: DataFrame,
    group: Sequence[str],
    bucket: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str = "running",
    broadcast_offsets: bool = True,
    null_keys: bool = True,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` within each ``group`` following ``order``.

    Same two-phase scheme as ``ordered_number``: a window inside each
    (group, bucket) plus the total of all earlier buckets of the group,
    taken from a table of bucket totals, broadcast or joined by key.  Pass
    ``null_keys=False`` when no group or bucket column is ever null: rows then
    meet their totals where the window left them, without a second shuffle.
    """
    group, bucket = list(group), list(bucket)
    totals = df.groupBy(*group, *bucket).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, *bucket]
    offsets = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*group, *bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = df.withColumn("_inner", F.sum(value).over(within))
    cond = F.lit(True)
    for i, key in enumerate(keys):
        cond = cond & (running[key].eqNullSafe(offsets[f"_k{i}"]) if null_keys else running[key] == offsets[f"_k{i}"])
    side = F.broadcast(offsets) if broadcast_offsets else offsets
    joined = running.join(side, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    return joined.withColumn(name, F.col("_offset") + F.col("_inner")).drop("_offset", "_inner")


def neighbour_value(
    df: DataFrame, key: str, bucket: str, order: str, value: str, name: str, following: bool = False
) -> DataFrame:
    """Add ``name`` = ``value`` of the row before (or after) within each ``key`` by ``order``.

    ``bucket`` is a non-null column whose order agrees with ``order``.  Inside a
    bucket an ordinary window looks at the next row; at its edge the value comes
    from the nearest other bucket of the key, found among one row per bucket.
    ``value`` itself must not be null; ``name`` is null where no neighbour exists.
    """
    edge_of, look = (F.min_by, F.lead) if following else (F.max_by, F.lag)
    place = F.coalesce(F.col(order), F.lit("0001-01-01").cast("timestamp"))
    edges = df.groupBy(key, bucket).agg(edge_of(F.col(value), place).alias("_edge"))
    edges = edges.select(key, bucket, look("_edge").over(Window.partitionBy(key).orderBy(bucket)).alias("_outside"))
    inside = look(value).over(Window.partitionBy(key, bucket).orderBy(F.asc_nulls_first(order)))
    return (
        df.withColumn("_inside", inside)
        .join(edges, [key, bucket])
        .withColumn(name, F.coalesce("_inside", "_outside"))
        .drop("_inside", "_outside")
    )
