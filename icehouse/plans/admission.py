"""Shrinkage admission: requests are accepted only against the remaining stock.

Per (pool, bag size) the requests are decided in order, greedily with skip:
a request larger than what is left is refused and changes nothing, so a later
smaller request may still pass.  Until a cell's first refusal every valid
request is accepted, so that head is decided in parallel from a running sum.
After it each decision depends on the earlier ones, so the tail is a fold.

The fold runs with ``mapInPandas`` over data that Spark has hash-partitioned by
(pool, size) and sorted within each partition; batches stream through the
Python worker in that order with the remaining stock of each cell carried
from batch to batch.  No cell's history is ever held in memory at once, only
one Arrow batch and one number per cell.  Cells are spread over tasks; the
tail of one cell is decided in one task because every decision needs the
previous one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.numbering import ordered_number, ordered_sum
from icehouse.functions.rules import pool_of_note
from icehouse.operators.stock import STOCK_SNAPSHOT_SQL, stock_cells
from icehouse.session import new_output_dir, shared_dir
from icehouse.sources.tables import Tables, as_tables
from icehouse.sources.writers import publish_run, published_table, write_table

CELL = ["pool", "tamano_kg"]
# Undecided requests of a pool and size that one task may decide one after another.
FOLD_REQUESTS = 1_000_000

DECISION_SCHEMA = (
    "request_id bigint, pool string, tamano_kg int, cantidad_bolsas int, accepted boolean, stock_before bigint"
)


def with_opening_stock(t: Tables, requests: DataFrame) -> DataFrame:
    """Requests with their pool and the opening stock of their cell.

    The stock grid has eight rows, so it is broadcast.  Sizes outside it open at 0.
    The grid is kept in the session's checkpoint folder: the requests are used
    several times, and each time all stock movements would be summed up again.
    """
    shared_dir(t.spark)
    cells = stock_cells(t).select("pool", "tamano_kg", F.col("stock").alias("opening")).checkpoint()
    opening = F.broadcast(cells)
    tagged = requests.withColumn("pool", pool_of_note(F.col("comentarios")))
    return tagged.join(opening, ["pool", "tamano_kg"], "left").withColumn(
        "opening", F.coalesce("opening", F.lit(0)).cast("bigint")
    )


def decide_run(qty: np.ndarray, left: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Greedy-with-skip decisions for one cell's requests in order.

    ``qty`` holds the requested bags (NaN or <= 0 for requests that are
    refused outright).  Returns (accepted, stock seen before each request,
    stock left).  Requests are taken in windows: when the stock covers a
    whole window it is accepted at once from cumulative sums and the next
    window doubles; at the first request that does not fit, the run before
    it is accepted, and that request and all following ones that cannot fit
    are refused in one stretch (a refusal changes nothing), up to the next
    request small enough for the stock left.  Windows grow while they fit,
    so the work stays close to linear whether stock is ample or short.
    """
    n = len(qty)
    valid = np.nan_to_num(qty, nan=0.0) > 0
    take = np.where(valid, np.nan_to_num(qty, nan=0.0), 0.0).astype(np.int64)
    accepted = np.zeros(n, dtype=bool)
    before = np.zeros(n, dtype=np.int64)
    i, width = 0, 64
    while i < n:
        end = min(n, i + width)
        seg = take[i:end]
        run = np.cumsum(seg)
        if run[-1] <= left:
            before[i:end] = left - (run - seg)
            accepted[i:end] = valid[i:end]
            left -= int(run[-1])
            i, width = end, min(width * 2, 1 << 20)
            continue
        stop = int(np.argmax(run > left))
        if stop:
            before[i : i + stop] = left - (run[:stop] - seg[:stop])
            accepted[i : i + stop] = valid[i : i + stop]
            left -= int(run[stop - 1])
            i += stop
        # Request i does not fit.  It and every following request that
        # cannot fit either are refused in one stretch, up to the next
        # valid request small enough for what is left.
        j, skip = i + 1, 64
        while j < n:
            end = min(n, j + skip)
            fit = np.flatnonzero(valid[j:end] & (take[j:end] <= left))
            if fit.size:
                end = j + int(fit[0])
                before[i:end] = left
                j = end
                break
            j, skip = end, skip * 2
        before[i:j] = left
        i, width = j, 64
    return accepted, before, left


def fold_admission(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedy-with-skip decisions over rows sorted by cell and order keys.

    Each batch carries request_id, pool, tamano_kg, cantidad_bolsas and
    opening.  The remaining stock per cell lives in a small dict for the
    whole partition.
    """
    remaining: dict[tuple, int] = {}
    for batch in batches:
        n = len(batch)
        accepted = np.zeros(n, dtype=bool)
        before = pd.array([None] * n, dtype="Int64")
        sizes = batch["tamano_kg"]
        cells = pd.Series(list(zip(batch["pool"], sizes)), index=batch.index)
        # Rows of one cell are contiguous (the input is sorted by cell).
        starts = np.flatnonzero(np.r_[True, cells.to_numpy()[1:] != cells.to_numpy()[:-1]]) if n else []
        bounds = list(starts) + [n]
        for a, b in zip(bounds[:-1], bounds[1:]):
            size = sizes.iloc[a]
            if size is None or pd.isna(size):
                continue
            key = (batch["pool"].iloc[a], int(size))
            left = remaining.get(key)
            if left is None:
                left = int(batch["opening"].iloc[a])
            qty = batch["cantidad_bolsas"].iloc[a:b].to_numpy(dtype="float64", na_value=np.nan)
            acc, seen, left = decide_run(qty, left)
            accepted[a:b] = acc
            before[a:b] = seen
            remaining[key] = left
        yield pd.DataFrame(
            {
                "request_id": batch["request_id"],
                "pool": batch["pool"],
                "tamano_kg": batch["tamano_kg"].astype("Int32"),
                "cantidad_bolsas": batch["cantidad_bolsas"].astype("Int32"),
                "accepted": accepted,
                "stock_before": before,
            }
        )


def fold_requests(requests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Decide requests (with pool and opening columns) one by one per cell in ``order``."""
    staged = (
        requests.select("request_id", *CELL, "cantidad_bolsas", "opening", *order)
        .repartition(*CELL)
        .sortWithinPartitions(*CELL, *order)
        .select("request_id", *CELL, "cantidad_bolsas", "opening")
    )
    return staged.mapInPandas(fold_admission, DECISION_SCHEMA)


def decide_phase(requests: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Decide each cell's requests until its stock falls below a power of two.

    ``requests`` are valid and no larger than their cell's ``opening``.  Returns
    the accepted ones, and the later ones that may still pass, with the stock
    left as their ``opening``.
    """
    bags, key = F.col("cantidad_bolsas"), F.struct(*order)
    level = F.expr("shiftleft(1L, length(bin(opening)) - 1)")
    staged = requests.withColumn("_small", F.when(bags < level, bags).otherwise(F.lit(0)).cast("bigint"))
    summed = ordered_sum(staged, CELL, ["_day"], [F.col(c) for c in order], "_small", "_used").checkpoint()
    left = F.col("opening") - F.col("_used")
    small = F.col("_small") > 0
    # The phase ends with the small request that takes the stock below the level
    # or with the first large one that fits.
    last = (
        summed.where((small & (left < level)) | (~small & (bags <= left)))
        .groupBy(*CELL)
        .agg(F.min(F.struct(key.alias("k"), F.when(small, left).otherwise(left - bags).alias("left"))).alias("_last"))
    )
    marked = summed.join(F.broadcast(last), CELL, "left")
    ended = F.col("_last").isNotNull()
    accepted = marked.where((small & (~ended | (key <= F.col("_last.k")))) | (ended & (key == F.col("_last.k"))))
    later = marked.where(ended & (key > F.col("_last.k")) & (bags <= F.col("_last.left")))
    return accepted, later.withColumn("opening", F.col("_last.left")).select(requests.columns)


def accepted_requests(requests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Ids and bags of the accepted requests; see ``decide_phase`` for the input."""
    taken = []
    while True:
        requests = requests.checkpoint()
        most = requests.groupBy(*CELL).count().agg(F.max("count")).first()[0] or 0
        if most <= FOLD_REQUESTS:
            break
        accepted, requests = decide_phase(requests, order)
        taken.append(accepted)
    taken.append(fold_requests(requests, order).where("accepted"))
    columns = ["request_id", F.col("cantidad_bolsas").cast("bigint").alias("_acc")]
    return reduce(DataFrame.unionByName, [rows.select(*columns) for rows in taken])


def admission_decisions(t: Tables, keep_fields: bool = False) -> DataFrame:
    """Decisions for every distinct request, in (solicitado, request_id) order per cell.

    Until the first refusal of a cell every valid request is accepted, so
    that head is decided in parallel from a running sum of requested bags
    (``ordered_sum``, bucketed by day).  After it the stock stays
    below what was left before that refusal, so only requests no larger than
    that amount can still pass; ``accepted_requests`` decides these, and the
    stock every tail request sees follows from a second running sum
    of the accepted bags.  Requests without a size are refused with no stock
    seen.  ``keep_fields`` also keeps each request's comment and time.

    Running sums are kept in the session's checkpoint folder.
    """
    shared_dir(t.spark)
    order = ["solicitado", "request_id"]
    requests = with_opening_stock(t, t.solicitudes_merma.dropDuplicates(["request_id"]))
    sized = requests.where(F.col("tamano_kg").isNotNull())
    extra = ["comentarios", "solicitado"] if keep_fields else []
    unsized = requests.where(F.col("tamano_kg").isNull()).select(
        "request_id",
        "pool",
        "tamano_kg",
        "cantidad_bolsas",
        F.lit(False).alias("accepted"),
        F.lit(None).cast("bigint").alias("stock_before"),
        *extra,
    )
    valid = F.coalesce(F.col("cantidad_bolsas") > 0, F.lit(False))
    staged = sized.withColumn("_take", F.when(valid, F.col("cantidad_bolsas")).otherwise(F.lit(0)).cast("bigint"))
    staged = staged.withColumn("_day", F.to_date("solicitado"))
    summed = ordered_sum(staged, CELL, ["_day"], [F.col(c) for c in order], "_take", "_upto").checkpoint()
    key = F.struct(*[F.col(c) for c in order])
    # One row per cell: where the first request that does not fit sits, and
    # the stock left just before it.
    first_miss = (
        summed.where(F.col("_upto") > F.col("opening"))
        .groupBy(*CELL)
        .agg(F.min(F.struct(key.alias("k"), (F.col("opening") - F.col("_upto") + F.col("_take")).alias("left"))).alias("_miss"))
    )
    marked = summed.join(F.broadcast(first_miss), CELL, "left")
    in_head = F.col("_miss").isNull() | (key < F.col("_miss.k"))
    head = marked.where(in_head).select(
        "request_id",
        "pool",
        "tamano_kg",
        "cantidad_bolsas",
        valid.alias("accepted"),
        (F.col("opening") - F.col("_upto") + F.col("_take")).cast("bigint").alias("stock_before"),
        *extra,
    )
    tail = marked.where(~in_head).withColumn("opening", F.col("_miss.left"))
    # The stock each tail request sees is what the head left less the bags
    # accepted before it, a running sum again.
    candidates = tail.where(valid & (F.col("cantidad_bolsas") <= F.col("opening")))
    taken = accepted_requests(candidates.select("request_id", *CELL, "cantidad_bolsas", "opening", "solicitado", "_day"), order)
    with_taken = tail.drop("_upto").join(taken, "request_id", "left").withColumn(
        "_acc", F.coalesce(F.col("_acc"), F.lit(0).cast("bigint"))
    )
    tail_sums = ordered_sum(with_taken, CELL, ["_day"], [F.col(c) for c in order], "_acc", "_acc_upto")
    decided_tail = tail_sums.select(
        "request_id",
        "pool",
        "tamano_kg",
        "cantidad_bolsas",
        (F.col("_acc") > 0).alias("accepted"),
        (F.col("opening") - F.col("_acc_upto") + F.col("_acc")).cast("bigint").alias("stock_before"),
        *extra,
    )
    return head.unionByName(decided_tail).unionByName(unsized)


def shrinkage_admission(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Decide every shrinkage request against stock in event-time order.

    Writes the decisions to ``<out_dir>/decisiones_merma`` and appends the
    accepted requests to ``<out_dir>/mermas_registros`` with kg_merma = size
    x bags, new ids after the largest stored id, and the request time as the
    plant wall clock.  Returns the decisions as read back.
    """
    t = as_tables(spark, source)
    out = out_dir or new_output_dir(spark, "shrinkage_admission")
    finished = published_table(spark, out, "decisiones_merma")
    if finished is not None:
        return finished.select(*[c.split(" ")[0] for c in DECISION_SCHEMA.split(", ")])
    decided = write_table(admission_decisions(t, keep_fields=True), f"{out}/decisiones_merma")
    accepted = decided.where(F.col("accepted"))
    staged = accepted.withColumn("_day", F.to_date("solicitado"))
    numbered = ordered_number(staged, [], ["_day"], [F.col("solicitado"), F.col("request_id")])
    top = t.mermas_registros.agg(F.coalesce(F.max("id_merma"), F.lit(0)).alias("m")).scalar()
    rows = numbered.select(
        (top + F.col("seq")).cast("bigint").alias("id_merma"),
        "tamano_kg",
        "cantidad_bolsas",
        (F.col("tamano_kg").cast("bigint") * F.col("cantidad_bolsas")).try_cast("decimal(12,2)").alias("kg_merma"),
        "comentarios",
        local_time(F.col("solicitado")).alias("fecha_hora"),
    )
    write_table(rows, f"{out}/mermas_registros")
    publish_run(spark, out)
    return decided.select(*[c.split(" ")[0] for c in DECISION_SCHEMA.split(", ")])


def _admission_sql(order: str) -> str:
    return f"""
WITH RECURSIVE r AS (SELECT DISTINCT * FROM solicitudes_merma),
p AS (
  SELECT r.*, CASE WHEN COALESCE(comentarios, '') ILIKE '%diego%' THEN 'consigned' ELSE 'general' END AS pool FROM r
),
snap AS ({STOCK_SNAPSHOT_SQL}),
o AS (
  SELECT p.request_id, p.pool, p.tamano_kg, p.cantidad_bolsas, COALESCE(s.stock, 0) AS opening,
         row_number() OVER (PARTITION BY p.pool, p.tamano_kg ORDER BY {order}) AS rn
  FROM p LEFT JOIN snap s ON s.pool = p.pool AND s.tamano_kg = p.tamano_kg
),
walk AS (
  SELECT pool, tamano_kg, rn, request_id, cantidad_bolsas,
         (tamano_kg IS NOT NULL AND cantidad_bolsas > 0 AND cantidad_bolsas <= opening) AS ok,
         opening AS stock_before,
         opening - CASE WHEN tamano_kg IS NOT NULL AND cantidad_bolsas > 0 AND cantidad_bolsas <= opening
                        THEN cantidad_bolsas ELSE 0 END AS left_after
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.pool, o.tamano_kg, o.rn, o.request_id, o.cantidad_bolsas,
         (o.tamano_kg IS NOT NULL AND o.cantidad_bolsas > 0 AND o.cantidad_bolsas <= w.left_after),
         w.left_after,
         w.left_after - CASE WHEN o.tamano_kg IS NOT NULL AND o.cantidad_bolsas > 0
                              AND o.cantidad_bolsas <= w.left_after THEN o.cantidad_bolsas ELSE 0 END
  FROM walk w JOIN o ON o.pool = w.pool AND o.tamano_kg IS NOT DISTINCT FROM w.tamano_kg AND o.rn = w.rn + 1
)
SELECT request_id, pool, tamano_kg, cantidad_bolsas, COALESCE(ok, false) AS accepted,
       CAST(CASE WHEN tamano_kg IS NULL THEN NULL ELSE stock_before END AS BIGINT) AS stock_before
FROM walk
"""


SHRINKAGE_ADMISSION_SQL = _admission_sql("p.solicitado, p.request_id")
ARRIVAL_ORDER_ADMISSION_SQL = _admission_sql("p.recibido, p.request_id")
