"""Mixing sources to target amounts by minimum-cost flow.

A document may belong to several sources.  Documents with the same set of
sources form one membership pattern; the flow routes each pattern's words to
the sources' quotas.  Only patterns that overlap others need it: a source whose
documents belong to no other takes what its quota asks of its own pattern.  Every further copy of a document costs more than the one
before, so repetition is used only where a quota cannot be met otherwise.
Documents are then taken in a seeded random order until their pattern's flow
is used up.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icehouse.functions.numbering import ordered_number, ordered_sum
from icehouse.llm.common import WORD_PATTERN, materialize, read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
SEED = 20
# Ordered slices of a pattern, so that a hot one is spread over many tasks.
SLICES = 1024
# Slices and plans of patterns are sent to every task up to this many rows, and joined by key beyond.
BROADCAST_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("bigint")


def weighted_targets(
    sources: DataFrame,
    total: float,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Share ``total`` words among ``sources`` (columns ``source`` and ``size``) by weight.

    Weights repeat over the sources in code point order, null last.  No target
    exceeds ``max_copies`` times its source's size; what a source cannot take
    is shared among the others by weight until none is above its limit.
    Adds the column ``target``.
    """
    placed = sources.withColumns({"_none": F.col("source").isNull(), "_head": F.substring(F.coalesce("source", F.lit("")), 1, 8)})
    numbered = ordered_number(placed, [], ["_none", "_head"], [F.col("source")], "_place", broadcast_offsets=False)
    share = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    weighted = materialize(
        numbered.select("source", "size", share.alias("_weight"), (F.col("size") * max_copies).cast("double").alias("_most")),
        "source-weights",
    )
    unit, closed = 0.0, None
    while True:
        full = F.col("_weight") * unit > F.col("_most")
        found = weighted.agg(
            F.count(F.when(full, 1)).alias("closed"),
            F.coalesce(F.sum(F.when(full, F.col("_most"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if found["closed"] == closed or not found["open"]:
            return weighted.select("source", "size", F.least(F.col("_weight") * unit, "_most").alias("target"))
        closed, unit = found["closed"], (total - found["taken"]) / found["open"]


def route_capacity(
    patterns: dict[tuple, int], quotas: dict[str | None, float], max_copies: int = MAX_COPIES
) -> dict[tuple[tuple, str | None], int]:
    """Words that each pattern gives to each source, at the least repetition cost.

    Nodes are the patterns and the sources.  A pattern's first copy costs
    nothing per word, its second 1, its third 2 and so on.  Augmenting along
    cheapest paths keeps the flow optimal for the amount routed so far.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # [from, to, room, cost]; the arc back is at index ^ 1
    leaving: dict[tuple, list[int]] = {}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        for arc in ([a, b, room, cost], [b, a, 0, -cost]):
            leaving.setdefault(arc[0], []).append(len(arcs))
            arcs.append(arc)

    for pattern, size in patterns.items():
        for copy in range(max_copies):
            connect(start, ("pattern", pattern), size, copy)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), max_copies * size, 0)
    for source, quota in quotas.items():
        connect(("source", source), end, round(quota), 0)
    while True:
        cost, by, waiting = {start: 0}, {}, deque([start])
        while waiting:
            node = waiting.popleft()
            for index in leaving.get(node, []):
                _, other, room, price = arcs[index]
                if room > 0 and cost[node] + price < cost.get(other, float("inf")):
                    cost[other], by[other] = cost[node] + price, index
                    waiting.append(other)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node]][0]
        amount = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= amount
            arcs[i ^ 1][2] += amount
    return {
        (a[1], b[1]): arcs[i ^ 1][2]
        for i, (a, b, _, _) in enumerate(arcs)
        if i % 2 == 0 and a[0] == "pattern" and arcs[i ^ 1][2]
    }


def _routed_together(patterns: DataFrame, schema: T.StructType, max_copies: int) -> DataFrame:
    """Flow of overlapping patterns in the columns of ``schema``."""
    rows = patterns.collect()
    told = {t["source"]: t for r in rows for t in r["targets"]}
    amounts = {tuple(r["_pattern"]): int(r["_amount"]) for r in rows}
    flow = route_capacity(amounts, {source: t["target"] for source, t in told.items()}, max_copies)
    plan = []
    for pattern, amount in amounts.items():
        reached, ends = 0, []
        for source in pattern:
            reached += flow.get((pattern, source), 0)
            ends.append((source, reached))
        plan.append((list(pattern), amount, reached, ends, [tuple(told[source]) for source in pattern]))
    loose = T.StructType([T.StructField(f.name, _nullable(f.dataType)) for f in schema.fields])
    return patterns.sparkSession.createDataFrame(plan, loose)


def _nullable(kind: T.DataType) -> T.DataType:
    return T._parse_datatype_string(kind.simpleString())


def mix_documents(
    docs: DataFrame,
    sources: Column,
    size: Column,
    key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Decide how often each row of ``docs`` goes into the mix.

    ``sources`` is the array of sources a document belongs to (a null element
    is a source of its own; an empty or null array is never taken) and ``size``
    its number of words.  All columns of ``docs`` stay; added are ``size``,
    ``copies`` (0 to ``max_copies``), ``served`` (the source that each copy is
    taken for) and ``targets`` (name, size and target of each of the document's
    sources).  Columns of these names are replaced.  The order of
    documents is a hash of ``seed`` and the key, so reruns agree.
    """
    rows = docs.drop("size", "copies", "served", "targets").withColumns(
        {"size": size, "_pattern": F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))}
    )
    patterns = materialize(rows.groupBy("_pattern").agg(F.sum("size").alias("_amount")), "mix-patterns")
    n_patterns, total = patterns.agg(F.count(F.lit(1)), F.sum(F.when(F.size("_pattern") > 0, F.col("_amount")))).first()
    member = patterns.select("_pattern", "_amount", F.explode("_pattern").alias("source"))
    sizes = member.groupBy("source").agg(F.sum("_amount").alias("size"))
    targets = materialize(weighted_targets(sizes, total_share * (total or 0), weights, max_copies), "mix-targets")
    shared = member.groupBy("source").agg(F.max(F.size("_pattern")).alias("_widest")).where("_widest > 1")
    told = F.struct("source", "size", "target")
    by_source = member.join(targets, member["source"].eqNullSafe(targets["source"])).select(
        "_pattern", "_amount", targets["source"], "size", "target"
    )
    # Sources with documents of their own only: the quota asks what the pattern can give.
    alone = by_source.join(shared, by_source["source"].eqNullSafe(shared["source"]), "left_anti")
    flow = F.least(F.round("target").cast("bigint"), F.col("_amount") * max_copies)
    routed = alone.select(
        "_pattern", "_amount", flow.alias("_flow"), F.array(F.struct("source", flow.alias("end"))).alias("_ends"), F.array(told).alias("targets")
    )
    # Overlapping sources are few, and are routed together on the driver.
    overlapping = by_source.join(shared, by_source["source"].eqNullSafe(shared["source"]), "left_semi")
    overlapping = overlapping.groupBy("_pattern", "_amount").agg(F.collect_list(told).alias("targets"))
    routed = routed.unionByName(
        _routed_together(overlapping, routed.schema, max_copies)
    ).unionByName(patterns.where(F.size("_pattern") == 0).select(
        "_pattern", "_amount", F.lit(0).cast("bigint").alias("_flow"),
        *(F.array().cast(routed.schema[c].dataType).alias(c) for c in ("_ends", "targets")),
    ))
    routed = materialize(routed.withColumnRenamed("_pattern", "_for"), "mix-routes")
    small = n_patterns * SLICES <= BROADCAST_ROWS
    order = F.xxhash64(F.lit(seed), F.col(key))
    placed = ordered_sum(
        rows.withColumns({"_order": order, "_slice": F.floor(order / F.lit(2.0**64 / SLICES))}),
        ["_pattern"],
        ["_slice"],
        [F.col("_order"), F.col(key)],
        "size",
        "_running",
        broadcast_offsets=small,
    )
    joined = placed.join(F.broadcast(routed) if small else routed, F.col("_pattern").eqNullSafe(F.col("_for")))
    # A copy is taken if its middle word lies within the pattern's flow.
    served = F.expr(
        f"transform(filter(transform(sequence(0, {max_copies - 1}), c -> c * _amount + _running - (size + 1) div 2),"
        " at -> at < _flow), at -> filter(_ends, e -> at < e.end)[0].source)"
    )
    return joined.select(
        *[c for c in rows.columns if c != "_pattern"],
        F.when(F.col("size") > 0, served).otherwise(F.array().cast("array<string>")).alias("served"),
        "targets",
    ).withColumn("copies", F.size("served"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources
    weighted 5, 2, 1 in turn and no document taken more than twice."""
    docs = materialize(
        read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")),
        "document-sizes",
    )
    mixed = mix_documents(docs, F.array("source"), F.col("words"))
    return mixed.select(
        "doc_id",
        "size",
        F.col("targets")[0]["size"].alias("source_size"),
        F.col("targets")[0]["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )
