"""Shared beginnings of conversations as a trie, screened by a count-min sketch.

A node is a distinct sequence of first turns; conversations that begin with it
are its members.  Every beginning is known by a 128-bit digest, so texts are
read once and never shuffled.  A count-min sketch counts the digests; it never
counts too low, so a count of one proves that a beginning, and all that extend
it, belong to one conversation.  Such tails are nodes as they stand; only
beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icehouse.functions.numbering import ordered_sum
from icehouse.llm.common import materialize

# Cells of the sketch per counted beginning, and their greatest number.  Each takes two bits
# of the 64 MB sent to every executor; a fuller sketch only lets more beginnings through.
CELLS_PER_PREFIX = 8
MAX_CELLS = 1 << 28
ROWS = 2
CHUNK_CELLS = 1 << 20
# Turns of one conversation that are numbered together.
TURNS_PER_BUCKET = 512


class PrefixSketch:
    """Counts digests up to two in two hashed rows of cells."""

    def __init__(self, cells: int, packed: np.ndarray):
        self.cells, self.packed = cells, packed

    @staticmethod
    def places(cells: int, digests: list[np.ndarray]) -> list[np.ndarray]:
        """The cell of each digest in each row; the rows lie behind each other."""
        width = cells // ROWS
        return [row * width + (d.view(np.uint64) % np.uint64(width)).astype(np.int64) for row, d in enumerate(digests)]

    def may_be_shared(self, digests: list[np.ndarray]) -> np.ndarray:
        shared = np.ones(len(digests[0]), dtype=bool)
        for at in self.places(self.cells, digests):
            shared &= (self.packed[at >> 2] >> (2 * (at & 3)).astype(np.uint8)) & 3 > 1
        return shared


def count_prefixes(prefixes: DataFrame, cells: int) -> PrefixSketch:
    """Sketch of the digests ``x1``, ``x2``.  Tasks count into cells of their own
    and pass on compressed chunks, which are added up chunk by chunk."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in PrefixSketch.places(cells, [batch[c].to_numpy() for c in ("x1", "x2")]):
                at, times = np.unique(at, return_counts=True)
                cuts = np.flatnonzero(np.diff(at // CHUNK_CELLS)) + 1
                for part, held in zip(np.split(at, cuts), np.split(times, cuts)):
                    if len(part):
                        chunk = chunks.setdefault(int(part[0] // CHUNK_CELLS), np.zeros(CHUNK_CELLS, dtype=np.uint8))
                        part = part % CHUNK_CELLS
                        chunk[part] = np.minimum(chunk[part] + held, 2)
        for number, chunk in chunks.items():
            yield pd.DataFrame({"chunk": [number], "counts": [zlib.compress(chunk, 1)]})

    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks: dict[int, np.ndarray] = {}
        for batch in rows:
            for number, counts in zip(batch["chunk"], batch["counts"]):
                held = chunks.setdefault(number, np.zeros(CHUNK_CELLS, dtype=np.uint8))
                np.minimum(held + np.frombuffer(zlib.decompress(counts), dtype=np.uint8), 2, out=held)
        for number, held in chunks.items():
            quarters = held.reshape(-1, 4)
            packed = quarters[:, 0] | quarters[:, 1] << 2 | quarters[:, 2] << 4 | quarters[:, 3] << 6
            yield pd.DataFrame({"chunk": [number], "counts": [packed.tobytes()]})

    counted = prefixes.select("x1", "x2").mapInPandas(count, "chunk int, counts binary")
    merged = counted.repartition("chunk").mapInPandas(add, "chunk int, counts binary")
    packed = np.zeros(-(-cells // CHUNK_CELLS) * CHUNK_CELLS // 4, dtype=np.uint8)
    for row in merged.toLocalIterator():
        start = row["chunk"] * CHUNK_CELLS // 4
        packed[start : start + CHUNK_CELLS // 4] = np.frombuffer(row["counts"], dtype=np.uint8)
    return PrefixSketch(cells, packed)


@dataclass
class PrefixTrie:
    """``nodes``, and ``ends``: the node (``x1``, ``x2``) at which each conversation (``key``) ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """Depth and digest of every beginning, with the digest of the one before it.

    A digest combines hashes of each turn with its place by exclusive or, so that
    a long conversation is handled in buckets of turns, each with its own task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = materialize(
        turns.where(F.col("key").isNotNull()).select(
            "key",
            "turn",
            F.coalesce(F.floor(F.col("turn") / TURNS_PER_BUCKET), F.lit(-(2**62))).alias("bucket"),
            F.xxhash64(F.length(role), role, text).alias("h1"),
            F.xxhash64(text, F.lit("turn"), role, F.length(text)).alias("h2"),
            F.length(text).alias("chars"),
        ),
        "trie-turns",
    )
    bucket, earlier = Window.partitionBy("key", "bucket"), Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("key", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("key", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = [F.asc_nulls_first("turn"), F.col("h1"), F.col("h2")]
    placed = rows.withColumn("depth", F.row_number().over(bucket.orderBy(*order))).join(counts, ["key", "bucket"])
    placed = placed.withColumn("depth", F.col("depth") + F.col("before")).drop("before", "turn")
    placed = placed.withColumns({"t1": F.xxhash64("depth", "h1", "h2"), "t2": F.xxhash64("h2", "depth", "h1")}).drop("h1", "h2")
    placed = materialize(placed, "trie-places")
    totals = placed.groupBy("key", "bucket").agg(F.bit_xor("t1").alias("s1"), F.bit_xor("t2").alias("s2"))
    totals = totals.select("key", "bucket", *(F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(s) for s in ("s1", "s2")))
    running = bucket.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.withColumns({"i1": F.bit_xor("t1").over(running), "i2": F.bit_xor("t2").over(running)})
    digests = inside.join(totals, ["key", "bucket"]).withColumns({f"x{i}": F.col(f"i{i}").bitwiseXOR(F.col(f"s{i}")) for i in (1, 2)})
    return digests.select("key", "depth", "chars", "x1", "x2", *(F.col(f"x{i}").bitwiseXOR(F.col(f"t{i}")).alias(f"p{i}") for i in (1, 2)))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    max_cells: int = MAX_CELLS,
) -> PrefixTrie:
    """Trie of the conversations in ``turns``, and of those without turns in ``conversations``.

    Turns go by ``turn``, nulls first; turns of one conversation with equal numbers
    are ordered by a hash of role and text, so copies of a row stay copies.  A null
    role or text is an empty one; turns without a key belong to no conversation.

    Columns of ``nodes``: the key, which is the smallest member; ``depth``, 0 for the
    root; ``parent``, the parent's smallest member; ``n_convs``, ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_chars``, characters that
    members share with others, summed over the subtree; and the digest ``x1``, ``x2``.
    Without any conversation there is no node.
    """
    named = turns.select(*(F.col(c).alias(n) for c, n in ((key, "key"), (turn, "turn"), (role, "role"), (text, "text"))))
    prefixes = materialize(_prefixes(named), "trie-prefixes")
    sizes = prefixes.groupBy("key").agg(F.max("depth").alias("size"))
    if conversations is not None:
        every = conversations.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
        sizes = every.join(sizes, "key", "full_outer").select("key", F.coalesce("size", F.lit(0)).alias("size"))

    cells = min(max_cells, max(1 << 16, prefixes.count() * CELLS_PER_PREFIX)) // (4 * ROWS) * 4 * ROWS
    sketch = turns.sparkSession.sparkContext.broadcast(count_prefixes(prefixes, cells))

    @F.pandas_udf("boolean")
    def shared(x1: pd.Series, x2: pd.Series) -> pd.Series:
        return pd.Series(sketch.value.may_be_shared([x1.to_numpy(), x2.to_numpy()]))

    # A conversation's tail starts at the first beginning that no other one has.
    judged = materialize(prefixes.withColumn("shared", shared("x1", "x2")), "trie-screened")
    tails = judged.where("not shared").groupBy("key").agg(F.min("depth").alias("tail"))
    sizes = materialize(sizes.join(tails, "key", "left"), "trie-sizes")
    placed = materialize(judged.drop("shared").join(sizes, "key"), "trie-placed")
    maybe = placed.where("tail is null or depth < tail")
    alone = placed.where("depth >= tail")

    # Exact grouping of what may be shared.
    grouped = materialize(
        maybe.groupBy("x1", "x2").agg(
            F.min("key").alias("key"),
            F.count(F.lit(1)).alias("n_convs"),
            *(F.first(c).alias(c) for c in ("depth", "chars", "p1", "p2")),
        ),
        "trie-groups",
    )
    children = (
        grouped.select("p1", "p2").unionByName(alone.where("depth = tail").select("p1", "p2"))
        .groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n_children"))
    )
    children = materialize(children.select(F.col("p1").alias("x1"), F.col("p2").alias("x2"), "n_children"), "trie-children")
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    groups = grouped.join(children, ["x1", "x2"], "left").select("*", saved).fillna(0, ["n_children"])
    groups = groups.withColumn("bucket", -F.floor(F.col("depth") / TURNS_PER_BUCKET))
    # What a conversation saves in the nodes it leads from some depth on.
    groups = materialize(
        ordered_sum(groups, ["key"], ["bucket"], [F.desc("depth")], "saved", "below", broadcast_offsets=False), "trie-below"
    )

    # Each conversation hands what it leads, and the leaf where it ends alone, to the nodes above.
    led = groups.groupBy("key").agg(F.sum("saved").alias("led"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    own = sizes.join(led, "key", "left").select(
        "key",
        F.coalesce("led", F.lit(0)).alias("led"),
        F.when(F.col("tail").isNotNull(), 1).otherwise(F.coalesce("leaf", F.lit(0))).alias("leaf"),
    )
    own = materialize(own, "trie-led")
    below = maybe.select("key", "x1", "x2").join(own, "key").groupBy("x1", "x2").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("led").alias("all_led")
    )
    summed = groups.join(below, ["x1", "x2"]).join(own.select("key", "led"), "key")
    summed = summed.withColumn("saved_chars", F.col("all_led") - F.col("led") + F.col("below"))

    totals = own.agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n_convs"), F.sum("leaf").alias("n"), F.sum("led").alias("saved_chars"))
    zero = F.lit(0).cast("long")
    at_root = children.where("x1 = 0 and x2 = 0").agg(F.coalesce(F.sum("n_children"), zero).alias("n_children"))
    root = totals.where("n_convs > 0").join(F.broadcast(at_root)).select(
        "key", zero.alias("depth"), "n_convs", "n_children", F.greatest("n", F.lit(1)).alias("n_leaves"),
        "saved_chars", zero.alias("x1"), zero.alias("x2"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"),
    )
    one = F.lit(1).cast("long")
    single = alone.select(
        "key", "depth", one.alias("n_convs"), F.when(F.col("depth") < F.col("size"), one).otherwise(zero).alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_chars"), "x1", "x2", "p1", "p2", (F.col("depth") > F.col("tail")).alias("inner"),
    )
    outer = materialize(
        summed.select([c for c in root.columns]).unionByName(root).unionByName(single.where("not inner").drop("inner")), "trie-outer"
    )
    parents = grouped.select("x1", "x2", F.col("key").alias("parent")).unionByName(root.select("x1", "x2", F.col("key").alias("parent")))
    linked = outer.join(parents.withColumnsRenamed({"x1": "p1", "x2": "p2"}), ["p1", "p2"], "left")
    inner = single.where("inner").withColumn("parent", F.col("key"))
    columns = ["key", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_chars", "x1", "x2"]
    nodes = linked.select(columns).unionByName(inner.select(columns)).withColumnRenamed("key", key)
    ends = placed.where("depth = size").select("key", "x1", "x2").unionByName(
        sizes.where("size = 0").select("key", zero.alias("x1"), zero.alias("x2"))
    )
    return PrefixTrie(nodes, ends)
