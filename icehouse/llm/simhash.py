"""Near-duplicate documents by SimHash fingerprints and BK-tree search.

Documents with equal fingerprints fall together first, so copies cost one row.
Two 64-bit fingerprints that differ in at most r bits agree on at least one of
r + 1 bands of bits; the distinct fingerprints are therefore dealt into shards
by band value, and only a shard's members are searched against its tree.  A
BK-tree keys the children of a node by their Hamming distance to it, so a
search follows only edges within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import materialize, read_table
from icehouse.llm.components import connected_components

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Distinct fingerprints per tree; a band value held by more is cut into several trees.
TREE_NODES = 4096
# Band values dealt to one task call, so that small shards share its cost.
ROWS_PER_CALL = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle
    hashes.  A-Z is lower-cased; a text of fewer words is one shingle; a text
    without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    hashes = np.fromiter((digest(body[s:e], HASH_SEED) for s, e in pairs), dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


class BKTree:
    """Fingerprints in a tree whose edges carry the distance to the parent."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.children: list[dict[int, int]] = [{} for _ in codes]
        values = codes.tolist()
        for new in range(1, len(values)):
            node = 0
            while True:
                distance = (values[node] ^ values[new]).bit_count()
                child = self.children[node].setdefault(distance, new)
                if child == new:
                    break
                node = child

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, indexes of the queries within ``radius`` of it).  All queries
        that follow the same edges descend together."""
        waiting = [(0, np.arange(len(queries)))] if len(self.codes) else []
        while waiting:
            node, at = waiting.pop()
            distance = np.bitwise_count(queries[at] ^ self.codes[node]).astype(np.int64)
            near = at[distance <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node].items():
                follow = at[np.abs(distance - edge) <= radius]
                if len(follow):
                    waiting.append((child, follow))


def spanning_links(codes: np.ndarray, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect every pair within ``radius`` directly or over other
    links: a spanning forest of the link graph, so never more links than
    fingerprints even where all of them are near each other."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for node, near in BKTree(codes).search(queries, radius):
        own = int(codes[node])
        for other in queries[near].tolist():
            if other != own and (a := root(own)) != (b := root(other)):
                parent[b] = a
                links.append((own, other))
    return links


def _search_shards(radius: int):
    def search(shards: pd.DataFrame) -> pd.DataFrame:
        """Members of each shard against its tree."""
        rows = shards.sort_values(["band", "value", "tree", "part", "in_tree"], kind="stable")
        code = rows["code"].to_numpy(np.int64).view(np.uint64)
        keys = rows[["band", "value", "tree", "part"]].to_numpy(np.int64)
        in_tree = rows["in_tree"].to_numpy(bool)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        links: list[tuple[int, int]] = []
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            if end - start > 1:
                inside = in_tree[start:end]
                part = code[start:end]
                links += spanning_links(part[inside], part[~inside], radius)
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return search


def near_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links (a, b) that join all distinct 64-bit ``code`` values differing in at
    most ``max_bits`` bits, directly or over other links.

    A band value with more members than ``tree_nodes`` is cut into several
    trees and several query parts, and every part is searched in every tree.
    """
    bands = max_bits + 1
    edges = [round(i * 64 / bands) for i in range(bands + 1)]
    values = [
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned(F.shiftleft("code", edges[i]), 64 - edges[i + 1] + edges[i]).alias("value"),
        )
        for i in range(bands)
    ]
    members = codes.select("code", F.explode(F.array(*values)).alias("s")).select("code", "s.*")
    held = members.groupBy("band", "value").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / tree_nodes).cast("int")
    shared = members.join(held, ["band", "value"]).withColumns(
        {"parts": parts, "own": F.pmod(F.xxhash64("code"), parts).cast("int")}
    )
    # Each member is in one tree, which meets all query parts, and queries all trees.
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    roles = F.concat(
        F.transform(every, lambda p: F.struct(F.col("own").alias("tree"), p.alias("part"), F.lit(True).alias("in_tree"))),
        F.transform(every, lambda t: F.struct(t.alias("tree"), F.col("own").alias("part"), F.lit(False).alias("in_tree"))),
    )
    dealt = shared.select("code", "band", "value", F.explode(roles).alias("r")).select("code", "band", "value", "r.*")
    calls = max(1, codes.count() * 2 * bands // ROWS_PER_CALL)
    call = F.pmod(F.xxhash64("band", "value", "tree", "part"), F.lit(calls))
    return dealt.groupBy(call.alias("call")).applyInPandas(_search_shards(max_bits), "a bigint, b bigint").distinct()


def simhash_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Columns: the key, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key reachable over fingerprints that differ
    in at most ``max_bits`` bits.  Null and blank texts have fingerprint 0 and
    link like any other; repeated rows stay repeated; other columns are ignored.
    """

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": found.view(np.int64)})

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    coded = materialize(rows.mapInPandas(codes, f"doc_id {kind}, code bigint"), "simhash-codes")
    first = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = connected_components(near_fingerprints(first.select("code"), max_bits), "simhash-links")
    grouped = first.join(linked, first["code"] == linked["node"], "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "group").select("code", "component_id")
    return coded.join(groups, "code").select(
        F.col("doc_id").alias(key),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word SimHash fingerprints."""
    return simhash_groups(read_table(spark, folder, "documents"))
