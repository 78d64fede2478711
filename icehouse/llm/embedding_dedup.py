"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Equal vectors fall together first.  Distinct ones are dealt into buckets by
bands of sign bits of random projections, with as many bands as make missing a
pair at the threshold improbable.  Inside a bucket, the sign code of a rotated
vector and a stored correction factor give an unbiased estimate of the inner
product with every other vector, with a confidence bound; only pairs that may
reach the threshold by that bound are recomputed in double precision.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import materialize, read_table
from icehouse.llm.components import connected_components

THRESHOLD = 0.9
# Chance that no band brings a pair at the threshold together.
MISS_CHANCE = 1e-4
# Vectors aimed at per bucket; a bucket with more than BLOCK_ROWS is cut into parts.
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
# Standard errors that the bound on an estimate allows for.
BOUND_ERRORS = 4.0


@cache
def _rotation(dimensions: int) -> np.ndarray:
    """A random orthonormal matrix, the same in every task."""
    full, _ = np.linalg.qr(np.random.default_rng(17).standard_normal((dimensions, dimensions)))
    return full


@cache
def _projections(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(29).standard_normal((dimensions, count))


def band_values(units: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """Sign bits of random projections, read as one number per band."""
    signs = (units @ _projections(units.shape[1], bands * bits) > 0).reshape(len(units), bands, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def band_plan(rows: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Number of bands and bits per band for so many vectors."""
    bits = max(1, round(math.log2(max(rows, 2) / BUCKET_ROWS))) if rows > BUCKET_ROWS else 0
    if not bits:
        return 1, 0
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - meet)), bits


def code_and_factor(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes of the rotated vectors and each code's inner product
    with its own vector, the factor that makes estimates unbiased."""
    rotated = units @ _rotation(units.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(units.shape[1])


def close_pairs(
    units: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i != j, whose exact inner product reaches the threshold."""
    size = units.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
    rotated = (units @ _rotation(size)).astype(np.float32)
    estimates = (signs @ rotated.T) / factors[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(size - 1, 1))
    left, right = np.nonzero(estimates >= (threshold - BOUND_ERRORS * spread - 1e-5)[:, None].astype(np.float32))
    left, right = left[left < right], right[left < right]
    exact = np.concatenate(
        [np.einsum("ij,ij->i", units[left[a : a + 65536]], units[right[a : a + 65536]]) for a in range(0, len(left), 65536)]
        or [np.zeros(0)]
    )
    return left[exact >= threshold], right[exact >= threshold]


def spanning_links(count: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """A forest of the given links that connects the same rows."""
    group = np.arange(count)
    forest = []
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    cuts = np.flatnonzero(np.diff(left)) + 1
    for own, others in zip(left[np.concatenate(([0], cuts))] if len(left) else [], np.split(right, cuts)):
        labels, first = np.unique(group[others], return_index=True)
        for label, at in zip(labels, first):
            if label != group[own]:
                forest.append((int(own), int(others[at])))
                group[group == label] = group[own]
    return forest


def _compare_block(threshold: float, bands: int, bits: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of one bucket block that no earlier band has brought together:
        how many copies each vector links to, and links that span its groups."""
        units = np.stack(block["unit"].to_numpy())
        codes = np.array([np.frombuffer(c, dtype=np.uint8) for c in block["code"]])
        left, right = close_pairs(units, codes, block["factor"].to_numpy(), threshold)
        own, low, high = (block[c].to_numpy() for c in ("own", "low", "high"))
        keep = (low[left] == high[left]) | (own[left] != own[right])
        if bits and len(left):
            values, band = band_values(units, bands, bits), int(block["band"].iloc[0])
            keep &= ~(values[left, :band] == values[right, :band]).any(axis=1)
        left, right = left[keep], right[keep]
        ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
        linked = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        some = np.flatnonzero(linked)
        forest = np.array(spanning_links(len(ids), left, right), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame(
            {
                "a": np.concatenate((ids[some], ids[forest[:, 0]])),
                "b": pd.array([None] * len(some) + ids[forest[:, 1]].tolist(), dtype="Int64"),
                "n": np.concatenate((linked[some].astype(np.int64), np.zeros(len(forest), dtype=np.int64))),
            }
        )

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """Links of every vector with cosine ``threshold`` or more, and its group.

    Columns: the key, ``n_links`` (other rows linked directly), ``component_id``
    (smallest key reachable over links) and ``kept`` (key equals component).
    A vector that is null, empty, zero or has a null or non-finite component
    links with nothing; vectors of different lengths never link.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    usable = (
        (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    same = F.when(usable, F.struct(F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), "v").alias("y")))
    marked = rows.withColumn("same", same)
    distinct = materialize(
        marked.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")),
        "distinct-vectors",
    )
    bands, bits = band_plan(distinct.count(), threshold)

    def encode(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                values = np.stack(part["v"].to_numpy())
                values = values / np.abs(values).max(axis=1, keepdims=True)
                units = values / np.linalg.norm(values, axis=1, keepdims=True)
                codes, factors = code_and_factor(units)
                buckets = band_values(units, bands, bits) if bits else np.zeros((len(units), 1), dtype=np.int64)
                yield pd.DataFrame(
                    {
                        "vec_id": part["vec_id"].to_numpy(),
                        "copies": part["copies"].to_numpy(),
                        "unit": list(units),
                        "code": [c.tobytes() for c in codes],
                        "factor": factors,
                        "buckets": list(buckets),
                    }
                )

    encoded = materialize(
        distinct.select("vec_id", "copies", "v").mapInPandas(
            encode,
            "vec_id bigint, copies bigint, unit array<double>, code binary, factor double, buckets array<bigint>",
        ),
        "vector-codes",
    )
    place = [F.size("unit").alias("size"), F.posexplode("buckets").alias("band", "bucket")]
    held = encoded.select(*place).groupBy("size", "band", "bucket").count().where(f"count > {BLOCK_ROWS // 2}")
    dealt = encoded.select("vec_id", "copies", "unit", "code", "factor", *place).join(
        held, ["size", "band", "bucket"], "left"
    )
    parts = F.coalesce(F.ceil(F.col("count") / (BLOCK_ROWS // 2)), F.lit(1)).cast("int")
    dealt = dealt.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    found = materialize(
        blocks.drop("count", "parts", "other")
        .groupBy("size", "band", "bucket", "low", "high")
        .applyInPandas(_compare_block(threshold, bands, bits), "a bigint, b bigint, n bigint"),
        "vector-links",
    )
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"), "vector-groups")
    told = (
        distinct.select("same", "copies", F.col("vec_id").alias("first_id"))
        .join(counts, "first_id", "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            "same",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    joined = marked.select("vec_id", "same").join(told, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        F.col("vec_id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
