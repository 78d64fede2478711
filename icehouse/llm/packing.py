"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents and the gaps left in open sequences are sorted by size into runs of
equal size, which are interchangeable for packing.  Rounds go from the longest
length to the shortest: all documents of one length sweep the gap runs for
their successors (the smallest gaps that hold them), ranks decide which
documents get which gaps, the gaps shrink, and documents without a successor
open new sequences.  A run table has at most a few rows per pair of sizes, so
its size depends on the capacity and not on the number of documents; each
document then finds its sequence from its rank among those of its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.functions.numbering import ordered_number
from icehouse.llm.common import materialize, read_table

CAPACITY = 1024
END_ID = 2
# The vocabulary's one added token, numbered after those of its ranks file.  Texts that
# spell it out get its id.
ADDED_TOKEN = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a task keeps at hand; the table is emptied when full.
CACHED_WORDS = 1_000_000
SLICES = 64


class TokenIds(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    No token reaches over a space that follows a solid character, so a text is
    cut there and the ids of each distinct word are looked up once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._added = np.array([len(ranks)], dtype="<u4").tobytes()
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids

    def of(self, text: str) -> bytes:
        if ADDED_TOKEN in text:
            return self._added.join(map(self.of, text.split(ADDED_TOKEN)))
        words = re.split(r"(?<=\S) ", text) if re.search(r"\s ", text) else text.split(" ")
        return self._encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file with one base64 token a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_pieces(
    docs: DataFrame,
    ranks: dict[bytes, int],
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise every row and cut what exceeds ``capacity`` into pieces.

    A document is its ids and then ``end_id``; a null text counts as empty.
    Only documents over the capacity are cut, into full pieces after a first
    one that takes the rest.  Columns: the key, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, on request, ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    last = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = TokenIds(shared.value)
        for batch in batches:
            out = []
            for doc_id, value in zip(batch["doc_id"], batch["text"]):
                ids = known.of(value or "") + last
                count = len(ids) // 4
                first = count % capacity or capacity
                cuts = [0, *range(min(first, count), count + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start : 4 * end]
                    out.append((doc_id, piece, start, end - start, zlib.crc32(part), part))
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            if with_ids:
                frame["ids"] = [np.frombuffer(x, dtype="<u4").astype(np.int32) for x in frame["ids"]]
            yield frame if with_ids else frame.drop(columns="ids")

    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInPandas(pieces, schema + (", ids array<int>" if with_ids else "")).withColumnRenamed("doc_id", key)


def best_fit_runs(lengths: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Place runs of equal documents into runs of equal gaps, best fit first.

    ``lengths`` counts documents per length.  A row (length, first_rank,
    sequence, offset, each) says that documents of this length from
    ``first_rank`` (from 0) on fill ``each`` places per sequence from number
    ``sequence`` and place ``offset`` on, until the next row of that length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, how many)
    sizes: list[int] = []  # the gaps in order
    opened, placed = 0, []

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, total = 0, lengths[length]
        while rank < total:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, count = capacity, opened, -(-(total - rank) // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, (total - rank) // each)
            placed.append((length, rank, first, capacity - gap, each))
            rank += full * each
            add(gap - each * length, first, full)
            if full < count and rank < total:  # the last documents share one more sequence
                add(gap - (total - rank) * length, first + full, 1)
                rank, full = total, full + 1
            add(gap, first + full, count - full)
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``, using as few sequences as best fit finds.

    ``order`` names columns that tell pieces of equal length apart; rows equal
    in them are interchangeable.  All other columns stay as they are.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "packing-pieces")
    lengths = Counter({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})
    runs = best_fit_runs(lengths, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    ranked = ordered_number(
        pieces.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(SLICES))),
        ["length"],
        ["_slice"],
        [F.col(c) for c in order],
        "_rank",
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        wide = 1 << 48  # more than any rank
        keys = table[:, 0] * wide + table[:, 1]
        size, number = length.to_numpy(np.int64), rank.to_numpy(np.int64) - 1
        _, first, sequence, offset, each = table[np.searchsorted(keys, size * wide + number, side="right") - 1].T
        return pd.DataFrame(
            {
                "sequence_id": sequence + (number - first) // each,
                "offset": offset + (number - first) % each * size,
            }
        )

    return ranked.withColumn("_at", place("length", "_rank")).select(
        *pieces.columns, "_at.sequence_id", "_at.offset"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise, cut and pack every row of ``docs``; one row per piece.

    ``vocabulary`` is the path of a ranks file, by default the byte-level one
    in the folder that TOKENIZER_DIR names.  Repeated rows are packed as often
    as they occur.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = cut_pieces(docs, read_ranks(path), key, text, capacity, with_ids=with_ids)
    return pack_pieces(pieces, [key, "piece"], capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
