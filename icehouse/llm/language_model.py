"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word mixes its relative frequency after the previous word,
its overall frequency and a uniform share for unknown words.  The mixture
weights depend on how often the previous word was seen; they are learned by
expectation-maximisation on counts from which the predicted token is deleted.

Counts never gather in one place.  Texts are grouped once into blocks that
hold each distinct word once.  Every block asks for the counts of its distinct
words and word pairs; the questions are dealt into shards by hash, so a common
word is one small question per block, and the answers return to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import materialize, read_table, text_remainder

BLOCK_TOKENS = 800_000
# Tokens of the corpus per shard of questions, which bounds a shard's memory.
SHARD_TOKENS = 1_000_000
# Frequencies are rounded to so many steps per factor of ten when weights are learned.
STEPS = 20
NEVER = -10_000
EM_ROUNDS = 200
_WORDS, _PAIRS = 0, 1
_END, _START = b" end", b" start"  # no word holds a space


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block of texts: documents, distinct word hashes, tokens."""
    made = 0

    def block() -> pd.DataFrame:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), dtype=np.uint64, count=len(numbers))
        row = {
            "block": (TaskContext.get().partitionId() << 24) + made,
            "doc_ids": ids,
            "learns": learns,
            "sizes": [len(t) for t in tokens],
            "words": hashes.tobytes(),
            "tokens": _pack(np.concatenate(tokens)),
        }
        return pd.DataFrame([row])

    numbers, ids, learns, tokens, size = _Numbers({_START: 0, _END: 1}), [], [], [], 0
    for batch in batches:
        for doc_id, learn, text in zip(batch["doc_id"], batch["learn"], batch["text"]):
            words = (text or "").encode("utf-8", "replace").lower().split()
            words.append(_END)
            tokens.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
            ids.append(doc_id)
            learns.append(bool(learn))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield block()
                made += 1
                numbers, ids, learns, tokens, size = _Numbers({_START: 0, _END: 1}), [], [], [], 0
    if ids:
        yield block()


class _Block:
    """A block's tokens with the previous word of each, and its distinct pairs."""

    def __init__(self, row) -> None:
        self.words = np.frombuffer(row.words, dtype=np.uint64)
        self.tokens = _unpack(row.tokens, np.int32).astype(np.int64)
        self.sizes = np.asarray(row.sizes, dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learns = np.repeat(np.asarray(row.learns, dtype=bool), self.sizes)
        previous = np.concatenate(([0], self.tokens[:-1]))
        previous[self.starts] = 0
        pairs, self.pair_of = np.unique(previous * len(self.words) + self.tokens, return_inverse=True)
        self.contexts, self.nexts = np.divmod(pairs, len(self.words))

    def questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(kind, keys, training occurrences in this block)."""
        yield _WORDS, self.words, np.bincount(self.tokens[self.learns], minlength=len(self.words))
        mixed = (self.words[self.contexts] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        keys = ((mixed ^ mixed >> np.uint64(31)) + self.words[self.nexts]) * np.uint64(0x94D049BB133111EB)
        yield _PAIRS, keys ^ keys >> np.uint64(32), np.bincount(self.pair_of[self.learns], minlength=len(keys))


def _ask(shards: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for kind, keys, counts in _Block(row).questions():
                    shard = (keys % np.uint64(shards)).astype(np.int64)
                    order = np.argsort(shard, kind="stable")
                    used, starts = np.unique(shard[order], return_index=True)
                    parts = np.split(order, starts[1:])
                    yield pd.DataFrame(
                        {
                            "block": row.block,
                            "kind": kind,
                            "shard": used,
                            "keys": [keys[p].tobytes() for p in parts],
                            "counts": [_pack(counts[p].astype(np.uint32)) for p in parts],
                        }
                    )

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Sum the counts of each key over all blocks, and tell every block."""
    keys = [np.frombuffer(k, dtype=np.uint64) for k in asked["keys"]]
    counts = np.concatenate([_unpack(c, np.uint32) for c in asked["counts"]])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    seen = [int((totals > 0).sum())] + [0] * (len(asked) - 1)
    told = [_pack(t) for t in np.split(totals[which], cuts)]
    return asked[["block", "kind", "shard"]].assign(totals=told, seen=seen)


class _Counted(_Block):
    """A block with the corpus counts of its words, contexts and pairs."""

    def __init__(self, row, shards: int) -> None:
        super().__init__(row)
        answers = {(a["kind"], a["shard"]): a["totals"] for a in row.answers}
        totals = {}
        for kind, keys, _ in self.questions():
            order = np.argsort((keys % np.uint64(shards)).astype(np.int64), kind="stable")
            totals[kind] = np.empty(len(keys), dtype=np.int64)
            told = [answers[key] for key in sorted(answers) if key[0] == kind]
            totals[kind][order] = np.concatenate([_unpack(part, np.int64) for part in told])
        self.word_counts, self.pair_counts = totals[_WORDS], totals[_PAIRS]
        # A word is a context each time it occurs; a text's start as often as its end.
        self.context_counts = np.concatenate((totals[_WORDS][1:2], totals[_WORDS][1:]))


def _bucket(counts: np.ndarray) -> np.ndarray:
    """Context frequencies by powers of two; 0 for unseen contexts."""
    return np.frexp(counts.astype(np.float64))[1]


def _deleted_frequencies(shards: int, total: int):
    def rounded(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(part > 0, np.round(STEPS * np.log10(part / whole)), NEVER).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Training tokens by context bucket and rounded frequencies without themselves."""
        for batch in batches:
            for row in batch.itertuples():
                block = _Counted(row, shards)
                times = np.bincount(block.pair_of[block.learns], minlength=len(block.contexts))
                used = times > 0
                context = block.context_counts[block.contexts[used]] - 1
                frame = pd.DataFrame(
                    {
                        "bucket": _bucket(context).astype(np.int64),
                        "pair": rounded(block.pair_counts[used] - 1, context),
                        "word": rounded(block.word_counts[block.nexts[used]] - 1, max(total - 1, 1)),
                        "tokens": times[used],
                    }
                )
                yield frame.groupby(["bucket", "pair", "word"], as_index=False)["tokens"].sum()

    return count


def mixture_weights(seen: pd.DataFrame, unknown: float) -> np.ndarray:
    """Weights (pair, word, uniform) per context bucket by expectation-maximisation.

    ``seen`` counts held-out tokens by bucket and rounded frequencies;
    ``unknown`` is the uniform probability.  A bucket without tokens takes the
    weights of the next lower one.
    """
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    for bucket in range(64):
        rows = seen[seen["bucket"] == bucket]
        if rows.empty:
            weights[bucket] = weights[max(bucket - 1, 0)]
            continue
        exponents = rows[["pair", "word"]].to_numpy(dtype=np.float64) / STEPS
        parts = np.column_stack((np.where(exponents * STEPS == NEVER, 0.0, 10.0**exponents), np.full(len(rows), unknown)))
        tokens = rows["tokens"].to_numpy(dtype=np.float64)
        mix = np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS):
            shares = parts * mix
            mix = tokens @ (shares / shares.sum(axis=1, keepdims=True)) / tokens.sum()
        weights[bucket] = np.maximum(mix, 1e-9) / np.maximum(mix, 1e-9).sum()
    return weights


def _scores(shards: int, total: int, distinct: int, weights: np.ndarray):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _Counted(row, shards)
                context = block.context_counts[block.contexts]
                mix = weights[_bucket(context)]
                after = block.pair_counts / np.maximum(context, 1)
                overall = block.word_counts[block.nexts] / max(total, 1)
                chance = mix[:, 0] * after + mix[:, 1] * overall + mix[:, 2] / (distinct + 1)
                base = np.log10((block.word_counts + 1) / (total + distinct + 1))

                def per_text(values: np.ndarray, starts=block.starts) -> np.ndarray:
                    return np.add.reduceat(values, starts)

                yield pd.DataFrame(
                    {
                        "doc_id": row.doc_ids,
                        "held_out": ~np.asarray(row.learns, dtype=bool),
                        "n_tokens": block.sizes,
                        "n_known": per_text((block.word_counts > 0).astype(np.int64)[block.tokens]),
                        "train_tokens": total,
                        "base_score": per_text(base[block.tokens]),
                        "score": per_text(np.log10(chance)[block.pair_of]),
                    }
                )

    return score


def score_texts(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learning from rows where ``learn`` is true.

    Tokens are words in lower case (A-Z only) and one end per text, so a null or
    blank text has one token.  Columns: the key, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigram) and ``score``.  Without training rows every token has the
    uniform probability.
    """
    rows = docs.select(
        F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text).alias("text")
    )
    blocks = materialize(
        rows.mapInPandas(
            _blocks,
            "block bigint, doc_ids array<bigint>, learns array<boolean>, sizes array<int>, words binary, tokens binary",
        ),
        "text-blocks",
    )
    sizes = blocks.select(F.explode(F.arrays_zip("learns", "sizes")).alias("d")).select("d.*")
    summed = sizes.agg(F.sum("sizes").alias("every"), F.sum(F.when(F.col("learns"), F.col("sizes"))).alias("learnt")).first()
    total, shards = summed["learnt"] or 0, (summed["every"] or 0) // SHARD_TOKENS + 1
    answers = materialize(
        blocks.mapInPandas(_ask(shards), "block bigint, kind int, shard int, keys binary, counts binary")
        .groupBy("kind", "shard")
        .applyInPandas(_answer, "block bigint, kind int, shard int, totals binary, seen bigint"),
        "text-counts",
    )
    distinct = answers.where(F.col("kind") == _WORDS).agg(F.sum("seen")).first()[0] or 0
    told = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "totals")).alias("answers"))
    counted = materialize(blocks.join(told, "block"), "counted-blocks")
    seen = (
        counted.mapInPandas(_deleted_frequencies(shards, total), "bucket bigint, pair bigint, word bigint, tokens bigint")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("tokens").alias("tokens"))
        .toPandas()
    )
    weights = mixture_weights(seen, 1 / (distinct + 1))
    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    )
    return counted.mapInPandas(_scores(shards, total, distinct, weights), schema).withColumnRenamed("doc_id", key)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("learn", text_remainder(F.col("doc_id"), 7) != 2), "learn")
