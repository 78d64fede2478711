"""Toxicity scores from the nearest labelled examples, with the examples as evidence.

Texts are compared by the exact cosine of their TF-IDF vectors over terms that
stand clearly more often in toxic examples: words, and beginnings of words that
cover their inflected and compounded forms.  The examples lie in an inverted
index cut into blocks, which keeps the largest weight of every term per block.  A
search visits blocks in the order of the cosine that they could reach and stops
when no other can hold a nearer neighbour.  Neighbours vote with their cosine, and
prior votes, whose number is fitted on the examples themselves, calibrate the
score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import read_table, text_remainder

# Labelled documents that the index holds at most, drawn by a hash of their keys.
EXAMPLES = 16_000
NEIGHBOURS = 15
BLOCK = 64
# A term is used if its share of toxic examples is, with this many standard
# deviations of certainty, this many times the share among all examples.
CERTAINTY = 4.0
LIFT = 3.0
BEGINNINGS = range(4, 8)
PRIOR_VOTES = np.geomspace(0.01, 10, 13)

# Everything in ASCII but letters separates words, and so do these marks.
SEPARATORS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))
MARKS = "“”„‘’«»‹›…–—¡¿\u00a0"
HEAD = BEGINNINGS.start
GAP = re.compile(r"\s|\Z")
# Characters handled at once, which bounds the memory of a very long text.
CHUNK = 1 << 20
# Words whose terms a task remembers.
REMEMBERED = 1 << 17


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, in lists of bounded length."""
    text, at = text or "", 0
    while at < len(text):
        end = GAP.search(text, at + CHUNK).end()
        piece = text[at:end].lower()
        if not piece.isascii():
            for mark in MARKS:
                piece = piece.replace(mark, " ")
        yield piece.encode().translate(SEPARATORS).split()
        at = end


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, which end in an asterisk."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


class Vocabulary:
    """Counts the chosen terms of a text."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.numbers = {term: i for i, term in enumerate(terms)}
        # Most words share no start with any term, which settles them at once.
        self.starts = {term.rstrip("*").encode()[:HEAD] for term in terms}
        self.seen: dict[bytes, tuple[int, ...]] = {}

    def counts(self, text: str | None) -> dict[int, int]:
        words: Counter[bytes] = Counter()
        for piece in words_of(text):
            heads = map(itemgetter(slice(0, HEAD)), piece)
            words.update(compress(piece, map(self.starts.__contains__, heads)))
        found: dict[int, int] = {}
        for word, times in words.items():
            numbers = self.seen.get(word)
            if numbers is None:
                numbers = tuple(self.numbers[t] for t in terms_of(word.decode()) if t in self.numbers)
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                self.seen[word] = numbers
            for number in numbers:
                found[number] = found.get(number, 0) + times
        return found


@dataclass
class BlockIndex:
    """Sparse unit vectors as postings per term, cut into blocks of vectors."""

    vectors: list[tuple[np.ndarray, np.ndarray]]
    terms: int
    block: int = BLOCK
    starts: np.ndarray = field(init=False)
    owners: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    largest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        sizes = [len(numbers) for numbers, _ in self.vectors]
        term = np.concatenate([np.zeros(0, dtype=np.int64), *(v[0] for v in self.vectors)])
        weight = np.concatenate([np.zeros(0), *(v[1] for v in self.vectors)])
        owner = np.repeat(np.arange(len(self.vectors)), sizes)
        order = np.lexsort((owner, term))
        term, self.owners, self.weights = term[order], owner[order], weight[order]
        blocks = -(-len(self.vectors) // self.block)
        cell = term * blocks + self.owners // self.block
        self.starts = np.searchsorted(cell, np.arange(self.terms * blocks + 1))
        self.largest = np.zeros(self.terms * blocks)
        np.maximum.at(self.largest, cell, self.weights)
        self.largest = self.largest.reshape(self.terms, blocks)

    def nearest(self, numbers: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the highest positive cosine, ties by their place, and the cosines."""
        blocks = self.largest.shape[1]
        reach = weights @ self.largest[numbers]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        best, cosine, at, step = np.zeros(0, dtype=np.int64), np.zeros(0), 0, 2
        # The margin keeps blocks that rounding alone would rule out.
        while at < len(order) and (len(best) < k or reach[order[at]] > cosine[-1] - 1e-9):
            visited = order[at : at + step]
            cells = (numbers[:, None] * blocks + visited).ravel()
            first, sizes = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            shares = np.repeat(np.repeat(weights, len(visited)), sizes) * self.weights[postings]
            owners, place = np.unique(self.owners[postings], return_inverse=True)
            best = np.concatenate((best, owners))
            cosine = np.concatenate((cosine, np.bincount(place, shares, len(owners))))
            kept = np.lexsort((best, -np.round(cosine, 12)))[:k]
            best, cosine = best[kept], cosine[kept]
            at, step = at + step, 2 * step
        return best, cosine


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockIndex
    keys: np.ndarray
    toxic: np.ndarray
    # Toxic share of the examples without any chosen term, and of the others.
    share_without: float
    share_within: float
    prior_votes: float = 1.0

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.array(sorted(counts), dtype=np.int64)
        weights = (1 + np.log([counts[i] for i in numbers.tolist()])) * self.idf[numbers]
        return numbers, weights / max(np.sqrt(weights @ weights), 1e-12)

    def vote(self, neighbours: np.ndarray, cosine: np.ndarray, prior_votes: float) -> float:
        toxic = cosine @ self.toxic[neighbours] + prior_votes * self.share_within
        return float(toxic / (cosine.sum() + prior_votes))

    def score(self, text: str | None) -> tuple[float, list[tuple]]:
        """Probability that the text is toxic, and the examples that say so as (key, cosine, toxic)."""
        counts = self.vocabulary.counts(text)
        if not counts:
            return self.share_without, []
        neighbours, cosine = self.index.nearest(*self.vector(counts), NEIGHBOURS)
        evidence = zip(self.keys[neighbours].tolist(), cosine.tolist(), self.toxic[neighbours].tolist())
        return self.vote(neighbours, cosine, self.prior_votes), list(evidence)

    def fit_prior_votes(self) -> None:
        """Choose the prior votes with the lowest log loss when each example is judged by the others."""
        judged = []
        for own, vector in enumerate(self.index.vectors):
            neighbours, cosine = self.index.nearest(*vector, NEIGHBOURS + 1)
            others = neighbours != own
            judged.append((neighbours[others][:NEIGHBOURS], cosine[others][:NEIGHBOURS]))

        def loss(votes: float) -> float:
            scores = np.clip([self.vote(*found, votes) for found in judged], 1e-6, 1 - 1e-6)
            return -np.log(np.where(self.toxic == 1, scores, 1 - scores)).sum()

        self.prior_votes = float(min(PRIOR_VOTES, key=loss))


def document_frequencies(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Number of rows of ``text`` that hold each term, and of all rows as last entry."""
    size = len(vocabulary.terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            held[size] += len(batch)
            for value in batch["text"]:
                held[list(vocabulary.counts(value))] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"term": used, "docs": held[used]})

    held = np.zeros(size + 1)
    counted = texts.select("text").mapInPandas(count, "term bigint, docs bigint")
    for row in counted.groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        held[row["term"]] = row["docs"]
    return held


def _toxic_terms(examples: DataFrame, certainty: float, lift: float) -> list[str]:
    """Terms whose toxic share is surely well above the share of all examples."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: Counter[str] = Counter()
            for text in batch["text"]:
                words = {word for piece in words_of(text) for word in piece}
                held.update({term for word in words for term in terms_of(word.decode())})
            yield pd.DataFrame({"term": list(held), "docs": list(held.values())})

    share = examples.agg(F.avg("toxic")).first()[0] or 0.0
    needed, z = min(lift * share, (1 + share) / 2), certainty
    # A term in fewer toxic examples cannot reach the share with that certainty.
    fewest = z * z * needed / (1 - needed)
    counted = examples.where("toxic = 1").select("text").mapInPandas(count, "term string, docs bigint")
    toxic = {r["term"]: r["docs"] for r in counted.groupBy("term").agg(F.sum("docs").alias("docs")).where(F.col("docs") > fewest).collect()}
    terms = sorted(toxic)
    n = document_frequencies(examples, Vocabulary(terms))[:-1]
    p = np.array([toxic[term] for term in terms]) / np.maximum(n, 1)
    # Lower end of the score interval of a proportion.
    least = (p + z * z / (2 * n) - z * np.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return [term for term, low in zip(terms, least) if low > needed]


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from=None,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    examples: int = EXAMPLES,
    certainty: float = CERTAINTY,
    lift: float = LIFT,
) -> ToxicityModel:
    """Index at most ``examples`` labelled documents for which ``learn_from``, a condition on ``docs``, holds.

    Document frequencies cover all ``docs``.  Labels that are null or belong to
    no document teach nothing; a document with several labels is toxic if one
    says so.  Without any label every score is 0.
    """
    taught = docs if learn_from is None else docs.where(learn_from)
    known = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
    known = known.join(taught.select(F.col(key).alias("key")).distinct(), "key")
    drawn = known.orderBy(F.xxhash64(F.col("key").cast("string")), "key").limit(examples)
    # At most ``examples`` rows of a key and a number, so that side is small.
    sample = taught.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
    vocabulary = Vocabulary(_toxic_terms(sample, certainty, lift))
    size = len(vocabulary.terms)
    held = document_frequencies(docs.select(F.col(text).alias("text")), vocabulary)
    idf = np.log((1 + held[size]) / (1 + held[:size])) + 1

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vocabulary.counts(value) for value in batch["text"]]
            yield pd.DataFrame(
                {
                    "key": batch["key"],
                    "toxic": batch["toxic"],
                    "terms": [list(f) for f in found],
                    "times": [list(f.values()) for f in found],
                }
            )

    kind = sample.schema["key"].dataType.simpleString()
    rows = sample.mapInPandas(chosen, f"key {kind}, toxic int, terms array<int>, times array<int>").toPandas()
    within = rows["terms"].map(len) > 0
    without = rows.loc[~within, "toxic"]
    rows = rows[within]
    # Examples with the same rarest term stand together, which lowers what other blocks can reach.
    rarest = [max(terms, key=lambda t: (idf[t], t)) for terms in rows["terms"]]
    rows = rows.assign(rarest=rarest).sort_values(["rarest", "key"], kind="stable")
    labelled = len(without) + len(rows)
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockIndex([], size),
        rows["key"].to_numpy(),
        rows["toxic"].to_numpy(dtype=np.int64),
        float((without.sum() + 0.5) / (len(without) + 1)) if len(without) else 0.0,
        float(rows["toxic"].mean()) if labelled and len(rows) else 0.0,
    )
    model.index = BlockIndex([model.vector(dict(zip(t, n))) for t, n in zip(rows["terms"], rows["times"])], size)
    model.fit_prior_votes()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key_type: str = "bigint") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``evidence``.

    ``evidence`` lists the nearest examples as (key, cosine, toxic), nearest
    first; it is empty for texts without any term of toxic examples, null and
    empty ones included, whose score is the toxic share of such examples.
    Columns of ``docs`` with these two names are replaced.
    """
    rows = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, evidence array<struct<key:{key_type},cosine:double,toxic:int>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.score(t) for t in texts]
        evidence = [[{"key": k, "cosine": c, "toxic": t} for k, c, t in e] for _, e in found]
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": evidence})

    return rows.withColumn("_s", scored(F.col(text))).select(*rows.columns, "_s.score", "_s.evidence")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from the labels of four fifths of them;
    the other fifth is marked as held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = text_remainder(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs, read_table(spark, folder, "labels"), learn_from=~held_out)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence"
    )
