"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams of the lower-cased
letters.  Document frequencies cover every training document; the weights are
fitted by follow-the-regularised-leader with elastic-net penalties on a sample
of at most ``rows_per_language`` different texts of each language, and a
temperature fitted on documents left out of that makes the scores calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.llm.common import read_table, text_remainder

UNDETERMINED = "und"
N_GRAMS = (1, 2, 3)
BINS = 1 << 15
ROWS_PER_LANGUAGE = 2000
# Characters handled at once, which bounds the memory of a very long text.
CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def n_gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's character n-grams per hash bin, or None without
    letters.  Anything but letters counts as one word boundary."""
    total = None
    for at in range(0, len(text or ""), CHUNK):
        chars = text[at : at + CHUNK].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(chars, dtype=np.uint32)
        codes = np.where(_letters()[codes], codes, 0)
        if not codes.any():
            continue
        codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        hashes = []
        for n in N_GRAMS:
            gram = np.full(len(codes) - n + 1, n, dtype=np.uint32)
            for i in range(n):
                gram = (gram ^ codes[i : len(codes) - n + 1 + i]) * np.uint32(2654435761)
                gram ^= gram >> np.uint32(15)
            hashes.append(gram % np.uint32(BINS))
        counts = np.bincount(np.concatenate(hashes), minlength=BINS)
        total = counts if total is None else total + counts
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf
        return (values @ self.weights) / max(np.sqrt(values @ values), 1e-12) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its calibrated probability."""
        counts = n_gram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit_follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    classes: int,
    rate: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-3,
    passes: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression over sparse rows
    of (bins, values), with a learning rate of its own for every weight."""
    bias_at = BINS
    pull = np.zeros((BINS + 1, classes))
    squares = np.zeros((BINS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z, n = pull[at], squares[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for row in order.permutation(len(rows)):
            bins, values = rows[row]
            at, x = np.append(bins, bias_at).astype(np.int64), np.append(values, 1.0)
            now = weights(at)
            error = _softmax(x @ now)
            error[targets[row]] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
            pull[at] += slope - step * now
            squares[at] += slope**2
    return weights(slice(0, BINS)), weights(slice(BINS, BINS + 1))[0]


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature with the lowest log loss, from a fine geometric grid."""
    if not len(targets):
        return 1.0
    grid = np.geomspace(0.05, 20, 241)
    rows = np.arange(len(targets))
    loss = [-np.log(np.maximum(_softmax(logits / t)[rows, targets], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on documents with a language.

    Rows with a null language or no letters teach nothing, and copies of a text
    teach no more than one.  Every language with a usable row is learned; without
    any the model has no languages and predicts ``und`` for everything.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BINS + 1, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                counts = n_gram_counts(value)
                if counts is not None:
                    held[:BINS] += counts > 0
                    held[BINS] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"bin": used, "docs": held[used]})

    held = known.select("text").mapInPandas(frequencies, "bin bigint, docs bigint").groupBy("bin").agg(F.sum("docs").alias("docs"))
    found = {r["bin"]: r["docs"] for r in held.collect()}
    idf = np.log((1 + found.pop(BINS, 0)) / (1 + np.array([found.get(b, 0) for b in range(BINS)]))) + 1
    hashed = known.withColumn("hash", F.xxhash64("text"))
    per_language = {r["lang"]: r["n"] for r in hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], idf, np.zeros((BINS, 0)), np.zeros(0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Bins and unit-length weights of each text, six bytes per n-gram."""
        for batch in batches:
            rows = []
            for value, name in zip(batch["text"], batch["lang"]):
                counts = n_gram_counts(value)
                if counts is not None:
                    bins = np.flatnonzero(counts)
                    weights = np.log1p(counts[bins]) * idf[bins]
                    weights /= np.sqrt(weights @ weights)
                    rows.append((name, bins.astype(np.uint16).tobytes(), weights.astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "bins", "weights"])

    # The texts with the smallest hashes are drawn, so the sample is the same in every
    # run.  A bound at about twice the number wanted, but a hundred more at least,
    # leaves few to sort.
    share = F.lit(0.0)
    for name, texts in per_language.items():
        share = F.when(F.col("lang") == name, (2 * rows_per_language + 100) / max(texts, 1)).otherwise(share)
    place = F.pmod("hash", F.lit(1 << 40))
    near = hashed.where(place < share * (1 << 40)).dropDuplicates(["lang", "hash"])
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(place, "hash")))
    drawn = ranked.where(F.col("rank") <= rows_per_language).select("text", "lang")
    sample = drawn.mapInPandas(features, "lang string, bins binary, weights binary").toPandas()
    sample = sample.sort_values(["lang", "bins"], kind="stable")
    targets = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    rows = [
        (np.frombuffer(bins, dtype=np.uint16), np.frombuffer(values, dtype=np.float32))
        for bins, values in zip(sample["bins"], sample["weights"])
    ]
    # Every fifth text of a language is kept out of the fit, for the temperature.
    kept_out = sample.groupby("lang").cumcount().to_numpy() % 5 == 4
    weights, bias = fit_follow_the_leader(
        [r for r, out in zip(rows, kept_out) if not out], targets[~kept_out], len(languages)
    )
    logits = np.array([x @ weights[b] + bias for (b, x), out in zip(rows, kept_out) if out]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, bias, _fit_temperature(logits, targets[kept_out]))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (probability of that language) to every row.

    A null text or one without letters gets ``und`` and score 0.  Columns of
    ``docs`` with these two names are replaced.
    """
    rows = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return rows.withColumn("_p", predicted(F.col(text))).select(*rows.columns, "_p.lang_pred", "_p.score")


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of
    them; the other quarter is marked as held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = text_remainder(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
