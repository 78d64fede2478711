"""Quality rules learned from labelled documents as an ordered decision list.

Whole texts are reduced to a few statistics with SQL functions.  Sequential
covering then learns rules that describe bad documents: a rule grows by the
threshold that best separates the labelled documents still covered, is pruned
on labelled documents it has not seen, and the documents it covers are set
aside before the next rule is grown.  The list becomes one ordered conditional
expression, so applying it costs a projection.

The driver only sees label counts per statistic and threshold bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import BLANKS, materialize, read_table, spaced, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistics that rules may test; all are ratios, so they do not favour a length.
FEATURES = (
    "mean_word_chars",
    "symbols_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
)


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value, bound = F.col(self.feature), F.lit(self.threshold)
        return (value > bound) if self.above else (value <= bound)


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition statistics of the whole text.

    A null or blank text has zero counts and zero ratios.  ``n_repeat_words``
    counts the words lying in three-word windows that occur at least twice in
    the text; each window is packed as (hash, position) into one number, so one
    numeric sort brings equal windows together.  A long text leaves few digits for
    the hash, so windows that look repeated are compared again by a second hash.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    counted = docs.withColumn("_spaced", spaced(F.col(text))).withColumns(
        {
            "_hashes": F.transform(words_of(F.col("_spaced")), lambda w: F.xxhash64(w)),
            "_lines": lines,
            "word_chars": F.length(F.replace(F.col("_spaced"), F.lit(" "), F.lit(""))).cast("bigint"),
            "n_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("bigint"),
        }
    ).drop("_spaced")
    sized = counted.withColumns(
        {
            "n_words": F.size("_hashes").cast("bigint"),
            "_distinct": F.size(F.array_distinct("_hashes")),
            "_n_lines": F.size("_lines"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        }
    ).drop("_lines")
    repeated = sized.withColumn(
        "_at", F.expr("CASE WHEN n_words > 3 THEN sequence(0L, n_words - 3) ELSE array() END")
    )
    for seed in (1, 2):
        packed = (
            f"sort_array(transform(transform(_at, i -> cast(i AS int)), i -> pmod(xxhash64({seed}, get(_hashes, i),"
            " get(_hashes, i + 1), get(_hashes, i + 2)), 9000000000000000000 div n_words) * n_words + i))"
        )
        # Equal windows differ by less than n_words once packed.
        alike = (
            "transform(filter(_packed, (x, i) -> x - get(_packed, i - 1) < n_words"
            " OR get(_packed, i + 1) - x < n_words), x -> x % n_words)"
        )
        repeated = repeated.withColumn("_packed", F.expr(packed)).withColumn("_at", F.expr(alike)).drop("_packed")
    repeated = repeated.withColumn("_at", F.sort_array("_at")).drop("_hashes")
    done = repeated.withColumn(
        "n_repeat_words",
        F.expr("aggregate(_at, (0L, -3L), (a, p) -> (a.col1 + least(3L, p - a.col2), p), a -> a.col1)"),
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    return done.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "distinct_word_share": F.col("_distinct") / words,
        }
    ).drop("_at", "_distinct", "_n_lines")


def _below(feature: str):
    return lambda edge: edge < F.col(feature)


def _covers_buckets(rule: Rule, edges: dict[str, list[float]]) -> Column:
    """The rule over bucketed statistics: bucket b lies above b of the edges."""
    column = F.lit(True)
    for condition in rule:
        place = edges[condition.feature].index(condition.threshold)
        bucket = F.col(condition.feature)
        column = column & ((bucket > place) if condition.above else (bucket <= place))
    return column


def _bucket_counts(rows: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    """Bad and good rows per statistic and bucket."""
    pairs = F.explode(F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.col(f))]))
    counts = (
        rows.select("_bad", pairs.alias("feature", "bucket"))
        .groupBy("feature", "bucket")
        .agg(F.sum("_bad").alias("bad"), F.count(F.lit(1)).alias("n"))
    )
    return {(r["feature"], r["bucket"]): (r["bad"], r["n"] - r["bad"]) for r in counts.collect()}


def _best_condition(
    counts: dict[tuple[str, int], tuple[int, int]], edges: dict[str, list[float]]
) -> tuple[Condition, int, int] | None:
    """The threshold with the largest information gain for the bad class."""
    best, best_gain = None, 0.0
    for name, cuts in edges.items():
        buckets = [counts.get((name, b), (0, 0)) for b in range(len(cuts) + 1)]
        bad, good = sum(b for b, _ in buckets), sum(g for _, g in buckets)
        if not bad or not good:
            continue
        before = math.log2(bad / (bad + good))
        low_bad = low_good = 0
        for cut, (b, g) in zip(cuts, buckets):
            low_bad, low_good = low_bad + b, low_good + g
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if p and n < good:
                    gain = p * (math.log2(p / (p + n)) - before)
                    if gain > best_gain + 1e-9:
                        best, best_gain = (Condition(name, cut, above), p, n), gain
    return best


def learn_rules(
    labelled: DataFrame,
    quality: str = "quality",
    key: str = "doc_id",
    max_rules: int = 12,
    max_conditions: int = 4,
    thresholds: int = 24,
    min_covered: int = 5,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn rules that reject bad documents (``quality`` 0) from all labelled rows.

    ``labelled`` carries the statistics and the label; rows with a null label
    are ignored.  A third of the rows, chosen by a hash of the key, only prunes:
    a rule is cut back to the first conditions that reach its best precision
    there and is kept only at ``min_precision`` or more.  Candidate thresholds
    are quantiles of each statistic.  Without labels, or without bad rows, the
    list is empty.
    """
    marked = labelled.where(F.col(quality).isNotNull()).select(
        *FEATURES,
        (F.col(quality) == 0).cast("int").alias("_bad"),
        (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(3)) == 0).alias("_prunes"),
    )
    levels = [(i + 0.5) / thresholds for i in range(thresholds)]
    quantiles = (
        marked.groupBy("_bad").agg(*[F.percentile_approx(f, levels, 10000).alias(f) for f in FEATURES]).collect()
    )
    edges = {f: sorted({float(v) for r in quantiles for v in (r[f] or [])}) for f in FEATURES}
    buckets = {
        f: F.size(F.filter(F.array(*[F.lit(e) for e in cuts]), _below(f))) if cuts else F.lit(0)
        for f, cuts in edges.items()
    }
    rows = materialize(marked.withColumns(buckets), "quality-labels")
    rules: list[Rule] = []
    left = F.lit(True)
    for _ in range(max_rules):
        rule: Rule = ()
        for _ in range(max_conditions):
            grown = rows.where(left & ~F.col("_prunes") & _covers_buckets(rule, edges))
            found = _best_condition(_bucket_counts(grown), edges)
            if found is None:
                break
            condition, bad, good = found
            if bad + good < min_covered:
                break
            rule = (*rule, condition)
            if good == 0:
                break
        if not rule:
            break
        judged = rows.where(left & F.col("_prunes")).agg(
            *[
                F.struct(
                    F.sum(F.when(_covers_buckets(rule[: k + 1], edges), F.col("_bad"))).alias("bad"),
                    F.count(F.when(_covers_buckets(rule[: k + 1], edges), 1)).alias("n"),
                ).alias(f"c{k}")
                for k in range(len(rule))
            ]
        ).first()
        precision = [((judged[f"c{k}"]["bad"] or 0) / max(judged[f"c{k}"]["n"], 1)) for k in range(len(rule))]
        best = max(precision)
        if best < min_precision:
            break
        rule = rule[: precision.index(best) + 1]
        rules.append(rule)
        left = left & ~_covers_buckets(rule, edges)
    return rules


def rules_verdict(rules: list[Rule]) -> Column:
    """Ordered conditional expression: number of the first rule that covers the
    row (from 1), or 0 if none does."""
    verdict = None
    for number, rule in enumerate(rules, start=1):
        verdict = F.when(_covers(rule), number) if verdict is None else verdict.when(_covers(rule), number)
    return F.lit(0) if verdict is None else verdict.otherwise(0)


def judge_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", also: tuple[str, ...] = ()
) -> DataFrame:
    """Statistics and verdict of every document, one row per row of ``docs``.

    ``labels`` has the key and ``quality`` (1 good, 0 bad).  Columns: the key,
    the counts, ``base_failed`` (fewer than 50 words, or more than half of them
    in repeated windows), ``rule`` (number of the learned rule that rejects the
    document, else 0), ``kept`` and the columns of ``docs`` named in ``also``.  Null texts count as empty and are not kept.
    """
    stats = materialize(
        with_statistics(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), *also)).drop("text"),
        "quality-statistics",
    )
    # A document with several labels is good only if all say so.
    marks = labels.groupBy(F.col(key).alias("doc_id")).agg(F.min("quality").alias("quality"))
    rules = learn_rules(stats.join(marks, "doc_id"), key="doc_id")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = stats.withColumns({"base_failed": base_failed, "rule": rules_verdict(rules)})
    return judged.select(
        F.col("doc_id").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"),
        "rule",
        *also,
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
