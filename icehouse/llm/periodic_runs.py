"""Periodic runs of words: passages that repeat with a fixed period.

A run is a stretch of consecutive words whose words one period apart are equal,
at least ``MIN_REPEATS`` periods long, that no neighbouring word extends.  Short
periods are found by comparing the words with themselves moved by a few places.
Longer ones come from string synchronising sets at doubling scales: positions
chosen by the smallest hash among nearby windows, so that equal contexts always
choose alike.  Two chosen positions with one context propose their distance as a
period.  Windows inside runs of much smaller periods are left out of the choice,
as those runs are known from earlier scales; this keeps the sets sparse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 3
MIN_WORDS = 24
# Window length of the first synchronising set; shorter periods than twice this are compared directly.
FIRST_SCALE = 4
# Words of short texts searched together.
WORDS_PER_SEARCH = 1 << 17
# Two primes below 2**31 with a base each: stretches are compared by 62-bit fingerprints.
PRIMES = ((2_147_483_647, 1_048_583_171), (2_147_483_629, 1_500_450_271))
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Fingerprints:
    """Compares any two stretches of a sequence in constant time."""

    def __init__(self, names: np.ndarray):
        self.size = len(names)
        self.tables = []
        for prime, base in PRIMES:
            powers = np.ones(1, dtype=np.int64)
            while len(powers) <= self.size:
                powers = np.concatenate((powers, powers * pow(base, len(powers), prime) % prime))
            values = (names % np.uint64(prime)).astype(np.int64)
            sums = np.concatenate(([0], np.cumsum(values * powers[: self.size] % prime) % prime))
            self.tables.append((prime, powers, sums))

    def equal(self, at: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` at ``at`` and at ``at + lag`` hold the same words."""
        same = np.ones(len(at), dtype=bool)
        for prime, powers, sums in self.tables:
            near = (sums[at + length] - sums[at]) % prime
            far = (sums[at + lag + length] - sums[at + lag]) % prime
            same &= near * powers[lag] % prime == far
        return same

    def widest(self, at: np.ndarray, lag: np.ndarray, backwards: bool) -> np.ndarray:
        """How many words on from ``at`` (or back from it) equal those ``lag`` later."""
        low, high = np.zeros(len(at), dtype=np.int64), at.copy() if backwards else self.size - at - lag
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if backwards else at, lag, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _short_periods(names: np.ndarray) -> list[np.ndarray]:
    found = []
    for lag in range(1, min(2 * FIRST_SCALE, len(names))):
        same = np.concatenate(([0], (names[lag:] == names[:-lag]).astype(np.int8), [0]))
        edges = np.flatnonzero(np.diff(same))
        start, stop = edges[::2], edges[1::2] + lag
        kept = stop - start >= MIN_REPEATS * lag
        found.append(np.stack((start, stop, np.full_like(start, lag)), axis=1)[kept])
    return found


def _synchronising_set(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one ``scale`` later, has the smallest
    hash of all windows that start between the two."""
    periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    steps = np.zeros(len(windows) + 1, dtype=np.int64)
    np.add.at(steps, periodic[:, 0], 1)
    np.add.at(steps, periodic[:, 1] - scale + 1, -1)
    left_out = np.iinfo(np.uint64).max
    value = np.where(np.cumsum(steps[:-1]) > 0, left_out, windows)
    least, width = value, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    chosen = (least != left_out) & ((value[: len(least)] == least) | (value[scale:] == least))
    return np.flatnonzero(chosen)


def find_runs(names: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of 64-bit word names as rows (start, stop, period).

    Several texts may stand in the sequence if names that occur once separate
    them; ``longest`` is the number of words of the longest one.
    """
    runs = np.concatenate([np.zeros((0, 3), dtype=np.int64), *_short_periods(names)])
    scale, windows, prints = FIRST_SCALE, _mix(names), None
    for width in (2**i for i in range(FIRST_SCALE.bit_length() - 1)):
        windows = _mix(windows[:-width] * np.uint64(3) + windows[width:]) if len(windows) > width else windows[:0]
    # A run of period 2 * scale or more has at least three times as many words.
    while 2 * MIN_REPEATS * scale <= longest:
        contexts = _mix(windows[:-scale] * np.uint64(3) + windows[scale:])
        chosen = _synchronising_set(windows, scale, runs)
        context = contexts[chosen]
        order = np.argsort(context, kind="stable")
        context, at = context[order], chosen[order]
        proposed, step = [], 1
        while step < len(at):
            distance = at[step:] - at[:-step]
            near = (context[step:] == context[:-step]) & (distance < 4 * scale)
            if not near.any():
                break
            fits = near & (distance >= 2 * scale)
            proposed.append(np.stack((at[:-step][fits], distance[fits]), axis=1))
            step += 1
        pairs = np.concatenate(proposed) if proposed else np.zeros((0, 2), dtype=np.int64)
        if len(pairs):
            prints = prints or _Fingerprints(names)
            start = pairs[:, 0] - prints.widest(pairs[:, 0], pairs[:, 1], backwards=True)
            stop = pairs.sum(axis=1) + prints.widest(pairs[:, 0], pairs[:, 1], backwards=False)
            wide = stop - start >= MIN_REPEATS * pairs[:, 1]
            new = np.stack((start, stop, pairs[:, 1]), axis=1)[wide]
            runs = np.concatenate((runs, np.unique(new, axis=0)))
        scale, windows = 2 * scale, contexts
    # A stretch that also shows a multiple of its smallest period was found under both.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _search_together(texts: list[list[bytes]], min_words: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs and collapsed text of each text."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    names = np.zeros(int(ends[-1]), dtype=np.uint64)
    inside = np.ones(len(names), dtype=bool)
    inside[ends - 1] = False
    words = np.empty(int(sizes.sum()), dtype=object)
    words[:] = [word for text in texts for word in text]
    names[inside] = pd.factorize(words)[0].astype(np.uint64)
    names[~inside] = np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 40)
    runs = find_runs(names, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    steps = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 1], -1)
    kept = np.cumsum(steps[:-1]) == 0
    starts = ends - sizes - 1
    cuts = np.searchsorted(runs[:, 0], np.append(starts, ends[-1]))
    found, collapsed = [], []
    for text, start, low, high in zip(texts, starts, cuts[:-1], cuts[1:]):
        own = runs[low:high]
        found.append(np.stack((own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]), axis=1))
        if low < high:
            text = [text[i] for i in np.flatnonzero(kept[start : start + len(text)])]
        collapsed.append(b" ".join(text))
    return found, collapsed


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Add the periodic runs of every text and the text with each run cut to one period.

    New columns: ``runs``, an array of (start, length, period) in words counted
    from 0, ordered by start and period, with the smallest period of each run;
    and ``collapsed``, the words outside all repeated periods joined by single
    spaces.  A null text has no words: its ``runs`` are empty, ``collapsed`` is
    an empty text.  Repeated rows stay repeated.  Columns of ``docs`` with these
    two names are replaced.
    """
    rows = docs.drop("runs", "collapsed")
    names, place_of_text = [*rows.columns, "runs", "collapsed"], rows.columns.index(text)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode().split() for t in batch.column(place_of_text).to_pylist()]
            found: list[np.ndarray] = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
            collapsed = [b""] * len(texts)
            # Texts of similar length go together, so that short ones skip the large scales.
            waiting: list[int] = []
            held = 0
            order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            for place, i in enumerate(order):
                waiting.append(i)
                held += len(texts[i]) + 1
                if held >= WORDS_PER_SEARCH or place == len(order) - 1:
                    for j, own, rest in zip(waiting, *_search_together([texts[j] for j in waiting], min_words)):
                        found[j], collapsed[j] = own, rest
                    waiting, held = [], 0
            flat = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind.value_type))
            runs = pa.ListArray.from_arrays(pa.array(offsets), items, type=kind)
            short = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, short], names=names)

    schema = rows.withColumns({"runs": F.lit(None).cast(RUNS_TYPE), "collapsed": F.lit("")}).schema
    return rows.mapInArrow(search, schema)
