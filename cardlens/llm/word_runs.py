"""Runs: stretches of text whose words repeat with a fixed period.

A run is as long as its period allows and holds at least two periods. All runs of a
text are found through string synchronising sets (Kempa and Kociumaka, "String
Synchronizing Sets", 2019). At the scale ``t``, a power of two, some positions are
chosen by the hashes of the ``t``-word pieces around them. The choice depends on the next
``2 t`` words alone, so a position and its copy one period later are chosen together:
chosen positions with equal words ahead, ``3 t`` to ``6 t`` apart, propose that distance as
a period. A proposal is then extended to both sides as far as the words agree.

Stretches of a period of at most ``t / 3`` have no chosen positions. They are known from the
smaller scales, and where two of them touch they propose the periods that the scale omits.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from cardlens.llm.texts import annotate

#: Words handled together; a longer text is handled by itself.
BATCH_WORDS = 1 << 18
#: Periods below three times the smallest scale, 2, are compared word by word.
SMALL_PERIODS = range(1, 6)
NEVER = np.uint64(2**64 - 1)


def _repeated(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A number for each of ``size`` places: equal for equal keys, and below zero where nothing repeats."""
    names = -np.arange(1, size + 1, dtype=np.int32)
    order = np.argsort(keys, kind="stable")
    first = np.diff(keys[order], prepend=-1) != 0
    group = np.cumsum(first) - 1
    twice = np.bincount(group)[group] > 1
    names[places[order[twice]]] = group[twice]
    return names


class _Words:
    """Words as numbers, with names for all their stretches of 1, 2, 4, ... words.

    The first and the last number must stand nowhere else.
    """

    def __init__(self, numbers: np.ndarray):
        self.size = size = len(numbers)
        self.names = [_repeated(numbers, np.arange(size), size)]
        while True:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            at = np.flatnonzero(last[:-half] >= 0) if half < size else np.zeros(0, dtype=np.int64)
            at = at[last[at + half] >= 0]
            names = _repeated(last[at].astype(np.int64) * size + last[at + half], at, size)
            if not (names >= 0).any():
                break
            self.names.append(names)

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and from ``a`` equal those before and from ``b``, a later place."""
        before, after = np.zeros_like(a), np.zeros_like(a)
        for k in range(len(self.names) - 1, -1, -1):
            names, step = self.names[k], 1 << k
            after += step * (names[a + after] == names[np.minimum(b + after, self.size - 1)])
            left = a - before - step
            before += step * ((left >= 0) & (names[np.maximum(left, 0)] == names[b - before - step]))
        return before, after


def _small_periods(words: _Words) -> Iterator[np.ndarray]:
    for period in SMALL_PERIODS:
        same = words.names[0][:-period] == words.names[0][period:]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + period
        yield np.stack([starts, ends, np.full_like(starts, period)], axis=1)[ends - starts >= 2 * period]


def _chosen(words: _Words, level: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of the scale ``2 ** level``, but for positions whose next words stand nowhere else."""
    scale = 1 << level
    hashes = words.names[level].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.bincount(periodic[:, 0], minlength=words.size + 1) - np.bincount(periodic[:, 1] - scale + 1, minlength=words.size + 1)
    hashes[np.cumsum(depth)[: words.size] > 0] = NEVER
    least = hashes
    for k in range(level):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    here, there = hashes[:-scale], hashes[scale:]
    least = np.minimum(least[:-1], there)
    return np.flatnonzero((words.names[level + 1][:-scale] >= 0) & (least != NEVER) & ((least == here) | (least == there)))


def _equal_contexts(words: _Words, level: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods proposed by chosen positions with the same words ahead."""
    at = _chosen(words, level, runs)
    ahead = words.names[level + 1][at]
    order = np.argsort(ahead, kind="stable")
    at, ahead = at[order], ahead[order]
    for skip in range(1, len(at)):
        gap = at[skip:] - at[:-skip]
        near = (ahead[skip:] == ahead[:-skip]) & (gap < 6 << level)
        if not near.any():
            break
        near &= gap >= 3 << level
        yield at[:-skip][near], gap[near]


def _touching_regions(level: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods proposed by highly periodic stretches that touch."""
    scale = 1 << level
    regions = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    left, right = regions[:-1], regions[1:]
    touch = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1])
    left, right = left[touch], right[touch]
    longest = np.minimum(np.minimum(left[:, 1] - left[:, 0], right[:, 1] - right[:, 0]), 6 * scale - 1)
    count = longest - 3 * scale + 1
    period = 3 * scale + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.maximum(np.repeat(left[:, 0], count), np.repeat(right[:, 0], count) - period), period


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, by start and end, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """``start, end, period`` of every run among numbers of which the first and the last stand nowhere else."""
    words = _Words(numbers)
    runs = _shortest_periods(np.concatenate(list(_small_periods(words))))
    for level in range(1, len(words.names) - 1):
        proposed = [*_equal_contexts(words, level, runs), _touching_regions(level, runs)]
        at, period = (np.concatenate(part) for part in zip(*proposed, strict=True))
        before, after = words.extend(at, at + period)
        found = np.stack([at - before, at + period + after, period], axis=1)[before + after >= period]
        runs = _shortest_periods(np.concatenate([runs, found]))
    return runs


def _runs_of_texts(texts: list[list[bytes]], least_words: int) -> list[tuple]:
    """For each list of words its runs, and the words left when each run keeps one period."""
    numbers, limits, following = [0], [1], itertools.count(1)
    for words in texts:
        # Every text has numbers of its own, so that no run is sought across texts.
        own = defaultdict(following.__next__)
        numbers.extend(map(own.__getitem__, words))
        numbers.append(next(following))
        limits.append(len(numbers))
    runs = find_runs(np.array(numbers, dtype=np.int64))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], limits)
    results = []
    for words, first, low, high in zip(texts, limits, bounds, bounds[1:], strict=False):
        kept = words
        if low < high:
            stay = np.ones(len(words), dtype=bool)
            for start, end, period in runs[low:high] - [first, first, 0]:
                stay[start + period : end] = False
            kept = itertools.compress(words, stay)
        found = [(start - first, end - start, period) for start, end, period in runs[low:high].tolist()]
        results.append((found, b" ".join(kept).decode()))
    return results


def collapse_runs(docs: DataFrame, least_words: int = 12, text_col: str = "text") -> DataFrame:
    """``row`` (every input row) beside ``found``: its ``runs`` and its ``text`` with each run cut to one period.

    Words end at ASCII white space. Runs have the number of their first word, their length
    in words and their smallest period; they are ordered by start and then period, and
    shorter ones than ``least_words`` do not count. The text left has single spaces. Null
    and empty texts have no runs and give an empty text; repeated rows each have a row.
    """

    def start() -> Callable[[list[str]], list[tuple]]:
        def run(texts: list[str]) -> list[tuple]:
            results, waiting, size = [], [], 0
            for text in texts:
                words = text.encode("utf-8", "replace").split()
                if waiting and size + len(words) > BATCH_WORDS:
                    results += _runs_of_texts(waiting, least_words)
                    waiting, size = [], 0
                waiting.append(words)
                size += len(words)
            return results + _runs_of_texts(waiting, least_words)

        return run

    return annotate(docs, text_col, "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string", start)
