"""Stretches of a text in which the same words come again and again."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cabmeter.llm.common import map_columns
from cabmeter.llm.suffixes import WaveletTree, suffix_array

# A run has at least this many periods and words.
MIN_PERIODS, MIN_WORDS = 4, 6
# The shortest block of words looked up; it is as long as the periods it finds, or longer.
FIRST_BLOCK = 4
# Texts are searched together up to this many words; a longer text is searched alone.
WORDS_AT_ONCE = 400_000

RUN = "struct<start: long, length: long, period: long>"
RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

Run = tuple[int, int, int]


def _matched(a: np.ndarray, b: np.ndarray) -> int:
    """How many first symbols of two arrays are equal."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        unequal = np.flatnonzero(a[done:min(n, done + step)] != b[done:min(n, done + step)])
        if len(unequal):
            return done + int(unequal[0])
        done, step = done + step, 2 * step
    return n


def _candidates(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, period, end)`` of stretches known to repeat, each run at least once.

    A run of period q holds a block of L words with L/2 < q <= L that starts at
    a multiple of L/2 and occurs again q words before or after itself, but no
    nearer. So for each dyadic L the nearest occurrences of the blocks in their
    neighbouring windows give every period. Occurrences of a block are one
    stretch of the suffix array, where a wavelet tree finds the next position
    above or below the block's own. Blocks that lie in one progression are
    reduced to the first.
    """
    shared, blocks = [], []

    def note(depth: int, slots: np.ndarray, order: np.ndarray, group: np.ndarray) -> None:
        if depth < FIRST_BLOCK:
            return
        if not shared:
            shared.append(slots)
        sizes = np.bincount(np.searchsorted(slots, group[order[slots]]), minlength=len(slots))
        at = order[slots]
        low = group[at]
        high = low + sizes[np.searchsorted(slots, low)]
        dealt = at % (depth // 2) == 0
        blocks.append((depth, at[dealt], low[dealt], high[dealt]))

    order = suffix_array(words, note)
    if not shared:
        return
    tree = WaveletTree(order[shared[0]])
    for length, at, low, high in blocks:
        low, high = np.searchsorted(shared[0], low), np.searchsorted(shared[0], high)
        own = tree.smaller(low, high, at)
        last = high - low - 1
        after = tree.ranked(low, high, np.minimum(own + 1, last)) - at
        before = at - tree.ranked(low, high, np.maximum(own - 1, 0))
        start, period = np.concatenate([at, at - before]), np.concatenate([after, before])
        fits = (period > (0 if length == FIRST_BLOCK else length // 2)) & (period <= length)
        start, period = start[fits], period[fits]
        by_period = np.lexsort((start, period))
        start, period = start[by_period], period[by_period]
        first = np.ones(len(start), bool)
        first[1:] = (period[1:] != period[:-1]) | (start[1:] - start[:-1] > length)
        for s, q in zip(start[first].tolist(), period[first].tolist()):
            yield s, q, s + q + length


def runs_of(words: np.ndarray) -> list[Run]:
    """Every run of ``words`` as ``(start, length, period)``, in this order.

    Words are whole numbers. A run is a stretch with smallest period q, of at
    least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words, that cannot be extended.
    """
    found: set[Run] = set()
    for start, period, end in _candidates(words):
        end += _matched(words[end:], words[end - period:])
        start -= _matched(words[:start][::-1], words[:start + period][::-1])
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found.add((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equal ones the first, then that of the shortest period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words with each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[Run], bytes]]:
    """Runs and collapsed form of each text. Words are numbered anew in each, so no run leaves its text."""
    numbers, starts = [], [0]
    for words in texts:
        known: dict[bytes, int] = {}
        own = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
        numbers.append(own + starts[-1])
        starts.append(starts[-1] + len(words))
    runs: list[list[Run]] = [[] for _ in texts]
    for start, length, period in runs_of(np.concatenate(numbers)):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - starts[text], length, period))
    return ((found, _collapsed(words, found)) for words, found in zip(texts, runs))


def _portions(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """The texts in portions of about ``WORDS_AT_ONCE`` words."""
    waiting: list[list[bytes]] = []
    size = 0
    for words in texts:
        waiting.append(words)
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _as_row(run: Run) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run))


def repeated_runs(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """The runs of repeated words of every text, and the text without the repeats.

    Words are split at ASCII white space and numbered from 0. Returns ``key``,
    ``n_words``, ``runs`` (start, length and period in words, by start and then
    period), ``strongest`` (the run with the most periods, null if there is
    none) and ``collapsed``, the words joined by blanks with each run cut to its
    first period. Null and empty texts have no words and no runs. Each row
    stands for itself, whatever other rows or columns there are.
    """
    def search(keys: list[int], texts: list[bytes | None]) -> dict[str, object]:
        split = [(raw or b"").split() for raw in texts]
        all_runs, strongest, collapsed = [], [], []
        for some in _portions(split):
            for runs, words in _searched(some):
                best = _strongest(runs)
                all_runs.append([_as_row(run) for run in runs])
                strongest.append(best and _as_row(best))
                collapsed.append(words)
        return {"key": keys, "n_words": list(map(len, split)), "runs": pa.array(all_runs, pa.list_(RUN_TYPE)),
                "strongest": pa.array(strongest, RUN_TYPE), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}

    schema = f"key long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"
    return map_columns(docs, [key.cast("long"), text.cast("binary")], schema, search)
