"""Suffix arrays in numpy, their common prefixes, and order queries over them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Told of each depth: the slots whose suffixes still share their first symbols, the order and the groups.
Watch = Callable[[int, np.ndarray, np.ndarray, np.ndarray], None]


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """True where a new value begins."""
    first = np.ones(len(sorted_keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=first[1:])
    return first


def suffix_array(text: np.ndarray, watch: Watch | None = None) -> np.ndarray:
    """The positions of ``text``, an array of whole numbers, in the order of the suffixes there.

    Larsson-Sadakane refinement: suffixes are grouped by their first symbol, and
    each pass sorts only the groups that are still shared, by the group of the
    suffix as many symbols further on. That doubles the depth compared. A group
    is named by its first slot. ``watch(depth, slots, order, group)`` is called
    whenever the groups hold exactly the suffixes with equal first ``depth`` symbols.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    keys, slots, depth = text[order], np.arange(n), 0
    group = np.full(n + 1, -1)
    while len(slots):
        first = _starts(keys)
        begins = np.flatnonzero(first)
        sizes = np.diff(begins, append=len(slots))
        group[order[slots]] = np.repeat(slots[begins], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        depth = 2 * depth or 1
        if not len(slots):
            break
        if watch:
            watch(depth, slots, order, group)
        suffixes = order[slots]
        keys = group[suffixes] * (n + 1) + group[np.minimum(suffixes + depth, n)] + 1
        by_key = np.argsort(keys)
        order[slots], keys = suffixes[by_key], keys[by_key]
    return order


class WaveletTree:
    """Counts and ranks of the numbers in any stretch of an array, a bit of them at a time.

    Queries take arrays: as many stretches ``[low, high)`` at once as wanted.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.bits = range(int(values.max(initial=0)).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, zeros: np.ndarray, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(one, zeros[-1] + at - zeros[at], zeros[at])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers of each stretch are smaller than ``than``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (than >> bit & 1).astype(bool)
            found += np.where(one, zeros[high] - zeros[low], 0)
            low, high = self._below(zeros, one, low), self._below(zeros, one, high)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones in each stretch, which must hold it."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            here = zeros[high] - zeros[low]
            one = rank >= here
            rank = np.where(one, rank - here, rank)
            found |= one.astype(np.int64) << bit
            low, high = self._below(zeros, one, low), self._below(zeros, one, high)
        return found


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each slot of the suffix array ``order``, how many first symbols it shares with the slot before.

    Kasai's method: the suffix after one that shares h symbols shares at least
    h - 1. It walks through ``text`` from each of ``begins`` at once; each such
    part must end in a symbol that occurs nowhere else.
    """
    slot = np.empty(len(text), np.int64)
    slot[order] = np.arange(len(text))
    before = np.concatenate([[len(text) - 1], order[:-1]])
    shared = np.zeros(len(text), np.int64)
    at, ends, h = begins.copy(), np.append(begins[1:], len(text)), np.zeros(len(begins), np.int64)
    while len(at):
        other = before[slot[at]]
        longer = np.arange(len(at))
        while len(longer):
            longer = longer[text[at[longer] + h[longer]] == text[other[longer] + h[longer]]]
            h[longer] += 1
        shared[slot[at]] = h
        at, h = at + 1, np.maximum(h - 1, 0)
        inside = at < ends
        if not inside.all():
            at, ends, h = at[inside], ends[inside], h[inside]
    return shared
