"""A minimal perfect hash: every key of a fixed set has its own number below the size of the set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabmeter.llm.words import mix, word_hashes

_LEVELS = 24


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers ``keys``, which are distinct, from 0 without gaps.

    Keys are dealt to twice as many places as there are keys. Those alone in
    their place get its bit set, the others are dealt anew to a next level. A
    key's number is the count of the bits before its own. The keys are stored
    by number, so that other texts are told from them for certain. The few that
    no level separates, such as keys of equal hashes, are listed.
    """

    def __init__(self, keys: list[bytes]) -> None:
        hashes = word_hashes(keys)
        rest, order, places, self.sizes, start = np.arange(len(keys)), [], [], [], 0
        for level in range(_LEVELS):
            if not len(rest):
                break
            size = -(-2 * len(rest) // 64) * 64
            place = _place(hashes[rest], level, size)
            alone = np.bincount(place, minlength=size)[place] == 1
            by_place = np.argsort(place[alone])
            order.append(rest[alone][by_place])
            places.append(place[alone][by_place] + start)
            rest = rest[~alone]
            self.sizes.append(size)
            start += size
        bits = np.zeros(start, np.uint8)
        if places:
            bits[np.concatenate(places)] = 1
        self.bits = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        numbered = np.concatenate([*order, rest]).astype(np.int64)
        self.listed = {keys[i]: len(keys) - len(rest) + n for n, i in enumerate(rest.tolist())}
        self.keys = pa.array([keys[i] for i in numbered.tolist()], pa.binary())

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each of ``keys``, -1 for those not in the set."""
        found = np.full(len(keys), -1, np.int64)
        hashes, rest, start = word_hashes(keys), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _place(hashes[rest], level, size) + start
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            there = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            found[rest[there]] = (self.before[place >> 6] + below)[there]
            rest = rest[~there]
            start += size
        hits = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[hits])), pa.array([keys[i] for i in hits.tolist()], pa.binary()))
        found[hits[~same.to_numpy(zero_copy_only=False)]] = -1
        if self.listed:
            found = np.array([self.listed.get(k, n) for k, n in zip(keys, found.tolist())], np.int64)
        return found
