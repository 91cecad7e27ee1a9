"""Hashes of words and of word shingles, as arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(31))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[3]
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: list[bytes], n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, in order; shorter texts are one run, empty ones none."""
    h = word_hashes(words)
    if not len(h):
        return h
    n = min(n, len(h))
    out = h[:len(h) - n + 1].copy()
    for i in range(1, n):
        out = mix(out) + h[i:len(h) - n + 1 + i]
    return mix(out + np.uint64(n))


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text: A-Z in lower case, words split at ASCII white space."""
    return np.unique(shingle_hashes((text or b"").lower().split(), n))
