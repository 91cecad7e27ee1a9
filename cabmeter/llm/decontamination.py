"""Search for benchmark items that leaked into documents, also with small changes.

Every window of a document that is as long as some item gets a SimHash
fingerprint. An index over blocks of the fingerprints returns every item within
the allowed number of differing bits, and the similarity of the word shingles,
worked out exactly, decides. All shingles count alike, so wording that items
share does not make their leaks harder to find. Windows that share no shingle with any
item have no similarity and are passed over.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import map_columns
from cabmeter.llm.words import shingle_hashes

WORDS = 5  # words in a shingle
BLOCKS = 8  # bytes of a 64-bit fingerprint
BLOCK_RADIUS = 2
# If more than this many bits differ, so do more than BLOCK_RADIUS in every block.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
ITEMS_A_PASS = 20_000
# Blocks of fingerprints compared at once, a byte each.
LOOKED_UP = 16 << 20
# Letters and digits in lower case, all other ASCII bytes blank.
PLAIN = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()
# UTF-8 letters of scripts written without spaces (one group), or punctuation of Chinese and Japanese.
UNSPACED = re.compile(
    rb"(\xe0[\xb8-\xbf][\x80-\xbf]"  # Thai, Lao, Tibetan
    rb"|\xe1(?:[\x80\x81\x9e\x9f][\x80-\xbf]|\x82[\x80-\x9f])"  # Burmese, Khmer
    rb"|\xe3(?:\x80[\x85-\x87]|[\x81-\x83\x90-\xbf][\x80-\xbf])|[\xe4-\xe9][\x80-\xbf]{2}"  # Kana, Chinese
    rb"|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2})"  # rarer Chinese
    rb"|\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")


def plain_words(text: bytes | None) -> list[bytes]:
    """Words without case (of A-Z) and punctuation; in scripts without spaces each character is one."""
    plain = (text or b"").translate(PLAIN)
    return (plain if plain.isascii() else UNSPACED.sub(rb" \1 ", plain)).split()


def votes(shingles: np.ndarray) -> np.ndarray:
    """``[shingle, bit]``: each shingle's vote, 1 for or -1 against each bit of a fingerprint."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, BLOCKS), axis=1) * 2.0 - 1.0


@dataclass
class ItemIndex:
    """Benchmark items by their number of shingles, for look-up by fingerprint."""

    known: np.ndarray  # sorted shingles of all items
    items: dict[int, list[tuple[int, Counter]]]
    prints: dict[int, np.ndarray]  # [item, block]
    near: dict[int, np.ndarray]  # [block, value, item]: whether the item's block is within BLOCK_RADIUS

    @classmethod
    def build(cls, items: list[tuple[int, bytes]]) -> ItemIndex:
        by_size = defaultdict(list)
        for item, text in items:
            words = plain_words(text)
            if len(words) >= WORDS:
                shingles = shingle_hashes(words, WORDS)
                by_size[len(shingles)].append((item, shingles))
        every = [s for group in by_size.values() for _, s in group]
        index = cls(np.unique(np.concatenate([np.zeros(0, np.uint64), *every])), {}, {}, {})
        values = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        for size, group in by_size.items():
            index.items[size] = [(item, Counter(s.tolist())) for item, s in group]
            index.prints[size] = index.fingerprints(np.stack([votes(s).sum(axis=0) for _, s in group]))
            index.near[size] = values[:, index.prints[size]].transpose(2, 0, 1) <= BLOCK_RADIUS
        return index

    @staticmethod
    def fingerprints(sums: np.ndarray) -> np.ndarray:
        return np.packbits(sums > 0, axis=1)

    @staticmethod
    def similarity(item: Counter, window: np.ndarray) -> float:
        """Jaccard similarity of shingles, repeated ones counted as often as they occur."""
        other = Counter(window.tolist())
        return (item & other).total() / (item | other).total()

    def near_windows(self, size: int, starts: np.ndarray, sums: np.ndarray, shingles: int) -> Iterator[tuple[int, int]]:
        """``(start, item)`` of the windows within ``RADIUS`` of an item, nearest first among as many as fit ``LOOKED_UP``."""
        at_once = max(1, LOOKED_UP // (BLOCKS * len(self.items[size])))
        for k in range(0, len(starts), at_once):
            some = starts[k:k + at_once]
            prints = self.fingerprints(sums[some + shingles] - sums[some])
            w, i = np.nonzero(self.near[size][np.arange(BLOCKS)[:, None], prints.T].any(axis=0))
            differ = np.bitwise_count(prints[w] ^ self.prints[size][i]).sum(axis=1)
            order = np.argsort(differ, kind="stable")[:np.count_nonzero(differ <= RADIUS)]
            yield from zip(some[w[order]].tolist(), i[order].tolist())

    def leaks(self, text: bytes | None, least: float) -> dict[int, tuple[float, int, int]]:
        """``{item: (similarity, first word, number of words)}``: the best window of a text for each item found."""
        shingles = shingle_hashes(plain_words(text), WORDS)
        if not len(self.known):
            return {}
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        best: dict[int, tuple[float, int, int]] = {}
        if not len(hits):
            return best
        reach, fewest = max(self.items), min(self.items)
        for run in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
            if len(run) < least * fewest:
                continue
            low, high = max(0, int(run[0]) - reach), min(len(shingles), int(run[-1]) + reach)
            part, sums = shingles[low:high], None
            known = np.concatenate(([0], np.cumsum(np.isin(np.arange(low, high), run))))
            for size, items in self.items.items():
                size_here = min(size, len(part))
                # No more can be shared than what is known from any item.
                most = known[size_here:] - known[:-size_here]
                bound = most / (size + size_here - most)
                starts = np.flatnonzero(bound >= least)
                if not len(starts):
                    continue
                if sums is None:
                    sums = np.concatenate((np.zeros((1, 64)), np.cumsum(votes(part), axis=0)))
                for start, i in self.near_windows(size, starts, sums, size_here):
                    item, wanted = items[i]
                    if bound[start] <= best.get(item, (0.0,))[0]:
                        continue
                    score = self.similarity(wanted, part[start:start + size_here])
                    if score >= least and score > best.get(item, (0.0,))[0]:
                        best[item] = (score, low + start, size_here + WORDS - 1)
        return best


def leaked_items(df: DataFrame, key: Column, text: Column, items: DataFrame, item_key: Column, item_text: Column,
                 least: float = 0.8) -> DataFrame:
    """``(key, item, similarity, first_word, words)``: where a text holds an item, the best place for each.

    An item is found where a window of its length has a shingle similarity of
    at least ``least`` with it. Items of fewer than five words
    cannot be told from ordinary text and are left out, as are null texts and
    keys. Words are counted without punctuation, and each character counts as a
    word in scripts without spaces. The items are taken
    ``ITEMS_A_PASS`` at a time, with one pass over the texts for each.
    """
    spark = df.sparkSession
    wanted = items.select(item_key.cast("long").alias("item"), item_text.cast("binary").alias("text")).filter(
        "item is not null and text is not null")
    passes = max(1, -(-wanted.count() // ITEMS_A_PASS))
    rows = df.filter(key.isNotNull() & text.isNotNull())
    out = None
    for n in range(passes):
        some = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).orderBy("item", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex.build([(r["item"], bytes(r["text"])) for r in some]))

        def search(keys, texts, index=index):
            found = [(k, item, *place) for k, t in zip(keys, texts) for item, place in index.value.leaks(t, least).items()]
            return dict(zip(["key", "item", "similarity", "first_word", "words"], map(list, zip(*found)) if found else [[]] * 5))

        part = map_columns(rows, [key.cast("long"), text.cast("binary")],
                           "key long, item long, similarity double, first_word long, words long", search)
        out = part if out is None else out.unionByName(part)
    return out
