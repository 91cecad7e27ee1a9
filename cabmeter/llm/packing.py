"""Packing of tokenised documents into training sequences of several lengths.

Windows come in tiers of powers of two. Whole longest windows are cut from long
documents; what is left of each document is routed to the smallest tier that
holds it. Longest windows are then packed from the top tier down, their gaps
filled with pieces of shorter tiers, the last gap by cutting a piece. The tail
that fills no longest window goes to exact windows of the shorter tiers, so
hardly a token of padding is needed. Each task packs the documents it reads,
a bounded block at a time, so nothing is shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = ("key long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "step_group long, ids binary")

ENDS = (",", ".", ";", ":", "!", "?")


def parts_of(word: str) -> tuple[str, str]:
    """A word in the case the tokenizer gives it, and the mark that ends it, which is a token of its own."""
    end = word[-1:] if word[-1:] in ENDS and word[-2:-1].isascii() and word[-2:-1].isalnum() else ""
    stem = word[:len(word) - len(end)]
    return stem.lower() if stem.isascii() and stem.isalnum() else stem, end


class WordTokenizer:
    """Token ids of whole texts, remembering the words it has met.

    The tokenizer's pieces never span white space, so a text's ids are those of
    its words in a row. A word is encoded once for all its cases and the marks
    that may end it. ``remember`` bounds the memory used: when the words met
    since the last turn reach half of it, those met only before are forgotten.
    """

    def __init__(self, path: str, remember: int = 1_600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.half = remember // 2
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.half:
                self.known, self.before = {}, self.known
                new = set(words)
            self.known |= {word: self.before[word] for word in new & self.before.keys()}
            self.learn(new.difference(self.known))
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        parts = {word: parts_of(word) for word in words}
        known = {}
        unknown = []
        for part in {part for pair in parts.values() for part in pair}:
            found = self.known.get(part) or self.before.get(part)
            if found is None:
                unknown.append(part)
            else:
                known[part] = found
        for part, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            known[part] = array("I", found.ids).tobytes()
        self.known |= known
        self.known |= {word: known[stem] + known[end] for word, (stem, end) in parts.items()}


_TOKENIZERS: dict[str, WordTokenizer] = {}  # one per Python worker, kept between tasks


def tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def windows(lengths: list[int], tiers: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Pack documents of the given lengths; yields windows of ``(document, start, length)``.

    ``tiers`` are ascending powers of two. Every window is exactly as long as
    one of the tiers, or a smaller power of two at the very end.
    """
    top = tiers[-1]
    pools: list[deque] = [deque() for _ in tiers]

    def route(doc: int, start: int, length: int) -> None:
        if length:
            pools[next(i for i, tier in enumerate(tiers) if length <= tier)].append((doc, start, length))

    for doc, length in enumerate(lengths):
        whole = length - length % top
        for start in range(0, whole, top):
            yield [(doc, start, top)]
        route(doc, whole, length - whole)
    left = sum(length for pool in pools for _, _, length in pool)
    while left:
        size = top if left >= top else 1 << (left.bit_length() - 1)
        window, gap = [], size
        while gap:
            fits = next((pool for pool in reversed(pools) if pool and pool[0][2] <= gap), None)
            doc, start, length = (fits or next(pool for pool in pools if pool)).popleft()
            route(doc, start + min(length, gap), length - min(length, gap))
            window.append((doc, start, min(length, gap)))
            gap -= min(length, gap)
        left -= size
        yield window


def step_groups(packed: list[list[tuple[int, int, int]]], per_step: int) -> list[int]:
    """A group for each window so that groups hold alike shares of attention work."""
    groups = max(1, len(packed) // per_step)
    work = [sum(length * length for _, _, length in window) for window in packed]
    out = [0] * len(packed)
    for rank, i in enumerate(sorted(range(len(packed)), key=work.__getitem__, reverse=True)):
        turn, at = divmod(rank, groups)
        out[i] = groups - 1 - at if turn % 2 else at
    return out


def pack(df: DataFrame, key: Column, text: Column, vocabulary: str, end_id: int,
         tiers: tuple[int, ...] = (256, 512, 1024, 2048, 4096), per_step: int = 32,
         block_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: where it lies and its token ids.

    ``vocabulary`` is a tokenizer file that every executor can open; ``end_id``
    closes each document. Of each row of ``df``, null texts count as empty and
    yield the end token alone; rows with equal keys are packed separately.
    ``start`` counts the document's tokens before the piece, ``offset`` those
    before it in the sequence, and ``ids`` are unsigned 32-bit little-endian.
    ``step_group`` deals the sequences of a block of about ``block_tokens``
    into training steps of about ``per_step`` with equal attention work.
    """
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = tokenizer(vocabulary), TaskContext.get().partitionId()
        sequence = group = task << 33
        keys, docs, held = [], [], 0
        schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64())
                            for name in (c.split()[0] for c in PIECES.split(", "))])

        def flush() -> pa.RecordBatch:
            nonlocal sequence, group, keys, docs, held
            packed = list(windows([len(d) // 4 for d in docs], list(tiers)))
            steps = step_groups(packed, per_step)
            rows = []
            for window, step in zip(packed, steps):
                offset = 0
                for doc, start, length in window:
                    rows.append((keys[doc], start, length, len(docs[doc]) // 4, sequence, offset, group + step,
                                 docs[doc][4 * start:4 * (start + length)]))
                    offset += length
                sequence += 1
            group += max(steps, default=0) + 1
            keys, docs, held = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(k)
                docs.append(words.ids(t) + end)
                held += len(docs[-1]) // 4
                if held >= block_tokens:
                    yield flush()
        if docs:
            yield flush()

    return df.select(key.cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(run, PIECES)


def as_ids(piece: bytes) -> np.ndarray:
    """The token ids of a packed piece."""
    return np.frombuffer(piece, "<u4")
