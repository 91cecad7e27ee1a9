"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. A byte's
probability comes from the longest known context; a byte not seen there is
coded by an escape and the next shorter context, with the bytes already ruled
out excluded. The statistics are frozen after training, so every
(context, byte) code length is worked out once, and scoring a text is a few
table look-ups per byte. The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import cut, map_columns, small_side

UNDETERMINED = "und"
DEPTH = 3  # longest context in bytes
PAD = b" " * DEPTH
CHUNK = 1 << 20  # bytes of one text scored at a time
# Evidence is scaled to that of a passage this long, so that a score tells how
# clear the language is and does not only grow with the length of the text.
SCORE_BYTES = 40


@dataclass
class ContextTrees:
    """Frozen trees of all languages, on one shared set of contexts.

    ``symbol`` maps a byte to its column, ``step[state, symbol]`` is the longest
    known context after that byte, and ``bits[state, symbol]`` holds the code
    length per language.
    """

    languages: list[str]
    symbol: np.ndarray
    step: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits needed for the whole text, per language."""
        total = np.zeros(len(self.languages))
        data = PAD + text
        for start in range(0, len(text), CHUNK):
            codes = self.symbol[np.frombuffer(data[start:start + CHUNK + DEPTH], np.uint8)]
            n = len(codes) - DEPTH
            state = np.zeros(n, np.int32)
            for back in range(DEPTH):
                state = self.step[state, codes[back:back + n]]
            total += self.bits[state, codes[DEPTH:]].sum(axis=0, dtype=np.float64)
        return total


def count_grams(df: DataFrame, lang: Column, text: Column) -> DataFrame:
    """``(lang, gram, n)``: how often each run of four bytes occurs per language."""

    def grams(langs, texts):
        out = {"lang": [], "gram": [], "n": []}
        for one in sorted(set(langs)):
            data = b"".join(PAD + t for l, t in zip(langs, texts) if l == one)
            b = np.frombuffer(data, np.uint8).astype(np.uint32)
            runs = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
            found, n = np.unique(runs, return_counts=True)
            out["lang"] += [one] * len(found)
            out["gram"] += found.astype(np.int64).tolist()
            out["n"] += n.tolist()
        return out

    rows = df.filter(lang.isNotNull() & text.isNotNull())
    counted = map_columns(rows, [lang, F.lower(text).cast("binary")], "lang string, gram long, n long", grams)
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(df: DataFrame, lang: Column, text: Column, key: Column, max_rows: int = 20_000,
          max_grams: int = 400_000, min_context: int = 12) -> ContextTrees:
    """Fit the trees on about ``max_rows`` labelled rows of each language, chosen by a hash of ``key``.

    ``max_grams`` bounds the byte runs kept and so the size of the model. Each
    language has an equal part of them, for its most frequent ones, and what
    some leave unused goes to the others; so rare languages are learnt however
    large the table is. Contexts seen fewer than ``min_context`` times are left
    to their shorter contexts.
    """
    labelled = df.filter(lang.isNotNull() & text.isNotNull()).select(
        lang.alias("lang"), text.alias("text"), F.pmod(F.xxhash64(key), F.lit(1_000_000)).alias("draw"))
    sizes = small_side(cut(labelled.groupBy("lang").agg(F.count("*").alias("rows"))), F.octet_length("lang") + 40)
    sample = labelled.join(sizes, "lang").filter(F.col("draw") * F.col("rows") < max_rows * 1_000_000)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (count_grams(sample, F.col("lang"), F.col("text")).withColumn("rank", rank).filter(F.col("rank") <= max_grams)
           .orderBy("rank", "lang").limit(max_grams).toPandas())
    return build_trees(top["lang"].to_numpy(), top["gram"].to_numpy(), top["n"].to_numpy(), min_context)


def build_trees(langs: np.ndarray, grams: np.ndarray, n: np.ndarray, min_context: int) -> ContextTrees:
    languages = sorted(set(langs))
    seen = np.unique(grams & 255)
    symbol = np.full(256, len(seen), np.uint8 if len(seen) < 256 else np.uint16)
    symbol[seen] = np.arange(len(seen))
    width = len(seen) + 1  # the last column stands for bytes never seen
    lang_no = np.searchsorted(languages, langs)

    # counts[context][language, symbol]; a context is a byte string
    counts: dict[bytes, np.ndarray] = {b"": np.zeros((len(languages), width))}
    for depth in range(DEPTH + 1):
        context = (grams >> 8) & ((1 << (8 * depth)) - 1)
        found, where, total = np.unique(context, return_inverse=True, return_counts=True)
        weight = np.bincount(where, weights=n, minlength=len(found))
        keep = (weight >= min_context) | (depth < 2)
        table = np.zeros((int(keep.sum()), len(languages), width))
        row = np.cumsum(keep) - 1
        ok = keep[where]
        np.add.at(table, (row[where][ok], lang_no[ok], symbol[grams[ok] & 255]), n[ok])
        for i, value in enumerate(found[keep]):
            counts[int(value).to_bytes(depth, "big")] = table[i]

    order = sorted(counts, key=lambda c: (len(c), c))
    state = {c: i for i, c in enumerate(order)}
    chance = np.empty((len(order), len(languages), width))
    step = np.zeros((len(order), width), np.int32)
    symbols = [bytes([b]) for b in seen]
    for i, context in enumerate(order):
        below = np.full((len(languages), width), 1 / width)
        if context:
            below = chance[state[longest_suffix(context[1:], state)]]
        chance[i] = escape_mix(counts[context], below)
        for k, b in enumerate(symbols):
            step[i, k] = state[longest_suffix((context + b)[-DEPTH:], state)]
    return ContextTrees(languages, symbol, step, -np.log2(chance).transpose(0, 2, 1).astype(np.float32).copy())


def longest_suffix(context: bytes, known: dict[bytes, int]) -> bytes:
    while context not in known:
        context = context[1:]
    return context


def escape_mix(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Symbol probabilities of one context, per language: counts of the symbols seen
    here, and for the rest an escape, shared out as in the shorter context."""
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True)
    rest = np.where(counts > 0, 0, below)
    left = rest.sum(axis=1, keepdims=True)
    escaped = np.divide(kinds * rest, (total + kinds) * left, out=np.zeros_like(rest), where=(left > 0) & (total > 0))
    here = np.divide(counts, total + kinds * (left > 0), out=np.zeros_like(counts), where=total > 0)
    return np.where(total > 0, here + escaped, below)


def identified(spark: SparkSession, trees: ContextTrees, text: Column) -> Column:
    """The language of ``text`` as a struct ``(lang_pred, score, bits_per_byte)``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or no language was learnt. ``score`` runs from 0 to 1.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def find(texts: pd.Series) -> pd.DataFrame:
        model, found = shared.value, []
        for t in texts:
            if t is None or not model.languages:
                found.append((UNDETERMINED, 0.0, None))
                continue
            bits = model.code_lengths(t)
            gap = (bits - bits.min()) * min(1.0, SCORE_BYTES / len(t))
            found.append((model.languages[int(bits.argmin())], float(1 / np.exp2(-gap).sum()), float(bits.min() / len(t))))
        return pd.DataFrame(found, columns=["lang_pred", "score", "bits_per_byte"])

    return find(F.when(text.rlike(r"\p{L}"), F.lower(text).cast("binary")))
