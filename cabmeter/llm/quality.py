"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins. Cyclic boosting visits the features in turn and
adds a small shallow tree's output to that feature's look-up table; afterwards
the same is done for the pairs of features that still explain most of the
remaining error. A text's score is the sum of its bins' table entries, so the
model stays readable and scoring is a handful of vectorised additions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import map_columns

FEATURES = ["words", "word_length", "distinct_words", "repeated_neighbours", "capitals", "symbols", "bangs",
            "pipes", "digits", "non_ascii", "lines", "distinct_lines", "longest_line", "full_stops", "longest_run"]

_KIND = np.zeros(256, np.uint8)  # byte classes for the counts below
_KIND[[*range(65, 91)]] = 1
_KIND[[*range(97, 123)]] = 2
_KIND[[*range(48, 58)]] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 5
_KIND[ord("!")] = 6
_KIND[ord("|")] = 7
_KIND[ord(".")] = 8
_KIND[128:] = 9


def describe(text: bytes | None) -> list[float]:
    """The ``FEATURES`` of a whole text; all zero for null and empty ones."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    kind = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=10)
    letters = max(1, kind[1] + kind[2] + kind[9])
    lines = [line for line in text.split(b"\n") if line.strip()]
    same = np.fromiter(map(eq, words[1:], words), bool, n - 1)
    breaks = np.flatnonzero(np.concatenate(([True], ~same, [True])))
    return [float(np.log1p(n)), sum(map(len, words)) / n, len(set(words)) / n, float(same.mean()) if n > 1 else 0.0,
            kind[1] / letters, (kind[5] + kind[6] + kind[7]) / size, kind[6] / n, kind[7] / n, kind[3] / size,
            kind[9] / size, len(lines) / n, len(set(lines)) / len(lines), max(map(len, lines)) / size,
            kind[8] / n, float(np.diff(breaks).max()) / n]


def text_features(df: DataFrame, key: Column, text: Column) -> DataFrame:
    """``(key, features)`` for each row, in one pass over the texts."""
    return map_columns(df, [key.cast("long"), text.cast("binary")], "key long, features array<double>",
                       lambda keys, texts: {"key": keys, "features": [[float(x) for x in describe(t)] for t in texts]})


@dataclass
class AdditiveModel:
    """Look-up tables by feature and by pair of features; ``edges`` cut features into bins."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray  # [feature, bin]
    pairs: list[tuple[int, int]]
    paired: np.ndarray  # [pair, coarse bin, coarse bin]
    coarse: int

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of a high-quality text, 0 to 1."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for f in range(b.shape[1]):
            total += self.single[f, b[:, f]]
        for p, (f, g) in enumerate(self.pairs):
            total += self.paired[p, b[:, f] // self.coarse, b[:, g] // self.coarse]
        return 1 / (1 + np.exp(-total))


def shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 3, smooth: float = 2.0) -> np.ndarray:
    """Best piecewise-constant step over ordered bins with at most ``leaves`` pieces."""
    g, h = np.concatenate(([0], np.cumsum(grad))), np.concatenate(([0], np.cumsum(hess)))

    def worth(a: int, b: int) -> float:
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)

    cuts = [0, len(grad)]
    for _ in range(leaves - 1):
        options = [(worth(a, m) + worth(m, b) - worth(a, b), m)
                   for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        gain, at = max(options, default=(0, 0))
        if gain <= 1e-9:
            break
        cuts = sorted([*cuts, at])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + smooth)) for a, b in zip(cuts, cuts[1:])])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 120, rate: float = 0.15,
        n_pairs: int = 8) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1) by cyclic boosting."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, f], quantiles)) if len(x) else np.empty(0) for f in range(x.shape[1])]
    coarse, side = 4, -(-bins // 4)
    mean = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), np.zeros((x.shape[1], bins)), [],
                          np.zeros((0, side, side)), coarse)
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for f in range(x.shape[1]):
            step = rate * shallow_tree(*sums(b[:, f], bins))
            model.single[f] += step
            total += step[b[:, f]]
    cells = {(f, g): b[:, f] // coarse * side + b[:, g] // coarse for f, g in combinations(range(x.shape[1]), 2)}
    gain = {pair: float((gr ** 2 / (he + 2)).sum()) for pair, at in cells.items() for gr, he in [sums(at, side * side)]}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
    model.paired = np.zeros((len(model.pairs), side, side))
    for _ in range(rounds // 4):
        for p, pair in enumerate(model.pairs):
            grad, hess = (s.reshape(side, side) for s in sums(cells[pair], side * side))
            step = rate * two_way_tree(grad, hess)
            model.paired[p] += step
            total += step.ravel()[cells[pair]]
    return model


def two_way_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """A tree of depth two on a grid: one cut of the rows, then one cut of the columns on either side."""
    rows = shallow_tree(grad.sum(axis=1), hess.sum(axis=1), leaves=2)
    top = np.flatnonzero(rows != rows[0])
    cut = int(top[0]) if len(top) else len(rows)
    parts = [(s, shallow_tree(grad[s].sum(axis=0), hess[s].sum(axis=0), leaves=2))
             for s in (slice(0, cut), slice(cut, None)) if grad[s].size]
    return np.concatenate([np.tile(values, (len(grad[s]), 1)) for s, values in parts])


def train(features: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled rows, those with the smallest hash of ``key``.

    ``features`` comes from ``text_features``; ``labels`` holds ``key`` and a
    0/1 ``label``, and rows without a label are left out.
    """
    chosen = (labels.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"))
              .filter("key is not null and label is not null")
              .orderBy(F.xxhash64("key"), "key", "label").limit(max_rows))
    rows = features.join(F.broadcast(chosen), "key").select("features", "label").collect()
    x = np.array([r["features"] for r in rows], float).reshape(len(rows), len(FEATURES))
    return fit(x, np.array([r["label"] for r in rows], float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(key, score)`` for each row of ``text_features``."""
    shared = features.sparkSession.sparkContext.broadcast(model)

    def run(keys, x):
        return {"key": keys, "score": shared.value.score(np.array(x, float)).tolist()}

    return map_columns(features, [F.col("key"), F.col("features")], "key long, score double", run)
