"""Near-duplicate embeddings by quantised tile products with proven error bounds.

Unit vectors are rounded to 8-bit integers. The rounding error of each vector is
known exactly, which bounds how far a product of rounded vectors can be from the
true cosine. Tiles of vectors are sent and multiplied in that form. Whole vectors
follow only for pairs whose bounds lie on both sides of the threshold, which are
computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import cut, small_side
from cabmeter.llm.components import connected_components

TILE = 4096  # vectors in a tile
STRIP = 256  # rows of a tile multiplied at a time
SLICE = 1024  # components whose products of 8-bit codes add up to whole numbers that single precision holds exactly
PAIR = ["place", "low", "high"]  # a label's number and two of its tiles


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps tiny and huge vectors from losing digits
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def quantise(vectors: pd.Series) -> pd.DataFrame:
    """8-bit codes of vectors of equal length, their scales, and the length of each one's rounding error."""
    x = unit_vectors(vectors)
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    error = np.sqrt(((x - codes * scale[:, None]) ** 2).sum(axis=1))
    return pd.DataFrame({"codes": [c.tobytes() for c in codes], "scale": scale, "error": error}, index=vectors.index)


def quantised(vector: Column) -> Column:
    """A struct of ``codes``, ``scale`` and ``error`` for each vector."""
    @F.pandas_udf("codes binary, scale double, error double")
    def run(vectors: pd.Series) -> pd.DataFrame:
        return pd.concat([quantise(same) for _, same in vectors.groupby(vectors.map(len))]).sort_index()

    return run(vector)


def compared(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For strips of ``left``: the first row, which rows of ``right`` link for sure, and which are undecided.

    With x = p + e and y = q + f (p, q rounded, e, f the errors), the cosine x·y
    differs from p·q by at most |e| + |f| + |e||f|, as x and y have length 1.
    """
    px, py = (np.frombuffer(b"".join(t["codes"]), np.int8).reshape(len(t), -1).astype(np.float32) for t in (left, right))
    (sx, ex), (sy, ey) = ((t["scale"].to_numpy(), t["error"].to_numpy()) for t in (left, right))
    for at in range(0, len(px), STRIP):
        rows = slice(at, at + STRIP)
        near = np.zeros((len(px[rows]), len(py)))
        for k in range(0, px.shape[1], SLICE):
            near += px[rows, k:k + SLICE] @ py[:, k:k + SLICE].T
        near *= sx[rows, None] * sy
        slack = ex[rows, None] + ey + ex[rows, None] * ey + 1e-9
        sure = near - slack >= threshold
        yield at, sure, (np.abs(near - threshold) <= slack) & ~sure


def tile_links(left: pd.DataFrame, right: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
    """Links between two tiles, or within one: for each vector its count, and an edge that keeps it connected.

    ``found`` holds the linked rows of ``right`` for each row of ``left``. Rows
    are ``(a, b, n)``. The edges connect the same vectors as all the links do.
    """
    same = left is right
    a, b = left["id"].to_numpy(), right["id"].to_numpy()
    counts, group, edges = np.zeros(len(b), np.int64), np.arange(len(a) + len(b)), []
    place = np.arange(len(b)) + (0 if same else len(a))
    rows = []
    for i, others in enumerate(found):
        others = others[others != i] if same else others
        counts[others] += 1
        if len(others):
            rows.append((a[i], a[i], len(others)))
            new = others[group[place[others]] != group[i]]
            while len(new):
                edges.append((a[i], b[new[0]], 0))
                group[group == group[place[new[0]]]] = group[i]
                new = new[group[place[new]] != group[i]]
    if not same:
        rows += [(b[j], b[j], counts[j]) for j in np.flatnonzero(counts)]
    return pd.DataFrame(rows + edges, columns=["a", "b", "n"], dtype="int64")


def sure_links(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that the codes prove, and a row with ``codes`` for each vector that is in an undecided pair."""
    found, one, other = [], np.zeros(len(left), bool), np.zeros(len(right), bool)
    for at, sure, undecided in compared(left, right, threshold):
        found += [np.flatnonzero(row) for row in sure]
        if left is right:
            undecided[np.arange(len(sure)), at + np.arange(len(sure))] = False  # a vector and itself
        one[at:at + len(sure)] = undecided.any(axis=1)
        other |= undecided.any(axis=0)
    again = left[one | other] if left is right else pd.concat([left[one], right[other]])
    again = again[["id", "tile", "codes", "scale", "error"]].rename(columns={"id": "a"}).assign(b=again["id"], n=0)
    links = tile_links(left, right, found).assign(tile=0, codes=None, scale=0.0, error=0.0)
    return pd.concat([links, again]) if len(again) else links


def exact_links(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the pairs that the codes leave undecided, in double precision."""
    x = unit_vectors(left["vector"])
    y = x if left is right else unit_vectors(right["vector"])
    found = []
    for at, _, undecided in compared(left, right, threshold):
        i, j = np.nonzero(undecided)
        for k in range(0, len(i), 100_000):
            a, b = i[k:k + 100_000], j[k:k + 100_000]
            undecided[a, b] = np.einsum("ij,ij->i", x[at + a], y[b]) >= threshold
        found += [np.flatnonzero(row) for row in undecided]
    return tile_links(left, right, found)


def join_tiles(dealt: DataFrame, links: Callable[..., pd.DataFrame], threshold: float, schema: str) -> DataFrame:
    """Apply ``links`` to the two tiles of each ``PAIR``; its rows name the pair too."""
    names = [c.split()[0] for c in schema.split(", ")]

    def join(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        place, low, high = key
        left = pair[pair["tile"] == low]
        right = left if low == high else pair[pair["tile"] == high]
        if not len(left) or not len(right):
            return pd.DataFrame(columns=names)
        return links(left, right, threshold).assign(place=place, low=low, high=high)[names]

    return dealt.groupBy(*PAIR).applyInPandas(join, schema)


def similar_vectors(df: DataFrame, key: Column, vector: Column, label: Column, threshold: float = 0.98) -> DataFrame:
    """``(key, n_links, component)`` for each row of ``df``.

    Vectors of one label link when their cosine is at least ``threshold``.
    ``component`` is the smallest key reachable by links, the row's own included.
    Vectors that are null, all zero or hold a null or non-finite number link with
    nothing, nor do those with a null label or of another length than the rest
    of their label's tile. ``key`` must be unique. All pairs of a label are
    compared, tile by tile: the work grows with the square of a label's size.
    """
    usable = (F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(vector, lambda v: v != 0))
    rows = df.select(key.cast("long").alias("id"), F.when(usable, vector.cast("array<double>")).alias("vector"), label.alias("label"))
    good = rows.filter("vector is not null and label is not null and id is not null").withColumn(
        "label", F.struct("label", F.size("vector").alias("size")))
    tiles = cut(good.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
                .withColumn("place", F.monotonically_increasing_id()))
    placed = good.join(small_side(tiles, 40), "label").select(
        "id", "place", "tiles", F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("tile"), quantised(F.col("vector")).alias("code"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "id", "code.*", "place", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    pair = "place long, low int, high int"
    proved = cut(join_tiles(dealt, sure_links, threshold, f"a long, b long, n long, tile int, codes binary, scale double, error double, {pair}"))
    undecided = proved.filter("codes is not null").drop("b", "n").join(good.select("id", "vector"), F.col("a") == F.col("id"))
    links = cut(proved.filter("codes is null").select("a", "b", "n").union(
        join_tiles(undecided, exact_links, threshold, "a long, b long, n long")))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(links.filter("a != b").select("a", "b"))
    return (rows.select("id").join(counts, F.col("id") == F.col("a"), "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias("key"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
