"""Near-duplicate texts by the Jaccard similarity of their word shingles, joined over signature trees.

Texts that can be similar are first brought together without loss. Two sets
with a Jaccard similarity of at least t differ in few shingles, so if the
shingles are dealt by their hash into more parts than that, some parts are equal
in both: a text's keys are the hashes of its parts. With k parts more, k are equal,
so a text can do without the k - 1 keys that most texts share, such as those of a
passage found in many texts. Texts that share a key, directly or through others,
form a cluster.

Each cluster is then joined over a tree. A node holds the OR of its texts'
token bitmaps and the range of their sizes, which bound the largest overlap two
nodes can have; pairs of nodes that cannot reach the threshold are dropped whole,
and what remains at the leaves is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cabmeter.llm.common import cut, map_columns, small_side
from cabmeter.llm.components import connected_components
from cabmeter.llm.words import mix, shingle_set

# Parts beyond those needed: 2, and one for each SPARE shingles that may differ. As many parts may be
# empty, or dropped because very many texts share them.
SPARE = 3
LEAST_BITS, MOST_BITS = 1024, 1 << 16  # of a token bitmap; about four for each token of a typical set
FAN_OUT = 16  # children of a tree node
TASK_BYTES = 16 << 20  # text in one block of a cluster
SHARED = -2  # in place of the band of size classes of a task: it holds whole small clusters


class SizeClasses:
    """Classes of set sizes such that similar sets lie in the same or in neighbouring ones.

    ``percent`` is the least Jaccard similarity in hundredths.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def difference(self, size_class: int) -> int:
        """Most shingles that two similar sets can differ in, the smaller one being of this class."""
        return (self.starts[size_class + 1] - 1) * (100 - self.percent) // self.percent


def set_keys(shingles: np.ndarray, classes: SizeClasses) -> list[tuple[np.ndarray, int]]:
    """Lists of keys of a set of shingle hashes, each with how many of its keys can be dropped.

    Two sets that are similar enough have lists that share more keys than either can drop.
    """
    n, own = len(shingles), classes.of(len(shingles))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    lists = []
    for size_class in {own, max(0, own - 1)}:
        differ = classes.difference(size_class)
        parts = differ + 3 + differ // SPARE if differ else 1
        # Hashes are sorted, so a part is a run of them.
        ends = np.searchsorted(shingles >> np.uint64(32), -(-(np.arange(parts + 1) << 32) // parts).astype(np.uint64))
        ends[-1] = n
        full = np.flatnonzero(np.diff(ends))
        label = np.uint64(size_class << 40) + full.astype(np.uint64)
        lists.append((mix(sums[ends[full + 1]] - sums[ends[full]] + mix(label)), max(0, len(full) - differ - 1)))
        if len(full) <= differ:
            # All equal parts may be empty ones, so the shingles themselves are keys too.
            lists.append((shingles, -(-n * classes.percent // 100) - 1))
    return lists


def candidate_edges(df: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: links that bring all texts which may be similar into one connected group.

    Each text drops as many of its keys as it can, those with the most texts first.
    All texts rank keys alike, so two similar ones still share the rarest of their common keys.
    """
    classes = SizeClasses(percent)

    def keys_of(ids, texts):
        """Keys of a batch. Texts with equal sets send them once; the others are rows with ``drop`` -1 and the first one's id as key."""
        first: dict[bytes, int] = {}
        keys, owners, drops = [np.zeros(0, np.int64)], [], []
        for i, text in sorted(zip(ids, texts)):
            shingles = shingle_set(text, words)
            if len(shingles):
                same = first.setdefault(xxh3_128_digest(shingles.tobytes()), i)
                for found, drop in set_keys(shingles, classes) if same == i else [(np.array([same]), -1)]:
                    keys.append(found.view(np.int64))
                    owners.append(i)
                    drops.append(drop)
        sizes = [len(k) for k in keys[1:]]
        return {"key": pa.array(np.concatenate(keys)), "id": pa.array(np.repeat(np.array(owners, np.int64), sizes)),
                "drop": pa.array(np.repeat(np.array(drops, np.int32), sizes))}

    keyed = map_columns(df.filter("id is not null and text is not null"), [F.col("id"), F.col("text").cast("binary")],
                        "key long, id long, drop int", keys_of)
    same_key = Window.partitionBy("key")
    shared = keyed.withColumn("n", F.count("*").over(same_key)).withColumn("first", F.min("id").over(same_key))
    ranked = shared.filter("n > 1 and drop >= 0").groupBy("id", "drop").agg(
        F.array_sort(F.collect_list(F.struct("n", "key", "first"))).alias("keys"))
    kept = F.slice("keys", F.lit(1), F.greatest(F.lit(0), F.size("keys") - F.col("drop")))
    links = ranked.select(F.col("id").alias("a"), F.explode(F.array_distinct(kept.getField("first"))).alias("b"))
    return links.union(shared.filter("drop < 0").select("id", "key")).filter("a != b")


def node_levels(bitmaps: np.ndarray, sizes: np.ndarray) -> list[dict[str, np.ndarray]]:
    """A tree over texts in order of size, from the texts up: bitmap, sizes and token collisions of each node."""
    spare = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    levels = [{"bits": bitmaps, "low": sizes, "high": sizes, "spare": spare}]
    while len(levels[-1]["low"]) > 1:
        below, starts = levels[-1], np.arange(0, len(levels[-1]["low"]), FAN_OUT)
        levels.append({"bits": np.bitwise_or.reduceat(below["bits"], starts), "low": np.minimum.reduceat(below["low"], starts),
                       "high": np.maximum.reduceat(below["high"], starts), "spare": np.maximum.reduceat(below["spare"], starts)})
    return levels


def possible(x: dict, y: dict, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether texts below nodes ``i`` of ``x`` and ``j`` of ``y`` can overlap enough.

    Shared tokens set shared bits, and no more of them fall on one bit than do in either text.
    """
    low, other = x["low"][i], y["low"][j]
    overlap = np.bitwise_count(x["bits"][i] & y["bits"][j]).sum(axis=1, dtype=np.int64) + np.minimum(x["spare"][i], y["spare"][j])
    overlap = np.minimum(overlap, np.minimum(x["high"][i], y["high"][j]))
    return ((100 + percent) * overlap >= percent * (low + other)) & (
        100 * x["high"][i] >= percent * other) & (100 * y["high"][j] >= percent * low)


def possible_pairs(bitmaps: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of texts ``i < j`` left by walking the tree against itself, a bounded number at a time."""
    levels = node_levels(bitmaps, sizes)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    most = max(256, (8 << 20) // bitmaps[0].nbytes)  # pairs whose bitmaps are held at a time
    while stack:
        depth, i, j = stack.pop()
        if len(i) > most:
            stack += [(depth, i[k:k + most], j[k:k + most]) for k in range(0, len(i), most)]
            continue
        keep = possible(levels[depth], levels[depth], i, j, percent)
        i, j = i[keep], j[keep]
        if depth == 0:
            yield i, j
        elif len(i):
            child = np.arange(FAN_OUT)
            a = np.repeat(i[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
            b = np.tile(j[:, None] * FAN_OUT + child, (1, FAN_OUT)).ravel()
            n = len(levels[depth - 1]["low"])
            below = (a < n) & (b < n) & (a <= b if depth > 1 else a < b)
            stack.append((depth - 1, a[below], b[below]))


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets reachable from each other by similar pairs; at most one per set."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    tokens, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(4 * np.median(sizes)).bit_length()))
    bitmaps = np.zeros((len(order), bits // 64), np.uint64)
    slot = tokens[flat] % np.uint64(bits)
    np.bitwise_or.at(bitmaps, (np.repeat(np.arange(len(order)), sizes), (slot // np.uint64(64)).astype(int)),
                     np.uint64(1) << (slot % np.uint64(64)))
    group, links, mark = np.arange(len(order)), [], np.zeros(len(tokens), bool)
    for i, j in possible_pairs(bitmaps, sizes, percent):
        by_first = np.argsort(i, kind="stable")
        i, j = i[by_first], j[by_first]
        cuts = np.flatnonzero(np.diff(i)) + 1
        for at, others in zip(np.concatenate(([0], cuts)), np.split(j, cuts)):
            if not len(others):
                continue
            one = i[at]
            others = others[group[others] != group[one]]
            if not len(others):
                continue
            mark[flat[starts[one]:starts[one + 1]]] = True
            for k in range(0, len(others), 256):
                some = others[k:k + 256]
                rows = np.concatenate([flat[starts[o]:starts[o + 1]] for o in some])
                shared = np.add.reduceat(mark[rows], np.concatenate(([0], np.cumsum(sizes[some])[:-1])), dtype=np.int64)
                for o in some[100 * shared >= percent * (sizes[some] + sizes[one] - shared)]:
                    if group[o] != group[one]:
                        links.append((order[one], order[o]))
                        group[group == group[o]] = group[one]
            mark[flat[starts[one]:starts[one + 1]]] = False
    return links


def set_sizes(df: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, n_shingles, size_class, bytes, digest)`` for each row of ``df(id, text)``; equal sets have equal digests."""
    classes = SizeClasses(percent)

    def count(ids, texts):
        sets = [shingle_set(t, words) for t in texts]
        return {"id": ids, "n_shingles": [len(s) for s in sets], "size_class": [classes.of(len(s)) for s in sets],
                "bytes": [len(t or b"") for t in texts], "digest": [xxh3_128_digest(s.tobytes()) for s in sets]}

    return map_columns(df, [F.col("id"), F.col("text").cast("binary")],
                       "id long, n_shingles long, size_class long, bytes long, digest binary", count)


def comparison_tasks(sizes: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(member, component, tasks)``: the tasks that a text of a cluster takes part in.

    Small clusters share tasks. A cluster of over ``TASK_BYTES`` is cut into
    bands of two neighbouring size classes, which hold all pairs that can be
    similar, and a band into blocks; each pair of its blocks is a task.
    """
    members = cut(sizes.join(small_side(clusters, 16), F.col("id") == F.col("node")).select("id", "component", "size_class", "bytes"))
    totals = members.groupBy("component").agg(F.sum("bytes").alias("total"))
    shared = 1 + (members.agg(F.sum("bytes")).first()[0] or 0) * 4 // TASK_BYTES
    bands = F.when(F.col("total") <= TASK_BYTES, F.array(F.lit(SHARED).cast("long"))).otherwise(F.array("size_class", F.col("size_class") - 1))
    banded = cut(members.join(totals, "component").withColumn("band", F.explode(bands)))
    blocks = banded.groupBy("component", "band").agg(F.ceil(F.sum("bytes") / TASK_BYTES).cast("int").alias("blocks"))
    dealt = banded.join(blocks, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), "blocks") - 1)))
    task = F.when(F.col("band") == SHARED, F.struct(F.pmod(F.xxhash64("component"), F.lit(shared)).alias("of"), F.col("band"),
                                              F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    task = task.otherwise(F.struct(F.col("component").alias("of"), F.col("band"), F.least("block", "other").cast("long").alias("low"),
                                   F.greatest("block", "other").cast("long").alias("high")))
    return dealt.groupBy(F.col("id").alias("member"), "component").agg(F.collect_set(task).alias("tasks"))


def similar_links(df: DataFrame, sizes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: links of similar texts that connect each group of them."""
    tasks = small_side(cut(comparison_tasks(sizes, clusters)), 60)
    dealt = df.join(tasks, F.col("id") == F.col("member")).select(
        "id", F.col("text").cast("binary").alias("text"), "component", F.explode("tasks").alias("task"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cluster in rows.groupby("component"):
            ids = cluster["id"].to_numpy()
            links += [(ids[a], ids[b]) for a, b in link_sets([shingle_set(t, words) for t in cluster["text"]], percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("task").applyInPandas(join, "a long, b long")


def similar_components(df: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)`` for each text of ``df(id, text)`` that links with another.

    Of texts with equal sets only the one with the smallest id is compared; the others link with it.
    """
    firsts = cut(sizes.filter("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first")))
    known = cut(sizes.join(firsts, "digest").drop("digest"))
    copies = known.filter("id != first").select("id", "first")
    compared = known.filter("id = first").drop("first")
    clusters = cut(connected_components(candidate_edges(df, words, percent)))
    return connected_components(similar_links(df, compared, clusters, words, percent).union(copies))


def similar_groups(df: DataFrame, key: Column, text: Column, words: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component)`` for each row of ``df``.

    Texts are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` hundredths; ``component`` is the smallest
    key reachable by links, the row's own included. A text of fewer words is one
    shingle. Null and blank texts have none and link with nothing. Rows without
    a key get a null component; rows that share a key share its links.
    """
    rows = df.select(key.cast("long").alias("id"), text.alias("text"))
    sizes = cut(set_sizes(rows, words, percent))
    groups = similar_components(rows, sizes, words, percent)
    return sizes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("key"), "n_shingles", F.coalesce("component", "id").alias("component"))
