"""How much the wording of each source differs from the rest of its language."""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import cut
from cabmeter.llm.perfecthash import PerfectHash

# Letters in lower case (A-Z alone are changed) and all bytes beyond ASCII; the rest separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Terms that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 500_000
# Bytes of terms in one perfect hash, and in those sent to the executors for one pass.
SHARD_BYTES, PASS_BYTES = 2 << 20, 32 << 20
# Memory for the counts of a pass in one task, and for the counts of all sources of one block of terms.
COUNT_BYTES, BLOCK_BYTES = 48 << 20, 32 << 20

# Smoothing: each term counts as often as it occurs and this many times more.
EXTRA = 5


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term of a language occurs."""
    counts: dict[bytes, Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.binary()).cast(pa.string()),
                "term": pa.array(list(found), pa.binary()).cast(pa.string()), "n": pa.array(found.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts[lang].update(set(terms_of(text)))
        if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
            yield from handed_on()
    yield from handed_on()


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` of all terms that occur in at least ``min_docs`` documents of the language."""
    found = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs).select("lang", "term")


def hash_shards(terms: DataFrame) -> DataFrame:
    """A perfect hash for each shard of a language's terms, with the number of its first term.

    Terms are dealt to shards by checksum, so many that each stays near ``SHARD_BYTES``.
    """
    size = terms.groupBy("lang").agg(F.ceil(F.sum(F.octet_length("term") + 8) / SHARD_BYTES).alias("shards"))
    dealt = terms.join(size, "lang").withColumn("shard", F.crc32("term") % F.col("shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = pickle.dumps(PerfectHash([t.encode() for t in rows["term"]]))
        return pd.DataFrame({"lang": rows["lang"][:1], "shards": rows["shards"][:1], "shard": rows["shard"][:1],
                             "terms": [len(rows)], "hash": [table]})

    built = cut(dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shards long, shard long, terms long, hash binary"))
    # One row for each shard, thus for megabytes of distinct terms, is numbered here.
    in_lang = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = built.select("lang", "shard", F.coalesce(F.sum("terms").over(in_lang), F.lit(0)).alias("first"),
                          F.floor(F.sum(F.octet_length("hash")).over(whole) / PASS_BYTES).alias("pass"))
    return cut(built.join(places, ["lang", "shard"]))


class _Numbers:
    """The numbers of a language's terms, as far as their shards belong to this pass."""

    def __init__(self, shards: list[tuple]) -> None:
        self.count = shards[0][1]
        self.hashes = {shard: (first, pickle.loads(table)) for _, _, shard, first, table in shards}

    def __call__(self, terms: list[bytes]) -> np.ndarray:
        out = np.full(len(terms), -1, np.int64)
        shard = np.fromiter((crc32(t) % self.count for t in terms), np.int64, len(terms)) if self.count > 1 \
            else np.zeros(len(terms), np.int64)
        for number, (first, table) in self.hashes.items():
            here = np.flatnonzero(shard == number)
            found = table.numbers([terms[i] for i in here.tolist()])
            out[here] = np.where(found >= 0, found + first, -1)
        return out


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // width}").astype(np.int64)


BLOCK = "lang string, source string, block long, counts binary, total long"
_BLOCK_TYPES = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64()]


def _blocks(counts: dict[tuple, np.ndarray], width: int) -> pa.RecordBatch:
    rows = [(*key, _packed(block), int(block.sum())) for key, block in counts.items()]
    columns = zip(*rows) if rows else [[]] * 5
    names = [part.split()[0] for part in BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _BLOCK_TYPES)], names)


def term_counts(spark: SparkSession, docs: DataFrame, shards: DataFrame, width: int) -> DataFrame:
    """How often each frequent term occurs in each source, in blocks of ``width`` numbered terms.

    Each pass sends perfect hashes of at most ``PASS_BYTES`` to the executors and
    reads the documents once; terms counted in tasks are added up by block.
    """
    def counted(hashes):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_lang: dict[str, list] = defaultdict(list)
            for row in hashes.value:
                by_lang[row[0]].append(row)
            numbers = {lang: _Numbers(rows) for lang, rows in by_lang.items()}
            blocks: dict[tuple, np.ndarray] = {}
            for batch in batches:
                groups: dict[tuple, Counter] = defaultdict(Counter)
                for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                    if lang in numbers:
                        groups[lang, source].update(terms_of(text))
                for (lang, source), found in groups.items():
                    slot = numbers[lang](list(found))
                    count = np.fromiter(found.values(), np.int64, len(found))[slot >= 0]
                    slot = slot[slot >= 0]
                    by_slot = np.argsort(slot)
                    slot, count = slot[by_slot], count[by_slot]
                    edges = np.flatnonzero(np.diff(slot // width, prepend=-1))
                    for low, high in zip(edges.tolist(), [*edges[1:].tolist(), len(slot)]):
                        key = (lang, source, int(slot[low]) // width)
                        if key not in blocks:
                            blocks[key] = np.zeros(width, np.int64)
                        blocks[key][slot[low:high] % width] += count[low:high]
                    if len(blocks) * width * 8 > COUNT_BYTES:
                        yield _blocks(blocks, width)
                        blocks.clear()
            yield _blocks(blocks, width)
        return run

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for lang, source, block, data, _ in zip(*(c.to_pylist() for c in batch.columns)):
                key = (lang, source, block)
                blocks[key] = blocks.get(key, 0) + _unpacked(data, width)
            if len(blocks) * width * 8 > COUNT_BYTES:
                yield _blocks(blocks, width)
                blocks.clear()
        yield _blocks(blocks, width)

    parts = []
    for number in range((shards.agg(F.max("pass")).first()[0] or 0) + 1):
        rows = shards.filter(F.col("pass") == number).select("lang", "shards", "shard", "first", "hash").collect()
        hashes = spark.sparkContext.broadcast([tuple(r) for r in rows])
        found = docs.select("lang", "source", "text").mapInArrow(counted(hashes), BLOCK)
        parts.append(cut(found.repartition("lang", "source", "block").mapInArrow(added, BLOCK)))
        hashes.unpersist()
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), for counts up to the total, without overflow."""
    share = np.zeros(np.broadcast_shapes(count.shape, total.shape), np.int64)
    for _ in range(3):
        digits, count = np.divmod(count * 1000, total)
        share = share * 1000 + digits
    return share + 1


def source_divergence(spark: SparkSession, docs: DataFrame, lang: Column, source: Column, text: Column,
                      min_docs: int = 30, top: int = 50) -> DataFrame:
    """Sources of a language compared with each other and with the language, term by term.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case. A language keeps those that occur in at least ``min_docs`` of its
    documents. Each source and each language gives every kept term a smoothed
    share in billionths. Returns ``lang, source, part, item, value, rank``: in
    part ``pair`` the summed differences to each other source, in part ``term``
    the ``top`` terms that the source uses more than its language, with the
    difference. Ranks go by value, then by item. All arithmetic is exact.

    Null languages, sources and texts count as empty ones. Sources without a
    kept term are compared as well; in languages without one, all differences
    are 0. Repeated rows count each. An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))],
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    shards = hash_shards(cut(frequent_terms(rows.withColumn("lang", F.col("lang").cast("binary")), min_docs)))
    groups = cut(rows.select("lang", "source").distinct())
    sources = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(16, min(4096, BLOCK_BYTES // 8 // sources))
    counts = cut(term_counts(spark, rows, shards, width).groupBy("lang", "source", "block").agg(
        F.collect_list("counts").alias("counts"), F.sum("total").alias("total")))

    kept = shards.groupBy("lang").agg(F.sum("terms").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("n"))
    sized = groups.join(kept, "lang").join(totals, ["lang", "source"], "left").fillna(0, "n")
    blocks = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("kept") - 1) / width))))
    whole = blocks.join(counts.drop("total"), ["lang", "source", "block"], "left")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        kept, first = int(rows["kept"].iloc[0]), int(rows["block"].iloc[0]) * width
        used = min(width, kept - first)
        table = np.zeros((len(rows), width), np.int64)
        for i, parts in enumerate(rows["counts"]):
            for part in parts if parts is not None else []:
                table[i] += _unpacked(part, width)
        table = table[:, :used]
        n = rows["n"].to_numpy()
        own = billionths(table + EXTRA, (n + EXTRA * kept)[:, None])
        common = billionths(table.sum(axis=0) + EXTRA, n.sum() + EXTRA * kept)
        names = rows["source"].to_numpy()
        out = []
        for i, name in enumerate(names):
            out.append(pd.DataFrame({"source": name, "other": names, "slot": -1,
                                     "value": np.abs(own - own[i]).sum(axis=1)}).drop(index=i))
            more = np.where(table[i] > 0, own[i] - common, 0)
            least = np.partition(more, -top)[-top] if used > top else 0
            slots = np.flatnonzero((more > 0) & (more >= least))
            out.append(pd.DataFrame({"source": name, "other": None, "slot": slots + first, "value": more[slots]}))
        return pd.concat(out).assign(lang=rows["lang"].iloc[0])[["lang", "source", "other", "slot", "value"]]

    found = cut(whole.groupBy("lang", "block").applyInPandas(
        compared, "lang string, source string, other string, slot long, value long"))

    other = groups.select("lang", F.col("source").alias("item"))
    known = found.filter("slot < 0").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = groups.join(other, "lang").filter("source != item").join(known, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    listed = shards.select("lang", "first", "hash").mapInArrow(_listed, "lang string, slot long, item string")
    terms = found.filter("slot >= 0").join(listed, ["lang", "slot"]).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked)


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each shard with their numbers."""
    for batch in batches:
        for lang, first, table in zip(*(c.to_pylist() for c in batch.columns)):
            keys = pickle.loads(table).keys
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                              "slot": pa.array(range(first, first + len(keys)), pa.int64()),
                                              "item": keys.cast(pa.string())})
