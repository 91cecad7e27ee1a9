"""Long passages that occur more than once in a corpus, cut from its texts byte by byte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from cabmeter.llm.common import cut, map_columns, small_side
from cabmeter.llm.suffixes import common_prefixes, suffix_array

# A string of this many bytes counts as repeated if it starts anywhere else.
LENGTH = 200
# Strings are grouped by the 64 bytes in them that have the smallest hash.
GRAM = 64
# Bytes of text cut into pieces at once, and in one suffix array.
BYTES_AT_ONCE, SHARD_BYTES = 2 << 20, 1 << 20

_BYTE_HASHES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 32) - 1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each byte on, put together from those of half the length."""
    h, size = _BYTE_HASHES[data], 1
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + h[size:]
        size *= 2
    return h


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:])


def _pieces_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first byte, number of strings, key and digest of each piece of ``texts``.

    A piece is a row of consecutive strings of ``LENGTH`` bytes that share the
    same place of their least-hashed gram (the first one of equals). Equal
    strings have equal keys, so they can only be found among pieces of one key.
    """
    data = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    h = _gram_hashes(np.frombuffer(data, np.uint8))
    # Hashes in the upper half, places in the lower, so that the least value names both.
    least = _least((h & ~_PLACE) | np.arange(len(h), dtype=np.uint64), LENGTH - GRAM + 1)
    edge = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=edge[1:-1])
    long = lengths >= LENGTH
    edge[(ends - lengths)[long]] = edge[(ends - LENGTH + 1)[long]] = True
    edges = np.flatnonzero(edge)
    start, strings = edges[:-1], np.diff(edges)
    text = np.searchsorted(ends, start, "right")
    inside = start + LENGTH <= ends[text]
    text, start, strings = text[inside], start[inside], strings[inside]
    key = h[(least[start] & _PLACE).astype(np.int64)].view(np.int64)
    stop = start + strings + (LENGTH - 1)
    digest = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), stop.tolist())), np.uint64, len(start))
    return text, start - (ends - lengths)[text], strings, key, digest.view(np.int64)


def _portions(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in portions of about ``BYTES_AT_ONCE``, with the number of the first."""
    first, some, size = 0, [], 0
    for i, text in enumerate(texts):
        some.append(text or b"")
        size += len(some[-1])
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            yield first, some
            first, some, size = i + 1, [], 0


def _pieces(rows: DataFrame, located: bool) -> DataFrame:
    """``key`` and ``digest`` of every piece, with its place (``doc``, ``version``, ``start``, ``strings``) if ``located``."""
    place = ["doc", "version"] if located else []

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _portions(batch["text"].to_pylist()):
                text, start, strings, key, digest = _pieces_of(texts)
                out = {name: batch[name].take(pa.array(text + first)) for name in place}
                if located:
                    out |= {"start": pa.array(start), "strings": pa.array(strings)}
                yield pa.RecordBatch.from_pydict(out | {"key": pa.array(key), "digest": pa.array(digest)})

    schema = "doc long, version int, start long, strings long, " if located else ""
    return rows.select(*place, "text").mapInArrow(run, schema + "key long, digest long")


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each row of true values."""
    change = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _repeated_in(texts: list[bytes], strings: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its first ``strings`` strings start anywhere else in ``texts``.

    All texts go into one suffix array, each closed by a symbol of its own. A
    string is repeated if its suffix shares ``LENGTH`` bytes with a neighbour.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
    symbols[ends - 1] = np.arange(len(texts))
    order = suffix_array(symbols)
    same = common_prefixes(symbols, order, ends - lengths) >= LENGTH
    repeated = np.empty(len(symbols), bool)
    repeated[order] = same | np.append(same[1:], False)
    return [repeated[a:a + n] for a, n in zip((ends - lengths).tolist(), strings.tolist())]


_SPAN = "doc long, version int, low long, high long"


def _spans(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated bytes of the pieces of one shard that occur once themselves."""
    found = _repeated_in(rows["piece"].tolist(), rows["strings"].to_numpy())
    out = []
    for doc, version, start, copies, flags in zip(rows["doc"], rows["version"], rows["start"], rows["copies"], found):
        if copies == 1:
            out += [(doc, version, start + a, start + b + LENGTH - 1) for a, b in zip(*_stretches(flags))]
    return pd.DataFrame(out, columns=["doc", "version", "low", "high"]).astype("Int64")


def _strings_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every single string of the pieces, with its place."""
    for batch in batches:
        for row in batch.to_pylist():
            piece, n = row["piece"], row["strings"]
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array([row["doc"]] * n, pa.int64()), "version": pa.array([row["version"]] * n, pa.int32()),
                "start": pa.array(range(row["start"], row["start"] + n), pa.int64()),
                "string": [xxh3_128_digest(piece[i:i + LENGTH]) for i in range(n)]})


def _packed(rows: DataFrame) -> DataFrame:
    """The rows with their texts compressed, for the joins by ``doc`` and ``version``."""
    def pack(doc: list[int | None], version: list[int], texts: list[bytes]) -> dict[str, object]:
        return {"doc": pa.array(doc, pa.int64()), "version": pa.array(version, pa.int32()),
                "packed": list(map(ZstdCompressor(1).compress, texts))}

    return map_columns(rows, [F.col("doc"), F.col("version"), F.col("text")], "doc long, version int, packed binary", pack)


_PIECE = {"doc": pa.int64(), "version": pa.int32(), "start": pa.int64(), "strings": pa.int64(), "key": pa.int64(),
          "copies": pa.int64(), "piece": pa.binary()}


def _wanted_pieces(docs: list, versions: list, texts: list[bytes], wanted: list[list[dict]]) -> dict[str, object]:
    """The bytes of the wanted pieces of each text."""
    rows = []
    for doc, version, packed, places in zip(docs, versions, texts, wanted):
        text = ZstdDecompressor().decompress(packed)
        rows += [{"doc": doc, "version": version, **p, "piece": text[p["start"]:p["start"] + p["strings"] + LENGTH - 1]}
                 for p in places]
    return {name: pa.array([row[name] for row in rows], kind) for name, kind in _PIECE.items()}


def _repeated_spans(rows: DataFrame) -> DataFrame:
    """Spans of bytes covered by repeated strings; those of one text may overlap."""
    keys = _pieces(rows, located=False).groupBy("key").agg(
        F.count("*").alias("n"), F.min("digest").alias("low_digest"), F.max("digest").alias("high_digest"))
    # Written before the join, so that Spark can split the pieces of a frequent key.
    shared = cut(keys.filter("n > 1").select("key", (F.col("low_digest") != F.col("high_digest")).alias("differ")))
    places = cut(_pieces(rows, located=True).join(shared, "key"))
    whole = ["doc", "version", F.col("start").alias("low"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("high")]
    equal = places.filter("not differ").select(*whole)

    mixed = places.filter("differ")
    first = F.min(F.struct("doc", "version", "start", "strings")).alias("first")
    distinct = cut(mixed.groupBy("key", "digest").agg(F.count("*").alias("copies"), first)
                   .select("key", "digest", "copies", "first.*"))
    copied = mixed.join(distinct.filter("copies > 1").select("key", "digest"), ["key", "digest"], "left_semi").select(*whole)

    # Pieces of a key that differ are compared string by string, each text once.
    wanted = distinct.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "strings", "key", "copies")).alias("wanted"))
    same_row = F.col("r.doc").eqNullSafe(F.col("w.doc")) & (F.col("r.version") == F.col("w.version"))
    found = _packed(rows).alias("r").join(wanted.alias("w"), same_row)
    pieces = cut(map_columns(found, [F.col(c) for c in ("r.doc", "r.version", "packed", "wanted")],
                             "doc long, version int, start long, strings long, key long, copies long, piece binary",
                             _wanted_pieces))
    size = F.sum(F.octet_length("piece"))
    sizes = cut(pieces.groupBy("key").agg(size.alias("size")))
    shards = (sizes.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    large = small_side(sizes.filter(F.col("size") > SHARD_BYTES).select("key"), 16)
    compared = (pieces.join(large, "key", "left_anti").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
                .groupBy("shard").applyInPandas(_spans, _SPAN))

    strings = cut(pieces.join(large, "key", "left_semi").select("doc", "version", "start", "strings", "piece").mapInArrow(
        _strings_of, "doc long, version int, start long, string binary"))
    often = strings.groupBy("string").count().filter("count > 1").select("string")
    single = strings.join(often, "string", "left_semi").select(
        "doc", "version", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high"))
    return equal.union(copied).union(compared).union(single)


def _without(text: bytes | None, spans: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the spans, and the spans joined where they touch."""
    text, joined, kept, done = text or b"", [], [], 0
    for low, high in sorted((s["low"], s["high"]) for s in spans or []):
        if joined and low <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(high, joined[-1][1]))
        else:
            joined.append((low, high))
    for low, high in joined:
        kept.append(text[done:low])
        done = high
    return b"".join([*kept, text[done:]]), joined


def remove_repeats(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """Remove every byte that lies in a repeated string of ``LENGTH`` bytes.

    A string is repeated if it also starts anywhere else in the corpus, in the
    same text too. All occurrences go, the first one included. Returns ``key``,
    ``n_bytes`` (of the text in UTF-8), ``removed`` (the spans of removed bytes,
    joined where they touch) and ``kept``, the other bytes. As cuts may fall
    within a character, ``kept`` is binary.

    Texts are dealt to shards by content, so that equal strings meet in one
    shard; a suffix array there finds them. Pieces that are equal as a whole are
    only counted. Where one key has more text than a shard should hold, each
    of its strings is counted by a digest of 128 bits instead.

    Null texts count as empty, and texts under ``LENGTH`` bytes stay as they
    are. Each row counts, so both of two equal long rows lose everything. Null
    and repeated keys are kept.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    rows = docs.select(key.cast("long").alias("doc"), F.hash(data).alias("version"), data.alias("text"))
    spans = _repeated_spans(rows).groupBy("doc", "version").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    same_row = F.col("r.doc").eqNullSafe(F.col("s.doc")) & (F.col("r.version") == F.col("s.version"))
    found = _packed(rows).alias("r").join(spans.alias("s"), same_row, "left")

    def apply(keys: list[int], packed: list[bytes], spans: list[list[dict] | None]) -> dict[str, object]:
        texts = list(map(ZstdDecompressor().decompress, packed))
        kept, removed = zip(*map(_without, texts, spans))
        span = pa.struct([("low", pa.int64()), ("high", pa.int64())])
        rows = [[{"low": a, "high": b} for a, b in joined] for joined in removed]
        return {"key": pa.array(keys, pa.int64()), "n_bytes": list(map(len, texts)), "removed": pa.array(rows, pa.list_(span)),
                "kept": pa.array(kept, pa.binary())}

    return map_columns(found, [F.col("r.doc"), F.col("packed"), F.col("spans")],
                       "key long, n_bytes long, removed array<struct<low: long, high: long>>, kept binary", apply)
