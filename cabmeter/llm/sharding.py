"""Assignment of documents to shards of bounded size by extendible hashing.

A directory maps prefixes of a key's hash to shards. All rows start in one
bucket; only a bucket over the byte limit is split, on the next bit of the
hash, until every shard fits. A document keeps its shard when others elsewhere
grow, and its shard can be found again from its key and the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import cut, small_side

KEY_BITS, ROW_BITS = 40, 23  # rows with equal keys differ in the last bits only
HASH_BITS = KEY_BITS + ROW_BITS
BITS_A_PASS = 8


def key_hash(key: Column, row: Column) -> Column:
    top = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    return F.shiftleft(top, ROW_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), 64 - ROW_BITS))


def prefix(hashed: Column, bits: Column | int) -> Column:
    """The first ``bits`` of a hash of ``HASH_BITS`` bits."""
    return F.call_function("shiftrightunsigned", hashed, F.lit(HASH_BITS) - bits)


def bucket_sizes(cells: DataFrame, start: int, end: int) -> DataFrame:
    """``(cell, bits, prefix, bytes, rows)``: for each cell of ``end`` bits, every bucket of
    ``start`` to ``end`` bits around it."""
    around = cells.withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(end)))).withColumn(
        "prefix", F.call_function("shiftrightunsigned", F.col("cell"), F.lit(end) - F.col("bits")))
    sizes = around.groupBy("bits", "prefix").agg(F.sum("bytes").alias("bucket_bytes"), F.sum("rows").alias("n"))
    return around.select("cell", "bits", "prefix").join(sizes, ["bits", "prefix"])


def assign_shards(df: DataFrame, key: Column, size: Column, limit: int = 128 << 20) -> DataFrame:
    """``(key, bytes, shard, shard_bytes)`` for each row of ``df``.

    ``shard`` is the hash prefix as text of 0 and 1 (empty while everything fits
    in one shard) and ``shard_bytes`` the shard's total, at most ``limit``
    unless a single row is larger; such a row has a shard of its own. Null
    sizes count as 0, and null keys hash like any other value.
    """
    rows = cut(df.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
                         key_hash(key, F.monotonically_increasing_id()).alias("hash")))
    done, left = [], rows
    for start in range(0, HASH_BITS, BITS_A_PASS):
        end = min(start + BITS_A_PASS, HASH_BITS)
        left = left.withColumn("cell", prefix(F.col("hash"), end))
        cells = left.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        fits = (F.col("bucket_bytes") <= limit) | (F.col("n") == 1) | (F.col("bits") == HASH_BITS)
        # The widest bucket that fits is the shard; a cell without one is split further in the next pass.
        found = cut(bucket_sizes(cells, start, end).groupBy("cell").agg(
            F.min(F.when(fits, F.struct("bits", "prefix", "bucket_bytes"))).alias("leaf")))
        placed = left.join(small_side(found, 40), "cell")
        shard = F.when(F.col("leaf.bits") == 0, "").otherwise(
            F.lpad(F.bin("leaf.prefix"), F.col("leaf.bits"), F.lit("0")))
        done.append(placed.filter("leaf is not null").select(
            "key", "bytes", shard.alias("shard"), F.col("leaf.bucket_bytes").alias("shard_bytes")))
        if found.filter("leaf is null").isEmpty():
            break
        left = cut(placed.filter("leaf is null").select("key", "bytes", "hash"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
