"""Order-dependent computations over a total order, without a single-partition window.

Spark evaluates ``Window.orderBy(...)`` without ``partitionBy`` in one task. The
dashboard metrics need such global orders (arrival numbering, "the last 11
updates", "the previous board", carrying the last value through empty ticks),
so this module splits the order into *blocks*: a block column that is monotone
in the order (every row of block b sorts before every row of block b' > b).

Each primitive then works in three distributed steps:

1. a per-block summary (a count, a max, or the last few rows), which is small;
2. a scan over the block summaries only, whose size is the number of blocks;
3. a window partitioned by block that finishes the rows, with the summary of
   the preceding blocks joined in.

By default the blocks are the partitions of a range partitioning over the whole
order, saved once. Their number follows the number of partitions, and one busy
instant or one stray timestamp cannot fill or multiply them, because the order
goes on to partition and offset. A caller whose rows have blocks bounded by
construction (the lines of a file, ``offset div B``) can name that column instead.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.clock import floor_div, tick_end_ms
from cabmeter.session import checkpoint_root

_BLK = "_blk"

_MATERIALIZED: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several passes made over it.

    The rows are written to the shared checkpoint folder and the lineage is cut,
    so a lost executor re-reads them, and a later run of the job sees new input.
    A DataFrame this function returned is passed through unchanged.
    """
    if df.isStreaming or df in _MATERIALIZED:
        return df
    checkpoint_root(df.sparkSession)
    out = df.checkpoint(eager=True)
    _MATERIALIZED.add(out)
    return out


def _with_block(df: DataFrame, order: list[str], block: Column | None) -> DataFrame:
    """The input, computed once, with the block column ``_blk``."""
    if block is not None:
        return materialize(df).withColumn(_BLK, block)
    return materialize(df.repartitionByRange(*order).withColumn(_BLK, F.spark_partition_id()))


def number_rows(df: DataFrame, order: list[str], block: Column | None = None, out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the global ``order``.

    ``order`` must be total and ``block``, if given, monotone in it.
    """
    d = _with_block(df, order, block)
    counts = d.groupBy(_BLK).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(_BLK, F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(_BLK).orderBy(*order))
    return (d.join(starts, _BLK)
            .withColumn(out, (F.col("_before") + local).cast("long"))
            .drop(_BLK, "_before"))


def _block_index(d: DataFrame) -> DataFrame:
    """Dense 0-based index of the non-empty blocks (a scan over the block table)."""
    blocks = d.select(_BLK).distinct()
    return blocks.withColumn("_bi", (F.row_number().over(Window.orderBy(_BLK)) - 1).cast("long"))


def with_preceding_rows(df: DataFrame, order: list[str], block: Column | None, n_prev: int) -> DataFrame:
    """Rows regrouped so that each block also sees the ``n_prev`` rows before it.

    Returns the rows with ``_target`` (the block a row is evaluated in) and
    ``_carried`` (true for copies of earlier blocks' rows). A window
    ``partitionBy('_target').orderBy(order)`` whose frame reaches at most
    ``n_prev`` rows back then gives the same result as over the whole order;
    keep the rows with ``_carried`` false afterwards. Each block receives the
    last ``n_prev`` rows of each of the ``n_prev`` non-empty blocks before it, a
    superset of the rows it needs even when blocks are sparse.
    """
    if n_prev < 1:
        raise ValueError("n_prev must be at least 1")
    d = _with_block(df, order, block)
    d = d.join(_block_index(d), _BLK)
    desc = [F.col(c).desc() for c in order]
    tail = (d.withColumn("_rd", F.row_number().over(Window.partitionBy(_BLK).orderBy(*desc)))
            .filter(F.col("_rd") <= n_prev).drop("_rd"))
    carried = (tail.withColumn("_target", F.explode(F.sequence(F.col("_bi") + 1, F.col("_bi") + n_prev)))
               .withColumn("_carried", F.lit(True)))
    own = d.withColumn("_target", F.col("_bi")).withColumn("_carried", F.lit(False))
    return own.unionByName(carried).drop(_BLK, "_bi")


def sliding_max(df: DataFrame, order: list[str], block: Column | None, value: str, rows: int,
                out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over each row and the ``rows - 1`` rows before it."""
    if rows < 2:
        return df.withColumn(out, F.col(value))
    both = with_preceding_rows(df, order, block, rows - 1)
    frame = Window.partitionBy("_target").orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return (both.withColumn(out, F.max(value).over(frame))
            .filter(~F.col("_carried")).drop("_target", "_carried"))


def with_previous(df: DataFrame, order: list[str], block: Column | None, cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the order."""
    both = with_preceding_rows(df, order, block, 1)
    w = Window.partitionBy("_target").orderBy(*order)
    for c in cols:
        both = both.withColumn(prefix + c, F.lag(c, 1).over(w))
    return both.filter(~F.col("_carried")).drop("_target", "_carried")


def running_max_before(df: DataFrame, partition: list[str], order: list[str], block: Column,
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over the earlier rows of the same ``partition``.

    Null for a partition's first row. ``block`` must be monotone in ``order``
    within each partition.
    """
    d = _with_block(df, order, block)
    block_max = d.groupBy(*partition, _BLK).agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*partition).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*partition, _BLK, F.max("_bmax").over(earlier_blocks).alias("_pmax"))
    within = Window.partitionBy(*partition, _BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = d.join(prefix, [*partition, _BLK])
    return (joined.withColumn(out, F.greatest(F.col("_pmax"), F.max(value).over(within)))
            .drop(_BLK, "_pmax"))


def fill_forward_ticks(df: DataFrame, tick_ms: str, every_ms: int, ticks_per_block: int = 1800) -> DataFrame:
    """One row per tick from the first to the last tick of ``df``, gaps filled.

    ``df`` holds at most one row per tick (``tick_ms`` a multiple of
    ``every_ms``); a tick without a row repeats the previous row's columns. Each
    row is copied to the ticks up to the next row's tick, found within its block
    or, for a block's last row, from the next non-empty block.
    """
    span = every_ms * ticks_per_block
    d = _with_block(df, [tick_ms], floor_div(F.col(tick_ms), span))
    firsts = d.groupBy(_BLK).agg(F.min(tick_ms).alias("_first"))
    nexts = firsts.select(_BLK, F.lead("_first").over(Window.orderBy(_BLK)).alias("_next_block"))
    following = F.lead(tick_ms).over(Window.partitionBy(_BLK).orderBy(tick_ms))
    last_fill = F.coalesce(F.col("_next") - every_ms, F.col(tick_ms))
    return (d.join(nexts, _BLK)
            .withColumn("_next", F.coalesce(following, F.col("_next_block")))
            .withColumn(tick_ms, F.explode(F.sequence(F.col(tick_ms), last_fill, F.lit(every_ms).cast("long"))))
            .drop(_BLK, "_next_block", "_next"))


def last_per_tick(df: DataFrame, time_ms: Column, order: list[str], values: list[str],
                  every_ms: int) -> DataFrame:
    """Reduce rows to the last one (in ``order``) of each ``every_ms`` tick.

    Returns ``tick_ms`` (the tick's end, a multiple of ``every_ms``) and ``values``.
    """
    tick = tick_end_ms(time_ms, every_ms)
    last = F.max_by(F.struct(*values), F.struct(*order))
    return (df.groupBy(tick.alias("tick_ms")).agg(last.alias("_last"))
            .select("tick_ms", *[F.col(f"_last.{v}").alias(v) for v in values]))


def latest_per_tick(df: DataFrame, time_ms: Column, order: list[str], values: list[str],
                    every_ms: int = 2000) -> DataFrame:
    """Downsample to one row per tick, last value wins, empty ticks repeat the previous one.

    Output: ``tick_end`` (timestamp of the tick's exclusive end) and ``values``.
    """
    reduced = last_per_tick(df, time_ms, order, values, every_ms)
    filled = fill_forward_ticks(reduced, "tick_ms", every_ms)
    return filled.select(F.timestamp_millis(F.col("tick_ms")).alias("tick_end"), *values)
