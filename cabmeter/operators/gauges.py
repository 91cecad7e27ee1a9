"""Dashboard gauges: the largest of the last N updates, floored at zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.clock import floor_div
from cabmeter.operators import ordered

GAUGE_ROWS = 11
# Window updates per block of the gauge scan: commits are time-based, so a
# 5-minute block holds at most 600 commits x 10 windows, whatever the data volume.
UPDATE_BLOCK_MS = 300_000


def update_gauge(updates: DataFrame, value: str, out: str, rows: int = GAUGE_ROWS,
                 floor: Column | None = None) -> DataFrame:
    """Gauge over window updates ordered by (emit_ms, window_start).

    ``out`` is the max of ``value`` over each update and the ``rows - 1``
    updates before it, across all windows, and at least ``floor`` (0).
    """
    block = floor_div(F.col("emit_ms"), UPDATE_BLOCK_MS)
    floor = F.lit(0) if floor is None else floor
    peaked = ordered.sliding_max(updates, ["emit_ms", "window_start"], block, value, rows, "_peak")
    return peaked.withColumn(out, F.greatest(floor, F.col("_peak")).cast(updates.schema[value].dataType)) \
        .drop("_peak")


def record_gauge(df: DataFrame, order: list[str], block: Column | None, value: str, out: str,
                 rows: int = GAUGE_ROWS, floor: Column | None = None) -> DataFrame:
    """Gauge over consumed records in ``order``: max of the last ``rows`` values, floored."""
    floor = F.lit(0) if floor is None else floor
    peaked = ordered.sliding_max(df, order, block, value, rows, "_peak")
    return peaked.withColumn(out, F.greatest(floor, F.col("_peak")).cast(df.schema[value].dataType)) \
        .drop("_peak")
