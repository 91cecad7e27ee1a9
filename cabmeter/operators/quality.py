"""Data-quality operators for the trip topic: rejects, late arrivals, orphans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.functions.clock import floor_div
from cabmeter.operators import ordered
from cabmeter.operators.trips import trip_columns

# Offsets per block of the per-partition arrival scan; offsets are unique per
# partition, so a block never holds more rows than this.
OFFSET_BLOCK = 200_000


def reject_reason(value: Column) -> Column:
    """Why a record value cannot yield a complete trip; null for a complete trip.

    The first that applies: ``no_stamp``, ``too_few_fields`` (fewer than 17 trip
    fields before the stamp), ``bad_pickup``, ``bad_dropoff``, ``bad_amount``.
    Unknown zones are valid trips.
    """
    cols = trip_columns(value)
    parts = fields.split_fields(value)
    return (F.when(cols["produced_ms"].isNull(), F.lit("no_stamp"))
            .when(F.size(parts) - 1 < fields.TRIP_FIELD_COUNT, F.lit("too_few_fields"))
            .when(cols["pickup_id"].isNull(), F.lit("bad_pickup"))
            .when(cols["dropoff_id"].isNull(), F.lit("bad_dropoff"))
            .when(cols["total_amount"].isNull(), F.lit("bad_amount")))


def field_count(value: Column) -> Column:
    """Number of comma-separated fields of the whole value (null for a null value)."""
    return F.when(value.isNotNull(), F.size(fields.split_fields(value)))


def with_behind_ms(records: DataFrame) -> DataFrame:
    """Add ``behind_ms``: how far a record's time lies behind its partition's clock.

    The partition clock is the largest ``record_ts`` among records of the same
    partition with a smaller offset; ``behind_ms`` is that minus the record's own
    time in whole milliseconds, null for a partition's first record. Input rows
    must be distinct records.
    """
    block = floor_div(F.col("topic_offset"), OFFSET_BLOCK)
    clocked = ordered.running_max_before(records, ["topic_partition"], ["topic_offset"], block,
                                         "record_ts", "_clock")
    diff_us = F.unix_micros(F.col("_clock")) - F.unix_micros(F.col("record_ts"))
    # Truncate toward zero after subtracting.
    behind = F.when(diff_us >= 0, floor_div(diff_us, 1000)).otherwise(-floor_div(-diff_us, 1000))
    return clocked.withColumn("behind_ms", behind).drop("_clock")
