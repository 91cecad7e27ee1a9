"""Typed trips from raw trip-topic records, and the trip filters.

``parse_trips`` works per row and keeps repeated deliveries; parsing is
deterministic, so copies stay identical and can be removed after the parse on
narrow typed columns instead of on the wide raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.operators.records import distinct_records

TRIP_COLUMNS = ("topic_partition", "topic_offset", "pickup_id", "dropoff_id",
                "total_amount", "produced_ms", "event_time")


def trip_columns(value: Column) -> dict[str, Column]:
    """The typed trip fields of one record value (zone ids, total, ingest stamp)."""
    parts = fields.split_fields(value)
    return {
        "pickup_id": fields.int_text(fields.trip_field(parts, fields.PICKUP_FIELD)),
        "dropoff_id": fields.int_text(fields.trip_field(parts, fields.DROPOFF_FIELD)),
        "total_amount": fields.amount_text(fields.trip_field(parts, fields.TOTAL_FIELD)),
        "produced_ms": fields.int_text(fields.last_field(parts), "long"),
    }


def parse_trips(records: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """Typed trips, one per input row (repeated deliveries kept).

    Trip fields are all fields but the last, which is the ingest stamp. Zone ids
    are integers after trimming blanks (``07`` is 7); the total is a decimal in
    cents. Anything damaged becomes null, so every record still yields a row.
    """
    cols = trip_columns(F.col("value"))
    return records.select(
        "topic_partition", "topic_offset",
        *[c.alias(name) for name, c in cols.items()],
        F.col(time_col).alias("event_time"),
    )


def trip_parse(records: DataFrame) -> DataFrame:
    """Typed trips, one per distinct record."""
    return distinct_records(parse_trips(records))


def known_pickup_filter(unknown_from: int = fields.UNKNOWN_ZONE_FROM) -> Column:
    """Pickup zone is known: not null and below the unknown ids (no lower bound)."""
    return F.col("pickup_id") < unknown_from


def valid_route_filter(unknown_from: int = fields.UNKNOWN_ZONE_FROM) -> Column:
    """Both zones known and different from each other (as integers)."""
    return ((F.col("pickup_id") < unknown_from) & (F.col("dropoff_id") < unknown_from)
            & (F.col("pickup_id") != F.col("dropoff_id")))


def known_pickups(trips: DataFrame, unknown_from: int = fields.UNKNOWN_ZONE_FROM) -> DataFrame:
    return trips.filter(known_pickup_filter(unknown_from))


def valid_routes(trips: DataFrame, unknown_from: int = fields.UNKNOWN_ZONE_FROM) -> DataFrame:
    return trips.filter(valid_route_filter(unknown_from))


def distinct_known_pickups(records: DataFrame) -> DataFrame:
    """Known-pickup trips, one per distinct record.

    The filter runs after the dedup aggregate, on parsed integers: placed before
    it, Catalyst would inline the parse into each predicate and split every
    value several times, which costs more than shuffling the few rows it drops.
    """
    return known_pickups(distinct_records(parse_trips(records)))


def distinct_valid_routes(records: DataFrame) -> DataFrame:
    """Valid-route trips, one per distinct record (filtered after the dedup, as above)."""
    return valid_routes(distinct_records(parse_trips(records)))
