"""Decoding of the result topics read by the dashboard consumers.

Result values are text: a window count (``throughput``), a window sum
(``turnover``), a packed top-three board (``most-freq-driven``) or a trip line
with two stamps (``piped-taxi-data``). Every decoder returns null for a value it
cannot read, so a consumer skips it instead of stopping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.operators.records import distinct_records

THROUGHPUT_TOPIC = "throughput"
TURNOVER_TOPIC = "turnover"
BOARD_TOPIC = "most-freq-driven"
PIPED_TOPIC = "piped-taxi-data"

SLOT_TYPE = "struct<slot:int,pickup_id:int,dropoff_id:int,trips:bigint>"


def topic_records(results: DataFrame, topic: str) -> DataFrame:
    """Distinct records of one result topic (exact, case-sensitive name match)."""
    return distinct_records(results.filter(F.col("topic") == F.lit(topic)))


def count_value(value: Column) -> Column:
    """A window count: an integer after dropping blanks."""
    return fields.int_text(value, "long")


def amount_value(value: Column) -> Column:
    """A window sum: a finite double after dropping blanks."""
    return fields.finite_double_text(value)


def _slot(segment: Column, slot: Column) -> Column:
    parts = F.split(segment, ",", -1)
    p = fields.int_text(F.get(parts, 0))
    d = fields.int_text(F.get(parts, 1))
    n = fields.int_text(F.get(parts, 2), "long")
    ok = (F.size(parts) == 3) & p.isNotNull() & d.isNotNull() & n.isNotNull()
    return F.when(ok, F.struct(slot.cast("int").alias("slot"), p.alias("pickup_id"),
                               d.alias("dropoff_id"), n.alias("trips")))


def board_slots(value: Column, k: int = 3) -> Column:
    """Array of the first k ';'-segments that are ``p,d,n`` integer triples, slot order kept.

    Each element is ``struct<slot, pickup_id, dropoff_id, trips>``; segments
    that are not triples (an empty slot ``,0``, a bare count, text) are omitted.
    """
    segments = F.slice(F.split(value, ";", -1), 1, k)
    slots = F.transform(segments, lambda seg, i: _slot(seg, i + 1))
    return F.filter(slots, lambda s: s.isNotNull())


def stamp_pair(value: Column) -> tuple[Column, Column]:
    """(produced_ms, processed_ms): the second-to-last and last fields as integers."""
    parts = fields.split_fields(value)
    return (fields.int_text(fields.field_from_end(parts, 2), "long"),
            fields.int_text(fields.last_field(parts), "long"))


def decode_results(results: DataFrame) -> DataFrame:
    """One typed row per distinct (topic, partition, offset), with ``decoded`` flagging success."""
    topic = F.col("topic")
    value = F.col("value")
    produced, processed = stamp_pair(value)
    board = board_slots(value)
    decoded = (results.select(
        "topic", "topic_partition", "topic_offset", "record_ts",
        F.when(topic == THROUGHPUT_TOPIC, count_value(value)).alias("count_value"),
        F.when(topic == TURNOVER_TOPIC, amount_value(value)).alias("amount_value"),
        F.when(topic == BOARD_TOPIC, F.when(F.size(board) > 0, board)).cast(f"array<{SLOT_TYPE}>").alias("board"),
        F.when(topic == PIPED_TOPIC, produced).alias("produced_ms"),
        F.when(topic == PIPED_TOPIC, processed).alias("processed_ms")))
    ok = (F.when(topic == THROUGHPUT_TOPIC, F.col("count_value").isNotNull())
          .when(topic == TURNOVER_TOPIC, F.col("amount_value").isNotNull())
          .when(topic == BOARD_TOPIC, F.col("board").isNotNull())
          .when(topic == PIPED_TOPIC, F.col("produced_ms").isNotNull() & F.col("processed_ms").isNotNull())
          .otherwise(F.lit(False)))
    return distinct_records(decoded.withColumn("decoded", ok), ("topic", "topic_partition", "topic_offset"))


def unpack_boards(board_records: DataFrame) -> DataFrame:
    """Ranked route rows (rank = segment number) of packed boards; non-triples yield nothing."""
    return (board_records
            .select("topic_partition", "topic_offset", F.explode(board_slots(F.col("value"))).alias("_s"))
            .select("topic_partition", "topic_offset", F.col("_s.slot").alias("rank"),
                    F.col("_s.pickup_id").alias("pickup_id"), F.col("_s.dropoff_id").alias("dropoff_id"),
                    F.col("_s.trips").alias("trips")))


def full_boards(board_records: DataFrame, k: int = 3) -> DataFrame:
    """Records whose first k segments are all triples, with the slots as columns.

    Adds ``pickupN``, ``dropoffN`` and ``tripsN`` for N = 1..k; computed per
    record, so no shuffle is needed to bring a board's slots together.
    """
    slots = board_slots(F.col("value"), k)
    full = board_records.withColumn("_slots", slots).filter(F.size("_slots") == k)
    cols = []
    for n in range(1, k + 1):
        s = F.get(F.col("_slots"), n - 1)
        cols += [s["pickup_id"].alias(f"pickup{n}"), s["dropoff_id"].alias(f"dropoff{n}"),
                 s["trips"].alias(f"trips{n}")]
    return full.select(*board_records.columns, *cols)


def consumer_order() -> list[str]:
    """The order a consumer sees records in: poll clock, then partition, then offset."""
    return ["consumed_ms", "topic_partition", "topic_offset"]
