"""Latency sampling: a systematic 1-in-n sample in arrival order, processing
stamps from an injected clock, and the two dashboard delays.

Clocks are ``Column`` arguments. A real deployment passes the wall clock
(``unix_millis(current_timestamp())``, one value per micro-batch); replays and
tests pass deterministic clocks so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.operators import ordered

ARRIVAL_ORDER = ["record_ts", "topic_partition", "topic_offset"]


def every_nth(records: DataFrame, n: int = 100, order: list[str] | None = None) -> DataFrame:
    """Keep records n, 2n, 3n, ... of the arrival order, numbered from 1 as ``seq``.

    The count is incremented before the test, so record 1 is kept only when n is 1.
    The numbering runs over ranges of the order (see ``ordered.number_rows``).
    """
    numbered = ordered.number_rows(records, order or ARRIVAL_ORDER, out="seq")
    return numbered.filter(F.pmod(F.col("seq"), F.lit(n)) == 0)


def wall_clock_ms() -> Column:
    """The processor's wall clock in epoch ms (one value per query or micro-batch)."""
    return F.unix_millis(F.current_timestamp())


def processing_stamp(trips: DataFrame, clock: Column) -> DataFrame:
    """Add ``processed_ms`` from ``clock`` and ``processed_line``: the value with the stamp appended.

    Both are null where the record has no ingest stamp.
    """
    processed = F.when(F.col("produced_ms").isNotNull(), clock).cast("long")
    return (trips.withColumn("processed_ms", processed)
            .withColumn("processed_line",
                        F.when(F.col("processed_ms").isNotNull(),
                               F.concat(F.col("value"), F.lit(","), F.col("processed_ms").cast("string")))))


def produced_stamp(value: Column) -> Column:
    """The ingest stamp: the value's last field as an integer."""
    return fields.int_text(fields.last_field(fields.split_fields(value)), "long")


def latency_metrics(sample: DataFrame, processed_clock: Column, consumed_clock: Column) -> DataFrame:
    """Add stamps and both delays to sampled records.

    ``latency_processed`` = max(0, (consumed - processed) / 1000) and
    ``latency_consumed`` = (consumed - produced) / 1000, in double seconds; a
    record without an ingest stamp gets null for both, never 0.
    """
    stamped = sample.withColumn("produced_ms", produced_stamp(F.col("value")))
    stamped = stamped.withColumn("processed_ms", F.when(F.col("produced_ms").isNotNull(), processed_clock).cast("long"))
    stamped = stamped.withColumn("consumed_ms", F.when(F.col("processed_ms").isNotNull(), consumed_clock).cast("long"))
    processed = ((F.col("consumed_ms") - F.col("processed_ms")) / 1000.0).cast("double")
    consumed = ((F.col("consumed_ms") - F.col("produced_ms")) / 1000.0).cast("double")
    return (stamped.withColumn("latency_processed", F.when(processed.isNotNull(), F.greatest(F.lit(0.0), processed)))
            .withColumn("latency_consumed", consumed))
