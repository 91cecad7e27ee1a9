"""Latency jobs: the systematic sample of the trip topic and the reports built on
stamped samples. Jobs that need clocks take them as ``Column`` arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.payloads import latency_payload
from cabmeter.operators import latency, ordered
from cabmeter.operators.lookup import checked_broadcast
from cabmeter.operators import records as rec
from cabmeter.sources import tables

REPORT_EVERY_MS = 2000


def distinct_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.distinct_records(tables.trip_records(spark, tables_dir))


def sampled_records(raw: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """Every n-th record of ``keys`` in arrival order, numbered as ``seq``, with its key and value from ``raw``."""
    kept = checked_broadcast(ordered.materialize(latency.every_nth(keys, n)))
    # The kept keys (1 in n) fetch their values from the raw records: when they
    # pass the broadcast size check they are joined map-side and no value is
    # shuffled; copies are identical, so the few joined rows are deduplicated
    # afterwards instead of every value before.
    values = raw.select("topic_partition", "topic_offset", "record_key", "value")
    return rec.distinct_records(kept.join(values, ["topic_partition", "topic_offset"]))


def every_nth_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Records 100, 200, 300, ... of the distinct records in arrival order (damaged ones too)."""
    raw = tables.trip_records(spark, tables_dir)
    keys = rec.distinct_records(raw.select("topic_partition", "topic_offset", "record_ts"))
    return sampled_records(raw, keys, n).select("seq", "topic_partition", "topic_offset", "record_ts", "value")


def processing_stamp(spark: SparkSession, tables_dir: str, clock: Column) -> DataFrame:
    """Every distinct record with the processor's stamp and the re-emitted line."""
    recs = distinct_trip_records(spark, tables_dir)
    with_stamp = recs.withColumn("produced_ms", latency.produced_stamp(F.col("value")))
    stamped = latency.processing_stamp(with_stamp, clock)
    return stamped.select("topic_partition", "topic_offset", "produced_ms", "processed_ms", "processed_line")


def latency_metrics(spark: SparkSession, tables_dir: str, processed_clock: Column,
                    consumed_clock: Column, n: int = 100) -> DataFrame:
    """Per sampled record: stamps and both delays in seconds."""
    sample = every_nth_sample(spark, tables_dir, n)
    out = latency.latency_metrics(sample, processed_clock, consumed_clock)
    return out.select("seq", "topic_partition", "topic_offset", "produced_ms", "processed_ms",
                      "consumed_ms", "latency_processed", "latency_consumed")


def telemetry_json(metrics: DataFrame) -> DataFrame:
    """The latency payload of each sample whose delays are known."""
    known = metrics.filter(F.col("latency_processed").isNotNull() & F.col("latency_consumed").isNotNull())
    return known.select("seq", latency_payload(F.col("latency_processed"), F.col("latency_consumed")).alias("payload"))


def latency_report(metrics: DataFrame) -> DataFrame:
    """Per 2 s tick of the consumer clock: the latest sample's delays (by ``seq``) and payload."""
    known = metrics.filter(F.col("latency_processed").isNotNull() & F.col("latency_consumed").isNotNull())
    ticks = ordered.latest_per_tick(known, F.col("consumed_ms"), ["seq"],
                                    ["latency_processed", "latency_consumed"], REPORT_EVERY_MS)
    return ticks.withColumn("payload", latency_payload(F.col("latency_processed"), F.col("latency_consumed")))




