"""The four result topics, computed from the trip topic in one job."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.clock import commit_ms
from cabmeter.operators import latency, results, routes, trips, windows
from cabmeter.operators.ordered import materialize
from cabmeter.operators.records import distinct_records
from cabmeter.plans.latency import sampled_records
from cabmeter.session import checkpoint_root
from cabmeter.sinks import CONSTANT_KEY, read_records, write_records
from cabmeter.sources import tables

COLUMNS = ["topic", "emit_ms", "window_start", "window_end", "seq", "record_key", "value"]


def _commit(time: str) -> Column:
    return commit_ms(F.unix_millis(time), windows.COMMIT_MS)


def result_topic_records(records: DataFrame, processed_clock: Column, n: int = 100) -> DataFrame:
    """All records that the backend sends to its result topics for the trip ``records``.

    * ``throughput`` and ``turnover``: the count and the revenue of each window
      after each commit that changes it, with the window's bounds;
    * ``most-freq-driven``: the packed board of the three most driven routes so
      far, at each commit with a valid route;
    * ``piped-taxi-data``: every n-th record with ``processed_clock`` appended,
      under its own key; records without an ingest stamp are left out.

    The topic is parsed once, into the narrow rows that all four are made of.
    """
    parsed = materialize(distinct_records(trips.parse_trips(records)))
    counts = windows.window_updates(parsed, "event_time")
    sums = windows.window_updates(parsed, "event_time", measure="total_amount", out="turnover")
    valid = trips.valid_routes(parsed)
    commits = valid.select(_commit("event_time").alias("tick_ms")).distinct()
    boards = routes.leaderboard_pack(routes.top_routes_per_tick(valid, commits, windows.COMMIT_MS), by=["tick_ms"])
    keys = parsed.select("topic_partition", "topic_offset", F.col("event_time").alias("record_ts"))
    sample = sampled_records(records, keys, n).withColumn("produced_ms", latency.produced_stamp(F.col("value")))
    piped = latency.processing_stamp(sample, processed_clock).filter("processed_line is not null")

    def sent(df: DataFrame, topic: str, value: str) -> DataFrame:
        kept = [c for c in COLUMNS if c in df.columns and c not in ("topic", "value")]
        return df.select(F.lit(topic).alias("topic"), *kept, F.col(value).cast("string").alias("value"))

    keyed = F.lit(CONSTANT_KEY)
    parts = [sent(counts.withColumn("record_key", keyed), results.THROUGHPUT_TOPIC, "records"),
             sent(sums.withColumn("record_key", keyed), results.TURNOVER_TOPIC, "turnover"),
             sent(boards.withColumnRenamed("tick_ms", "emit_ms").withColumn("record_key", keyed), results.BOARD_TOPIC, "board"),
             sent(piped.withColumn("emit_ms", _commit("record_ts")), results.PIPED_TOPIC, "processed_line")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def result_topics_publish(spark: SparkSession, tables_dir: str, processed_clock: Column | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write each result topic's records to a folder of its own and return them as read back.

    The clock is the wall clock by default. ``out_dir`` must be a new folder; by
    default each call takes one of its own.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/result_topics-{uuid.uuid4().hex[:12]}"
    clock = latency.wall_clock_ms() if processed_clock is None else processed_clock
    write_records(result_topic_records(tables.trip_records(spark, tables_dir), clock), out_dir, "topic")
    return read_records(spark, out_dir).select(*COLUMNS)
