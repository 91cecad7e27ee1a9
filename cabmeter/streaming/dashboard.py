"""The live dashboard: result topics and trips turned into one feed of payloads per 2 s tick."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabmeter.functions import payloads
from cabmeter.operators import results, routes
from cabmeter.plans.results import labelled_boards, piped_delays
from cabmeter.sinks import write_once
from cabmeter.streaming import runner
from cabmeter.streaming.ticks import live_ticks
from cabmeter.streaming.trip_metrics import live_metrics

Publisher = Callable[[str, str], None]

METRICS = {results.THROUGHPUT_TOPIC: "throughput", results.TURNOVER_TOPIC: "turnover",
           results.PIPED_TOPIC: "latency", results.BOARD_TOPIC: "mostFreqDriven"}


def _of(topic: str, value: Column) -> Column:
    return F.when(F.col("topic") == topic, value)


def consumed_values(records: DataFrame) -> DataFrame:
    """The values that the dashboard reads from result records; records it can't read are left out."""
    slots = results.board_slots(F.col("value"))
    board = F.when(F.size(slots) == 3, F.array_join(F.transform(
        slots, lambda s: routes.slot_text(s["pickup_id"], s["dropoff_id"], s["trips"])), ""))
    processed, consumed = piped_delays(F.col("value"), F.col("consumed_ms"))
    metric = F.create_map(*[F.lit(part) for pair in METRICS.items() for part in pair])[F.col("topic")]
    typed = records.select(
        metric.alias("metric"), "consumed_ms", "topic_partition", "topic_offset",
        _of(results.THROUGHPUT_TOPIC, results.count_value(F.col("value"))).alias("throughput"),
        _of(results.TURNOVER_TOPIC, results.amount_value(F.col("value"))).alias("turnover"),
        _of(results.PIPED_TOPIC, processed).alias("latency_processed"),
        _of(results.PIPED_TOPIC, consumed).alias("latency_consumed"), _of(results.BOARD_TOPIC, board).alias("board"))
    return typed.filter(F.coalesce(F.col("throughput").cast("string"), F.col("turnover").cast("string"),
                                   F.col("latency_consumed").cast("string"), F.col("board")).isNotNull())


def with_payloads(ticks: DataFrame, zones: DataFrame) -> DataFrame:
    """Ticks with ``routes``, the labels of their board, and the JSON ``payload`` of their metric."""
    boards = labelled_boards(results.full_boards(ticks.filter("board is not null").withColumn("value", F.col("board"))), zones)
    labels = F.array(*[F.col(f"mostFreqDriven{n}") for n in (1, 2, 3)])
    boards = boards.select(*ticks.columns, labels.alias("routes"), payloads.board_payload().alias("payload"))
    payload = (F.when(F.col("metric") == "throughput", payloads.throughput_payload(F.col("throughput")))
               .when(F.col("metric") == "turnover", payloads.turnover_payload(F.col("turnover")))
               .otherwise(payloads.latency_payload(F.col("latency_processed"), F.col("latency_consumed"))))
    others = ticks.filter("board is null").select("*", F.lit(None).cast("array<string>").alias("routes"), payload.alias("payload"))
    return others.unionByName(boards)


def feed_writer(zones: DataFrame, feed_dir: str, publish: Publisher | None) -> runner.BatchFn:
    """A ``foreachBatch`` function that adds a micro-batch's ticks to the feed and publishes
    the newest payload of each metric."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{feed_dir}/batch_id={batch_id}"
        ticks = batch.withColumn("tick_end", F.timestamp_millis("tick_ms")).drop("tick_ms")
        write_once(with_payloads(ticks, zones), path)
        if publish:
            newest = batch.sparkSession.read.parquet(path).groupBy("metric").agg(F.max_by("payload", "tick_end").alias("payload"))
            # At most one row a metric.
            for row in newest.collect():
                publish(row["metric"], row["payload"])
    return write


def _run(ticks: DataFrame, name: str, zones: DataFrame, state_root: str, publish: Publisher | None,
         every: str | None, mode: str) -> StreamingQuery | None:
    write = feed_writer(zones, f"{state_root}/feed", publish)
    if every:
        return runner.start(ticks, name, f"{state_root}/checkpoint", write, mode, every)
    runner.run_once(ticks, name, f"{state_root}/checkpoint", write, mode)
    return None


def run_consumers(records: DataFrame, zones: DataFrame, state_root: str, publish: Publisher | None = None,
                  every: str | None = None) -> StreamingQuery | None:
    """Consume the four result topics and keep the dashboard's feed below ``state_root``.

    ``records`` is a stream of result records, each micro-batch later by consumer
    clock than the one before. ``publish(metric, payload)`` is called for each
    metric with news. With ``every`` (``"2 seconds"`` for the dashboard) the
    running query is returned; without it, all that has arrived is consumed.
    Either way a later call goes on where the last one stopped.
    """
    # A metric's state lies in one partition, and each partition has files of its own, so more would stand idle.
    conf, name = zones.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, len(METRICS))
    try:
        return _run(live_ticks(consumed_values(records)), "dashboard_consumers", zones, state_root, publish, every, "update")
    finally:
        conf.set(name, before)


def run_feed(records: DataFrame, zones: DataFrame, state_root: str, processed_clock: Column, consumed_clock: Column,
             publish: Publisher | None = None, every: str | None = None) -> StreamingQuery | None:
    """Keep the dashboard's feed straight from the trip topic, as ``run_consumers`` does from the result topics.

    ``records`` is a stream of trip records, each micro-batch later by record time than the one before.
    """
    ticks = live_metrics(records, processed_clock, consumed_clock)
    return _run(ticks, "dashboard_feed", zones, state_root, publish, every, "append")


def feed(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per metric and tick: the last payload written for it."""
    return runner.latest_per_key(runner.read_log(spark, f"{state_root}/feed"), ["metric", "tick_end"])
