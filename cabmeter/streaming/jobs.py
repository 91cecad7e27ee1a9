"""Resumable streaming jobs over the trip topic.

Each ``run_*`` function performs one pass (see the package docs); ``*_result``
functions read what the passes wrote. ``state_root`` holds the job's checkpoint
and output folders and must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cabmeter.operators import reports, routes, trips
from cabmeter.schema import AMOUNT_SUM
from cabmeter.session import keep_state_in_rocksdb
from cabmeter.sinks import write_once
from cabmeter.sources import files
from cabmeter.streaming import runner
from cabmeter.streaming.deliveries import first_deliveries

WINDOW = "10 seconds"
SLIDE = "1 second"
KEY = ["topic_partition", "topic_offset"]


def _window_cols() -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _distinct_stream(df: DataFrame, horizon: str | None, time_col: str) -> DataFrame:
    """Drop repeated deliveries across micro-batches.

    Without a horizon every key is remembered; with one, the record time joins
    the key (copies share it) so keys older than the watermark leave the state.
    """
    if horizon is None:
        return first_deliveries(df)
    return df.withWatermark(time_col, horizon).dropDuplicates([*KEY, time_col])


def throughput_window_stream(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Streaming count of distinct records per hopping window by record time."""
    recs = _distinct_stream(records.select(*KEY, "record_ts"), horizon, "record_ts")
    counts = recs.groupBy(F.window("record_ts", WINDOW, SLIDE)).agg(F.count(F.lit(1)).alias("records"))
    return counts.select(*_window_cols(), "records")


def turnover_window_stream(records: DataFrame) -> DataFrame:
    """Streaming sum of parsed totals per hopping window (0 when none parses)."""
    parsed = trips.parse_trips(records).select(*KEY, "event_time", "total_amount")
    sums = (first_deliveries(parsed).groupBy(F.window("event_time", WINDOW, SLIDE))
            .agg(F.sum("total_amount").alias("_s")))
    return sums.select(*_window_cols(), F.coalesce(F.col("_s"), F.lit(0)).cast(AMOUNT_SUM).alias("turnover"))


def pickup_demand_stream(records: DataFrame) -> DataFrame:
    """Streaming pickups per known zone and hopping window."""
    parsed = trips.parse_trips(records).select(*KEY, "pickup_id", "event_time")
    counts = (trips.known_pickups(first_deliveries(parsed)).groupBy("pickup_id", F.window("event_time", WINDOW, SLIDE))
              .agg(F.count(F.lit(1)).alias("trips")))
    return counts.select("pickup_id", *_window_cols(), "trips")


def run_update_log(spark: SparkSession, updates: DataFrame, name: str, state_root: str) -> None:
    """Run a streaming aggregate in update mode, logging changed rows per micro-batch."""
    runner.run_once(updates, name, f"{state_root}/checkpoint", runner.log_writer(f"{state_root}/updates"))


def latest_updates(spark: SparkSession, state_root: str, key: list[str]) -> DataFrame:
    return runner.latest_per_key(runner.read_log(spark, f"{state_root}/updates"), key)


def run_append(df: DataFrame, name: str, state_root: str) -> None:
    """Run an append-mode stream into a Parquet folder (the file sink is exactly-once)."""
    keep_state_in_rocksdb(df.sparkSession)
    query = (df.writeStream.queryName(name).outputMode("append").format("parquet")
             .option("checkpointLocation", f"{state_root}/checkpoint")
             .option("path", f"{state_root}/output")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def finished_windows(records: DataFrame, horizon: str) -> DataFrame:
    """Window counts that are emitted once, after the watermark passes the window end."""
    return throughput_window_stream(records, horizon)


def run_dedup(records: DataFrame, name: str, state_root: str) -> None:
    """Append each distinct record once, across micro-batches and restarts."""
    run_append(records.dropDuplicates(KEY), name, state_root)


# --- route counts and the running board ------------------------------------------------

def route_count_stream(records: DataFrame) -> DataFrame:
    """Streaming trips per directed route between two different known zones."""
    parsed = trips.parse_trips(records).select(*KEY, "pickup_id", "dropoff_id")
    return routes.route_counts(trips.valid_routes(first_deliveries(parsed)))


def run_route_counts(spark: SparkSession, records: DataFrame, state_root: str, zones: DataFrame | None = None,
                     name: str = "route_counts", publish=None) -> None:
    """Count routes incrementally; each batch writes the whole route table (zone pairs bound it).

    After each batch the top-three board is written to the board log, labelled
    when ``zones`` is given. With ``zones`` and ``publish``, the dashboard report payload is
    handed to ``publish('mostFreqDriven', payload)`` once three routes exist.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_root}/route_table/batch_id={batch_id}"
        write_once(batch, path)
        counts = spark.read.parquet(path)
        board = routes.top_routes(counts, 3)
        if zones is not None:
            board = routes.route_labels(board, zones).select("rank", "pickup_id", "dropoff_id", "trips", "route")
        write_once(board, f"{state_root}/boards/batch_id={batch_id}")
        if zones is not None and publish is not None:
            written = spark.read.parquet(f"{state_root}/boards/batch_id={batch_id}")
            report = reports.with_board_payload(reports.leaderboard_report(written, 3))
            # At most one report row.
            for row in report.select("payload").collect():
                publish("mostFreqDriven", row["payload"])
        packed = routes.leaderboard_pack(routes.top_routes(counts, 3), 3)
        write_once(packed, f"{state_root}/packed/batch_id={batch_id}")

    runner.run_once(route_count_stream(records), name, f"{state_root}/checkpoint", handle, "complete")


def route_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The counts after the latest batch."""
    tables = spark.read.parquet(f"{state_root}/route_table")
    latest = tables.agg(F.max("batch_id")).first()[0]
    return tables.filter(F.col("batch_id") == latest).select("pickup_id", "dropoff_id", "trips")


# --- jobs that keep their place in Spark's state store -----------------------------------

class EveryNth(StatefulProcessor):
    """Keeps every ``n``-th record of a topic partition, counted on across micro-batches."""

    def __init__(self, n: int) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("counted", "records long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        seen = self.state.get()[0] if self.state.exists() else 0
        new = sorted((row["topic_offset"], row["value"]) for row in rows)
        for seq in range(seen - seen % self.n + self.n, seen + len(new) + 1, self.n):
            offset, value = new[seq - seen - 1]
            yield Row(topic_partition=key[0], topic_offset=offset, seq=seq, value=value)
        self.state.update((seen + len(new),))

    def close(self) -> None:
        pass


def run_latency_sample(records: DataFrame, state_root: str, n: int = 100, name: str = "latency_sample") -> None:
    """Number distinct records per partition in offset order and append every n-th to the piped table.

    A partition's records must arrive in offset order. A task holds those of one
    partition and micro-batch, which the source's ``maxFilesPerTrigger`` bounds.
    """
    distinct = records.select(*KEY, "value").dropDuplicates(KEY)
    sample = distinct.groupBy("topic_partition").transformWithState(
        statefulProcessor=EveryNth(n), outputStructType="topic_partition int, topic_offset long, seq long, value string",
        outputMode="Append", timeMode="None")
    run_append(sample, name, state_root)


class LatestLargest(StatefulProcessor):
    """The largest of the last ``rows`` window updates at each update, at least 0, carried on across micro-batches."""

    def __init__(self, value: str, out: str, rows: int) -> None:
        self.value, self.out, self.rows = value, out, rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("latest", "texts array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        latest = [Decimal(text) for text in self.state.get()[0]] if self.state.exists() else []
        for row in sorted(rows, key=lambda r: (r["batch_id"], r["window_start"])):
            latest = [*latest, Decimal(row[self.value])][-self.rows:]
            columns = {c: row[c] for c in ("batch_id", "window_start", "window_end", self.value)}
            yield Row(**columns, **{self.out: type(row[self.value])(max(0, *latest))})
        self.state.update(([str(value) for value in latest],))

    def close(self) -> None:
        pass


def run_gauge(spark: SparkSession, updates_dir: str, value: str, out: str, state_root: str,
              rows: int = 11, name: str = "gauge") -> None:
    """Second-stage query: the max of the last ``rows`` window updates, floored at 0.

    Reads the update log of a window query as a stream, in order of (batch_id,
    window_start). A log holds a row for each window that a micro-batch changed,
    however many records did.
    """
    log = spark.readStream.schema(spark.read.parquet(updates_dir).schema).parquet(updates_dir)
    kind = log.schema[value].dataType.simpleString()
    gauge = log.withColumn("gauge", F.lit(name)).groupBy("gauge").transformWithState(
        statefulProcessor=LatestLargest(value, out, rows), outputMode="Append", timeMode="None",
        outputStructType=f"batch_id int, window_start timestamp, window_end timestamp, {value} {kind}, {out} {kind}")
    run_append(gauge, name, state_root)


# --- incremental file ingest and telemetry delivery ------------------------------------

def run_file_ingest(spark: SparkSession, lines: DataFrame, state_root: str, clock: Column | None = None,
                    name: str = "file_ingest") -> None:
    """Turn the lines of newly arrived trip files into records, resumably.

    ``lines`` comes from ``files.trip_file_stream``, and ``clock`` (the wall
    clock by default) may use ``file_name`` and ``line_no``. Files may arrive in
    any order. The stream's checkpoint knows which were read, so none is read
    twice, and a replayed micro-batch finds its records complete.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(files.trip_file_ingest(files.number_lines(batch), clock), f"{state_root}/records/batch_id={batch_id}")

    runner.run_once(lines, name, f"{state_root}/checkpoint", handle, "append")


def ingested_records(spark: SparkSession, state_root: str) -> DataFrame:
    return runner.read_log(spark, f"{state_root}/records").drop("batch_id")


def run_telemetry(spark: SparkSession, payloads: DataFrame, publish, state_root: str,
                  every: str | None = "2 seconds", name: str = "telemetry"):
    """Deliver the newest payload of each metric to ``publish(metric, payload)``.

    ``payloads`` is a stream with ``metric``, ``tick_end`` and ``payload``. Each
    micro-batch publishes one payload per metric, the latest by ``tick_end``;
    a micro-batch runs only when new data arrived, every ``every`` at most.
    With ``every`` the running query is returned (stop it with ``stop()``);
    with ``None`` one pass over the available data runs and None is returned.
    The batch's payloads are also written to a folder named for the batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.groupBy("metric")
                  .agg(F.max_by(F.struct("tick_end", "payload"), F.col("tick_end")).alias("_l"))
                  .select("metric", "_l.tick_end", "_l.payload"))
        write_once(latest, f"{state_root}/published/batch_id={batch_id}")
        # At most one row per metric reaches the driver.
        for row in latest.collect():
            publish(row["metric"], row["payload"])

    checkpoint = f"{state_root}/checkpoint"
    if every is None:
        runner.run_once(payloads, name, checkpoint, handle, "append")
        return None
    return runner.start(payloads, name, checkpoint, handle, "append", every)


def run_timely_records(records: DataFrame, horizon: str, name: str, state_root: str) -> None:
    """Append the distinct records that a window count with this lateness ``horizon`` takes in.

    Spark drops the others before they reach a window, by the watermark of their micro-batch.
    """
    run_append(_distinct_stream(records.select(*KEY, "record_ts"), horizon, "record_ts"), name, state_root)


def dropped_records(records: DataFrame, timely: DataFrame) -> DataFrame:
    """Each distinct record that is not in ``timely``, with every window that lacks it."""
    late = records.select(*KEY, "record_ts").distinct().join(timely.select(*KEY), KEY, "left_anti")
    return late.select(*KEY, "record_ts", F.window("record_ts", WINDOW, SLIDE)).select(*KEY, "record_ts", *_window_cols())
