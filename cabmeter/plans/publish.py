"""Jobs that write their results to tables for downstream readers.

Each writes one folder below ``out_root`` once: a retried run finds the
complete folder and keeps it, and an incomplete one fails the write instead of
being removed. Outputs are Parquet; tables keyed by time are partitioned by
hour so readers can prune them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.clock import truncate_ts
from cabmeter.operators.records import distinct_records
from cabmeter.plans import quality, results, routes, windows
from cabmeter.sinks import write_records
from cabmeter.sources import tables


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    write_records(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_record_table(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The deduplicated trip records, with delivery counts, partitioned by hour."""
    clean = routes.redelivery_dedup(spark, tables_dir).withColumn("hour", truncate_ts(F.col("record_ts"), 3600))
    return _write(clean, f"{out_root}/trip_records_clean", "hour")


def write_quarantine(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Rejected trip records with their reason; throughput still counts them."""
    return _write(quality.record_quarantine(spark, tables_dir), f"{out_root}/quarantine", "reason")


def write_result_quarantine(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Result-topic records that did not decode, with their raw value."""
    key = ["topic", "topic_partition", "topic_offset"]
    raw = tables.result_records(spark, tables_dir)
    decoded = results.result_topic_decode(spark, tables_dir).filter(~F.col("decoded")).select(*key)
    bad = distinct_records(decoded.join(raw, key), tuple(key))
    return _write(bad, f"{out_root}/result_quarantine", "topic")


def write_zone_table(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The zone lookup with its flags, for lookups by id."""
    return _write(quality.zone_dimension_load(spark, tables_dir).coalesce(1), f"{out_root}/zones")


def write_demand(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Pickup demand per zone and window, in its own table (never the leaderboard's)."""
    demand = windows.pickup_demand_report(spark, tables_dir).withColumn(
        "hour", truncate_ts(F.col("window_start"), 3600))
    return _write(demand, f"{out_root}/pickup_demand", "hour")


def write_window_update_log(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The running window updates with their bounds, the input of the gauges."""
    log = windows.window_updates(spark, tables_dir).withColumn("hour", truncate_ts(F.col("window_start"), 3600))
    return _write(log, f"{out_root}/window_updates", "hour")


def write_turnover_update_log(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The running revenue updates of each window with its bounds."""
    log = windows.turnover_updates(spark, tables_dir).withColumn("hour", truncate_ts(F.col("window_start"), 3600))
    return _write(log, f"{out_root}/turnover_updates", "hour")


def write_piped_samples(metrics: DataFrame, out_root: str) -> DataFrame:
    """Stamped latency samples (``latency_metrics`` rows) as the piped record table."""
    return _write(metrics, f"{out_root}/piped_records")


def publish_top_routes(spark: SparkSession, tables_dir: str, out_root: str, publish) -> DataFrame:
    """Write the ranked top-three board and hand the report payload to ``publish(metric, payload)``.

    The payload is published only once three routes exist; the board is written
    either way. Returns the written board.
    """
    board = _write(routes.top_routes(spark, tables_dir), f"{out_root}/top_routes")
    # The report is at most one row.
    for row in routes.top_routes_report(spark, tables_dir).select("payload").collect():
        publish("mostFreqDriven", row["payload"])
    return board
