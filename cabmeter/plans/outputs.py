"""Output jobs: window counts as text records, spread over topic partitions,
and the window table kept from running updates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter import sinks
from cabmeter.functions.clock import floor_div
from cabmeter.plans import windows
from cabmeter.session import checkpoint_root


def _out_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def window_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput windows as records under the constant key, window bounds kept beside them."""
    counts = windows.throughput_windows(spark, tables_dir)
    return sinks.as_string_records(counts, F.col("records"), ["window_start", "window_end"])


def record_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the window count records to a folder and return them as read back.

    ``out_dir`` must be a new folder; by default each call takes one of its own.
    """
    out_dir = out_dir or _out_dir(spark, "record_sink")
    sinks.write_records(window_count_records(spark, tables_dir), out_dir)
    return sinks.read_records(spark, out_dir).select("window_start", "window_end", "record_key", "value")


def spread_partitions(spark: SparkSession, tables_dir: str, n: int = 2, out_dir: str | None = None) -> DataFrame:
    """Window count records spread over ``n`` topic partitions by window start second."""
    recs = window_count_records(spark, tables_dir)
    spread = sinks.spread_partitions(recs, n, F.unix_seconds(F.col("window_start")))
    out_dir = out_dir or _out_dir(spark, "spread_partitions")
    sinks.write_records(spread, out_dir, partition_col="partition")
    return (sinks.read_records(spark, out_dir)
            .select("window_start", "record_key", "value", F.col("partition").cast("int")))


def upsert_window_updates(table_dir: str, updates: DataFrame) -> None:
    """Add a run's latest update of each window to the window table.

    Rows are only ever added, in folders by hour, so an interrupted or repeated
    run can neither lose nor change an update.
    """
    rows = updates.select("window_start", "window_end", "records", F.col("emit_ms").alias("last_emit_ms"))
    hour = floor_div(F.unix_seconds(F.col("window_start")), 3600)
    latest_per_window(rows).withColumn("hour", hour).write.mode("append").partitionBy("hour").parquet(table_dir)


def latest_per_window(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("window_end", "records", "last_emit_ms"), F.struct("last_emit_ms", "records"))
    return rows.groupBy("window_start").agg(latest.alias("_r")).select("window_start", "_r.*")


def window_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest count of each window, whatever order the updates came in."""
    return latest_per_window(spark.read.parquet(table_dir))
