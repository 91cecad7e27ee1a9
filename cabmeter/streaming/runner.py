"""Running a streaming query to completion and reading its per-batch output log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from cabmeter.session import keep_state_in_rocksdb
from cabmeter.sinks import write_once
from cabmeter.sources.tables import read_table_stream

BatchFn = Callable[[DataFrame, int], None]


def record_stream(spark: SparkSession, source_dir: str, table: str = "trip_records",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a record table in ``source_dir``."""
    return read_table_stream(spark, source_dir, table, max_files_per_trigger)


def log_writer(log_dir: str) -> BatchFn:
    """A ``foreachBatch`` function writing each batch to ``log_dir/batch_id=<id>``.

    A replayed batch finds its complete folder and writes nothing again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{log_dir}/batch_id={batch_id}")
    return write


def run_once(df: DataFrame, name: str, checkpoint: str, handler: BatchFn,
             output_mode: str = "update") -> None:
    """Process all available input through ``handler`` and stop (resumable from ``checkpoint``)."""
    keep_state_in_rocksdb(df.sparkSession)
    query = (df.writeStream.queryName(name).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(handler).start())
    query.awaitTermination()


def start(df: DataFrame, name: str, checkpoint: str, handler: BatchFn, output_mode: str = "update",
          every: str = "500 milliseconds") -> StreamingQuery:
    """Run ``handler`` continuously, one micro-batch per ``every`` (the commit interval).

    Returns the running query; ``stop()`` ends it cleanly and a later start with
    the same ``checkpoint`` resumes where it stopped.
    """
    keep_state_in_rocksdb(df.sparkSession)
    return (df.writeStream.queryName(name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).foreachBatch(handler).start())


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All batches of an output log, with their ``batch_id``."""
    return spark.read.parquet(log_dir)


def latest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """The last written row of each key across the batches of a log."""
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    return (log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
            .select(*key, "_r.*"))


def last_batch(log: DataFrame) -> DataFrame:
    """The rows written by the newest batch of a log."""
    newest = F.max("batch_id").over(Window.partitionBy())
    return log.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")
