"""Loading raw trip files into the trip topic's record form.

Each text line becomes one record: the constant key and the line with the
ingest stamp appended. Nothing is parsed or validated here; the header and
blank lines are records too, and damage is handled by the consumers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cabmeter.functions.clock import floor_div
from cabmeter.operators import ordered

RECORD_KEY = "dummy"
# Lines per numbering block; (file, line_no) is unique, so a block is bounded.
LINE_BLOCK = 1_000_000


def _located_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Text lines with their file and the first byte of the split they were read in; a carriage return is kept."""
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"))


def number_lines(located: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of located lines, with exact 1-based line numbers.

    Spark reads a file in byte-range splits and keeps each split's lines in
    order, so (file, split start, position in the split) orders a file's lines;
    the numbering then runs over blocks of splits, never a whole file in one task.
    """
    placed = located.withColumn("_pos", F.monotonically_increasing_id())
    numbered = ordered.number_rows(placed, ["file_name", "split", "_pos"], F.struct("file_name", "split"), "_n")
    starts = numbered.groupBy("file_name").agg(F.min("_n").alias("_first"))
    return (numbered.join(starts, "file_name")
            .select("file_name", (F.col("_n") - F.col("_first") + 1).alias("line_no"), "line"))


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip files as ``(file_name, line_no, line)``, without the carriage return of Windows line ends."""
    return number_lines(_located_lines(spark.read, path)).withColumn("line", without_carriage_return(F.col("line")))


def trip_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of raw trip files as they arrive in the folder ``path``, to be numbered in their micro-batch.

    A file must appear whole, for instance by a move into the folder, so that
    all its lines come in one micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _located_lines(reader, path)


def paced_clock(start_ms: int, step_ms: int = 10) -> Column:
    """A stand-in ingest clock that starts anew in each file and ticks once a line."""
    return F.lit(start_ms) + (F.col("line_no") - 1) * step_ms


def without_carriage_return(line: Column) -> Column:
    """The line without a trailing carriage return (files with Windows line endings)."""
    return F.regexp_replace(line, r"\r\z", "")


def paced_replay_ms(lines: DataFrame, start_ms: int, step_ms: int) -> DataFrame:
    """Add ``produced_ms`` as a replay at ``step_ms`` per line from ``start_ms``.

    Lines are numbered in (file_name, line_no) order; the numbering
    runs over blocks of a file's lines, so no single task sees them all.
    """
    block = F.struct(F.col("file_name"), floor_div(F.col("line_no"), LINE_BLOCK))
    numbered = ordered.number_rows(lines, ["file_name", "line_no"], block, "_n")
    produced = F.lit(start_ms) + F.lit(step_ms) * (F.col("_n") - 1)
    return numbered.withColumn("produced_ms", produced.cast("long")).drop("_n")


def trip_file_records(stamped_lines: DataFrame) -> DataFrame:
    """Records of stamped lines: constant key, value = line + ',' + produced_ms."""
    value = F.concat(without_carriage_return(F.col("line")), F.lit(","), F.col("produced_ms").cast("string"))
    return stamped_lines.select("file_name", "line_no", F.lit(RECORD_KEY).alias("record_key"),
                                value.alias("value"), "produced_ms")


def trip_file_ingest(lines: DataFrame, clock: Column | None = None, start_ms: int | None = None,
                     step_ms: int = 10) -> DataFrame:
    """One record per input line, stamped by ``clock`` or by a paced replay from ``start_ms``."""
    if clock is not None:
        stamped = lines.withColumn("produced_ms", clock.cast("long"))
    elif start_ms is not None:
        stamped = paced_replay_ms(lines, start_ms, step_ms)
    else:
        stamped = lines.withColumn("produced_ms", F.unix_millis(F.current_timestamp()))
    return trip_file_records(stamped)
