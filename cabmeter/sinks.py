"""Writers for result records.

Spark's file commit protocol makes each write of a folder atomic and marks it
with ``_SUCCESS``. A folder that the caller names must be new: a second write
fails, as it could only lose the new rows or the old ones. Streaming jobs name a
folder for each batch (``write_once``), whose replay brings the same rows again:
a complete write is kept, and one that an earlier attempt left incomplete is
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONSTANT_KEY = "dummy"


def as_string_records(df: DataFrame, value: Column, keep: list[str], key: Column | None = None) -> DataFrame:
    """Records ``(record_key, value)`` as text, plus the ``keep`` columns (e.g. window bounds)."""
    key = F.lit(CONSTANT_KEY) if key is None else key
    return df.select(*keep, key.cast("string").alias("record_key"), value.cast("string").alias("value"))


def spread_partitions(df: DataFrame, n: int, id_col: Column | None = None) -> DataFrame:
    """Add ``partition`` in [0, n): ``pmod(id, n)`` of a stable id, else a random spread."""
    part = F.pmod(id_col, F.lit(n)) if id_col is not None else F.floor(F.rand() * n)
    return df.withColumn("partition", part.cast("int"))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a complete write (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def write_once(df: DataFrame, path: str) -> bool:
    """Write one batch's rows to the folder named for that batch; True if written now."""
    if is_committed(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def write_records(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write records to the new folder ``path``, one sub-folder per output partition if given."""
    writer = df.write.partitionBy(partition_col) if partition_col else df.write
    writer.mode("errorifexists").parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``record_key``/``value`` (and ``partition`` if present) to a Kafka topic.

    Needs the Spark Kafka connector on the classpath.
    """
    cols = [F.col("record_key").alias("key"), F.col("value")]
    if "partition" in df.columns:
        cols.append(F.col("partition"))
    (df.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
