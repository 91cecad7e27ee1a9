"""Topic readers: a Kafka topic, or the record table a topic was dumped to.

Both give the same columns, so every operator runs unchanged on either:
``topic, topic_partition, topic_offset, record_key, value, record_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.sources.tables import read_table_stream


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: str, stream: bool = True,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Records of Kafka topics with string key and value (needs the Spark Kafka connector).

    ``topics`` is a comma-separated subscription. As a stream, offsets are kept
    in the consuming query's checkpoint; as a batch, all retained records are read.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics))
    if not stream:
        reader = reader.option("startingOffsets", "earliest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                      F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("record_ts"))


def result_topic_stream(spark: SparkSession, path: str, topic: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One result topic from a folder of result-record files, as a stream."""
    stream = read_table_stream(spark, path, "result_records", max_files_per_trigger)
    return (stream.filter(F.col("topic") == F.lit(topic))
            .select("topic_partition", "topic_offset", "record_key", "value", F.col("record_ts").alias("event_time")))
