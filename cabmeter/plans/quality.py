"""Data-quality jobs: quarantine of damaged records, late arrivals, hourly
ingest profile, trips pointing at missing zones, and the zone table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.functions.clock import truncate_ts
from cabmeter.operators import quality, trips
from cabmeter.operators import records as rec
from cabmeter.operators.lookup import checked_broadcast
from cabmeter.sources import tables


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record that cannot yield a complete trip, with the reason."""
    recs = tables.trip_records(spark, tables_dir)
    flagged = (recs.select("topic_partition", "topic_offset",
                           quality.reject_reason(F.col("value")).alias("reason"),
                           quality.field_count(F.col("value")).cast("int").alias("field_count"), "value")
               .filter(F.col("reason").isNotNull()))
    return rec.distinct_records(flagged)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose time lies behind an earlier offset of their partition, and by how much."""
    recs = rec.distinct_records(tables.trip_records(spark, tables_dir)
                                .select("topic_partition", "topic_offset", "record_ts"))
    return (quality.with_behind_ms(recs).filter(F.col("behind_ms") > 0)
            .select("topic_partition", "topic_offset", "record_ts", "behind_ms"))


def ingest_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time: deliveries, distinct records, repeats, rejects, late and unknown-zone records."""
    recs = tables.trip_records(spark, tables_dir)
    cols = trips.trip_columns(F.col("value"))
    unknown = ((cols["pickup_id"] >= fields.UNKNOWN_ZONE_FROM)
               | (cols["dropoff_id"] >= fields.UNKNOWN_ZONE_FROM))
    per_record = rec.distinct_with_deliveries(recs.select(
        "topic_partition", "topic_offset", "record_ts",
        quality.reject_reason(F.col("value")).isNotNull().alias("rejected"),
        F.coalesce(unknown, F.lit(False)).alias("unknown_zone")))
    timed = quality.with_behind_ms(per_record)
    hour = truncate_ts(F.col("record_ts"), 3600).alias("hour_start")
    return (timed.groupBy(hour).agg(
        F.sum("delivered").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("delivered") - F.count(F.lit(1))).alias("repeats"),
        F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("behind_ms") > 0, F.lit(1))).alias("late"),
        F.count(F.when(F.col("unknown_zone"), F.lit(1))).alias("unknown_zone")))


def orphan_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side and zone id with no zone row: the number of distinct records carrying it."""
    parsed = trips.trip_parse(tables.trip_records(spark, tables_dir))
    sides = parsed.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pickup_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_id").alias("location_id")))).alias("_s")
    ).select("_s.side", "_s.location_id").filter(F.col("location_id").isNotNull())
    known = checked_broadcast(tables.zones(spark, tables_dir).select("location_id"))
    return (sides.join(known, "location_id", "left_anti")
            .groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips")))


def zone_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup, names verbatim, with unknown-zone and shared-name flags."""
    zones = tables.zones(spark, tables_dir)
    # The lookup has a few hundred rows; a window per name is small.
    shared = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    return zones.select("location_id", "borough", "zone", "service_zone",
                        (F.col("location_id") >= fields.UNKNOWN_ZONE_FROM).alias("is_unknown"),
                        shared.alias("name_count"))


def partition_balance_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time and topic partition: distinct records and their share of the hour.

    Shows whether producers spread the constant-key records evenly over the
    topic's partitions; a hot partition slows every consumer of the topic.
    """
    recs = rec.distinct_records(tables.trip_records(spark, tables_dir)
                                .select("topic_partition", "topic_offset", "record_ts"))
    per = (recs.groupBy(truncate_ts(F.col("record_ts"), 3600).alias("hour_start"), "topic_partition")
           .agg(F.count(F.lit(1)).alias("records")))
    # An hour holds one row per topic partition, so the window is small.
    hour_total = F.sum("records").over(Window.partitionBy("hour_start"))
    return per.select("hour_start", "topic_partition", "records",
                      (F.col("records") / hour_total).cast("double").alias("share"))
