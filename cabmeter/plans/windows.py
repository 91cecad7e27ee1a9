"""Window jobs: throughput, turnover and pickup demand per hopping 10 s window,
their running updates at 500 ms commits, the dashboard gauges and report ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.clock import truncate_ts
from cabmeter.functions.payloads import throughput_payload, turnover_payload
from cabmeter.operators import gauges, ordered, trips, windows
from cabmeter.operators import records as rec
from cabmeter.operators.lookup import with_zone_name, zone_names
from cabmeter.schema import AMOUNT_SUM
from cabmeter.sources import tables

REPORT_EVERY_MS = 2000


def distinct_record_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, record_ts) per distinct trip record, damaged ones included."""
    recs = tables.trip_records(spark, tables_dir).select("topic_partition", "topic_offset", "record_ts")
    return rec.distinct_records(recs)


def distinct_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, event_time, total_amount) per distinct trip record."""
    parsed = trips.parse_trips(tables.trip_records(spark, tables_dir))
    return rec.distinct_records(parsed.select("topic_partition", "topic_offset", "event_time", "total_amount"))


def throughput_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per 10 s window hopping by 1 s, by record time, parsed or not."""
    return windows.window_counts(distinct_record_times(spark, tables_dir), "record_ts")


def turnover_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of parsed trip totals per hopping window; unparseable totals are skipped."""
    return windows.window_sums(distinct_amounts(spark, tables_dir), "event_time", "total_amount")


def pickup_demand_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per known pickup zone per hopping window."""
    pickups = trips.distinct_known_pickups(tables.trip_records(spark, tables_dir))
    counts = windows.window_counts(pickups, "event_time", by=("pickup_id",), out="trips")
    return counts.select("pickup_id", "window_start", "window_end", "trips")


def window_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each window after each 500 ms commit that emits its records."""
    return windows.window_updates(distinct_record_times(spark, tables_dir), "record_ts")


def turnover_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue of each window after each 500 ms commit that emits its records."""
    return windows.window_updates(distinct_amounts(spark, tables_dir), "event_time",
                                  measure="total_amount", out="turnover_sum")


def throughput_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window update with the gauge: max of it and the 10 updates before it, at least 0."""
    return gauges.update_gauge(window_updates(spark, tables_dir), "records", "throughput")


def turnover_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revenue update with the gauge: max of the last 11 running sums, at least 0.00."""
    return gauges.update_gauge(turnover_updates(spark, tables_dir), "turnover_sum", "turnover",
                               floor=F.lit(0).cast(AMOUNT_SUM))


def latest_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The throughput gauge downsampled to 2 s report ticks, gaps repeating the last value."""
    return ordered.latest_per_tick(throughput_gauge(spark, tables_dir), F.col("emit_ms"),
                                   ["emit_ms", "window_start"], ["throughput"], REPORT_EVERY_MS)


def throughput_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2 s tick, the dashboard throughput and its JSON payload."""
    ticks = latest_per_tick(spark, tables_dir)
    return ticks.withColumn("payload", throughput_payload(F.col("throughput")))


def turnover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2 s tick, the dashboard revenue gauge and its JSON payload."""
    ticks = ordered.latest_per_tick(turnover_gauge(spark, tables_dir), F.col("emit_ms"),
                                    ["emit_ms", "window_start"], ["turnover"], REPORT_EVERY_MS)
    return ticks.withColumn("payload", turnover_payload(F.col("turnover")))


def pickup_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per zone and window in its own typed output, with the topic's text key and value."""
    demand = pickup_demand_windows(spark, tables_dir)
    return demand.select("pickup_id", "window_start", "window_end", "trips",
                         F.col("pickup_id").cast("string").alias("record_key"),
                         F.col("trips").cast("string").alias("value"))


def busiest_pickup_zones_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every window, the three known pickup zones with the most pickups."""
    demand = pickup_demand_windows(spark, tables_dir)
    # A window holds at most one row per zone, so each partition is bounded.
    w = Window.partitionBy("window_start").orderBy(F.col("trips").desc(), F.col("pickup_id"))
    return (demand.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= 3)
            .select("window_start", "rank", "pickup_id", "trips"))


def pickup_demand_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: peak window demand, its first window, active windows, pickups, name."""
    demand = pickup_demand_windows(spark, tables_dir)
    per_zone = demand.groupBy("pickup_id").agg(
        F.max("trips").alias("peak_trips"),
        F.min_by("window_start", F.struct(-F.col("trips"), F.col("window_start"))).alias("peak_window_start"),
        F.count(F.lit(1)).alias("windows"),
        # Each pickup lies in exactly ten windows.
        (F.sum("trips") / 10).cast("long").alias("total_pickups"))
    named = with_zone_name(per_zone, zone_names(tables.zones(spark, tables_dir)), "pickup_id", "zone")
    return named.select("pickup_id", "zone", "peak_trips", "peak_window_start", "windows", "total_pickups")


def high_demand_periods(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """The periods in which a zone had at least ``threshold`` pickups in every 10 s window that makes them up."""
    pickups = trips.distinct_known_pickups(tables.trip_records(spark, tables_dir))
    periods = windows.busy_periods(pickups, "event_time", ("pickup_id",), threshold)
    named = with_zone_name(periods, zone_names(tables.zones(spark, tables_dir)), "pickup_id", "zone")
    return named.select("pickup_id", "period_start", "period_end", "zone",
                        F.col("peak").alias("peak_trips"), F.col("rows").alias("pickups"))


def active_zones_per_window_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct known pickup zones per hopping window, from mergeable sketches.

    One HLL sketch per 1 s pane is unioned over the ten panes of each window,
    so the expansion scales with time, not records.
    """
    pickups = trips.distinct_known_pickups(tables.trip_records(spark, tables_dir))
    panes = (pickups.groupBy(windows.pane_of(F.col("event_time")).alias("pane"))
             .agg(F.hll_sketch_agg("pickup_id", 12).alias("_sk")))
    expanded = panes.withColumn("_w", F.explode(F.sequence(F.col("pane") - 9, F.col("pane"))))
    return (expanded.groupBy(F.timestamp_seconds(F.col("_w")).alias("window_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias("zones")))


def window_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of records per non-empty window."""
    qs = [0.5, 0.9, 0.99, 0.999]
    counts = throughput_windows(spark, tables_dir)
    est = counts.agg(F.percentile_approx("records", qs, 10000).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "records")) \
        .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
                F.col("records").cast("long"))


def zone_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time and known pickup zone: trips, revenue, refunds and the zone name.

    Revenue sums the parsed totals (refunds included, unparsed totals skipped);
    refunds counts trips with a negative total. Each distinct record counts once.
    """
    pickups = trips.distinct_known_pickups(tables.trip_records(spark, tables_dir))
    hourly = pickups.groupBy(truncate_ts(F.col("event_time"), 3600).alias("hour_start"), "pickup_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT_SUM).alias("revenue"),
        F.count(F.when(F.col("total_amount") < 0, F.lit(1))).alias("refunds"))
    named = with_zone_name(hourly, zone_names(tables.zones(spark, tables_dir)), "pickup_id", "zone")
    return named.select("hour_start", "pickup_id", "zone", "trips", "revenue", "refunds")
