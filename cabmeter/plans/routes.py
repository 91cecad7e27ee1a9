"""Route jobs: parsed trips, route counts, the top-three board and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.clock import truncate_ts
from cabmeter.operators import records as rec
from cabmeter.operators import reports, routes, trips
from cabmeter.sources import tables


def trip_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips (zone ids, total, ingest stamp, record time), one per distinct record."""
    return trips.trip_parse(tables.trip_records(spark, tables_dir))


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip topic with repeated deliveries removed, and how often each was delivered."""
    return rec.distinct_with_deliveries(tables.trip_records(spark, tables_dir))


def known_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup zone is known (id below the unknown zones), the demand input."""
    return trips.distinct_known_pickups(tables.trip_records(spark, tables_dir))


def valid_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between two different known zones, the route-count input."""
    return trips.distinct_valid_routes(tables.trip_records(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per directed route between two different known zones."""
    return routes.route_counts(trips.distinct_valid_routes(tables.trip_records(spark, tables_dir)))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most driven directed routes, exact, ties by pickup then drop-off id."""
    return routes.top_routes(route_counts(spark, tables_dir), k=3)


def route_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted route with its pickup and drop-off zone names and label."""
    return routes.route_labels(route_counts(spark, tables_dir), tables.zones(spark, tables_dir))


def labelled_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = routes.top_routes(route_counts(spark, tables_dir), k=3)
    return routes.route_labels(top, tables.zones(spark, tables_dir))


def top_routes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the labelled top-three board as one dashboard row with its JSON payload.

    No row is reported until three routes exist.
    """
    report = reports.leaderboard_report(labelled_top_routes(spark, tables_dir), k=3)
    return reports.with_board_payload(report)


def leaderboard_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-three board in the topic's packed text form ``p,d,n;p,d,n;p,d,n;``."""
    return routes.leaderboard_pack(top_routes(spark, tables_dir), k=3)


def top_routes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three routes per hour of record time, labelled, with the hour's packed board."""
    valid = trips.distinct_valid_routes(tables.trip_records(spark, tables_dir))
    hourly = valid.withColumn("hour_start", truncate_ts(F.col("event_time"), 3600))
    counts = routes.route_counts(hourly, by=("hour_start",))
    top = routes.with_board(routes.top_routes_by(counts, ["hour_start"], k=3), ["hour_start"], k=3)
    labelled = routes.route_labels(top, tables.zones(spark, tables_dir))
    return labelled.select("hour_start", "rank", "pickup_id", "dropoff_id", "trips", "route", "board")


def top_routes_report_per_tick(spark: SparkSession, tables_dir: str, ticks: DataFrame) -> DataFrame:
    """The flagship report row as of each tick in ``ticks`` (``tick_end``), over the trips before it.

    Ticks with fewer than three routes so far give no row.
    """
    tick_ms = ticks.select(F.unix_millis(F.col("tick_end")).alias("tick_ms"))
    valid = trips.distinct_valid_routes(tables.trip_records(spark, tables_dir))
    boards = routes.top_routes_per_tick(valid, tick_ms)
    labelled = routes.route_labels(boards, tables.zones(spark, tables_dir))
    wide = reports.leaderboard_report(labelled, k=3, by=["tick_ms"])
    return (reports.with_board_payload(wide)
            .select(F.timestamp_millis(F.col("tick_ms")).alias("tick_end"), *wide.columns[1:], "payload"))
