"""The trip history: raw trip files as a typed table, and the reports planned from it.

Reports count equal trips each and read all times as UTC, whatever the
session's time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions import fields
from cabmeter.functions.clock import floor_to
from cabmeter.operators.lookup import with_zone_name, zone_names
from cabmeter.operators.ordered import materialize
from cabmeter.operators.routes import ROUTE, route_labels
from cabmeter.operators.trips import known_pickups, valid_routes
from cabmeter.schema import AMOUNT_SUM, TRIP_FILE_LINES
from cabmeter.session import checkpoint_root
from cabmeter.sinks import write_records
from cabmeter.sources import tables
from cabmeter.sources.files import without_carriage_return


def time_text(text: Column) -> Column:
    """A time such as ``2024-01-31 23:59:59`` in UTC, blanks around it dropped; null if it is none."""
    return F.try_to_timestamp(F.concat(F.trim(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


# The fields of a trip line in order, with the function that reads each.
TRIP_FIELDS = {
    "vendor_id": fields.int_text, "pickup_time": time_text, "dropoff_time": time_text, "passenger_count": fields.int_text,
    "trip_distance": fields.amount_text, "rate_code": fields.int_text, "store_and_fwd_flag": lambda text: text,
    "pickup_id": fields.int_text, "dropoff_id": fields.int_text, "payment_type": fields.int_text,
    "fare_amount": fields.amount_text, "extra": fields.amount_text, "mta_tax": fields.amount_text,
    "tip_amount": fields.amount_text, "tolls_amount": fields.amount_text, "improvement_surcharge": fields.amount_text,
    "total_amount": fields.amount_text,
}


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line of the trip files with its fields typed, and ``problem``: null for a trip, else why it is none.

    A trip has all 17 fields and a pickup time. Further fields are ignored, and
    other fields that can't be read are null.
    """
    parts = F.col("_parts")
    split = lines.withColumn("_parts", fields.split_fields(without_carriage_return(F.col("line"))))
    typed = split.select("file_name", "line_no", "line", F.size(parts).alias("_fields"),
                         *[read(F.get(parts, i)).alias(name) for i, (name, read) in enumerate(TRIP_FIELDS.items())])
    problem = (F.when(F.col("_fields") < len(TRIP_FIELDS), F.lit("too few fields"))
               .when(F.col("pickup_time").isNull(), F.lit("no pickup time")))
    return typed.withColumn("problem", problem).drop("_fields")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trips, read from the raw lines without a written table between."""
    return typed_lines(tables.trip_file_lines(spark, tables_dir)).filter("problem is null").drop("line", "problem")


def write_history(lines: DataFrame, path: str) -> None:
    """Write typed trips and set-aside lines to the new folder ``path``, in one pass over ``lines``."""
    trip = F.col("problem").isNull()
    typed = typed_lines(lines).withColumn("line", F.when(~trip, F.col("line")))
    write_records(typed.withColumn("part", F.when(trip, "trips").otherwise("set_aside")), path, "part")


def _written(spark: SparkSession, path: str, part: str) -> DataFrame:
    lines = spark.createDataFrame([], TRIP_FILE_LINES)
    schema = typed_lines(lines).withColumn("part", F.lit("")).schema
    return spark.read.schema(schema).parquet(path).filter(F.col("part") == part)


def written_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip table below a folder that ``write_history`` wrote."""
    return _written(spark, path, "trips").select("file_name", "line_no", *TRIP_FIELDS)


def set_aside_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that are no trips, each with its text and the reason."""
    return _written(spark, path, "set_aside").select("file_name", "line_no", "line", "problem")


def trip_history_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw trip files into a typed table and a quarantine, and return the typed trips.

    ``out_dir`` must be a new folder; by default each call takes one of its own.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/trip_history-{uuid.uuid4().hex[:12]}"
    write_history(tables.trip_file_lines(spark, tables_dir), out_dir)
    return written_trips(spark, out_dir)


def exact_quantiles(counts: DataFrame, by: tuple[str, ...], value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Per ``by`` group, ``trips`` and for each share (as a fraction) the smallest value not exceeded by it.

    ``counts`` holds ``trips`` per group and distinct ``value``, so a group in a
    task is as large as its number of different values, not of its rows.
    """
    group = Window.partitionBy(*by)
    ranked = (counts.withColumn("_upto", F.sum("trips").over(group.orderBy(value)))
              .withColumn("_all", F.sum("trips").over(group)))
    reached = [F.min(F.when(F.col("_upto") * below >= F.col("_all") * above, F.col(value))).alias(name)
               for name, (above, below) in shares.items()]
    return ranked.groupBy(*by).agg(F.sum("trips").alias("trips"), *reached)


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route, its trips with their usual and slow travel time in seconds, and its label."""
    seconds = F.unix_seconds("dropoff_time") - F.unix_seconds("pickup_time")
    timed = valid_routes(trips(spark, tables_dir)).withColumn("seconds", seconds).filter("seconds >= 0")
    counts = timed.groupBy(*ROUTE, "seconds").agg(F.count("*").alias("trips"))
    found = exact_quantiles(counts, ROUTE, "seconds", {"median_s": (1, 2), "p90_s": (9, 10)})
    return route_labels(found, tables.zones(spark, tables_dir)).select(*ROUTE, "route", "trips", "median_s", "p90_s")


def day_of(time: Column) -> Column:
    """The UTC date of a time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _amount(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(AMOUNT_SUM)


def pickup_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups and revenue per zone, weekday (1 is Monday) and hour, with the trips on a usual such day."""
    second = F.unix_seconds("pickup_time")
    hourly = trips(spark, tables_dir).groupBy(
        day_of(F.col("pickup_time")).alias("day"), F.floor(F.pmod(second, F.lit(86400)) / 3600).cast("int").alias("hour"),
        "pickup_id").agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    # Hours of days and zones, however many trips they hold.
    hourly = materialize(hourly.withColumn("weekday", F.weekday("day") + 1))
    days = hourly.groupBy("weekday").agg(F.count_distinct("day").alias("days"))
    zones = known_pickups(hourly).groupBy("pickup_id", "weekday", "hour").agg(
        F.sum("trips").alias("trips"), _amount(F.sum("revenue")).alias("revenue"))
    named = with_zone_name(zones.join(F.broadcast(days), "weekday"), zone_names(tables.zones(spark, tables_dir)), "pickup_id", "zone")
    return named.select("pickup_id", "weekday", "hour", "zone", "trips", "revenue",
                        (F.col("trips") / F.col("days")).alias("trips_per_day"))


def daily_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the trips brought in per day and payment type, per day and in all, and what the parts leave unexplained."""
    sums = {"fares": ["fare_amount"], "tips": ["tip_amount"], "tolls": ["tolls_amount"],
            "charges": ["extra", "mta_tax", "improvement_surcharge"], "total": ["total_amount"]}
    booked = trips(spark, tables_dir).groupBy(day_of(F.col("pickup_time")).alias("day"), "payment_type").agg(
        F.count("*").alias("trips"), F.count(F.when(F.col("total_amount") < 0, 1)).alias("refunds"),
        *[sum((_amount(F.sum(c)) for c in columns), F.lit(0)).cast(AMOUNT_SUM).alias(name) for name, columns in sums.items()])
    scopes = booked.groupingSets([["day", "payment_type"], ["day"], []], "day", "payment_type").agg(
        F.grouping_id().alias("level"), *[F.sum(c).alias(c) for c in ("trips", "refunds")],
        *[F.sum(c).cast(AMOUNT_SUM).alias(c) for c in sums])
    scope = F.when(F.col("level") == 0, "payment").when(F.col("level") == 1, "day").otherwise("all")
    rest = F.col("total") - F.col("fares") - F.col("tips") - F.col("tolls") - F.col("charges")
    return scopes.select(scope.alias("scope"), "day", "payment_type", "trips", "refunds", *sums,
                         rest.cast(AMOUNT_SUM).alias("unexplained"))


def taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour, and how many more taxis came than left since the start."""
    ends = F.array(F.struct(F.col("pickup_id").alias("location_id"), F.col("pickup_time").alias("time"), F.lit(0).alias("arrived")),
                   F.struct(F.col("dropoff_id").alias("location_id"), F.col("dropoff_time").alias("time"), F.lit(1).alias("arrived")))
    known = trips(spark, tables_dir).select(F.inline(ends)).filter(
        (F.col("location_id") < fields.UNKNOWN_ZONE_FROM) & F.col("time").isNotNull())
    hourly = known.groupBy("location_id", F.timestamp_seconds(floor_to(F.unix_seconds("time"), 3600)).alias("hour_start")).agg(
        F.sum(1 - F.col("arrived")).alias("departures"), F.sum("arrived").alias("arrivals"))
    # A zone has at most one row an hour.
    so_far = Window.partitionBy("location_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balanced = hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
    named = with_zone_name(balanced, zone_names(tables.zones(spark, tables_dir)), "location_id", "zone")
    return named.select("location_id", "hour_start", "zone", "departures", "arrivals", "balance")
