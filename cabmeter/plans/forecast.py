"""Forecast of pickups per zone and hour, learnt from the trip history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.operators.lookup import checked_broadcast
from cabmeter.operators.ordered import materialize
from cabmeter.operators.trips import known_pickups
from cabmeter.plans.history import day_of, trips
from cabmeter.session import checkpoint_root
from cabmeter.sinks import write_records

WEEK = 7
SLOT = ["pickup_id", "hour"]


def hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per known pickup zone, UTC date and hour; hours without a trip have no row."""
    hour = F.floor(F.pmod(F.unix_seconds("pickup_time"), F.lit(86400)) / 3600).cast("int")
    return known_pickups(trips(spark, tables_dir)).groupBy(
        "pickup_id", day_of(F.col("pickup_time")).alias("day"), hour.alias("hour")).agg(F.count("*").alias("trips"))


def every_hour(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """Each zone of ``hourly`` with every hour of ``days``, busy or not."""
    zones = hourly.select("pickup_id").distinct()
    return (zones.crossJoin(checked_broadcast(days.select("day").distinct()))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", F.weekday("day")))


def with_trips(hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """``hours`` with the trips that started in each."""
    return hours.join(hourly, ["pickup_id", "day", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("long"))


def weekday_weight(past: DataFrame) -> float:
    """How far a forecast should go from a zone's usual hour to the same hour of its weekday, from 0 to 1.

    Each past day is forecast from all the others; the weight is the one with the least squared error.
    """
    def mean_of_others(*group: str):
        same = Window.partitionBy(*SLOT, *group)
        return F.try_divide(F.sum("trips").over(same) - F.col("trips"), F.count("*").over(same) - 1)

    others = past.select("trips", mean_of_others().alias("usual"), mean_of_others("weekday").alias("on_weekday"))
    step = F.col("on_weekday") - F.col("usual")
    best = others.agg(F.try_divide(F.sum(step * (F.col("trips") - F.col("usual"))), F.sum(step * step))).first()[0]
    return min(1.0, max(0.0, best or 0.0))


def forecast_pickups(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """``(pickup_id, day, hour, forecast)`` for every hour of ``days``, learnt from ``hourly`` alone."""
    past = materialize(with_trips(every_hour(hourly, hourly), hourly))
    weight = weekday_weight(past)
    usual = past.groupBy(*SLOT).agg(F.avg("trips").alias("usual"))
    on_weekday = past.groupBy(*SLOT, "weekday").agg(F.avg("trips").alias("on_weekday"))
    step = F.coalesce(F.col("on_weekday") - F.col("usual"), F.lit(0.0))
    return every_hour(hourly, days).join(usual, SLOT).join(on_weekday, [*SLOT, "weekday"], "left").select(
        "pickup_id", "day", "hour", (F.col("usual") + weight * step).alias("forecast"))


def demand_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the coming week, and return the same forecast of the last week beside what really happened.

    The forecast for the seven days after the last date with a trip is written
    to the new folder ``out_dir``, by default one of its own. The returned test
    learns only from the dates before the last seven with a trip.
    """
    hourly = materialize(hourly_pickups(spark, tables_dir))
    dates = hourly.select("day").distinct()
    tested = dates.orderBy(F.desc("day")).limit(WEEK)
    first, last = tested.agg(F.min("day"), F.max("day")).first()
    coming = hourly.filter(F.col("day") == last).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", WEEK))).alias("day"))
    write_records(forecast_pickups(hourly, coming), out_dir or f"{checkpoint_root(spark)}/forecast-{uuid.uuid4().hex[:12]}")
    forecast = forecast_pickups(hourly.filter(F.col("day") < first), tested)
    return with_trips(forecast, hourly).select("pickup_id", "day", "hour", "trips", "forecast")
