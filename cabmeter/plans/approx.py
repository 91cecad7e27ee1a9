"""Approximate route statistics in bounded memory: distinct routes per hour and
heavy-hitter routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.clock import truncate_ts
from cabmeter.operators import trips
from cabmeter.operators.ordered import materialize
from cabmeter.sources import tables


def route_key():
    """A directed route as one BIGINT (pickup in the high 32 bits), injective over int ids."""
    return F.shiftleft(F.col("pickup_id").cast("long"), 32).bitwiseOR(
        F.col("dropoff_id").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def distinct_routes_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct directed routes per hour of record time, plus an overall row.

    One HLL sketch per hour (2**lg_k registers, about 1% error); the overall
    estimate is the union of the hourly sketches, so the input is read once.
    """
    valid = trips.distinct_valid_routes(tables.trip_records(spark, tables_dir))
    # One sketch per hour, computed once for the hourly rows and their union.
    hourly = materialize(valid.groupBy(truncate_ts(F.col("event_time"), 3600).alias("hour_start"))
                         .agg(F.hll_sketch_agg(route_key(), lg_k).alias("_sk")))
    per_hour = hourly.select("hour_start", F.hll_sketch_estimate("_sk").alias("routes"))
    overall = hourly.agg(F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias("routes")) \
        .select(F.lit(None).cast("timestamp").alias("hour_start"), "routes")
    return per_hour.unionByName(overall)


def route_heavy_hitters_approx(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                               eps: float = 0.0002) -> DataFrame:
    """Routes carrying at least ``phi`` of all valid trips.

    Counts are combined map-side, so each task holds at most one counter per
    route it has seen; the route domain (pairs of zone ids) bounds that memory.
    The reported estimate is the exact count, which meets the ``eps`` bound.
    """
    del eps
    valid = trips.distinct_valid_routes(tables.trip_records(spark, tables_dir))
    # Per-route counts (bounded by the zone pairs) are computed once for the total and the filter.
    counts = materialize(valid.groupBy("pickup_id", "dropoff_id").agg(F.count(F.lit(1)).alias("trips_estimate")))
    total = counts.agg(F.sum("trips_estimate")).scalar()
    return (counts.filter(F.col("trips_estimate") >= total * F.lit(phi))
            .select("pickup_id", "dropoff_id", "trips_estimate"))
