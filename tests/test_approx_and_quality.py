"""Approximate statistics stay within their error bounds; quality reports on built rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cabmeter.operators import quality
from cabmeter.plans import approx, results, windows
from cabmeter.plans import routes as route_jobs
from helpers import TRIP_SCHEMA, record, trip_line


def test_distinct_routes_within_five_percent(spark, sf_mid):
    est = {r["hour_start"]: r["routes"] for r in approx.distinct_routes_approx(spark, sf_mid).collect()}
    valid = route_jobs.valid_routes(spark, sf_mid)
    hourly = valid.groupBy(F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count_distinct("pickup_id", "dropoff_id").alias("n"))
    exact = {r["h"]: r["n"] for r in hourly.collect()}
    exact[None] = valid.select("pickup_id", "dropoff_id").distinct().count()
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_active_zones_within_five_percent(spark, sf_small):
    est = {r["window_start"]: r["zones"] for r in windows.active_zones_per_window_approx(spark, sf_small).collect()}
    demand = windows.pickup_demand_windows(spark, sf_small)
    exact = {r[0]: r[1] for r in demand.groupBy("window_start").count().collect()}
    assert set(est) == set(exact)
    assert all(est[k] > 0 and abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_heavy_hitters_bounds(spark, sf_mid):
    counts = {(r[0], r[1]): r[2] for r in route_jobs.route_counts(spark, sf_mid).collect()}
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in approx.route_heavy_hitters_approx(spark, sf_mid).collect()}
    for route, c in counts.items():
        if c >= 0.001 * n:
            assert route in got
        if c < (0.001 - 0.0002) * n:
            assert route not in got
    for route, est in got.items():
        assert counts[route] <= est <= counts[route] + 0.0002 * n


def test_quantiles_rank_error(spark, sf_mid):
    qs = {r["q"]: r["records"] for r in windows.window_count_quantiles_approx(spark, sf_mid).collect()}
    values = sorted(r[0] for r in windows.throughput_windows(spark, sf_mid).select("records").collect())
    n = len(values)
    for q, v in qs.items():
        lo, hi = int((q - 0.005) * n), int((q + 0.005) * n) + 1
        assert v in values[max(0, lo - 1): min(n, hi)]
    lat = {r["q"]: r for r in results.latency_quantiles_approx(spark, sf_mid).collect()}
    piped = results.piped_latency_records(spark, sf_mid).collect()
    for col in ("latency_processed", "latency_consumed"):
        vals = sorted(r[col] for r in piped)
        m = len(vals)
        for q, row in lat.items():
            lo, hi = int((q - 0.01) * m), int((q + 0.01) * m) + 1
            assert row[col] in vals[max(0, lo - 1): min(m, hi)]


def test_reject_reasons(spark):
    rows = [record(0, 0, trip_line(1, 2, "3.00"), stamp=False), record(1, 0, "1,2,3"),
            record(2, 0, trip_line("x", 2, "3.00")), record(3, 0, trip_line(1, "", "3.00")),
            record(4, 0, trip_line(1, 2, "n/a")), record(5, 0, trip_line(264, 265, "1.00")),
            record(6, 0, None)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in df.select("topic_offset", quality.reject_reason(F.col("value")),
                                                  quality.field_count(F.col("value"))).collect()}
    assert got == {0: ("no_stamp", 17), 1: ("too_few_fields", 4), 2: ("bad_pickup", 18), 3: ("bad_dropoff", 18),
                   4: ("bad_amount", 18), 5: (None, 18), 6: ("no_stamp", None)}


def test_data_root_has_tables():
    from conftest import data_root

    assert os.path.exists(os.path.join(data_root(), "sf0.001", "trip_records.parquet"))
