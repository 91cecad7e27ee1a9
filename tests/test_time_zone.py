"""Time buckets are epoch-aligned: results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabmeter.plans import quality, routes, windows


def _snapshot(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_results_identical_across_session_time_zones(spark, sf_small):
    jobs = (windows.throughput_windows, routes.top_routes_per_hour, windows.zone_hourly_summary,
            quality.ingest_quality_by_hour)
    original = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        # Kolkata's half-hour offset would shift any hour bucket taken in local time.
        for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [_snapshot(job(spark, sf_small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results["UTC"] == results["Asia/Kolkata"] == results["America/New_York"]
