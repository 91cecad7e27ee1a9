"""Hopping windows, running updates and gauges on the golden trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cabmeter.operators import gauges, trips, windows
from helpers import T0_MS, TRIP_SCHEMA, golden_records, ts


def _golden(spark):
    return trips.trip_parse(spark.createDataFrame(golden_records(), TRIP_SCHEMA))


def _by_second(df, col):
    rows = df.select(((F.unix_millis("window_start") - T0_MS) / 1000).cast("int").alias("s"), col).collect()
    return {r["s"]: r[col] for r in rows}


def test_window_counts_and_sums(spark):
    parsed = _golden(spark)
    counts = _by_second(windows.window_counts(parsed, "event_time"), "records")
    sums = _by_second(windows.window_sums(parsed, "event_time", "total_amount"), "turnover")
    assert sorted(counts) == list(range(-9, 13))
    expected = {-9: (2, "68.30"), -8: (3, "76.10"), -7: (4, "84.40"), -6: (4, "84.40"), -1: (5, "91.35"),
                0: (6, "100.70"), 1: (6, "49.65"), 2: (6, "61.85"), 3: (6, "49.25"), 9: (5, "42.30"),
                10: (4, "32.95"), 11: (2, "15.70"), 12: (1, "-4.30")}
    for s, (n, total) in expected.items():
        assert counts[s] == n
        assert sums[s] == Decimal(total)
    assert sum(counts.values()) == 10 * 10


def test_window_sums_skip_unparsed_amounts(spark):
    from helpers import record, trip_line

    recs = [record(0, 100, trip_line(1, 2, "10.00")), record(1, 200, trip_line(1, 2, "abc")),
            record(2, 300, trip_line(1, 2, "5.00")), record(3, 20000, trip_line(1, 2, "n/a"))]
    parsed = trips.trip_parse(spark.createDataFrame(recs, TRIP_SCHEMA))
    sums = _by_second(windows.window_sums(parsed, "event_time", "total_amount"), "turnover")
    assert sums[0] == Decimal("15.00")
    assert sums[20] == Decimal("0.00")


def test_updates_end_at_window_counts_and_gauges(spark):
    parsed = _golden(spark)
    updates = windows.window_updates(parsed, "event_time")
    assert updates.count() == 100
    last = updates.groupBy("window_start").agg(F.max_by("records", "emit_ms").alias("r"))
    final = {r[0]: r[1] for r in last.collect()}
    counts = {r[0]: r[2] for r in windows.window_counts(parsed, "event_time").collect()}
    assert final == counts
    gauge = gauges.update_gauge(updates, "records", "throughput")
    per_emit = gauge.groupBy("emit_ms").agg(F.max_by("throughput", "window_start").alias("g"))
    got = {r["emit_ms"] - T0_MS: r["g"] for r in per_emit.collect()}
    assert [got[t] for t in (500, 1000, 1500, 3000, 4500, 10000, 10500, 11000, 11500, 12500)] == \
        [1, 2, 3, 4, 5, 6, 5, 6, 6, 6]


def test_turnover_gauge_floor(spark):
    updates = spark.createDataFrame([(1000, 0, Decimal("-4.30"))], "emit_ms long, ws long, v decimal(22,2)") \
        .withColumn("window_start", F.timestamp_seconds("ws"))
    out = gauges.update_gauge(updates, "v", "g", floor=F.lit(0).cast("decimal(22,2)")).first()
    assert out["g"] == Decimal("0.00")


def test_busy_periods_touch_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(windows, "RUN_PANES", 7)
    seconds = [3, 4, 13, 14, 40, 49, 60, 80, 80]
    df = spark.createDataFrame([(1, ts(1000 * s)) for s in seconds], "zone int, at timestamp")
    found = windows.busy_periods(df, "at", ("zone",), 2).orderBy("period_start").collect()
    got = [((r["period_start"] - ts(0)).total_seconds(), (r["period_end"] - ts(0)).total_seconds(), r["peak"], r["rows"]) for r in found]
    assert got == [(-5, 23, 2, 4), (40, 50, 2, 2), (71, 90, 2, 2)]
