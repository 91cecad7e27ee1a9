"""Laws that hold for any input: window totals, route totals, repartitioning, pack/unpack."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter.operators import results, routes, trips, windows
from helpers import TRIP_SCHEMA, record, trip_line

ZONE = st.one_of(st.integers(0, 270).map(str), st.sampled_from(["07", " 12", "", "NV", "x1"]))
AMOUNT = st.one_of(st.decimals(-50, 500, places=2).map(str), st.sampled_from(["", "n/a", "NaN"]))
TRIP = st.tuples(st.integers(0, 40_000), ZONE, ZONE, AMOUNT, st.booleans())

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _records(spark, rows):
    recs = [record(i, ms, trip_line(p, d, a) if full else "1,2,3", partition=i % 3)
            for i, (ms, p, d, a, full) in enumerate(rows)]
    # Every fifth record is delivered twice.
    recs += [recs[i] for i in range(0, len(recs), 5)]
    return spark.createDataFrame(recs, TRIP_SCHEMA)


@SLOW
@given(st.lists(TRIP, min_size=1, max_size=60))
def test_window_laws(spark, rows):
    parsed = trips.trip_parse(_records(spark, rows))
    distinct = parsed.count()
    amounts = parsed.agg(F.sum("total_amount")).first()[0] or Decimal(0)
    counts = windows.window_counts(parsed, "event_time")
    sums = windows.window_sums(parsed, "event_time", "total_amount")
    assert counts.agg(F.sum("records")).first()[0] == 10 * distinct
    assert (sums.agg(F.sum("turnover")).first()[0] or 0) == 10 * amounts
    assert counts.count() == sums.count()
    updates = windows.window_updates(parsed, "event_time")
    last = {r[0]: r[1] for r in updates.groupBy("window_start").agg(F.max_by("records", "emit_ms")).collect()}
    assert last == {r["window_start"]: r["records"] for r in counts.collect()}


@SLOW
@given(st.lists(TRIP, min_size=1, max_size=60))
def test_route_laws_and_repartition(spark, rows):
    recs = _records(spark, rows)
    valid = trips.valid_routes(trips.trip_parse(recs))
    counts = routes.route_counts(valid)
    assert (counts.agg(F.sum("trips")).first()[0] or 0) == valid.count()
    moved = routes.route_counts(trips.valid_routes(trips.trip_parse(recs.repartition(5))))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, moved.collect()))
    top = routes.top_routes(counts, 3)
    board = routes.leaderboard_pack(top, 3).first()["board"]
    packed = spark.createDataFrame([(0, 0, board)], "topic_partition int, topic_offset long, value string")
    unpacked = sorted((r["rank"], r["pickup_id"], r["dropoff_id"], r["trips"])
                      for r in results.unpack_boards(packed).collect())
    assert unpacked == sorted(tuple(r) for r in top.collect())
