"""Trip parsing, filters, route ranking and the packed board on built rows."""

from __future__ import annotations

from decimal import Decimal

from cabmeter.operators import results, routes, trips
from helpers import TRIP_SCHEMA, golden_records, record, trip_line


def _records(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_parse_damaged_values(spark):
    header = ("vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,rate_code,"
              "store_and_fwd_flag,pu_location_id,do_location_id,payment_type,fare_amount,extra,mta_tax,"
              "tip_amount,tolls_amount,improvement_surcharge,total_amount")
    sixteen = ",".join(trip_line(5, 6, "9.99").split(",")[:16])
    rows = [
        record(0, 0, header), record(1, 0, ""), record(2, 0, "1,2,3,4,5"), record(3, 0, sixteen),
        record(4, 0, trip_line("07", " 7", "NaN")), record(5, 0, trip_line("NV", "", "n/a")),
        record(6, 0, trip_line(0, 264, "12.345")), record(7, 0, None),
        record(8, 0, trip_line(12, 13, "20.00") + ",note: free text"),
        record(8, 0, trip_line(12, 13, "20.00") + ",note: free text"),
    ]
    got = {r["topic_offset"]: r for r in trips.trip_parse(_records(spark, rows)).collect()}
    assert len(got) == 9
    for off in (0, 1, 2):
        assert (got[off]["pickup_id"], got[off]["dropoff_id"], got[off]["total_amount"]) == (None, None, None)
    assert got[0]["produced_ms"] is not None and got[1]["produced_ms"] is not None
    # 16 fields: the stamp is never read as the total.
    assert got[3]["total_amount"] is None and got[3]["produced_ms"] is not None
    assert (got[4]["pickup_id"], got[4]["dropoff_id"], got[4]["total_amount"]) == (7, 7, None)
    assert (got[5]["pickup_id"], got[5]["dropoff_id"]) == (None, None)
    assert got[6]["total_amount"] == Decimal("12.35")
    assert got[7]["produced_ms"] is None and got[7]["pickup_id"] is None
    assert (got[8]["pickup_id"], got[8]["total_amount"]) == (12, Decimal("20.00"))


def test_filters_and_route_counts(spark):
    recs = _records(spark, golden_records() + [golden_records()[2]])
    parsed = trips.trip_parse(recs)
    assert trips.known_pickups(parsed).count() == 9
    valid = trips.valid_routes(parsed)
    assert valid.count() == 7
    counts = {(r[0], r[1]): r[2] for r in routes.route_counts(valid).collect()}
    assert counts == {(161, 237): 1, (132, 230): 1, (236, 237): 3, (237, 236): 2}
    # Direction matters and the sum equals the valid rows.
    assert sum(counts.values()) == 7


def test_top_routes_ties_and_pack(spark):
    parsed = trips.trip_parse(_records(spark, golden_records()))
    top = routes.top_routes(routes.route_counts(trips.valid_routes(parsed)), 3)
    rows = [tuple(r) for r in top.orderBy("rank").collect()]
    assert rows == [(1, 236, 237, 3), (2, 237, 236, 2), (3, 132, 230, 1)]
    board = routes.leaderboard_pack(top, 3).first()["board"]
    assert board == "236,237,3;237,236,2;132,230,1;"


def test_pack_pads_and_unpack_round_trip(spark):
    one = spark.createDataFrame([(1, 161, 237, 1)], "rank int, pickup_id int, dropoff_id int, trips bigint")
    board = routes.leaderboard_pack(one, 3).first()["board"]
    assert board == "161,237,1;,0;,0;"
    empty = spark.createDataFrame([], "rank int, pickup_id int, dropoff_id int, trips bigint")
    assert routes.leaderboard_pack(empty, 3).first()["board"] == ",0;,0;,0;"
    recs = spark.createDataFrame([(0, 1, board), (0, 2, "5,6,7;1,2,3;8,9,10;"), (0, 3, "37"), (0, 4, None)],
                                 "topic_partition int, topic_offset bigint, value string")
    unpacked = {(r["topic_offset"], r["rank"]): (r["pickup_id"], r["dropoff_id"], r["trips"])
                for r in results.unpack_boards(recs).collect()}
    assert unpacked == {(1, 1): (161, 237, 1), (2, 1): (5, 6, 7), (2, 2): (1, 2, 3), (2, 3): (8, 9, 10)}
    full = results.full_boards(recs).collect()
    assert [r["topic_offset"] for r in full] == [2]
