"""The trip history and its reports against reference SQL, and lines that are no trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import history, history_sql
from conftest import data_root
from oracle import compare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(history_sql.ORACLES))
def test_history_job_matches_reference(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    problems = compare(getattr(history, name)(spark, tables_dir), tables_dir, history_sql.ORACLES[name])
    assert not problems, problems


def test_each_line_is_a_trip_or_set_aside(spark, scratch_dir):
    trip = "1, 2024-01-31 23:59:59 ,2024-02-30 00:00:00, 2 ,1.5,1,N,07, 8,x,5,0,0,0,0,0,n/a,free text\r"
    lines = [trip, "", "VendorID,pickup", trip.replace("2024-01-31", "2024-13-31"), ",".join(["1"] * 17)]
    table = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    path = f"file://{scratch_dir}/history"
    history.write_history(table, path)
    row, = history.written_trips(spark, path).collect()
    assert (row["pickup_id"], row["dropoff_id"], row["passenger_count"], row["payment_type"]) == (7, 8, 2, None)
    assert row["dropoff_time"] is None and row["total_amount"] is None and row["store_and_fwd_flag"] == "N"
    aside = {r["line_no"]: (r["line"], r["problem"]) for r in history.set_aside_lines(spark, path).collect()}
    assert aside == {2: ("", "too few fields"), 3: (lines[2], "too few fields"), 4: (lines[3], "no pickup time"),
                     5: (lines[4], "no pickup time")}


def test_quantiles_are_actual_values(spark):
    values = [(1, 10, 1), (1, 20, 1), (2, 5, 9), (2, 7, 1), (3, 4, 1)]
    counts = spark.createDataFrame(values, "g int, v long, trips long")
    got = history.exact_quantiles(counts, ("g",), "v", {"half": (1, 2), "most": (9, 10)}).orderBy(F.col("g")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 10, 20), (2, 10, 5, 5), (3, 1, 4, 4)]
