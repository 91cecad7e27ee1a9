"""The demand forecast against what happened and against a plain forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cabmeter.plans import forecast, history_sql
from conftest import data_root
from oracle import duckdb_result


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_plain_one(spark, scratch_dir, folder):
    tables_dir = os.path.join(data_root(), folder)
    out = f"file://{scratch_dir}/coming"
    rows = forecast.demand_forecast(spark, tables_dir, out).collect()
    _, plain = duckdb_result(tables_dir, history_sql.PLAIN_FORECAST_SQL)
    assert sorted(tuple(r)[:4] for r in rows) == sorted(r[:4] for r in plain)
    error = lambda found: sum((r[4] - r[3]) ** 2 for r in found)
    assert all(r["forecast"] >= 0 for r in rows) and error(rows) <= 1.01 * error(plain)
    last = max(r["day"] for r in rows)
    coming = spark.read.parquet(out)
    assert sorted(r[0] for r in coming.select("day").distinct().collect()) == [last + dt.timedelta(i) for i in range(1, 8)]
    assert coming.count() == coming.distinct().count() == 7 * 24 * coming.select("pickup_id").distinct().count()


def test_forecast_follows_the_weekday(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(7, monday + dt.timedelta(i), 8, 10) for i in range(0, 56, 7)] + [(7, monday + dt.timedelta(i), 9, 1) for i in range(56)]
    hourly = spark.createDataFrame(rows, "pickup_id int, day date, hour int, trips long")
    days = spark.createDataFrame([(monday + dt.timedelta(i),) for i in (56, 57)], "day date")
    found = {(r["day"].weekday(), r["hour"]): r["forecast"] for r in forecast.forecast_pickups(hourly, days).collect()}
    assert len(found) == 48 and found[0, 8] > 9.5 and found[1, 8] < 0.5 and found[1, 9] == 1 and found[0, 0] == 0


def test_no_forecast_without_trips(spark):
    none = spark.createDataFrame([], "pickup_id int, day date, hour int, trips long")
    assert forecast.forecast_pickups(none, none).count() == 0
