"""Records that a lateness horizon drops, by name."""

from __future__ import annotations

from cabmeter.streaming import jobs, runner
from helpers import TRIP_SCHEMA, record


def test_late_records_are_listed_with_their_windows(spark, scratch_dir):
    arrivals = [[record(0, 0, "a"), record(1, 300_000, "b")], [record(2, 10_000, "late"), record(3, 290_000, "c"), record(2, 10_000, "late")],
                [record(4, 301_000, "d"), record(0, 0, "a")]]
    for rows in arrivals:
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/source")
        jobs.run_timely_records(runner.record_stream(spark, f"{scratch_dir}/source"), "1 minute", "timely", scratch_dir)
    timely = spark.read.parquet(f"{scratch_dir}/output")
    assert sorted(r["topic_offset"] for r in timely.collect()) == [0, 1, 3, 4]
    found = jobs.dropped_records(spark.read.parquet(f"{scratch_dir}/source"), timely).collect()
    starts = sorted((r["window_start"] - r["record_ts"]).total_seconds() for r in found)
    assert {r["topic_offset"] for r in found} == {2} and starts == list(range(-9, 1))
