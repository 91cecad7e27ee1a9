"""Removing repeated deliveries from a stream: exact across restarts, with little state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabmeter.schema import TABLE_SCHEMAS
from cabmeter.session import keep_state_in_rocksdb
from cabmeter.streaming import jobs, runner

# Made-up trips: only the two zones and the total are filled.
VALUE = "concat(',,,,,,,', id % 7, ',9,,,,,,,,1.50,1772431200000')"


def _arrive(spark, folder: str, first: int, until: int) -> None:
    rows = spark.range(first, until).select(
        (F.col("id") % 2).cast("int").alias("topic_partition"), (F.col("id") * 40).alias("topic_offset"),
        F.lit("dummy").alias("record_key"), F.expr(VALUE).alias("value"), F.timestamp_seconds(F.col("id") % 60).alias("record_ts"))
    rows.union(rows.filter("topic_offset % 3 = 0")).to(TABLE_SCHEMAS["trip_records"]).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job,column,per_record", [
    (jobs.route_count_stream, "trips", 1), (jobs.turnover_window_stream, "turnover", 15)])
def test_repeated_deliveries_count_once_with_a_state_row_for_many_records(spark, scratch_dir, job, column, per_record):
    keep_state_in_rocksdb(spark)
    for first, until in ((0, 3000), (2000, 5000)):
        _arrive(spark, f"{scratch_dir}/source", first, until)
        query = (job(runner.record_stream(spark, f"{scratch_dir}/source")).writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
                 .format("memory").queryName(f"counted_{column}").start())
        query.awaitTermination()
    assert spark.table(f"counted_{column}").agg(F.sum(column)).first()[0] == 5000 * per_record
    assert sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]) < 200


def test_route_counts_split_no_value_to_filter(spark, scratch_dir, capsys):
    _arrive(spark, f"{scratch_dir}/source", 0, 10)
    jobs.route_count_stream(runner.record_stream(spark, f"{scratch_dir}/source")).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]
