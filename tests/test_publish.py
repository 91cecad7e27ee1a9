"""Published tables read back equal to the jobs that produced them."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabmeter.plans import publish, quality, results, routes, windows
from oracle import normalise


def test_published_tables_round_trip(spark, sf_small, scratch_dir):
    out = f"file://{scratch_dir}"
    clean = publish.write_record_table(spark, sf_small, out).drop("hour")
    assert normalise(clean.collect()) == normalise(routes.redelivery_dedup(spark, sf_small).collect())
    rejected = publish.write_quarantine(spark, sf_small, out)
    want = quality.record_quarantine(spark, sf_small)
    assert normalise(rejected.select(*want.columns).collect()) == normalise(want.collect())
    zones = publish.write_zone_table(spark, sf_small, out)
    assert zones.count() == 265 and zones.filter(F.col("zone") == "NA").count() == 1
    demand = publish.write_demand(spark, sf_small, out).drop("hour")
    want = windows.pickup_demand_report(spark, sf_small)
    assert normalise(demand.select(*want.columns).collect()) == normalise(want.collect())
    bad = publish.write_result_quarantine(spark, sf_small, out)
    undecoded = results.result_topic_decode(spark, sf_small).filter(~F.col("decoded")).count()
    assert bad.count() == undecoded


def test_result_topic_readable_as_stream(spark, sf_small, scratch_dir):
    from cabmeter.sources import topics
    from cabmeter.streaming import runner

    source = f"file://{scratch_dir}/results"
    spark.read.parquet(f"{sf_small}/result_records.parquet").write.parquet(source)
    stream = topics.result_topic_stream(spark, source, "throughput").dropDuplicates(["topic_partition", "topic_offset"])
    runner.run_once(stream, "record_source_check", f"file://{scratch_dir}/ck",
                    runner.log_writer(f"file://{scratch_dir}/log"), "append")
    got = runner.read_log(spark, f"file://{scratch_dir}/log").drop("batch_id")
    want = results.record_source(spark, sf_small)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_writers_neither_lose_nor_mix_runs(spark, scratch_dir):
    import os

    import pytest

    from cabmeter.plans import outputs
    from cabmeter.sinks import write_once, write_records

    path = f"file://{scratch_dir}/named"
    write_records(spark.range(3), path)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        write_records(spark.range(10), path)
    assert spark.read.parquet(path).count() == 3
    # A replayed batch is written once; one left incomplete is replaced.
    batch = os.path.join(scratch_dir, "batch")
    os.makedirs(os.path.join(batch, "_temporary"))
    assert write_once(spark.range(3), f"file://{batch}") and not write_once(spark.range(3), f"file://{batch}")
    assert spark.read.parquet(f"file://{batch}").count() == 3
    # Window updates that come twice or late leave the latest count of each window.
    schema = "window_start timestamp, window_end timestamp, records long, emit_ms long"
    table = f"file://{scratch_dir}/window_table"
    import datetime as dt
    start = dt.datetime(2024, 1, 1)
    for count, emit in [(2, 500), (9, 1500), (9, 1500), (4, 1000)]:
        outputs.upsert_window_updates(table, spark.createDataFrame([(start, start, count, emit)], schema))
    assert [(r["records"], r["last_emit_ms"]) for r in outputs.window_table(spark, table).collect()] == [(9, 1500)]


def test_number_texts_and_line_ends(spark):
    from pyspark.sql import functions as F

    from cabmeter.functions.fields import finite_double_text
    from cabmeter.sources.files import without_carriage_return

    df = spark.createDataFrame([("1.5f",), ("2d",), (" 2.5 ",), ("-1e3",), ("NaN",), ("Infinity",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(finite_double_text(F.col("v"))).collect()] == [None, None, 2.5, -1000.0, None, None, None, None]
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",), ("a",)], "v string")
    assert [r[0] for r in lines.select(without_carriage_return(F.col("v"))).collect()] == ["a\r", "a", "a\r\n", "a"]


def test_read_trip_files_numbers_lines(spark, scratch_dir):
    import os

    from cabmeter.sources import files

    folder = os.path.join(scratch_dir, "trips")
    os.makedirs(folder)
    # Invented trip files; one uses Windows line endings.
    expected = {}
    for k, ending in enumerate(["\n", "\r\n", "\n"]):
        lines = ["vendor_id,total_amount"] + [f"{k},{i}.00" for i in range(1, 40 + 25 * k)]
        name = f"trips_{k:02d}.csv"
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(ending.join(lines) + ending)
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    got = files.read_trip_files(spark, f"file://{folder}")
    rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    assert rows == expected
    records = files.trip_file_ingest(got, start_ms=0, step_ms=10)
    first = records.filter((F.col("file_name") == "trips_01.csv") & (F.col("line_no") == 2)).first()
    assert first["value"] == f"1,1.00,{first['produced_ms']}"


def test_publish_top_routes(spark, sf_small, scratch_dir):
    published = []
    board = publish.publish_top_routes(spark, sf_small, f"file://{scratch_dir}/out",
                                       lambda metric, payload: published.append((metric, payload)))
    assert board.count() == 3 and len(published) == 1 and published[0][0] == "mostFreqDriven"


def test_read_trip_files_across_many_splits(spark, scratch_dir):
    import os

    from cabmeter.sources import files

    folder = os.path.join(scratch_dir, "split")
    os.makedirs(folder)
    # An invented file large enough to be read in dozens of byte-range splits.
    lines = [f"2,2024-01-01 00:00:00,2024-01-01 00:10:00,1,1.00,1,N,{i % 263},{(i * 7) % 263},1,9.99" for i in range(3000)]
    with open(os.path.join(folder, "big.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    original = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = files.read_trip_files(spark, f"file://{folder}")
        rows = {r["line_no"]: r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original)
    assert rows == {i + 1: line for i, line in enumerate(lines)}
