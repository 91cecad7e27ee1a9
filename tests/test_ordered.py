"""The blocked order primitives equal a plain pass over the whole order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cabmeter.functions.clock import floor_div
from cabmeter.operators import ordered


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # Sparse, uneven keys so that many blocks hold fewer rows than a frame needs.
    keys = sorted(rnd.sample(range(100_000), n))
    return [(k, rnd.randint(-50, 50)) for k in keys]


def test_number_rows_matches_enumeration(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["seq"] for r in ordered.number_rows(df, ["k"]).collect()}
    assert got == {k: i + 1 for i, (k, _) in enumerate(rows)}


def test_sliding_max_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["m"] for r in ordered.sliding_max(df, ["k"], None, "v", 11, "m").collect()}
    vals = [v for _, v in rows]
    want = {k: max(vals[max(0, i - 10): i + 1]) for i, (k, _) in enumerate(rows)}
    assert got == want


def test_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["prev_v"] for r in ordered.with_previous(df, ["k"], None, ["v"]).collect()}
    want = {k: (rows[i - 1][1] if i else None) for i, (k, _) in enumerate(rows)}
    assert got == want


def test_running_max_before_per_partition(spark):
    rows = [(p, k, v) for p in (0, 1) for k, v in _rows(150, seed=p)]
    df = spark.createDataFrame(rows, "p int, k long, v long")
    got = {(r["p"], r["k"]): r["m"] for r in
           ordered.running_max_before(df, ["p"], ["k"], floor_div(F.col("k"), 5000), "v", "m").collect()}
    want = {}
    for p in (0, 1):
        best = None
        for _, k, v in [r for r in rows if r[0] == p]:
            want[(p, k)] = best
            best = v if best is None else max(best, v)
    assert got == want


def test_latest_per_tick_fills_gaps(spark):
    # Value = row number; ticks of 2 s over rows at these ms offsets.
    ms = [0, 500, 1000, 2500, 4000, 9999, 10000, 10500, 11000, 12000]
    df = spark.createDataFrame([(m, i + 1) for i, m in enumerate(ms)], "t long, seq long")
    out = ordered.latest_per_tick(df, F.col("t"), ["t"], ["seq"], 2000)
    got = [(r["ms"], r["seq"]) for r in out.select(F.unix_millis("tick_end").alias("ms"), "seq").orderBy("ms").collect()]
    assert got == [(2000, 3), (4000, 4), (6000, 5), (8000, 5), (10000, 6), (12000, 9), (14000, 10)]


def test_fill_forward_across_blocks(spark):
    df = spark.createDataFrame([(0, 1), (8, 2), (30, 3)], "tick long, v long")
    out = ordered.fill_forward_ticks(df, "tick", 2, ticks_per_block=3)
    got = sorted((r["tick"], r["v"]) for r in out.collect())
    assert got == [(t, 1) for t in range(0, 8, 2)] + [(t, 2) for t in range(8, 30, 2)] + [(30, 3)]


def test_uneven_times_keep_the_blocks_even(spark):
    # A third of the rows share one timestamp and one record is stamped at epoch 0.
    rows = [(p, o, 1_000_000_000 + (o * 7919) % 500_000) for p in range(3) for o in range(1000)]
    rows += [(p, 10_000 + o, 1_000_200_000) for p in range(3) for o in range(500)] + [(0, 99_999, 0)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset long, us long")
    order = ["us", "topic_partition", "topic_offset"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = [r["count"] for r in ordered._with_block(df, order, None).groupBy(ordered._BLK).count().collect()]
    assert len(sizes) <= parts and (len(sizes) == 1 or max(sizes) < len(rows) * 0.6)
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    got = {(r["topic_partition"], r["topic_offset"]): r["seq"] for r in ordered.number_rows(df, order).collect()}
    assert got == {(p, o): i + 1 for i, (p, o, _) in enumerate(expected)}
    gauge = ordered.sliding_max(df.withColumn("v", F.col("topic_offset")), order, None, "v", 11, "m")
    vals = [o for _, o, _ in expected]
    want = {(p, o): max(vals[max(0, i - 10): i + 1]) for i, (p, o, _) in enumerate(expected)}
    assert {(r["topic_partition"], r["topic_offset"]): r["m"] for r in gauge.collect()} == want


def test_a_later_run_sees_new_files(spark, scratch_dir):
    path = f"file://{scratch_dir}/grows"
    for n in (1, 2):
        spark.range(10).write.mode("append").parquet(path)
        assert ordered.number_rows(spark.read.parquet(path).distinct(), ["id"]).count() == 10
        assert ordered.materialize(spark.read.parquet(path)).count() == 10 * n
