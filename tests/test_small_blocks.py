"""Order-dependent jobs still match their DuckDB SQL when every block is tiny.

The test tables fit in a few blocks at the default sizes; more partitions and
smaller block parameters make the same data span many blocks, so the cross-block
paths are checked on real rows.
"""

from __future__ import annotations

import os

import pytest

from cabmeter.operators import gauges, ordered
from cabmeter.operators import quality as quality_ops
from cabmeter.plans import latency, quality, reference_sql, results, windows
from oracle import compare

JOBS = {
    "every_nth_sample": latency.every_nth_sample,
    "leaderboard_changes": results.leaderboard_changes,
    "throughput_topic_consumer": results.throughput_topic_consumer,
    "late_arrival_report": quality.late_arrival_report,
    "turnover_report": windows.turnover_report,
    "throughput_gauge": windows.throughput_gauge,
}


@pytest.fixture()
def tiny_blocks(spark, monkeypatch):
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    monkeypatch.setattr(ordered.fill_forward_ticks, "__defaults__", (5,))
    monkeypatch.setattr(gauges, "UPDATE_BLOCK_MS", 7000)
    monkeypatch.setattr(quality_ops, "OFFSET_BLOCK", 97)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_tiny_blocks_match_reference(spark, tiny_blocks, name):
    from conftest import data_root

    tables_dir = os.path.join(data_root(), "odd")
    problems = compare(JOBS[name](spark, tables_dir), tables_dir, reference_sql.ORACLES[name])
    assert not problems, problems
