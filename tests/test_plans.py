"""Physical plans: no Python on batch paths, lookups broadcast, filters pushed to the scan."""

from __future__ import annotations

import pytest

from cabmeter.plans import approx, latency, quality, reference_sql, results, routes, windows

MODULES = (routes, windows, results, quality, latency, approx)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_batch_jobs_run_on_the_jvm(spark, sf_small, name):
    job = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_zone_lookup_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in _plan(routes.route_labels(spark, sf_small))


def test_topic_filter_reaches_the_scan(spark, sf_small):
    plan = results.record_source(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,throughput)]" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(windows.throughput_windows(spark, sf_small))
    assert "ReadSchema: struct<topic_partition:int,topic_offset:bigint,record_ts:timestamp>" in plan
