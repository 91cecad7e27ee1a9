"""Every job with reference SQL matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from cabmeter.plans import approx, latency, quality, reference_sql, results, routes, windows
from oracle import compare

MODULES = (routes, windows, results, quality, latency, approx)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference(spark, name, folder):
    from conftest import data_root

    tables_dir = os.path.join(data_root(), folder)
    problems = compare(job(name)(spark, tables_dir), tables_dir, reference_sql.ORACLES[name])
    assert not problems, problems
