"""Every ready-to-run job works on the smallest tables and returns a stable schema."""

from __future__ import annotations

import inspect

import pytest

from ordersight import jobs

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
)


def test_every_job_takes_a_session_and_a_tables_folder():
    for name in JOBS:
        params = list(inspect.signature(getattr(jobs, name)).parameters)
        assert params == ["spark", "tables_dir"], name


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, tables_small, name):
    df = getattr(jobs, name)(spark, tables_small)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
