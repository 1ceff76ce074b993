"""Every query with an SQL statement returns exactly that statement's rows and types."""

from __future__ import annotations

import os

import pytest

from ordersight import jobs
from ordersight.plans.expected_sql import all_expected_sql
from tests.support import assert_same_rows, duck_connection

CASES = sorted(all_expected_sql().items())


@pytest.fixture(scope="module")
def duck(tables_mid):
    return duck_connection(tables_mid)


@pytest.fixture(scope="module")
def odd_tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_tables):
    return duck_connection(odd_tables)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_sql(spark, tables_mid, duck, name, sql):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, tables_mid), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_tables, duck_odd, name, sql):
    """The same over a small copy of the tables with extra NULLs, repeated rows and repeated keys."""
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_tables), duck_odd, sql)
