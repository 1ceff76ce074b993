"""Distinct customers from daily sketches, and purchase sequences, against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import chain, combinations

import pytest

from ordersight.functions.money import paid
from ordersight.plans import audience, journeys
from ordersight.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def sales(spark, tables_mid):
    return read_order_lines(spark, tables_mid)


@pytest.fixture(scope="module")
def buyers(sales):
    """Paying customers of each day."""
    days = defaultdict(set)
    for day, customer in sales.where(paid()).select("order_date", "customer_id").distinct().collect():
        if day and customer is not None:
            days[day].add(customer)
    return days


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_any_period_from_sketches_added_in_two_runs(spark, sales, buyers, scratch_dir):
    for part in ("order_id % 2 = 0", "order_id % 2 = 1"):
        audience.daily_customer_sketches(sales.where(part)).write.mode("append").parquet(scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    for first, last in (("2017-01-01", "2021-12-31"), ("2019-03-05", "2019-03-05"), ("2020-02-10", "2020-07-01")):
        exact = set().union(*[c for d, c in buyers.items() if first <= d.isoformat() <= last])
        assert close(audience.distinct_customers(stored, first, last), len(exact))
    assert audience.distinct_customers(stored, "1990-01-01", "1990-12-31") == 0


def test_small_sketches_stay_near(sales, buyers):
    """A sketch with fewer entries than customers estimates instead of counting."""
    everyone = len(set().union(*buyers.values()))
    few = audience.distinct_customers(audience.daily_customer_sketches(sales, 9), "2017-01-01", "2021-12-31", 9)
    assert everyone > 512 and abs(few - everyone) <= 0.15 * everyone


def test_audience_by_month(sales, buyers):
    months = defaultdict(set)
    for day, customers in buyers.items():
        months[day.replace(day=1)] |= customers

    def before(month: dt.date) -> set:
        number = month.year * 12 + month.month
        return set().union(*[c for m, c in months.items() if 0 < number - (m.year * 12 + m.month) < 12])

    rows = audience.audience_by_month(audience.daily_customer_sketches(sales)).collect()
    assert {r.month for r in rows} == set(months)
    for r in rows:
        own, earlier = months[r.month], before(r.month)
        assert close(r.customers, len(own)) and close(r.year_customers, len(own | earlier))
        assert abs(r.returning_customers - len(own & earlier)) <= 0.05 * len(own)


def contains(days: list, pattern: tuple) -> bool:
    at = 0
    for day in days:
        at += at < len(pattern) and set(pattern[at]) <= set(day)
    return at == len(pattern)


def test_sequences_equal_brute_force(spark):
    """Made-up purchases of four customers; NULL and blank values must not count."""
    bought = {1: ["a", "ab", "c"], 2: ["b", "a", "c"], 3: ["a", "c"], 4: ["c", "b"]}
    rows = [(c, dt.date(2021, 1, 1 + d), x, "Y") for c, days in bought.items() for d, day in enumerate(days) for x in day]
    rows += [rows[0], (1, dt.date(2021, 2, 1), "b", "N"), (2, None, "b", "Y"), (None, dt.date(2021, 2, 1), "b", "Y")]
    rows += [(3, dt.date(2021, 2, 1), None, "Y"), (3, dt.date(2021, 2, 1), "  ", "Y")]
    table = spark.createDataFrame(rows, "customer_id long, order_date date, product_category string, payment_txn_success string")
    sets = list(chain.from_iterable(combinations("abc", n) for n in (1, 2, 3)))
    patterns = [p for p in [*[(s,) for s in sets], *[(s, t) for s in sets for t in sets], *[((x,), (y,), (z,)) for x in "abc" for y in "abc" for z in "abc"]] if sum(map(len, p)) <= 3]
    counts = Counter(p for p in patterns for days in bought.values() if contains(days, p))
    want = {p: (n, n / counts[p[:-1]]) for p, n in counts.items() if len(p) > 1 and n >= 2}
    got = {tuple(tuple(d) for d in r.sequence): (r.customers, r.followed) for r in journeys.category_sequences(table, 0.5).collect()}
    assert got == want and want
    assert journeys.category_sequences(table.limit(0)).count() == 0
