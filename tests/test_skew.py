"""Results stay whole and exact when one key holds a large share of the rows.

The rows are made up for the test: one order holds 40 distinct products over
a third of all lines (with repeated lines), one customer a third of all orders,
and one country most of the revenue.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from ordersight.operators import baskets
from ordersight.plans import reports
from ordersight.schema import ORDER_SCHEMA


def _skewed_rows():
    rng = random.Random(3)
    rows = []
    for i in range(900):
        hot_order = i % 3 == 0
        order_id = 1 if hot_order else 1000 + i // 2
        product = rng.randrange(40) if hot_order else rng.randrange(200)
        customer = 7 if i % 3 != 2 else rng.randrange(50)
        country = "Hot" if i % 5 else rng.choice(["A", "B", None])
        status = "Y" if i % 11 else rng.choice(["N", "y", None])
        qty = None if i % 97 == 0 else rng.randrange(1, 5)
        rows.append((
            order_id, customer, f"c{customer}", product, f"p{product}", "Food", "card", qty,
            Decimal(rng.randrange(0, 500)) / 100, dt.date(2021, 1 + i % 12, 1 + i % 28), "9:15 AM",
            country, "x", "s.example", f"t{i}", status, None,
        ))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_skewed_rows(), ORDER_SCHEMA).repartition(4).cache()


def test_pair_counts_exact_with_a_hot_order(skewed):
    items = defaultdict(set)
    for r in _skewed_rows():
        if r[15] == "Y":
            items[r[0]].add(r[3])
    want = Counter()
    for b in items.values():
        for a, c in combinations(sorted(b), 2):
            want[(a, c)] += 1
    got = {(a, b): n for a, b, n in baskets.product_pair_counts(skewed).collect()}
    assert got == dict(want)
    split = {(a, b): n for a, b, n in baskets.product_pair_counts(skewed, items_per_split=7).collect()}
    assert split == dict(want)


def test_sales_by_country_exact_with_a_hot_country(skewed):
    want = defaultdict(lambda: None)
    for r in _skewed_rows():
        if r[15] == "Y" and r[7] is not None:
            want[r[11]] = (want[r[11]] or 0) + r[7] * r[8]
    got = dict(reports.sales_by_country(skewed).collect())
    assert got == {k: v.quantize(Decimal("0.01")) for k, v in want.items()}


def test_items_of_small_baskets_are_shuffled_by_order_once(spark):
    sales = spark.createDataFrame([(i % 3, i, "Y") for i in range(10)], "order_id long, product_id long, payment_txn_success string")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        lines = baskets.product_pair_counts(sales)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shuffles = [line for line in lines if "Exchange hashpartitioning(order_id" in line and "ReusedExchange" not in line and "_split" not in line]
    assert len(shuffles) == 2  # one to find distinct items, one to gather baskets


def test_pairs_leave_out_missing_ids_and_count_repeated_lines_once(spark):
    rows = [(1, 1), (1, 1), (1, 2), (1, None), (None, 1), (None, 2), (2, 1), (2, 2), (3, 1)]
    sales = spark.createDataFrame([(*row, "Y") for row in rows], "order_id long, product_id long, payment_txn_success string")
    for limit in (1, 256):
        assert [tuple(row) for row in baskets.product_pair_counts(sales, items_per_split=limit).collect()] == [(1, 2, 2)]
    assert baskets.product_pair_counts(sales.limit(0)).isEmpty()
