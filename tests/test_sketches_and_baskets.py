"""Approximate reports within their stated bounds; basket mining against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordersight.functions.money import line_amount, paid
from ordersight.operators import baskets
from ordersight.plans import sketches
from ordersight.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def sales(spark, tables_mid):
    return read_order_lines(spark, tables_mid)


def test_distinct_customers_within_five_percent(sales):
    est = dict(sketches.approx_distinct_customers_by_country(sales).collect())
    exact = dict(sales.where(paid()).groupBy("country").agg(F.count_distinct("customer_id")).collect())
    assert est.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(est[country] - n) <= round(0.05 * n), (country, est[country], n)


def test_quantiles_within_rank_error(sales):
    got = {r["country"]: r for r in sketches.approx_line_amount_quantiles(sales).collect()}
    amounts = defaultdict(list)
    for country, amount in sales.where(paid()).select("country", line_amount()).collect():
        if amount is not None:
            amounts[country].append(amount)
    assert got.keys() == amounts.keys()
    for country, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, math.ceil(q * n))
            answer = got[country][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks, (country, col, answer)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (country, col)


def test_heavy_hitters(sales):
    got = dict(sketches.approx_top_products(sales).collect())
    rows = sales.where(paid() & F.col("qty").isNotNull()).select("product_name", "qty").collect()
    total = sum(q for _, q in rows)
    per = Counter()
    for name, q in rows:
        if name is not None:
            per[name] += q
    for name, u in per.items():
        if u >= 0.01 * total:
            assert name in got
        if u < 0.005 * total:
            assert name not in got
    for name, q in got.items():
        assert abs(q - per[name]) <= 0.005 * total


def _baskets(sales):
    items = defaultdict(set)
    for o, p in baskets.basket_items(sales).collect():
        items[o].add(p)
    return list(items.values())


def test_frequent_product_sets_match_brute_force(sales):
    bs = _baskets(sales)
    need = math.ceil(0.005 * len(bs))
    support = Counter()
    for b in bs:
        items = sorted(b)
        for size in range(1, len(items) + 1):
            for combo in combinations(items, size):
                support[combo] += 1
    want = {k: v for k, v in support.items() if v >= need}
    got = {tuple(r["items"]): (r["size"], r["orders"]) for r in baskets.frequent_product_sets(sales).collect()}
    assert {k: v for k, (_, v) in got.items()} == want
    assert all(s == len(k) for k, (s, _) in got.items())


def test_pair_counts_have_ordered_ids_and_match_baskets(sales):
    bs = _baskets(sales)
    pairs = Counter()
    for b in bs:
        for a, c in combinations(sorted(b), 2):
            pairs[(a, c)] += 1
    got = {(a, b): n for a, b, n in baskets.product_pair_counts(sales).collect()}
    assert got == dict(pairs)
