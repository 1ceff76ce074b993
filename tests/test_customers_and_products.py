"""Recommendations, substitutes, the shareable extract and the repeat-purchase model."""

from __future__ import annotations

import collections
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from ordersight.plans import affinity, models, sharing
from ordersight.sources.tables import read_order_lines
from tests.test_models import auc


@pytest.fixture(scope="module")
def sales(spark, tables_mid):
    return read_order_lines(spark, tables_mid)


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def test_blocks_give_the_same_recommendations(sales):
    whole = affinity.product_recommendations(sales)
    assert rows(affinity.product_recommendations(sales, purchases_per_task=1_000, cells=300_000)) == rows(whole)
    assert whole.where("customer_id = 1000").count() == 5  # the guest account, with a tenth of all lines
    assert affinity.product_recommendations(sales.limit(0)).count() == 0


def test_splits_give_the_same_substitutes(sales):
    assert rows(affinity.product_substitutes(sales, products_per_split=20)) == rows(affinity.product_substitutes(sales))
    assert affinity.product_substitutes(sales.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_extract_hides_ids_and_small_cities(spark, data_root, tables):
    """The secrets are made up for this test."""
    sales = read_order_lines(spark, os.path.join(data_root, tables))
    shared = sharing.shareable_sales_extract(sales, "first made-up secret").cache()
    unchanged = [c for c in sharing.KEPT if c != "city"]
    assert rows(shared.select(unchanged)) == rows(sales.select(unchanged))
    ids = {r[0] for r in sales.select("order_id").distinct().collect() if r[0] is not None}
    tokens = {hmac.new(b"first made-up secret", f"order:{i}".encode(), hashlib.sha256).hexdigest() for i in ids}
    assert {r[0] for r in shared.select("order_token").distinct().collect()} - {None} == tokens
    other = sharing.shareable_sales_extract(sales, "second made-up secret " * 9)
    assert other.join(shared, "customer_token").isEmpty()

    def by_website(df, kind):
        return rows(df.groupBy("country", "website").agg(F.count_distinct(f"order_{kind}"), F.count_distinct(f"customer_{kind}"), F.count("*")))

    assert by_website(shared, "token") == by_website(sales, "id")


def test_a_city_needs_five_customers(spark, sales):
    """Made-up cities with 4 and 5 customers, one of them without a country."""
    line = sales.limit(1).drop("customer_id", "country", "city")
    made = line.crossJoin(spark.createDataFrame(
        [(i, "Peru", "Four") for i in (1, 2, 3, 4, 4, None)] + [(i, None, "Five") for i in range(5)] + [(9, "Peru", None)], "customer_id long, country string, city string"
    )).select(sales.columns)
    assert rows(sharing.shareable_sales_extract(made, "made up").select("country", "city")) == {("Peru", None): 7, (None, "Five"): 5}


def test_repeat_buyers_are_told_from_others_without_looking_ahead(sales):
    scored = {r["customer_id"]: r["repeat_probability"] for r in models.repeat_purchase_model(sales).collect()}
    paid = sales.where("payment_txn_success = 'Y' AND customer_id IS NOT NULL AND order_date IS NOT NULL")
    earlier = {r[0] for r in paid.where("year(order_date) < 2021").select("customer_id").distinct().collect()}
    later = {r[0] for r in paid.where("year(order_date) = 2021").select("customer_id").distinct().collect()}
    assert set(scored) == earlier and all(0 <= p <= 1 for p in scored.values())
    assert auc([(p, c in later) for c, p in scored.items()]) >= 0.65
    blind = {r["customer_id"]: r["repeat_probability"] for r in models.repeat_purchase_model(sales.where("year(order_date) < 2021")).collect()}
    assert blind == pytest.approx(scored, abs=1e-6)
    assert models.repeat_purchase_model(sales.limit(0)).count() == 0
