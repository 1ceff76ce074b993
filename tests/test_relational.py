"""Relational building blocks, and the join forms of the conditional-aggregate reports."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordersight.functions.money import failed, is_pm, paid, units
from ordersight.operators import relational as rel
from ordersight.plans import reports
from ordersight.sources.tables import read_order_lines
from tests.edge_rows import edge_sales


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return edge_sales(spark, str(tmp_path_factory.mktemp("edge"))).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_and_day_half_match_exactly(edge):
    assert edge.where(paid()).count() == 10
    assert edge.where(failed()).count() == 2
    assert edge.where(is_pm()).count() == 6


def test_aggregates(edge):
    assert rows(edge.where("order_id = 10").groupBy("country").agg(units())) == [("Peru", None)]
    assert dict(rows(rel.group_revenue(edge, ["website"])))["a.example"] == D("114.00")
    assert dict(rows(rel.group_count_rows(edge, ["website"]))) == {"a.example": 7, "b.example": 2, "c.example": 4}
    assert dict(rows(rel.group_count_values(edge, ["website"], "product_name")))["c.example"] == 3


def test_sorting_and_limits(edge):
    ordered = rows(edge.select("qty", "order_id").orderBy(*rel.order_columns(["qty", "order_id"], [True, False])))
    assert ordered[0] == (9, 11) and ordered[-1] == (None, 10)
    assert rows(rel.top_k(edge.select("order_id", "qty"), "qty", 3, tie_keys=["order_id"])) == [(11, 9), (4, 7), (1, 5)]
    assert rows(rel.top_k(edge.select("order_id", "qty"), "qty", 2, descending=False, tie_keys=["order_id"])) == [(10, None), (6, 1)]


def test_am_pm_equals_join_of_halves(spark, tables_mid):
    sales = read_order_lines(spark, tables_mid)
    time_sales = reports.derive_time_sales(sales)
    pm = time_sales.where(F.col("order_time").endswith("PM")).groupBy("country").agg(F.round(F.sum("sales"), 2).cast("decimal(38,2)").alias("pm_sales"))
    am = time_sales.where(F.col("order_time").endswith("AM")).groupBy("country").agg(F.round(F.sum("sales"), 2).cast("decimal(38,2)").alias("am_sales"))
    joined = pm.join(am, "country")
    assert Counter(rows(joined)) == Counter(rows(reports.am_pm_sales(time_sales)))


def test_free_and_cheap_equals_three_way_join(spark, tables_mid):
    sales = read_order_lines(spark, tables_mid)
    cheap = sales.where(paid() & (F.col("price") > 0) & (F.col("price") < 1)).groupBy("website").agg(units().alias("under_dollar_qty"))
    free = sales.where(paid() & (F.col("price") == 0)).groupBy("website").agg(units().alias("free_qty"))
    total = rel.group_revenue(sales, ["website"], "total_sales")
    joined = total.join(cheap, "website").join(free, "website")
    assert Counter(rows(joined)) == Counter(rows(reports.website_free_and_cheap_units(sales)))
