"""Reports over the hand-written edge rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from ordersight.operators.derive import derive_order_hour, derive_order_year
from ordersight.plans import reports
from tests.edge_rows import edge_sales


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    return edge_sales(spark, str(tmp_path_factory.mktemp("edge"))).cache()


@pytest.fixture(scope="module")
def yearly(sales):
    return derive_order_hour(derive_order_year(sales))


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(df, expected):
    assert Counter(rows(df)) == Counter(expected)


def test_top_countries_by_sales_orders_and_keeps_null_group(sales):
    assert rows(reports.top_countries_by_sales(sales)) == [
        ("China", D("61.00")), (None, D("16.00")), ("Peru", D("5.00")), ("Chad", D("4.99"))
    ]


def test_top_countries_is_prefix_of_sorted_sales_by_country(sales):
    full = sorted(rows(reports.sales_by_country(sales)), key=lambda r: (-(r[1] or 0), r[0] or ""))
    assert rows(reports.top_countries_by_sales(sales, k=2)) == full[:2]


def test_category_units_in_country_breaks_ties_by_category(sales):
    assert rows(reports.category_units_in_country(sales, "China")) == [("Food", 5), ("Home", 5), ("Office", 2)]


def test_payment_types_by_country_keeps_every_pair(sales):
    assert rows(reports.payment_types_by_country(sales)) == [
        (None, "card", 2), ("Chad", "card", 2), ("China", "card", 2),
        ("China", "wallet", 1), ("Peru", "card", 2), ("Peru", "wallet", 1),
    ]


def test_top_product_by_country_keeps_ties(sales):
    assert rows(reports.top_product_by_country(sales)) == [
        ("Chad", None, 1), ("Chad", "rice", 1), ("China", "lamp", 5), ("China", "rice", 5),
        ("Peru", "pen", 7), (None, "rice", 8),
    ]


def test_literal_best_product_credits_other_countries_products(sales):
    literal = rows(reports.top_product_by_country_literal(sales))
    assert Counter(literal) == Counter([
        ("Chad", None, 1), ("Chad", "rice", 1), ("China", "lamp", 5), ("China", "rice", 5),
        ("China", "tea", 5), ("Peru", "pen", 7), (None, "rice", 8),
    ])
    assert [r[2] for r in literal] == sorted(r[2] for r in literal)
    assert not Counter(rows(reports.top_product_by_country(sales))) - Counter(literal)


def test_units_by_time_all_null_sum_is_null(sales):
    same(reports.units_by_time(sales), [
        ("12:30 AM", 2), ("4:00 AM", 4), ("9:15 AM", 6), ("9:45 AM", 1), ("12:00 PM", 5),
        ("3:00 PM", 7), ("4:00 PM", 4), ("11:00 PM", None), ("11:59 PM", 5),
    ])


def test_units_by_year_and_categories_sum_to_it(yearly):
    by_year = rows(reports.units_by_year(yearly))
    assert Counter(by_year) == Counter([(2017, 1), (2018, 5), (2019, 7), (2020, 10), (2021, 11)])
    by_cat = rows(reports.category_units_by_year(yearly))
    assert Counter(by_cat) == Counter([
        ("Food", 2017, 1), ("Food", 2018, 5), ("Food", 2020, 8), ("Food", 2021, 5),
        ("Home", 2021, 6), ("Office", 2019, 7), ("Office", 2020, 2),
    ])
    totals = Counter()
    for _, year, qty in by_cat:
        totals[year] += qty or 0
    assert dict(totals) == dict(by_year)


def test_top_products_by_year_excludes_unlisted_years(yearly):
    same(reports.top_products_by_year(yearly), [
        (2018, "tea", 5), (2019, "pen", 7), (2020, "rice", 8), (2020, "pen", 2),
        (2021, "lamp", 5), (2021, "rice", 5), (2021, None, 1),
    ])
    assert len(rows(reports.top_products_by_year(yearly, k=1))) == 4


def test_busiest_hours_maps_noon_and_midnight(yearly):
    assert rows(reports.busiest_hours(yearly)) == [(9, 2), (23, 2), (0, 1), (4, 1), (12, 1), (15, 1), (16, 1)]


def test_busiest_dates_skips_null_products(sales):
    d = dt.date
    assert rows(reports.busiest_dates(sales)) == [
        (d(2018, 12, 31), 2), (d(2020, 3, 1), 2), (d(2021, 1, 5), 2),
        (d(2017, 6, 1), 1), (d(2019, 7, 4), 1), (d(2020, 3, 2), 1),
    ]


def test_category_transactions_ascending_cut(sales):
    assert rows(reports.category_transactions(sales, k=3)) == [("Home", 2), ("Office", 2), ("Food", 6)]
    assert rows(reports.category_transactions(sales, k=1, ascending=False)) == [("Food", 6)]


def test_top_customers(sales):
    assert rows(reports.top_customers_successful(sales)) == [
        (3, "Cy", "Peru", 3), (1, "Ada", "China", 2), (4, "Di, Jr.", "Chad", 2),
        (5, "Ed", None, 2), (2, "Bo", "China", 1),
    ]
    assert rows(reports.top_customers_failed(sales)) == [(2, "Bo", "China", 2)]


def test_website_reports(sales):
    assert rows(reports.website_country_successes(sales)) == [
        ("China", "a.example", 3), (None, "c.example", 2), ("Peru", "a.example", 2),
        ("Chad", "b.example", 1), ("Chad", "c.example", 1), ("Peru", "c.example", 1),
    ]
    assert rows(reports.website_country_failures(sales)) == [("China", "a.example", 1), ("China", "b.example", 1)]
    assert rows(reports.website_successes(sales)) == [("a.example", 5), ("c.example", 4), ("b.example", 1)]


def test_sales_by_country(sales):
    same(reports.sales_by_country(sales), [
        ("Chad", D("4.99")), ("China", D("61.00")), ("Peru", D("5.00")), (None, D("16.00"))
    ])


def test_am_pm_sales_drops_one_sided_and_null_countries(sales):
    assert rows(reports.am_pm_sales(reports.derive_time_sales(sales))) == [("China", D("50.00"), D("11.00"))]


def test_am_pm_halves_sum_to_sales_by_country(sales):
    halves = {c: pm + am for c, pm, am in rows(reports.am_pm_sales(reports.derive_time_sales(sales)))}
    totals = dict(rows(reports.sales_by_country(sales)))
    for country, both in halves.items():
        assert both == totals[country]


def test_website_free_and_cheap_units(sales):
    assert rows(reports.website_free_and_cheap_units(sales)) == [("a.example", D("114.00"), 2, 7)]


def test_reports_registry_builds_every_report(sales, yearly):
    inputs = {"sales": sales, "yearly": yearly, "time_sales": reports.derive_time_sales(sales)}
    for report in reports.REPORTS.values():
        df = report.build(inputs[report.source])
        assert set(report.export_columns) <= set(df.columns)
        ordered = df.orderBy(*reports.sort_columns(report.sort)) if report.sort else df
        ordered.select(*(report.export_columns or df.columns)).collect()
