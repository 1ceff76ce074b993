"""Plan-level guards for every batch job that reads the tables lazily.

At scale the expensive mistakes are Python evaluation on the hot path, a window
sorting raw rows of a whole group in one task, a sort-merge join feeding on
unaggregated rows and a cross join. These tests read the physical plans.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import trends
from tests.edge_rows import edge_sales

LAZY_JOBS = [
    "derive_order_year", "derive_order_hour", "derive_time_sales", "top_countries_by_sales",
    "category_units_in_country", "payment_types_by_country", "top_product_by_country",
    "top_product_by_country_literal", "units_by_time", "units_by_year", "category_units_by_year",
    "top_products_by_year", "busiest_hours", "busiest_dates", "category_transactions",
    "top_customers_successful", "top_customers_failed", "website_country_successes",
    "website_country_failures", "website_successes", "sales_by_country", "am_pm_sales",
    "website_free_and_cheap_units", "daily_sales_trend", "monthly_category_sales",
    "category_units_year_over_year", "hourly_sales_profile", "payment_failure_rate_by_website",
    "failure_reasons_by_payment_type", "payment_type_revenue_share", "partially_failed_orders",
    "website_failure_spikes", "category_price_bands", "hourly_failure_profile",
    "customer_order_summary",
    "customer_cohort_retention", "customers_in_many_countries", "repeat_customer_rate_by_country",
    "category_revenue_rank_by_country", "country_name_variants", "product_price_history",
    "customer_lifetime_value", "basket_size_distribution", "city_sales_concentration",
    "customer_churn_flags", "category_cross_sell", "website_customer_overlap",
    "approx_distinct_customers_by_country",
    "approx_line_amount_quantiles", "approx_top_products", "product_pair_counts",
    "decode_messages", "parse_order_messages", "lenient_numeric_cast", "reject_reasons_summary",
    "partition_offsets_summary", "message_lateness_by_day", "limit_rows", "payment_retry_outcomes",
]

# Windows that legitimately read rows straight from a scan: the offset chunks
# are bounded by the chunk size, not by the size of a topic partition.
CHUNKED_WINDOWS = {"partition_offsets_summary"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _operator_lines(plan: str) -> list[str]:
    return [ln.strip().lstrip(":+- ").strip() for ln in plan.split("\n") if ln.strip()]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_on_the_hot_path(spark, tables_small, name):
    plan = _plan(getattr(jobs, name)(spark, tables_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join(spark, tables_small, name):
    plan = _plan(getattr(jobs, name)(spark, tables_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(set(LAZY_JOBS) - CHUNKED_WINDOWS))
def test_windows_run_over_aggregates(spark, tables_small, name):
    lines = _operator_lines(_plan(getattr(jobs, name)(spark, tables_small)))
    for i, line in enumerate(lines):
        if not line.startswith("Window "):
            continue
        below = lines[i + 1:]
        next_agg = next((j for j, ln in enumerate(below) if ln.startswith("*") and "HashAggregate" in ln
                         or ln.startswith("HashAggregate") or "HashAggregate(" in ln), None)
        next_scan = next((j for j, ln in enumerate(below) if "FileScan" in ln), None)
        assert next_agg is not None and (next_scan is None or next_agg < next_scan), (name, line[:120])


def test_status_filter_is_pushed_into_every_report_scan(spark, tables_small):
    for name in ("top_countries_by_sales", "busiest_dates", "top_products_by_year", "website_successes"):
        plan = _plan(getattr(jobs, name)(spark, tables_small))
        assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(payment_txn_success,Y\)", plan), name


def test_sales_cube_counts_customers_without_copying_their_rows(spark, tmp_path):
    sales = edge_sales(spark, str(tmp_path))
    sales = sales.union(sales.withColumn("customer_id", F.lit(None).cast("bigint"))).union(sales.withColumn("country", F.lit("Peru")))
    cube = trends.sales_cube(sales)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    dimensions = ["order_year", "country", "product_category", "website"]
    direct = sales.where("payment_txn_success = 'Y'").withColumn("order_year", F.year("order_date")).cube(*dimensions).agg(
        F.grouping_id().alias("level"), F.count_distinct("customer_id").alias("customers")
    )
    want = Counter(tuple(r) for r in direct.select("level", *dimensions, "customers").collect())
    assert Counter(tuple(r) for r in cube.select("level", *dimensions, "customers").collect()) == want
