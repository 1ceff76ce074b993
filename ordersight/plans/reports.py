"""The nineteen sales reports.

Each report is a lazy DataFrame function over the sales table (``order_lines``
columns) or over the yearly export (``order_year``/``order_hour`` columns).
Shared semantics:

* a line is *paid* when its status is exactly ``'Y'`` and *failed* when exactly ``'N'``;
* text keys are compared exactly as stored and NULL keys form a group of their own;
* revenue is the exact decimal sum of ``qty * price``, rounded half up to cents
  once, after the sum;
* every top-k report sorts by its measure and then by its group keys ascending
  with NULLs first, so ties at the cut are decided, and ``orderBy(...).limit(k)``
  plans as a per-partition top-k (``TakeOrderedAndProject``) instead of a full sort.

All aggregations are plain ``groupBy().agg()``: Spark runs them as a partial
(map-side) and a final hash aggregate, which also absorbs skewed keys such as
the guest-checkout account. Ranking per group uses window functions over the
small aggregated table, never over raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.money import failed, is_am, is_pm, line_amount, money, paid, revenue, round_money, units
from ordersight.operators.relational import group_count_rows, group_count_values, group_revenue, top_k

DEFAULT_YEARS = (2018, 2019, 2020, 2021)


def _asc(*cols: str):
    return [F.col(c).asc_nulls_first() for c in cols]


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Paid revenue for every country (no order)."""
    return group_revenue(sales.where(paid()), ["country"])


def top_countries_by_sales(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the highest paid revenue, highest first."""
    return top_k(sales_by_country(sales), "sales", k, tie_keys=["country"])


def category_units_in_country(sales: DataFrame, country: str = "China") -> DataFrame:
    """Paid units per category within one country (exact match), largest first."""
    return (
        sales.where(paid() & (F.col("country") == F.lit(country)))
        .groupBy("product_category")
        .agg(units().alias("qty"))
        .orderBy(_desc("qty"), *_asc("product_category"))
    )


def payment_types_by_country(sales: DataFrame) -> DataFrame:
    """Paid line count for every (country, payment type) pair, sorted by the pair."""
    return group_count_rows(sales.where(paid()), ["country", "payment_type"]).orderBy(*_asc("country", "payment_type"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Paid units per (country, product name): the input of the best-product reports."""
    return sales.where(paid()).groupBy("country", "product_name").agg(units().alias("qty"))


def best_products_by_country(totals: DataFrame) -> DataFrame:
    """The products with each country's largest total, from (country, product_name, qty)."""
    best = F.rank().over(Window.partitionBy("country").orderBy(F.desc("qty")))
    return (
        totals.where(F.col("qty").isNotNull())
        .withColumn("place", best)
        .where(F.col("place") == 1)
        .select("country", "product_name", "qty")
        .orderBy(*_asc("qty", "country", "product_name"))
    )


def top_product_by_country(sales: DataFrame) -> DataFrame:
    """Each country's best-selling product names by paid units, keeping ties.

    Ranking the per-(country, product) totals and keeping the first rank lets Spark drop
    everything else before the shuffle, so a country with very many products stays cheap.
    NULL totals never qualify.
    """
    return best_products_by_country(product_totals(sales))


def best_products_of_any_country(totals: DataFrame) -> DataFrame:
    """Each country's largest total with every product that reaches it in any country."""
    maxima = (
        totals.groupBy("country").agg(F.max("qty").alias("best")).where(F.col("best").isNotNull())
    )
    matches = totals.select(F.col("product_name"), F.col("qty").alias("total"))
    return (
        maxima.join(matches, maxima["best"] == matches["total"], "inner")
        .select("country", "product_name", F.col("best").alias("qty"))
        .orderBy(*_asc("qty"))
    )


def top_product_by_country_literal(sales: DataFrame) -> DataFrame:
    """The best-product report exactly as first written: each country's largest
    total is matched against product totals of *any* country, so a product can
    be credited to a country where it was not the best seller."""
    return best_products_of_any_country(product_totals(sales))


def units_by_time(sales: DataFrame) -> DataFrame:
    """Paid units per raw order-time text (no order)."""
    return sales.where(paid()).groupBy("order_time").agg(units().alias("qty"))


def units_by_year(yearly: DataFrame) -> DataFrame:
    """Paid units per order year of the yearly export (no order)."""
    return yearly.where(paid()).groupBy("order_year").agg(units().alias("qty"))


def category_units_by_year(yearly: DataFrame) -> DataFrame:
    """Paid units per (category, year) of the yearly export (no order)."""
    return yearly.where(paid()).groupBy("product_category", "order_year").agg(units().alias("qty"))


def best_products_of_years(totals: DataFrame, years=DEFAULT_YEARS, k: int = 5) -> DataFrame:
    """At most k products of each listed year by their totals, from (order_year, product_name, qty)."""
    ranked = Window.partitionBy("order_year").orderBy(_desc("qty"), *_asc("product_name"))
    return (
        totals.where(F.col("order_year").isin(list(years)))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("order_year", "product_name", "qty")
    )


def top_products_by_year(yearly: DataFrame, years=DEFAULT_YEARS, k: int = 5) -> DataFrame:
    """At most k product names per listed year by paid units.

    One aggregation and one ranked window replace a per-year query and a union;
    the rank filter plans as a ``WindowGroupLimit``, which keeps only k rows per
    year in each partition before the window's shuffle.
    """
    totals = yearly.where(paid()).groupBy("order_year", "product_name").agg(units().alias("qty"))
    return best_products_of_years(totals, years, k)


def busiest_hours(yearly: DataFrame) -> DataFrame:
    """Paid lines with a product name per hour of the yearly export, busiest first."""
    return group_count_values(yearly.where(paid()), ["order_hour"], "product_name").orderBy(
        _desc("transactions"), *_asc("order_hour")
    )


def busiest_dates(sales: DataFrame) -> DataFrame:
    """Paid lines with a product name per calendar day, busiest first (no limit)."""
    return group_count_values(sales.where(paid()), ["order_date"], "product_name").orderBy(
        _desc("transactions"), *_asc("order_date")
    )


def category_transactions(sales: DataFrame, k: int = 10, ascending: bool = True) -> DataFrame:
    """The k categories with the fewest (or, descending, the most) paid lines."""
    counts = group_count_rows(sales.where(paid()), ["product_category"])
    return top_k(counts, "transactions", k, descending=not ascending, tie_keys=["product_category"])


def _top_customers(rows: DataFrame, k: int) -> DataFrame:
    keys = ["customer_id", "customer_name", "country"]
    return top_k(group_count_rows(rows, keys), "transactions", k, tie_keys=keys)


def top_customers_successful(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k (customer id, name, country) groups with the most paid lines."""
    return _top_customers(sales.where(paid()), k)


def top_customers_failed(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k (customer id, name, country) groups with the most failed payments."""
    return _top_customers(sales.where(failed()), k)


def _top_website_countries(rows: DataFrame, k: int) -> DataFrame:
    keys = ["country", "website"]
    return top_k(group_count_rows(rows, keys), "transactions", k, tie_keys=keys)


def website_country_successes(sales: DataFrame, k: int = 15) -> DataFrame:
    """The k (country, website) pairs with the most paid lines."""
    return _top_website_countries(sales.where(paid()), k)


def website_country_failures(sales: DataFrame, k: int = 15) -> DataFrame:
    """The k (country, website) pairs with the most failed payments."""
    return _top_website_countries(sales.where(failed()), k)


def website_successes(sales: DataFrame, k: int = 15) -> DataFrame:
    """The k websites with the most paid lines."""
    return top_k(group_count_rows(sales.where(paid()), ["website"]), "transactions", k, tie_keys=["website"])


def derive_time_sales(sales: DataFrame) -> DataFrame:
    """Unrounded paid revenue per (country, raw order time): the AM/PM comparison's input."""
    return (
        sales.where(paid())
        .groupBy("country", "order_time")
        .agg(money(F.sum(line_amount())).alias("sales"))
    )


def am_pm_sales(time_sales: DataFrame) -> DataFrame:
    """PM and AM revenue side by side for each non-NULL country with rows in both halves.

    One conditional aggregation replaces a self-join of two aggregates; the
    ``bool_or`` flags keep the join's rule that both halves must have rows,
    even when their sums are NULL.
    """
    return (
        time_sales.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            round_money(F.sum(F.when(is_pm(), F.col("sales")))).alias("pm_sales"),
            round_money(F.sum(F.when(is_am(), F.col("sales")))).alias("am_sales"),
            F.bool_or(is_pm()).alias("has_pm"),
            F.bool_or(is_am()).alias("has_am"),
        )
        .where(F.col("has_pm") & F.col("has_am"))
        .select("country", "pm_sales", "am_sales")
    )


def website_free_and_cheap_units(sales: DataFrame) -> DataFrame:
    """Per website: revenue over all its lines (paid or not), paid sub-dollar units
    and paid free units, for websites that sold both kinds.

    The revenue deliberately includes failed payments while the unit counts do
    not, as in the original report. One conditional aggregation replaces a
    three-way join of aggregates.
    """
    price = F.col("price")
    cheap = paid() & (price > 0) & (price < 1)
    free = paid() & (price == 0)
    return (
        sales.where(F.col("website").isNotNull())
        .groupBy("website")
        .agg(
            revenue().alias("total_sales"),
            units(cheap).alias("under_dollar_qty"),
            units(free).alias("free_qty"),
            F.bool_or(cheap).alias("has_cheap"),
            F.bool_or(free).alias("has_free"),
        )
        .where(F.col("has_cheap") & F.col("has_free"))
        .select("website", "total_sales", "under_dollar_qty", "free_qty")
    )


def sort_columns(spec: tuple[str, ...]) -> list:
    """Columns for a sort spec such as ``("sales desc", "country")``: descending
    sorts put NULLs last, ascending ones put them first."""
    out = []
    for item in spec:
        name, _, direction = item.partition(" ")
        out.append(_desc(name) if direction == "desc" else F.col(name).asc_nulls_first())
    return out


@dataclass(frozen=True)
class Report:
    """A report of the publishing registry.

    ``source`` names its input table (``sales``, ``yearly`` or ``time_sales``),
    ``sort`` the export order (empty when the report promises none) and
    ``export_columns`` the column order of the headerless CSV (empty: as built).
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    source: str
    sort: tuple[str, ...] = ()
    export_columns: tuple[str, ...] = ()


_BY_TRANSACTIONS = "transactions desc"
_CUSTOMER_KEYS = ("customer_id", "customer_name", "country")

REPORTS: dict[str, Report] = {
    r.name: r
    for r in [
        Report("top_countries_by_sales", top_countries_by_sales, "sales", ("sales desc", "country")),
        Report("category_units_in_country", category_units_in_country, "sales", ("qty desc", "product_category")),
        Report("payment_types_by_country", payment_types_by_country, "sales", ("country", "payment_type")),
        Report("top_product_by_country", top_product_by_country, "sales", ("qty", "country", "product_name")),
        Report("top_product_by_country_literal", top_product_by_country_literal, "sales", ("qty", "country", "product_name")),
        Report("units_by_time", units_by_time, "sales", (), ("qty", "order_time")),
        Report("units_by_year", units_by_year, "yearly", (), ("qty", "order_year")),
        Report("category_units_by_year", category_units_by_year, "yearly", (), ("qty", "product_category", "order_year")),
        Report("top_products_by_year", top_products_by_year, "yearly",
               ("order_year", "qty desc", "product_name"), ("qty", "product_name", "order_year")),
        Report("busiest_hours", busiest_hours, "yearly", (_BY_TRANSACTIONS, "order_hour"), ("transactions", "order_hour")),
        Report("busiest_dates", busiest_dates, "sales", (_BY_TRANSACTIONS, "order_date"), ("transactions", "order_date")),
        Report("category_transactions", category_transactions, "sales", ("transactions", "product_category")),
        Report("top_customers_successful", top_customers_successful, "sales", (_BY_TRANSACTIONS, *_CUSTOMER_KEYS)),
        Report("top_customers_failed", top_customers_failed, "sales", (_BY_TRANSACTIONS, *_CUSTOMER_KEYS)),
        Report("website_country_successes", website_country_successes, "sales",
               (_BY_TRANSACTIONS, "country", "website"), ("website", "transactions", "country")),
        Report("website_country_failures", website_country_failures, "sales",
               (_BY_TRANSACTIONS, "country", "website"), ("website", "transactions", "country")),
        Report("website_successes", website_successes, "sales", (_BY_TRANSACTIONS, "website")),
        Report("sales_by_country", sales_by_country, "sales"),
        Report("am_pm_sales", am_pm_sales, "time_sales"),
        Report("website_free_and_cheap_units", website_free_and_cheap_units, "sales"),
    ]
}
