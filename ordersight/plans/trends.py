"""Sales over time: per day, per month and category, per year, per hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.clock import hour_of_day
from ordersight.functions.money import line_amount, paid, revenue, round_money, units


def daily_sales_trend(sales: DataFrame) -> DataFrame:
    """Paid revenue, units and lines per calendar day, oldest first."""
    return (
        sales.where(paid())
        .groupBy("order_date")
        .agg(revenue().alias("sales"), units().alias("qty"), F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("order_date").asc_nulls_first())
    )


def monthly_category_sales(sales: DataFrame) -> DataFrame:
    """Paid revenue and units per (category, first day of the month)."""
    return (
        sales.where(paid())
        .groupBy("product_category", F.trunc("order_date", "month").alias("month"))
        .agg(revenue().alias("sales"), units().alias("qty"))
    )


def category_units_year_over_year(yearly: DataFrame) -> DataFrame:
    """Paid units per (category, year) with the previous year's units and the change.

    The previous year is read with a range frame of exactly one year back, so
    a missing year gives NULL rather than the nearest earlier year.
    """
    totals = (
        yearly.where(paid() & F.col("order_year").isNotNull())
        .groupBy("product_category", "order_year")
        .agg(units().alias("qty"))
    )
    one_year_back = Window.partitionBy("product_category").orderBy("order_year").rangeBetween(-1, -1)
    return (
        totals.withColumn("prev_qty", F.max("qty").over(one_year_back))
        .withColumn("change", F.col("qty") - F.col("prev_qty"))
        .select("product_category", "order_year", "qty", "prev_qty", "change")
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Paid units and revenue per hour of day parsed from the free-text order time."""
    return (
        sales.where(paid())
        .groupBy(hour_of_day("order_time").alias("order_hour"))
        .agg(units().alias("qty"), revenue().alias("sales"))
    )


def product_price_history(sales: DataFrame) -> DataFrame:
    """Per product id and month: least and greatest unit price of paid lines, and their count."""
    return (
        sales.where(paid() & F.col("price").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def price_band(price: str = "price"):
    """'free' (0), 'under_dollar' (between 0 and 1), 'dollar_plus' (1 and up),
    'negative' (below 0); NULL for a NULL price."""
    p = F.col(price)
    return (
        F.when(p == 0, F.lit("free"))
        .when((p > 0) & (p < 1), F.lit("under_dollar"))
        .when(p >= 1, F.lit("dollar_plus"))
        .when(p < 0, F.lit("negative"))
    )


def category_price_bands(sales: DataFrame) -> DataFrame:
    """Paid lines, units and revenue per (category, price band)."""
    return (
        sales.where(paid())
        .groupBy("product_category", price_band().alias("price_band"))
        .agg(F.count(F.lit(1)).alias("lines"), units().alias("qty"), revenue().alias("sales"))
    )


CUBE = ("order_year", "country", "product_category", "website")
# Orders of the four dimensions whose beginnings are all sixteen subsets.
CUBE_ORDERS = ((0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2))


def _level(kept: tuple[int, ...]) -> int:
    """The number of a subset: 8, 4, 2 and 1 for the dimensions that are left out."""
    return sum(8 >> d for d in range(len(CUBE)) if d not in kept)


def _first_of_customer(rows: DataFrame) -> DataFrame:
    """``rows`` with ``new_<level>``: 1 on one row of each customer and combination at that level, else 0.

    Rows are sorted within their customer; where the first few dimensions change, a combination of these begins.
    """
    known: set[int] = set()
    for order in CUBE_ORDERS:
        names = [CUBE[d] for d in order]
        row_before = F.lag(F.struct(*names)).over(Window.partitionBy("customer_id").orderBy(*names))
        rows = rows.withColumn("before", row_before)
        begins, columns = F.col("before").isNull(), {}
        for n in range(len(order) + 1):
            if n:
                begins = begins | ~F.col(names[n - 1]).eqNullSafe(F.col(f"before.{names[n - 1]}"))
            level = _level(order[:n])
            if level not in known:
                known.add(level)
                columns[f"new_{level}"] = (begins & F.col("customer_id").isNotNull()).cast("int")
        rows = rows.withColumns(columns).drop("before")
    return rows


def sales_cube(sales: DataFrame) -> DataFrame:
    """Paid revenue, units, lines and customers for every subset of year, country, category and website.

    ``level`` adds 8, 4, 2 and 1 for a year, country, category and website that is left out: 0 is the
    finest level and 15 the grand total. Each customer is marked once per combination, so that customers can be
    summed like units, and only the sums of the finest combinations are multiplied by the sixteen subsets.
    """
    levels = range(1 << len(CUBE))
    by_customer = (
        sales.where(paid())
        .groupBy(F.year("order_date").alias("order_year"), *CUBE[1:], "customer_id")
        .agg(F.sum(line_amount()).alias("amount"), F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    finest = _first_of_customer(by_customer).groupBy(*CUBE).agg(
        F.sum("amount").alias("amount"), F.sum("units").alias("units"), F.sum("lines").alias("lines"),
        F.array(*[F.sum(f"new_{level}") for level in levels]).alias("new"),
    )
    subsets = [
        F.struct(F.lit(level).alias("level"), *[(F.lit(None) if level & 8 >> d else F.col(c)).alias(c) for d, c in enumerate(CUBE)], F.col("new")[level].alias("new"))
        for level in levels
    ]
    return (
        finest.select("amount", "units", "lines", F.inline(F.array(*subsets)))
        .groupBy("level", *CUBE)
        .agg(
            round_money(F.sum("amount")).alias("sales"), F.sum("units").alias("qty"), F.sum("lines").alias("transactions"), F.sum("new").alias("customers"),
        )
    )
