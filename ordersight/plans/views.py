"""Ad-hoc SQL over the order tables under the view and column names of the
original CSV exports, so SQL written against them runs unchanged.

* ``market_data``  -- order lines (``Date`` is the calendar day, ``Time`` the clock text)
* ``market_data1`` -- yearly order lines (``Date`` is the year, ``Time`` the hour)
* ``timeSales``    -- unrounded paid revenue per ``Country`` and ``Time``

Column names are case-insensitive in Spark SQL, as they were in the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.plans.reports import derive_time_sales

_EXPORT_NAMES = {
    "order_id": "Order_ID",
    "customer_id": "Customer_ID",
    "customer_name": "Customer_name",
    "product_id": "Product_ID",
    "product_name": "Product_Name",
    "product_category": "Product_category",
    "payment_type": "Payment_Type",
    "qty": "Qty",
    "price": "Price",
    "order_date": "Date",
    "order_year": "Date",
    "order_time": "Time",
    "order_hour": "Time",
    "country": "Country",
    "city": "City",
    "website": "Ecomerence_website_name",
    "payment_txn_id": "Payment_txn_id",
    "payment_txn_success": "Payment_txn_success",
    "failure_reason": "Failure_Reason",
}

# An ad-hoc question over the export-named columns: the cities with the largest paid baskets.
EXAMPLE_SQL = (
    "SELECT City, Country, SUM(Qty) AS units, COUNT(DISTINCT Order_ID) AS orders FROM market_data "
    "WHERE Payment_txn_success = 'Y' AND City IS NOT NULL GROUP BY City, Country "
    "ORDER BY units DESC NULLS LAST, City, Country NULLS FIRST LIMIT 20"
)


def _renamed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(_EXPORT_NAMES.get(c, c)) for c in df.columns])


def register_views(spark: SparkSession, sales: DataFrame, yearly: DataFrame) -> None:
    """Register ``market_data``, ``market_data1`` and ``timeSales`` as temporary views."""
    _renamed(sales).createOrReplaceTempView("market_data")
    _renamed(yearly).createOrReplaceTempView("market_data1")
    derive_time_sales(sales).select(
        F.col("country").alias("Country"), F.col("order_time").alias("Time"), F.col("sales").alias("Sales")
    ).createOrReplaceTempView("timeSales")


def sql_over_views(spark: SparkSession, sales: DataFrame, yearly: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Answer one SQL statement over the three views; ``args`` binds named parameters."""
    register_views(spark, sales, yearly)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
