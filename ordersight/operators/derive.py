"""Columns derived from an order line: order year and hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.clock import hour_of_day


def derive_order_year(sales: DataFrame) -> DataFrame:
    """Add ``order_year`` INT, the calendar year of ``order_date`` (NULL stays NULL)."""
    return sales.withColumn("order_year", F.year("order_date").cast("int"))


def derive_order_hour(sales: DataFrame) -> DataFrame:
    """Add ``order_hour`` INT 0-23 parsed from the free-text ``order_time``."""
    return sales.withColumn("order_hour", hour_of_day("order_time"))
