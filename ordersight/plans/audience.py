"""Distinct customers of any range of days, from sketches kept per day.

Distinct counts can't be added up: a customer of two days counts once. A theta sketch per day can be
merged, and two merged ones compared, so any period and its overlap with another are answered from
one small row per day without reading the order lines again. New lines are stored by adding sketches,
never by rewriting old ones; a day then has several rows, which readers merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.money import paid

LOG_ENTRIES = 14  # 16,384 entries: a standard error of about 0.8%


def daily_customer_sketches(sales: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """(order_date, customers): a sketch of each day's customer ids with a paid line."""
    lines = sales.where(paid() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return lines.groupBy("order_date").agg(F.theta_sketch_agg("customer_id", log_entries).alias("customers"))


def distinct_customers(sketches: DataFrame, first_day: str, last_day: str, log_entries: int = LOG_ENTRIES) -> int:
    """About how many customers paid from ``first_day`` to ``last_day``, both included (``yyyy-MM-dd``)."""
    days = sketches.where(F.col("order_date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    return days.agg(F.theta_sketch_estimate(F.theta_union_agg("customers", log_entries))).first()[0] or 0


def audience_by_month(sketches: DataFrame, months: int = 12, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Per month with sales: its customers, those of the last ``months`` months, and how many of the month's are known.

    ``year_customers`` counts this month and the ``months`` - 1 before it; ``returning_customers`` are this month's who also
    paid in one of those earlier months. Each month's sketch is copied to the ``months`` periods it belongs to.
    """
    monthly = sketches.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.theta_union_agg("customers", log_entries).alias("customers"))
    reached = monthly.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.struct(F.add_months("month", n).alias("month"), n.alias("age")))).alias("at"),
        "customers",
    )
    own = F.when(F.col("at.age") == 0, F.col("customers"))
    earlier = F.when(F.col("at.age") > 0, F.col("customers"))
    periods = reached.groupBy("at.month").agg(
        F.theta_union_agg(own, log_entries).alias("own"), F.theta_union_agg(earlier, log_entries).alias("earlier"), F.count(own).alias("present")
    )
    return periods.where("present > 0").select(
        "month",
        F.theta_sketch_estimate("own").alias("customers"),
        F.theta_sketch_estimate(F.theta_union("own", "earlier", log_entries)).alias("year_customers"),
        F.theta_sketch_estimate(F.theta_intersection("own", "earlier")).alias("returning_customers"),
    )
