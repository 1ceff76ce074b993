"""Monitoring the order feed: how late accepted messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.clean import ACCEPTED, clean_messages

SECONDS_PER_DAY = 86400


def utc_day(ts: str = "timestamp"):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def message_lateness_by_day(messages: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC broker day: accepted messages, those produced more than
    ``late_after_days`` days after their order date, and the largest delay in days."""
    accepted = clean_messages(messages).where(F.col("outcome") == F.lit(ACCEPTED))
    day = utc_day()
    delay = F.datediff(day, F.col("order_date"))
    return (
        accepted.select(day.alias("broker_day"), delay.alias("delay_days"))
        .groupBy("broker_day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("delay_days") > late_after_days, F.lit(1))).alias("late_messages"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )
