"""Payment outcomes: failure rates, failure reasons and revenue shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.clock import hour_of_day, minute_of_day
from ordersight.functions.money import failed, line_amount, paid, round_money


def payment_failure_rate_by_website(sales: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per (website, payment type), over lines
    whose status is exactly 'Y' or 'N'."""
    status = F.col("payment_txn_success")
    return (
        sales.where(status.isin("Y", "N"))
        .groupBy("website", "payment_type")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed(), F.lit(1))).alias("failures"))
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("attempts").cast("double"))
    )


def failure_reasons_by_payment_type(sales: DataFrame) -> DataFrame:
    """Failed payments per (payment type, failure reason), most frequent first."""
    return (
        sales.where(failed())
        .groupBy("payment_type", "failure_reason")
        .agg(F.count(F.lit(1)).alias("failures"))
        .orderBy(
            F.col("failures").desc(),
            F.col("payment_type").asc_nulls_first(),
            F.col("failure_reason").asc_nulls_first(),
        )
    )


def payment_type_revenue_share(sales: DataFrame) -> DataFrame:
    """Each payment type's paid revenue in a country and its share of the country's.

    The country total is a window sum over the small per-pair aggregate, so the
    input is scanned and shuffled once.
    """
    pairs = sales.where(paid()).groupBy("country", "payment_type").agg(F.sum(line_amount()).alias("_sum"))
    country_sum = F.sum("_sum").over(Window.partitionBy("country"))
    share = F.when(country_sum != 0, F.col("_sum").cast("double") / country_sum.cast("double"))
    return pairs.select("country", "payment_type", round_money(F.col("_sum")).alias("sales"), share.alias("share"))


def partially_failed_orders(sales: DataFrame) -> DataFrame:
    """Orders with at least one paid and one failed line: lines and amounts of each
    outcome, so the revenue left behind by failed payments can be followed up.

    One aggregation keyed by order, with a partial aggregate before the shuffle,
    so even an unusually large order reaches the final step as a few partial rows.
    """
    amount = line_amount()
    return (
        sales.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.when(paid(), F.lit(1))).alias("paid_lines"),
            F.count(F.when(failed(), F.lit(1))).alias("failed_lines"),
            round_money(F.sum(F.when(paid(), amount))).alias("paid_sales"),
            round_money(F.sum(F.when(failed(), amount))).alias("failed_sales"),
        )
        .where((F.col("paid_lines") > 0) & (F.col("failed_lines") > 0))
    )


def website_failure_spikes(sales: DataFrame, factor: float = 2.0, min_failures: int = 3) -> DataFrame:
    """Days on which a website's failure rate is at least ``factor`` times its usual
    rate, with at least ``min_failures`` failed payments that day.

    Lines whose status is exactly 'Y' or 'N' and that have a website and a day
    count. The usual rate is the website's failures over attempts across all its
    days, a window over the small per-(website, day) aggregate.
    """
    status = F.col("payment_txn_success")
    daily = (
        sales.where(status.isin("Y", "N") & F.col("website").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("website", "order_date")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed(), F.lit(1))).alias("failures"))
    )
    site = Window.partitionBy("website")
    usual = F.sum("failures").over(site).cast("double") / F.sum("attempts").over(site).cast("double")
    rate = F.col("failures").cast("double") / F.col("attempts").cast("double")
    return (
        daily.select("website", "order_date", "attempts", "failures", rate.alias("failure_rate"), usual.alias("usual_rate"))
        .where(
            (F.col("failures") >= min_failures)
            & (F.col("failure_rate") > F.col("usual_rate"))
            & (F.col("failure_rate") >= F.lit(factor) * F.col("usual_rate"))
        )
    )


def hourly_failure_profile(sales: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per hour of day parsed from the order
    time (NULL when the text is not a clock time), over lines whose status is
    exactly 'Y' or 'N'."""
    status = F.col("payment_txn_success")
    return (
        sales.where(status.isin("Y", "N"))
        .groupBy(hour_of_day("order_time").alias("order_hour"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed(), F.lit(1))).alias("failures"))
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("attempts").cast("double"))
    )


def payment_retry_outcomes(sales: DataFrame) -> DataFrame:
    """Failed payments per customer and day, and how many of them were retried.

    A failure is retried when the customer paid for the same product on the same day at the same
    minute or later; one paid line may answer several failures. Lines whose time isn't a clock
    time neither are retried nor answer. Lines are first counted by minute, so that even a shared
    account brings at most one row per minute of the day to the comparison.
    """
    line = ["customer_id", "order_date", "product_id"]
    by_minute = (
        sales.where("customer_id IS NOT NULL AND order_date IS NOT NULL AND payment_txn_success IN ('Y', 'N')")
        .groupBy(*line, minute_of_day("order_time").alias("minute"))
        .agg(F.count_if(failed()).alias("failures"), F.bool_or(paid()).alias("answers"))
    )
    last_paid = F.max(F.when(F.col("answers"), F.col("minute"))).over(Window.partitionBy(*line))
    return (
        by_minute.withColumn("retried", F.when(F.col("minute") <= last_paid, F.col("failures")).otherwise(0))
        .groupBy("customer_id", "order_date")
        .agg(F.sum("failures").alias("failures"), F.sum("retried").alias("retried"))
        .where("failures > 0")
    )
