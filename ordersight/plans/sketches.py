"""Approximate answers with stated error bounds, for inputs too large to count exactly.

* distinct paying customers per country: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, well inside a 5% bound;
* line-amount percentiles per country: Greenwald-Khanna summaries
  (``percentile_approx``) whose rank error is 1/accuracy of the group size;
* heavy-hitter products: the per-name totals are a plain distributed
  aggregation and the 1% threshold comes from a scalar subquery over the same
  rows, so the answer is exact at the cost of one extra partial aggregate.

All three are mergeable partial aggregates: each task summarises its rows and
only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.money import line_amount, paid

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_country(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL paying customer ids per country."""
    return (
        sales.where(paid())
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    )


def approx_line_amount_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of paid line amounts (qty * price) per country."""
    amounts = sales.where(paid()).select("country", line_amount().alias("amount")).where(
        F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return amounts.groupBy("country").agg(q.alias("_q")).select(
        "country",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product names holding at least ``share`` of all paid units (non-NULL qty)."""
    rows = sales.where(paid() & F.col("qty").isNotNull())
    total = rows.agg(F.sum("qty").cast("double")).scalar()
    per_name = rows.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.sum("qty").cast("bigint").alias("qty")
    )
    return per_name.where(F.col("qty").cast("double") >= F.lit(share) * total)
