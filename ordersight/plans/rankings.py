"""Rankings within a group, computed over small aggregated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.money import line_amount, paid, revenue, round_money


def category_revenue_rank_by_country(sales: DataFrame) -> DataFrame:
    """Each country's product categories ranked by paid revenue (1 = highest).

    Equal revenue shares a rank and the next rank follows without gaps
    (``dense_rank``); NULL revenue ranks last.
    """
    totals = sales.where(paid()).groupBy("country", "product_category").agg(revenue().alias("sales"))
    order = Window.partitionBy("country").orderBy(F.col("sales").desc_nulls_last())
    return totals.withColumn("rank", F.dense_rank().over(order).cast("int"))


def city_sales_concentration(sales: DataFrame) -> DataFrame:
    """Per country: its top city by paid revenue, that city's revenue, the
    country's, the top city's share and the number of city groups.

    Ties for the top city go to the city first in ascending order (NULL first).
    Windows run over the small per-(country, city) aggregate.
    """
    pairs = sales.where(paid()).groupBy("country", "city").agg(F.sum(line_amount()).alias("_s"))
    country = Window.partitionBy("country")
    order = country.orderBy(F.col("_s").desc_nulls_last(), F.col("city").asc_nulls_first())
    ranked = pairs.select(
        "*",
        F.row_number().over(order).alias("_rank"),
        F.sum("_s").over(country).alias("_total"),
        F.count(F.lit(1)).over(country).alias("cities"),
    )
    share = F.when(F.col("_total") != 0, F.col("_s").cast("double") / F.col("_total").cast("double"))
    return ranked.where(F.col("_rank") == 1).select(
        "country",
        F.col("city").alias("top_city"),
        round_money(F.col("_s")).alias("top_city_sales"),
        round_money(F.col("_total")).alias("country_sales"),
        share.alias("share"),
        "cities",
    )
