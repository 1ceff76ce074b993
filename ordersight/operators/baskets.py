"""Market baskets: the set of distinct products of one paid order.

Baskets are built from distinct (order, product) pairs, so repeated rows and
several lines of one product never count twice, and a busy order is reduced to
its distinct products before any shuffle of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.money import paid


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of paid lines with both ids present."""
    return (
        sales.where(paid() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def co_occurrence_counts(
    items: DataFrame,
    basket: str,
    item: str,
    names: tuple[str, str] = ("item_a", "item_b"),
    items_per_split: int = 256,
    count_name: str = "orders",
) -> DataFrame:
    """Baskets containing both items, for every pair of distinct items (a < b)
    found together in a basket; ``items`` holds distinct (basket, item) rows.

    Basket items are joined with themselves on the basket. A basket's pairs are
    what the output must count, so they are emitted once per (basket, pair)
    and summed with a partial and final aggregate. Items are shuffled by basket
    once, to count each basket's items, and joined where they are. A large basket
    would put all of its pairs into one task that way, so a basket with more than
    ``items_per_split`` items is split: its left-hand items are spread over
    ``ceil(n / items_per_split)`` hash splits and its right-hand items are
    copied to every split, so each task pairs at most ``items_per_split`` items
    with the basket's n items. Only the items of such baskets are shuffled again.
    """
    a, b = names
    sized = items.where(F.col(basket).isNotNull()).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(basket)))
    small = sized.where(F.col("_n") <= items_per_split)
    near = small.select(basket, F.col(item).alias(a)).join(small.select(basket, F.col(item).alias(b)), basket)

    large = sized.where(F.col("_n") > items_per_split).withColumn("_splits", F.ceil(F.col("_n") / F.lit(items_per_split)).cast("int"))
    left = large.select(
        basket,
        F.pmod(F.xxhash64(item), F.col("_splits")).cast("int").alias("_split"),
        F.col(item).alias(a),
    )
    right = large.select(
        basket,
        F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_split"),
        F.col(item).alias(b),
    )
    pairs = near.select(a, b).unionByName(left.join(right, [basket, "_split"]).select(a, b)).where(F.col(a) < F.col(b))
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_name))


def product_pair_counts(sales: DataFrame, items_per_split: int = 256) -> DataFrame:
    """Orders containing both products, for every co-occurring pair (a < b)."""
    return co_occurrence_counts(
        basket_items(sales), "order_id", "product_id", ("product_a", "product_b"), items_per_split
    )


def website_customer_overlap(sales: DataFrame, items_per_split: int = 256) -> DataFrame:
    """Customers who paid on both websites, for every pair of distinct non-NULL
    websites (a < b). The guest account is one customer, whose websites form one
    large basket; baskets over ``items_per_split`` websites are split across tasks."""
    shops = (
        sales.where(paid() & F.col("customer_id").isNotNull() & F.col("website").isNotNull())
        .select("customer_id", "website")
        .distinct()
    )
    return co_occurrence_counts(
        shops, "customer_id", "website", ("website_a", "website_b"), items_per_split, count_name="customers"
    )


def category_cross_sell(sales: DataFrame, items_per_split: int = 256) -> DataFrame:
    """Paid orders holding both categories, for every pair of distinct non-NULL
    categories bought in the same order (a < b, compared as stored)."""
    categories = (
        sales.where(paid() & F.col("order_id").isNotNull() & F.col("product_category").isNotNull())
        .select("order_id", "product_category")
        .distinct()
    )
    return co_occurrence_counts(
        categories, "order_id", "product_category", ("category_a", "category_b"), items_per_split
    )


def frequent_product_sets(sales: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set contained in at least ceil(min_support * baskets) baskets.

    Uses Spark ML's parallel FP-growth, which counts frequent items, then mines
    conditional pattern trees partitioned by item across tasks.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = basket_items(sales).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Paid orders by their number of distinct products, with the orders' total and
    average paid revenue."""
    paid_rows = sales.where(paid() & F.col("order_id").isNotNull())
    per_order = paid_rows.groupBy("order_id").agg(
        F.count_distinct("product_id").cast("int").alias("basket_size"),
        F.sum(F.col("qty") * F.col("price")).alias("_sales"),
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("_sales"), 2).cast("decimal(38,2)").alias("total_sales"),
        (F.sum("_sales").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_sales"),
    )
