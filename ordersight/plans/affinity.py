"""Products that go together, and products that replace each other."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.money import paid
from ordersight.operators.baskets import product_pair_counts
from ordersight.session import run_dir

PURCHASES_PER_TASK = 2_000_000
MATRIX_CELLS = 16_000_000
STEPS_PER_WORD = 63


def best_in_block(purchases: pd.DataFrame, together: pd.DataFrame, k: int, cells: int = MATRIX_CELLS) -> pd.DataFrame:
    """Each customer's ``k`` best products among those of ``together`` that the customer doesn't own."""
    found = []
    if len(purchases) and len(together):
        known, row = np.unique(together["product_a"], return_inverse=True)
        offered, column = np.unique(together["product_b"], return_inverse=True)
        common = np.zeros((len(known), len(offered)))
        common[row, column] = together["orders"]
        customers, customer = np.unique(purchases["customer_id"], return_inverse=True)
        products = purchases["product_id"].to_numpy()
        order = np.argsort(customer, kind="stable")
        customer, products = customer[order], products[order]
        step = max(1, cells // (4 * max(common.shape)))
        for first in range(0, len(customers), step):
            own = slice(*np.searchsorted(customer, [first, first + step]))
            who, what = customer[own] - first, products[own]
            owns = np.zeros((min(step, len(customers) - first), len(known)))
            at = np.minimum(np.searchsorted(known, what), len(known) - 1)
            owns[who[known[at] == what], at[known[at] == what]] = 1
            scores = owns @ common
            at = np.minimum(np.searchsorted(offered, what), len(offered) - 1)
            scores[who[offered[at] == what], at[offered[at] == what]] = 0
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, best, 1)
            who, place = np.nonzero(values)
            found.append(pd.DataFrame({"customer_id": customers[first + who], "product_id": offered[best[who, place]], "score": values[who, place].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"customer_id": [], "product_id": [], "score": []}, dtype="int64")


def product_recommendations(sales: DataFrame, k: int = 5, purchases_per_task: int = PURCHASES_PER_TASK, cells: int = MATRIX_CELLS) -> DataFrame:
    """For each customer, the ``k`` products not yet bought that most often share orders with what the customer bought.

    A product's score is the sum, over the customer's products, of the paid orders that hold both; ties go to
    the lower id. This is the product of two sparse matrices, purchases and common orders. Joining them row by row would
    emit every customer's products times their neighbours, so tasks multiply blocks instead: some of the customers with
    some of the products on offer, with at most ``cells`` numbers in a matrix. Only each block's ``k`` best per customer leave the task.
    """
    bought = (
        sales.where(paid() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct()
    )
    path = run_dir(sales.sparkSession, "purchases")  # counted first, then multiplied
    bought.write.parquet(path)
    bought = sales.sparkSession.read.schema(bought.schema).parquet(path)
    purchases, products = bought.agg(F.count(F.lit(1)), F.approx_count_distinct("product_id")).first()
    parts, blocks = -(-purchases // purchases_per_task) or 1, -(-products * products // cells) or 1
    pairs = product_pair_counts(sales)
    together = pairs.unionByName(pairs.select(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), "orders"))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = bought.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    right = together.withColumn("block", F.pmod(F.xxhash64("product_b"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))

    def multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(left, right, k, cells)

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(multiply, "customer_id bigint, product_id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return found.withColumn("position", best).where(F.col("position") <= k).select("customer_id", "position", "product_id", "score")


def _moves(units: Column, first: int, last: int, rising: bool) -> Column:
    """One bit for each step from month ``first`` to ``last``: whether the units rise, or fall."""
    def bit(i: Column) -> Column:
        now, then = F.get(units, i), F.get(units, i + 1)
        return F.when(then > now if rising else then < now, 1).otherwise(0).cast("long")

    return F.aggregate(F.sequence(F.lit(first), F.lit(last - 1)), F.lit(0).cast("long"), lambda word, i: word * 2 + bit(i))


def product_substitutes(sales: DataFrame, products_per_split: int = 1_000) -> DataFrame:
    """Pairs of a category's products whose paid units more often move in opposite directions than in the same one.

    Months run without gaps over all paid lines with a product name, category and day; a month without sales
    counts 0 units. Each product's rises and falls are bit sets, so a pair costs a few bit counts. The products of a large
    category are split: each task pairs about ``products_per_split`` of them with all the others.
    """
    used = sales.where(paid() & F.col("product_name").isNotNull() & F.col("product_category").isNotNull() & F.col("order_date").isNotNull())
    month = F.year("order_date") * 12 + F.month("order_date")
    first, last = used.agg(F.min(month), F.max(month)).first()
    steps = last - first if last else 0
    monthly = used.groupBy("product_category", "product_name", (month - F.lit(first)).alias("month")).agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))
    products = monthly.groupBy("product_category", "product_name").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"))
    units = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda m: F.coalesce(F.element_at("by_month", m), F.lit(0).cast("long")))
    words = [(at, min(at + STEPS_PER_WORD, steps)) for at in range(0, steps, STEPS_PER_WORD)]
    moves = {f"{name}{i}": _moves(F.col("units"), a, b, name == "rise") for i, (a, b) in enumerate(words) for name in ("rise", "fall")}
    moving = products.select("product_category", "product_name", units.alias("units")).withColumns(moves).drop("units")

    sizes = moving.groupBy("product_category").agg(F.ceil(F.count(F.lit(1)) / products_per_split).cast("int").alias("splits"))
    sized = moving.join(sizes, "product_category")
    left = sized.withColumn("split", F.pmod(F.xxhash64("product_name"), "splits").cast("int")).drop("splits").withColumnRenamed("product_name", "product_a")
    right = sized.select(
        "product_category", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"), F.col("product_name").alias("product_b"),
        *[F.col(m).alias(f"other_{m}") for m in moves],
    )

    def common(one: str, other: str) -> Column:
        return reduce(add, [F.bit_count(F.col(f"{one}{i}").bitwiseAND(F.col(f"other_{other}{i}"))) for i in range(len(words))], F.lit(0)).cast("long")

    pairs = left.join(right, ["product_category", "split"]).where("product_a < product_b").select(
        "product_category", "product_a", "product_b",
        (common("rise", "fall") + common("fall", "rise")).alias("opposite_months"), (common("rise", "rise") + common("fall", "fall")).alias("same_months"),
    )
    return pairs.where("opposite_months > same_months")
