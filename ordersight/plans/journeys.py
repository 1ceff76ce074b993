"""What customers buy next: frequent sequences of categories over their paid days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.money import paid


def category_days(sales: DataFrame) -> DataFrame:
    """(customer_id, sequence): the distinct categories of each paid day, in order of days.

    A sequence has at most one entry per day and category, so even an account that many buyers share stays small.
    """
    lines = sales.where(paid() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.trim("product_category") != ""))
    days = lines.groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_category")).alias("categories"))
    dated = F.sort_array(F.collect_list(F.struct("order_date", "categories")))
    return days.groupBy("customer_id").agg(dated.alias("days")).select("customer_id", F.col("days.categories").alias("sequence"))


def category_sequences(sales: DataFrame, min_share: float = 0.02, max_length: int = 3) -> DataFrame:
    """(sequence, customers, followed): category sequences of two or more days that ``min_share`` of all customers show.

    ``sequence`` lists the categories bought on each of its days; other days may lie between. ``followed`` is the
    share of customers who, having shown all but the last day's categories, went on to show those too.
    ``max_length`` bounds the number of categories in a sequence.
    """
    from pyspark.ml.fpm import PrefixSpan

    found = PrefixSpan(minSupport=min_share, maxPatternLength=max_length, sequenceCol="sequence").findFrequentSequentialPatterns(category_days(sales))
    sets = F.transform("sequence", lambda day: F.sort_array(day))
    found = found.select(sets.alias("sequence"), F.col("freq").alias("customers"))
    begun = found.select(F.col("sequence").alias("begun"), F.col("customers").alias("beginners"))
    longer = found.where(F.size("sequence") > 1).withColumn("begun", F.slice("sequence", 1, F.size("sequence") - 1))
    return longer.join(begun, "begun").select("sequence", "customers", (F.col("customers") / F.col("beginners")).alias("followed"))
