"""Learned analyses: payment-failure scoring and category demand forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.clock import hour_of_day
from ordersight.functions.money import failed, paid

CATEGORICAL = ("payment_type", "website", "country", "product_category")
NUMERIC = ("qty", "price", "order_hour", "order_month", "order_dow", "line_amount")
ROWS_PER_TASK = 200_000


def spread_for_training(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in partitions of about ``rows_per_task`` at most.

    Training keeps its rows in memory, where they take many times the room of a compressed file, and reads them for every
    level of every tree. Tables that fit one task stay as they are.
    """
    count = rows.count()
    if count <= rows_per_task:
        return rows
    return rows.repartition(max(-(-count // rows_per_task), rows.sparkSession.sparkContext.defaultParallelism))


def failure_features(sales: DataFrame) -> DataFrame:
    """Labelled lines (status exactly 'Y' or 'N', with a day and transaction id)
    with model features. The label is 1.0 for a failed payment."""
    status = F.col("payment_txn_success")
    rows = sales.where(status.isin("Y", "N") & F.col("order_date").isNotNull() & F.col("payment_txn_id").isNotNull())
    return rows.select(
        "payment_txn_id",
        "order_date",
        *CATEGORICAL,
        F.col("qty").cast("double").alias("qty"),
        F.col("price").cast("double").alias("price"),
        F.coalesce(hour_of_day("order_time"), F.lit(-1)).cast("double").alias("order_hour"),
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_dow"),
        (F.col("qty") * F.col("price")).cast("double").alias("line_amount"),
        F.when(failed(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def payment_failure_model(
    sales: DataFrame, split_date: str = "2021-01-01", max_iter: int = 10, max_depth: int = 4
) -> DataFrame:
    """Train a gradient-boosted tree classifier of failed payments on lines before
    ``split_date`` and score the lines of that year; one probability per
    transaction id (the mean over its lines)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = failure_features(sales)
    start = F.to_date(F.lit(split_date))
    end = F.add_months(start, 12)
    train = data.where(F.col("order_date") < start)
    score = data.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep").fit(train)
    max_bins = max(32, max(map(len, indexer.labelsArray)) + 2)  # trees need one bin per category value
    imputed = [f"{c}_im" for c in NUMERIC]
    stages = [
        indexer,
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=indexed + imputed, outputCol="features", handleInvalid="keep"),
    ]
    prepare = Pipeline(stages=stages).fit(train)
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, seed=11)
    model = trees.fit(spread_for_training(prepare.transform(train).select("features", "label")))
    scored = model.transform(prepare.transform(score)).select(
        "payment_txn_id", vector_to_array("probability")[1].alias("p")
    )
    return scored.groupBy("payment_txn_id").agg(F.avg("p").cast("double").alias("failure_probability"))


def monthly_category_units(sales: DataFrame) -> DataFrame:
    """Paid units per (category, month) over lines with a day."""
    return (
        sales.where(paid() & F.col("order_date").isNotNull())
        .groupBy("product_category", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("qty"))
    )


def _every_month(monthly: DataFrame, last_month: Column) -> DataFrame:
    """The monthly units with a zero for each month, up to the last one, in which a category sold nothing."""
    months = F.sequence(F.min("month"), last_month, F.expr("interval 1 month"))
    calendar = monthly.groupBy(F.col("product_category").alias("category")).agg(months.alias("months")).select(
        "category", F.explode("months").alias("calendar_month")
    )
    same = F.col("category").eqNullSafe(F.col("product_category")) & (F.col("calendar_month") == F.col("month"))
    return calendar.join(monthly, same, "left").select(
        F.col("category").alias("product_category"), F.col("calendar_month").alias("month"),
        F.coalesce("qty", F.lit(0.0)).alias("qty"), F.col("month").alias("sold"),
    )


def category_demand_forecast(sales: DataFrame, recent_months: int = 3, as_of: str | None = None) -> DataFrame:
    """Next month's paid units per category: the recent level times a seasonal index.

    For each category, the level is the mean of its last ``recent_months``
    calendar months, those without sales counting as 0, and the seasonal index is the ratio of the forecast calendar month's
    historical mean to the category's overall monthly mean (1.0 without
    history). The forecast month follows the latest month in the data, or the
    month of ``as_of`` (a ``yyyy-MM-dd`` day) when given, in which case only
    months up to it are used, so the forecast can be checked against months
    that followed. All steps are aggregates and windows over the small monthly
    table.
    """
    monthly = monthly_category_units(sales)
    if as_of is not None:
        last_month = F.trunc(F.to_date(F.lit(as_of)), "month")
        monthly = monthly.where(F.col("month") <= last_month)
    else:
        last_month = monthly.agg(F.max("month")).scalar()
    target = F.add_months(last_month, 1)
    monthly = _every_month(monthly, last_month)
    recent = Window.partitionBy("product_category").orderBy(F.col("month").desc())
    ranked = monthly.withColumn("_recency", F.row_number().over(recent))
    return (
        ranked.groupBy("product_category")
        .agg(
            F.avg(F.when(F.col("_recency") <= recent_months, F.col("qty"))).alias("level"),
            F.avg("qty").alias("_overall"),
            F.avg(F.when(F.month("month") == F.month(target), F.col("qty"))).alias("_same_month"),
            F.count("sold").alias("history_months"),
        )
        .select(
            "product_category",
            target.alias("forecast_month"),
            (F.col("level") * F.coalesce(F.col("_same_month") / F.nullif(F.col("_overall"), F.lit(0.0)), F.lit(1.0)))
            .alias("forecast_qty"),
            F.col("history_months").cast("bigint").alias("history_months"),
        )
    )


BUYER_FEATURES = ("orders", "recent_orders", "active_months", "lines", "failures", "revenue", "days_since", "days_known")


def buyer_features(sales: DataFrame, as_of: str) -> DataFrame:
    """What is known about each customer with a paid line on the day before ``as_of``; later lines are never read."""
    day = F.to_date(F.lit(as_of))
    known = sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") < day))
    amount = (F.col("qty") * F.col("price")).cast("double")

    def when_paid(value: Column) -> Column:
        return F.when(paid(), value)

    counted = known.groupBy("customer_id").agg(
        F.count_distinct(when_paid(F.col("order_id"))).alias("orders"),
        F.count_distinct(when_paid(F.when(F.col("order_date") >= F.add_months(day, -12), F.col("order_id")))).alias("recent_orders"),
        F.count_distinct(when_paid(F.trunc("order_date", "month"))).alias("active_months"),
        F.count_if(paid()).alias("lines"), F.count_if(failed()).alias("failures"), F.coalesce(F.sum(when_paid(amount)), F.lit(0.0)).alias("revenue"),
        F.datediff(day, F.max(when_paid(F.col("order_date")))).alias("days_since"), F.datediff(day, F.min(when_paid(F.col("order_date")))).alias("days_known"),
    )
    return counted.where("lines > 0").select("customer_id", *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in BUYER_FEATURES])


def repeat_purchase_model(sales: DataFrame, year: int = 2021) -> DataFrame:
    """Each earlier customer's chance of a paid order in ``year``, learned from who bought again the year before.

    The model is fitted to customers as they were known a year earlier, with that year's outcome as the label, and then
    scores them as they are known now. Without both outcomes to learn from, everyone gets last year's rate.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    start, before = f"{year}-01-01", f"{year - 1}-01-01"
    again = sales.where(paid() & (F.col("order_date") >= F.to_date(F.lit(before))) & (F.col("order_date") < F.to_date(F.lit(start))))
    again = again.select("customer_id").distinct().withColumn("label", F.lit(1.0))
    past = buyer_features(sales, before).join(again, "customer_id", "left").fillna(0.0, ["label"])
    scored = buyer_features(sales, start)
    rate = past.agg(F.avg("label")).first()[0]
    if rate in (None, 0.0, 1.0):
        return scored.select("customer_id", F.lit(rate or 0.0).alias("repeat_probability"))
    stages = [
        VectorAssembler(inputCols=list(BUYER_FEATURES), outputCol="known"), StandardScaler(inputCol="known", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(past)
    return model.transform(scored).select("customer_id", vector_to_array("probability")[1].alias("repeat_probability"))
