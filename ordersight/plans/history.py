"""One sales history from the dated export, the yearly export and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.clock import hour_of_day
from ordersight.schema import ORDER_COLUMNS, ORDER_FIELD_NAMES, ORDER_SCHEMA

HISTORY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), *ORDER_SCHEMA.fields,
    T.StructField("order_year", T.IntegerType()), T.StructField("order_hour", T.IntegerType()),
])


def _trimmed(lines: DataFrame) -> DataFrame:
    """Text without outer spaces; empty text is NULL."""
    texts = [name for name, kind in ORDER_COLUMNS if kind == T.StringType() and name in lines.columns]
    return lines.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in texts})


def sales_history(dated: DataFrame, yearly: DataFrame, feed: DataFrame) -> DataFrame:
    """Each distinct line of each source once, with its year and hour.

    Repeats within a source are one line; lines of different sources are never merged. Lines of the
    yearly export have no date and time.
    """

    def with_day(lines: DataFrame, source: str) -> DataFrame:
        return _trimmed(lines).select(
            F.lit(source).alias("source"), *ORDER_FIELD_NAMES, F.year("order_date").alias("order_year"), hour_of_day("order_time").alias("order_hour")
        )

    by_year = _trimmed(yearly).withColumns({
        "source": F.lit("yearly"), "order_date": F.lit(None).cast("date"), "order_time": F.lit(None).cast("string"),
    })
    return with_day(dated, "export").unionByName(by_year).unionByName(with_day(feed, "feed")).distinct()


def store_sales_history(dated: DataFrame, yearly: DataFrame, feed: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the history as Parquet partitioned by ``order_year``, replacing the table."""
    writer = sales_history(dated, yearly, feed).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("maxRecordsPerFile", max_records_per_file).partitionBy("order_year").parquet(path)


def read_sales_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(HISTORY_SCHEMA.names)
