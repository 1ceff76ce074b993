"""Continuous parsing and cleaning of the order topic into the sales table.

Each micro-batch is parsed and cleaned in one projection and appended to one
Parquet folder partitioned by ``outcome``: ``outcome=accepted`` is the sales
table and ``outcome=rejected`` the quarantine with each message's raw text and
reject reason. The file sink's metadata log makes every message land exactly
once in one of the two, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersight.operators.clean import ACCEPTED, REASON, REJECTED, clean_messages
from ordersight.schema import ORDER_FIELD_NAMES, ORDER_SCHEMA
from ordersight.streaming.common import with_trigger

# Given on every read, so that a topic without messages yet reads as an empty table.
STORED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    *ORDER_SCHEMA.fields,
    T.StructField(REASON, T.StringType()),
    T.StructField("outcome", T.StringType()),
])

CLEANED_COLUMNS = ("partition", "offset", "timestamp", "key", "value", *ORDER_FIELD_NAMES, REASON, "outcome")


def cleaned_for_storage(cleaned: DataFrame) -> DataFrame:
    """One row per message for the outcome-partitioned folder: raw text is kept
    only for rejected messages, typed columns for all."""
    raw_only_if_rejected = [
        F.when(F.col("outcome") == F.lit(REJECTED), F.col(c)).alias(c) for c in ("key", "value")
    ]
    return cleaned.select(
        "partition", "offset", "timestamp", *raw_only_if_rejected, *ORDER_FIELD_NAMES, REASON, "outcome"
    )


def stream_orders_to_sales(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending cleaned messages to ``path``, partitioned by outcome."""
    rows = cleaned_for_storage(clean_messages(messages))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start(path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Accepted order lines (partition, offset and the 17 typed columns)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("outcome") == F.lit(ACCEPTED)).select(
        "partition", "offset", *ORDER_FIELD_NAMES
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages with their raw text and reason."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("outcome") == F.lit(REJECTED)).select(
        "partition", "offset", "key", "value", REASON
    )
