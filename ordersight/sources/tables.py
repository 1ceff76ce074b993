"""Readers for the order tables stored as Parquet.

Reads are lazy and declare the expected columns, so Catalyst prunes columns
and pushes filters (the status filter of every report) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.schema import MESSAGE_SCHEMA, ORDER_FIELD_NAMES, YEARLY_SCHEMA
from ordersight.session import table_path

ORDER_LINES = "order_lines"
ORDER_LINES_YEARLY = "order_lines_yearly"
ORDER_MESSAGES = "order_messages"


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the 17 columns of the sales table."""
    return spark.read.parquet(table_path(tables_dir, ORDER_LINES)).select(*ORDER_FIELD_NAMES)


def read_yearly_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines exported with order_year and order_hour instead of date and time."""
    return spark.read.parquet(table_path(tables_dir, ORDER_LINES_YEARLY)).select(*YEARLY_SCHEMA.fieldNames())


def read_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of the order topic, as a batch table."""
    return spark.read.parquet(table_path(tables_dir, ORDER_MESSAGES)).select(*MESSAGE_SCHEMA.fieldNames())
