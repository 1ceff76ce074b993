"""Upserting the cleaned order stream into a sales table keyed by payment transaction.

Every micro-batch is merged into the table as it arrives. The row kept per key is a maximum of
(timestamp, partition, offset), so the table does not depend on how messages were split into
batches or on their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersight.operators.clean import accepted_orders, clean_messages
from ordersight.operators.upsert import VERSION_COLUMNS, as_order_lines, latest_per_key
from ordersight.schema import MESSAGE_SCHEMA, ORDER_SCHEMA
from ordersight.streaming.common import with_trigger
from ordersight.streaming.keyed_table import KeyedTable

MERGED_SCHEMA = T.StructType([*[MESSAGE_SCHEMA[c] for c in VERSION_COLUMNS], *ORDER_SCHEMA.fields])


def sales_table(path: str) -> KeyedTable:
    """The sales table at ``path``, keyed by payment transaction."""
    return KeyedTable(path, latest_per_key, MERGED_SCHEMA)


def merge_order_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       query_name: str | None = None) -> StreamingQuery:
    """Start merging each micro-batch's accepted lines into the keyed table at ``path``."""
    table = sales_table(path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_batch(accepted_orders(clean_messages(batch), keep=VERSION_COLUMNS), batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The keyed sales table as the 17 order-line columns."""
    return as_order_lines(sales_table(path).read(spark))
