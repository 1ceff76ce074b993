"""Dropping re-sent order messages, independent of arrival order.

Copies are messages whose key and value are both non-NULL and byte-for-byte
equal; of each set the copy with the earliest (timestamp, partition, offset)
is kept. Messages with a NULL key or value are all kept.

Keeping the *earliest* copy rather than the first to arrive rules out a plain
streaming ``dropDuplicates``, and a state store holding every distinct
message would grow with the whole topic. Instead each micro-batch is merged
into a keyed table. Taking a minimum is associative and commutative, so the
result does not depend on how messages were split into batches or on the
order they arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersight.schema import MESSAGE_SCHEMA
from ordersight.streaming.common import with_trigger
from ordersight.streaming.keyed_table import KeyedTable

_ORDER = ("timestamp", "partition", "offset")
KEPT_SCHEMA = T.StructType([MESSAGE_SCHEMA[c] for c in ("partition", "offset", "timestamp", "key", "value")])


def _identity() -> list[Column]:
    """What copies have in common; a message with a NULL key or value is only equal to itself."""
    incomplete = F.col("key").isNull() | F.col("value").isNull()
    return [F.col("key"), F.col("value"), F.when(incomplete, F.struct("partition", "offset")).alias("_self")]


def earliest_copies(messages: DataFrame) -> DataFrame:
    """One row per message to keep: ``partition``, ``offset``, ``timestamp`` and raw ``key``/``value`` bytes."""
    kept = messages.groupBy(*_identity()).agg(F.min(F.struct(*_ORDER)).alias("_first"))
    return kept.select("_first.partition", "_first.offset", "_first.timestamp", "key", "value")


def dedupe_order_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Start merging each micro-batch's earliest copies into the table at ``path``."""
    table = KeyedTable(path, earliest_copies, KEPT_SCHEMA)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.merge_batch)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated messages so far, with key and value decoded from UTF-8."""
    return KeyedTable(path, earliest_copies, KEPT_SCHEMA).read(spark).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
