"""Per-partition summaries of broker offsets, including out-of-order arrivals.

A message is out of order when its timestamp is earlier than that of the
message with the nearest lower offset in the same topic partition. A window
over a whole topic partition would sort all of its messages in one task, so
offsets are cut into fixed-size chunks. Each chunk is compared within itself
and reduced to one row; only these rows are then compared with each other,
the first message of a chunk with the last of the nearest earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def partition_offsets_summary(messages: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per topic partition: message count, offset and time ranges, out-of-order count.

    Assumes (partition, offset) identifies a message.
    """
    chunk = F.floor(F.col("offset") / F.lit(chunk_size)).cast("bigint")
    inside = Window.partitionBy("partition", "chunk").orderBy("offset")
    chunks = (
        messages.select("partition", "offset", "timestamp", chunk.alias("chunk"))
        .withColumn("late", F.col("timestamp") < F.lag("timestamp").over(inside))
        .groupBy("partition", "chunk")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_if("late").alias("late"),
            F.min_by("timestamp", "offset").alias("opening"),
            F.max_by("timestamp", "offset").alias("closing"),
        )
    )
    across = Window.partitionBy("partition").orderBy("chunk")
    opens_late = F.coalesce((F.col("opening") < F.lag("closing").over(across)).cast("int"), F.lit(0))
    return (
        chunks.withColumn("late", F.col("late") + opens_late)
        .groupBy("partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("late").alias("out_of_order"),
        )
    )
