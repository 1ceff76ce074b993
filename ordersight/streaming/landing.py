"""Landing the order topic as raw text: an append-only, headerless CSV folder.

Only key and value are kept, decoded to text; nothing is parsed, filtered or
deduplicated. The file sink's metadata log plus the checkpoint give each
record exactly one landed row across stops and restarts. Reading the folder
back goes through that log, so files of an unfinished batch are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordersight.schema import LANDED_SCHEMA
from ordersight.sources.csv_files import CSV_WRITE_OPTIONS, CSV_READ_OPTIONS
from ordersight.sources.messages import decode_messages
from ordersight.streaming.common import with_trigger


def stream_csv_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_partitions: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending each micro-batch of ``rows`` to a headerless CSV folder.

    ``output_partitions`` gathers each micro-batch into that many files; by
    default the input's own parallelism is kept, so writing scales with it.
    """
    if output_partitions:
        rows = rows.repartition(output_partitions)
    writer = rows.writeStream.format("csv").outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start(path)


def land_order_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_partitions: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start landing every message as (key, value) text rows appended to ``path``."""
    return stream_csv_sink(decode_messages(messages), path, checkpoint, trigger, output_partitions, query_name)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed folder as a batch table of key and value text."""
    return spark.read.schema(LANDED_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
