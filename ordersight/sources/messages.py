"""Broker records of the order topic: decoding and stream sources.

A consumer of the topic delivers ``key`` and ``value`` as bytes plus topic,
partition, offset and timestamp. ``message_stream`` subscribes to the topic
with Spark's Kafka source; ``file_message_stream`` reads the same columns from
Parquet files, which stands in for the broker in tests and backfills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.schema import MESSAGE_SCHEMA


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to text; every other column dropped.

    NULL stays NULL and an empty value becomes an empty string. Works on batch
    and streaming frames alike.
    """
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic of a Kafka cluster from its earliest offset.

    ``startingOffsets`` applies only to a query's first start; a restart on the
    same checkpoint resumes from the offsets saved there.
    ``max_offsets_per_trigger`` bounds a micro-batch, so catching up after a
    long stop runs as several batches of known size instead of one huge one.
    Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records stored as Parquet files in a folder, read as a stream.

    New files dropped into the folder are picked up by later micro-batches;
    the checkpoint records which files were consumed.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
