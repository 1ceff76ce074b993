"""Contiguous shards of nearly equal byte size, without a global sort in one task.

Rows are range-partitioned by id and written once as a narrow table. Each partition's
byte and row totals give, by prefix sums over the partitions, where that partition
starts in the whole corpus; a running sum inside the partition then places every row.
The corpus is cut where the running byte count passes each equal target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import read_corpus, stored

ROW_OVERHEAD = 8


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus a fixed cost per row; NULL counts as no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are contiguous in id order and differ in size by no more than one document
    on either edge; ``slot`` numbers the rows of a shard from 0 without gaps. NULL ids
    come first. Rows that repeat an id, even a third of the corpus, spread over several
    partitions, because the input position breaks ties. NULL and empty texts weigh
    ``ROW_OVERHEAD`` bytes and have checksum 0. Other columns are ignored; an empty
    table gives an empty result.
    """
    text = F.col(text_col)
    narrow = docs.select(
        F.col(id_col).alias("id"),
        text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("at"),
    )
    ranged = narrow.repartitionByRange("id", "at").withColumn("part", F.spark_partition_id())
    rows = stored(ranged, "shard-sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = stored(
        totals.select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        ),
        "shard-starts",
    )

    inside = Window.partitionBy("part").orderBy("id", "at")
    placed = rows.join(starts, "part").select(
        "id", "size", "text_crc32", "all_bytes",
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("through"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("position"),
    )
    middle = 2 * F.col("through") - F.col("size")
    cut = stored(
        placed.select(
            "id", "size", "text_crc32", "position",
            F.least(F.lit(shards - 1), F.floor(middle / (2 * F.col("all_bytes")) * shards)).cast("int").alias("shard"),
        ),
        "shard-rows",
    )
    first = stored(cut.groupBy("shard").agg(F.min("position").alias("first")), "shard-firsts")
    return cut.join(first, "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents under ``path``, one ``shard=N`` folder per shard; ids must be unique.

    A shard's part files, taken by name, hold its rows in slot order.
    """
    places = assign_shards(docs, shards, id_col, text_col).select(id_col, "shard", "slot")
    placed = docs.drop("shard", "slot").join(places, id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 contiguous shards of nearly equal bytes."""
    placed = assign_shards(read_corpus(spark, tables_dir), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
