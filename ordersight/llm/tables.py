"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import run_dir, table_path

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
BITMAP_BITS = 32_768
BITMAPS = 1_024


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor repeats only its own tasks, and
    Spark knows the real size of the table when it chooses a join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, and perhaps some others, without any shuffle of rows.

    A bitmap of hashed ids, of 4 MB at most, goes to all tasks; the plan is the same at every size.
    """

    def place(table: DataFrame) -> DataFrame:
        hashed = F.pmod(F.xxhash64("id"), F.lit(BITMAPS * BITMAP_BITS))
        return table.withColumns({"_map": F.floor(hashed / BITMAP_BITS), "_bit": hashed % BITMAP_BITS})

    maps = place(ids).groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return place(rows).join(F.broadcast(maps), "_map").where(F.getbit(byte, F.col("_bit") % 8) == 1).select(rows.columns)


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, which has each once; nearly all others are dropped before the shuffle."""
    return likely_rows(rows, ids).join(ids.select("id").hint("merge"), "id")  # Spark would do a semi-join first, before rows are dropped
