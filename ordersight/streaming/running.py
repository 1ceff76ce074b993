"""Running aggregates over the order topic, kept up to date on every trigger.

The aggregation state (one row per country, website or hour window) lives in
the checkpoint's state store, so a restart resumes without double counting.
Results are small, so each trigger writes the whole result to a new folder
(``complete`` output mode through ``foreachBatch``), and readers take the
newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions.money import line_amount, paid, round_money
from ordersight.operators.clean import ACCEPTED, clean_messages
from ordersight.streaming.common import newest_batch, with_trigger


def _accepted(messages: DataFrame) -> DataFrame:
    return clean_messages(messages).where(F.col("outcome") == F.lit(ACCEPTED))


def sales_by_country_running(messages: DataFrame) -> DataFrame:
    """Paid revenue per country of accepted messages (streaming aggregate)."""
    return (
        _accepted(messages)
        .where(paid())
        .groupBy("country")
        .agg(round_money(F.sum(line_amount())).alias("sales"))
    )


def website_outcomes_running(messages: DataFrame) -> DataFrame:
    """Paid, failed and other accepted lines per website (streaming aggregate)."""
    status = F.col("payment_txn_success")
    return (
        _accepted(messages)
        .groupBy("website")
        .agg(
            F.count(F.when(status == F.lit("Y"), F.lit(1))).alias("paid"),
            F.count(F.when(status == F.lit("N"), F.lit(1))).alias("failed"),
            F.count(F.when(~status.isin("Y", "N") | status.isNull(), F.lit(1))).alias("other"),
        )
    )


def message_counts_by_hour_running(messages: DataFrame) -> DataFrame:
    """Messages and value bytes per tumbling one-hour window of broker time.

    No watermark: late messages are counted in their own window however late
    they arrive, at the price of keeping one state row per hour seen.
    """
    return (
        messages.groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "value_bytes")
    )


def few_keys_session(spark: SparkSession, state_partitions: int = 8) -> SparkSession:
    """A session of its own for running totals with few keys.

    Totals by country, website or hour are partially aggregated before the state shuffle, so a few
    state partitions suffice whatever the input size. Spark fixes their number when a query first
    starts and keeps it in the checkpoint. The caller's session keeps its settings.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return own


def write_result_table(aggregate: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       query_name: str | None = None) -> StreamingQuery:
    """Start a complete-mode query that writes the full result to a new folder under ``path`` each trigger."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
        batch.sparkSession.range(1).write.mode("overwrite").parquet(f"{path}/complete/batch={batch_id}")

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_result_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result, with the columns of the aggregate; empty before the first."""
    newest = newest_batch(spark, f"{path}/complete")
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/results/batch={newest}")
