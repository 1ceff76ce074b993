"""The sales reports, kept current while order messages arrive.

Every micro-batch is cleaned and merged into the keyed sales table; rejected messages go to a
quarantine with their reason. A message may replace an order line that was merged before, so the
batch's lines are added to the reports' totals and the lines they replace are taken out
again. Totals are a keyed table too, and writing them costs as much as the batch has groups, not as
much as the sales table has rows. The reports are then built from the totals and exported.

All steps of a batch write to folders named by its id and start from what the batch before left, so a
batch that is repeated after a stop counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.operators.clean import REASON, accepted_orders, clean_messages, rejected_messages
from ordersight.operators.upsert import ORDER_KEY, VERSION_COLUMNS, latest_per_key
from ordersight.plans.publish import export_reports
from ordersight.plans.summaries import FROM_TOTALS, GROUPINGS, TOTALS_SCHEMA, add_totals, sales_totals, with_year_and_hour
from ordersight.streaming.common import newest_batch, with_trigger
from ordersight.streaming.keyed_table import KeyedTable
from ordersight.streaming.upsert_stream import sales_table

LIVE_REPORTS = tuple(name for name in FROM_TOTALS if name != "top_product_by_country_literal")
RESULT_SCHEMA = "report string, `values` array<string>"
QUARANTINE_SCHEMA = f"partition int, offset long, key string, value string, {REASON} string, batch long"


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, values): every row of the reports, given by name, with its columns in order as text."""
    rows = [df.select(F.lit(name).alias("report"), F.array(*[F.col(c).cast("string") for c in df.columns]).alias("values")) for name, df in reports.items()]
    return reduce(DataFrame.unionByName, rows)


def changed_totals(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """What the totals gain when ``arrived`` rows are merged over the rows ``before`` of the same keys."""
    after = latest_per_key(before.unionByName(arrived)).withColumn("weight", F.lit(1))
    rows = with_year_and_hour(after.unionByName(before.withColumn("weight", F.lit(-1))))
    return sales_totals(rows, GROUPINGS, F.col("weight"))


def live_sales_reports(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start keeping the sales table, the quarantine and the reports under ``path`` current.

    Each report has its own folder ``reports/<name>`` with one headerless CSV file.
    """
    sales = sales_table(f"{path}/sales")
    totals = KeyedTable(f"{path}/totals", add_totals, TOTALS_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_messages(batch).persist()
        rejected_messages(cleaned).write.mode("overwrite").parquet(f"{path}/quarantine/batch={batch_id}")
        sales.merge_batch(accepted_orders(cleaned, keep=VERSION_COLUMNS), batch_id)
        cleaned.unpersist()
        arrived = sales.batch_rows(spark, batch_id)
        totals.merge_batch(changed_totals(sales.rows_before(spark, batch_id, arrived, ORDER_KEY), arrived), batch_id)

        current = totals.read(spark).persist()
        reports = {name: FROM_TOTALS[name](current).persist() for name in LIVE_REPORTS}  # short lists, written twice
        report_rows(reports).coalesce(1).write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
        export_reports(reports, f"{path}/reports")
        for kept in (*reports.values(), current):
            kept.unpersist()
        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete/batch={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_live_reports(spark: SparkSession, path: str) -> DataFrame:
    """(report, values) as of the newest complete batch; empty before the first."""
    newest = newest_batch(spark, f"{path}/complete")
    if newest is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{path}/results/batch={newest}")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages with their raw text, reason and batch."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{path}/quarantine")
