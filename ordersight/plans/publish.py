"""Publishing reports as files and storing the sales table for repeated runs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.derive import derive_order_year
from ordersight.plans.reports import REPORTS, sort_columns
from ordersight.plans.summaries import DATED_GROUPINGS, FROM_TOTALS, TOTALS_SCHEMA, YEARLY_GROUPINGS, groupings_for, sales_totals
from ordersight.schema import ORDER_FIELD_NAMES
from ordersight.session import run_dir
from ordersight.sources.csv_files import single_file_export


def export_reports(reports: dict[str, DataFrame], root: str, concurrent_jobs: int = 4) -> list[str]:
    """Export each report, given by name, to ``root/<name>``; returns the folders.

    Up to ``concurrent_jobs`` exports are submitted at once from driver threads;
    Spark schedules their tasks side by side, so small reports do not wait on each other.
    """

    def export(name: str) -> str:
        report, folder = REPORTS[name], f"{root.rstrip('/')}/{name}"
        single_file_export(reports[name], folder, sort_columns(report.sort), report.export_columns)
        return folder

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        return list(pool.map(export, reports))


def publish_sales_reports(
    sales: DataFrame,
    yearly: DataFrame,
    root: str,
    names: list[str] | None = None,
    concurrent_jobs: int = 4,
) -> list[str]:
    """Run the chosen reports (all by default) and export each to ``root/<name>``
    as one headerless CSV file in the report's order and column order.

    Both inputs are read once, for the totals that the chosen reports share. The totals
    are stored under the session's checkpoint folder, and the reports are built from them.
    Returns the folders written.
    """
    chosen = names or list(REPORTS)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    groupings = groupings_for(chosen)
    path = run_dir(sales.sparkSession, "report-totals")
    for lines, possible in ((sales, DATED_GROUPINGS), (yearly, YEARLY_GROUPINGS)):
        if used := [g for g in possible if g in groupings]:
            sales_totals(lines, used).write.mode("append").parquet(path)
    totals = sales.sparkSession.read.schema(TOTALS_SCHEMA).parquet(path)
    return export_reports({name: FROM_TOTALS[name](totals) for name in chosen}, root, concurrent_jobs)


def store_sales_partitioned(
    sales: DataFrame,
    path: str,
    buckets_per_year: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write the order lines as Parquet partitioned by ``order_year``, replacing the table.

    Rows are shuffled on (year, a deterministic hash bucket), so a busy year is
    spread over ``buckets_per_year`` buckets (default: the session's shuffle
    partitions) instead of landing in one task; ``max_records_per_file`` caps
    the size of each file. The hash makes a retried task write the same rows.
    """
    buckets = buckets_per_year or int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_year = derive_order_year(sales)
    bucket = F.pmod(F.xxhash64(*ORDER_FIELD_NAMES), F.lit(buckets))
    (
        with_year.repartition("order_year", bucket)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("order_year")
        .parquet(path)
    )


def stored_sales_columns() -> list[str]:
    return [*ORDER_FIELD_NAMES, "order_year"]


def exported_line_counts(spark, root: str) -> DataFrame:
    """Lines per exported report folder under ``root`` (a distributed read of the files)."""
    lines = spark.read.text(f"{root.rstrip('/')}/*/part-*").select(
        F.regexp_extract(F.input_file_name(), r"/([^/]+)/part-[^/]*$", 1).alias("report")
    )
    return lines.groupBy("report").agg(F.count(F.lit(1)).alias("lines"))
