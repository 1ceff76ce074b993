"""Inputs in the shapes a cluster writes: multi-file tables, empty topics, odd records.

The messages and order lines built here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.functions.clock import hour_of_day
from ordersight.functions.text import lenient_int, lenient_price, strict_date
from ordersight.operators import clean
from ordersight.plans import history, models, payments, publish
from ordersight.schema import MESSAGE_SCHEMA, ORDER_SCHEMA
from ordersight.sources import csv_files
from ordersight.sources.tables import read_order_lines, read_order_messages

STREAM_JOBS = (
    "land_order_stream", "stream_orders_to_sales", "streaming_sales_by_country", "streaming_website_outcomes",
    "message_counts_by_hour", "dedupe_order_messages", "merge_orders_into_sales",
)


@pytest.fixture(scope="module")
def split_tables(spark, tables_small, tmp_path_factory):
    """The small message table once as one file and once as several."""
    root = tmp_path_factory.mktemp("split")
    table = read_order_messages(spark, tables_small)
    table.coalesce(1).write.parquet(f"{root}/one/order_messages.parquet")
    table.repartition(3).write.parquet(f"{root}/many/order_messages.parquet")
    return tables_small, f"{root}/many"


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_jobs_read_multi_file_tables(spark, split_tables, job):
    single, many = (getattr(jobs, job)(spark, folder) for folder in split_tables)
    assert single.count() > 0
    assert single.exceptAll(many).count() == 0 and many.exceptAll(single).count() == 0


def test_record_of_commas_is_rejected_alone(spark):
    rows = [(None, value.encode(), "t", 0, i, dt.datetime(2021, 1, 1), 0) for i, value in enumerate(["a,b", "," * 21_000])]
    reasons = clean.clean_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).select(clean.REASON).collect()
    assert [r[0] for r in reasons] == ["field_count", "field_count"]


def test_empty_topic_gives_empty_sales(spark, scratch_dir):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/order_messages.parquet")
    assert jobs.clean_orders(spark, scratch_dir).count() == 0


def test_csv_keeps_line_breaks(spark, tables_small, scratch_dir):
    odd = 'two\nlines, "quoted"'
    lines = read_order_lines(spark, tables_small).limit(20).withColumn("product_name", F.lit(odd)).select(ORDER_SCHEMA.names)
    csv_files.csv_overwrite_sink(lines, os.path.join(scratch_dir, "csv"), lines_per_file=7)
    back = csv_files.read_headerless(spark, os.path.join(scratch_dir, "csv"))
    assert back.count() == 20 and {r[0] for r in back.select("product_name").collect()} == {odd}


def test_patterns_refuse_a_final_line_break(spark):
    text = F.col("t")
    row = spark.createDataFrame([("5\n", "9:15 AM\n", "2021-01-01\n")], "t string, c string, d string").select(
        lenient_int(text), lenient_price(text), hour_of_day("c"), strict_date(F.col("d"))
    ).first()
    assert list(row) == [None] * 4


def test_rerun_replaces_the_partitioned_table(spark, tables_small, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sales, path = read_order_lines(spark, tables_small), os.path.join(scratch_dir, "sales")
        publish.store_sales_partitioned(sales, path)
        publish.store_sales_partitioned(sales.where("year(order_date) = 2019"), path)
        assert {r[0] for r in spark.read.parquet(path).select("order_year").distinct().collect()} == {2019}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_category_without_recent_sales_is_forecast_at_zero(spark, tables_small):
    base = read_order_lines(spark, tables_small).limit(1).withColumns({"payment_txn_success": F.lit("Y"), "qty": F.lit(5)})
    old = base.withColumns({"product_category": F.lit("Old"), "order_date": F.to_date(F.lit("2018-03-05"))})
    new = base.withColumns({"product_category": F.lit("New"), "order_date": F.to_date(F.lit("2021-12-05"))})
    got = {r["product_category"]: r["forecast_qty"] for r in models.category_demand_forecast(old.union(new)).collect()}
    assert got["Old"] == 0 and got["New"] > 0


def test_limited_rows_come_from_the_table(spark, tables_small):
    some, every = jobs.limit_rows(spark, tables_small), read_order_lines(spark, tables_small)
    assert some.count() == 15 and some.exceptAll(every).count() == 0


def test_history_holds_each_line_of_each_source_once(spark, tables_small):
    line = read_order_lines(spark, tables_small).where("order_date IS NOT NULL").limit(1).withColumns(
        {"country": F.lit(" Peru "), "city": F.lit("  "), "order_time": F.lit("9:15 PM "), "order_date": F.to_date(F.lit("2019-05-01"))}
    )
    yearly = line.withColumns({"order_year": F.lit(2018), "order_hour": F.lit(7)}).drop("order_date", "order_time")
    got = history.sales_history(line.union(line), yearly.union(yearly), line.withColumn("country", F.lit("Peru"))).collect()
    assert {(r.source, r.country, r.city, r.order_time, r.order_year, r.order_hour) for r in got} == {
        ("export", "Peru", None, "9:15 PM", 2019, 21), ("feed", "Peru", None, "9:15 PM", 2019, 21), ("yearly", "Peru", None, None, 2018, 7),
    }
    assert len(got) == 3


def test_retries_need_a_paid_line_at_the_same_minute_or_later(spark, tables_small):
    base = read_order_lines(spark, tables_small).limit(1)
    lines = [("N", "9:15 AM", 1), ("N", "09:15:59 AM", 1), ("N", "10:00", 1), ("N", "soon", 1), ("N", "9:00 AM", 2), ("Y", "9:15 am", 1)]
    made = spark.createDataFrame(lines, "payment_txn_success string, order_time string, product_id long")
    sales = base.drop(*made.columns).withColumns({"customer_id": F.lit(7), "order_date": F.to_date(F.lit("2021-01-01"))}).join(F.broadcast(made))
    assert [(r.failures, r.retried) for r in payments.payment_retry_outcomes(sales).collect()] == [(5, 2)]
