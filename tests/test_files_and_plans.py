"""File exports, partitioned storage, CSV round trips and the physical plans."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersight.plans import publish, reports, views
from ordersight.schema import ORDER_FIELD_NAMES
from ordersight.sources import csv_files
from ordersight.sources.tables import read_order_lines, read_yearly_order_lines


@pytest.fixture(scope="module")
def sales(spark, tables_small):
    return read_order_lines(spark, tables_small)


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]


def _lines(folder):
    (path,) = _data_files(folder)
    with open(path, encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_publish_writes_one_ordered_file_per_report(spark, sales, tables_small, scratch_dir):
    yearly = read_yearly_order_lines(spark, tables_small)
    written = publish.publish_sales_reports(sales, yearly, scratch_dir)
    assert len(written) == len(reports.REPORTS)
    for folder in written:
        assert len(_data_files(folder)) == 1
    lines = _lines(os.path.join(scratch_dir, "top_countries_by_sales"))
    want = reports.top_countries_by_sales(sales).collect()
    assert [ln.split(",")[-1] for ln in lines] == [str(r["sales"]) for r in want]
    websites = _lines(os.path.join(scratch_dir, "website_country_successes"))
    first = reports.website_country_successes(sales).first()
    assert websites[0].split(",")[1] == str(first["transactions"])
    publish.publish_sales_reports(sales, yearly, scratch_dir, ["units_by_year"])
    assert len(_data_files(os.path.join(scratch_dir, "units_by_year"))) == 1


def test_single_file_export_overwrites(spark, sales, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    csv_files.single_file_export(sales.limit(50), path)
    report = reports.sales_by_country(sales)
    order = [F.col("sales").desc_nulls_last(), F.col("country").asc_nulls_first()]
    csv_files.single_file_export(report, path, order)
    lines = _lines(path)
    want = report.orderBy(*order).collect()
    assert len(lines) == len(want)
    assert [ln.rsplit(",", 1)[1] for ln in lines] == [str(r["sales"]) for r in want]


def test_csv_round_trip_keeps_text(spark, sales, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    csv_files.csv_overwrite_sink(sales, path)
    back = csv_files.read_headerless(spark, path)
    norm = lambda r: tuple(None if v == "" else v for v in r)
    assert Counter(map(norm, back.collect())) == Counter(map(norm, sales.collect()))
    csv_files.csv_overwrite_sink(sales.where(F.year("order_date") == 2021), path)
    assert csv_files.read_headerless(spark, path).count() == sales.where(F.year("order_date") == 2021).count()


def test_typed_scan_matches_headers_by_name(spark, sales, scratch_dir):
    path = os.path.join(scratch_dir, "with_header")
    shuffled = list(reversed(ORDER_FIELD_NAMES))
    csv_files.csv_overwrite_sink(sales.select(*[F.col(c).alias(c.upper()) for c in shuffled]), path, header=True)
    back = csv_files.csv_scan_typed(spark, path)
    assert back.columns == ORDER_FIELD_NAMES
    norm = lambda r: tuple(None if v == "" else v for v in r)
    assert Counter(map(norm, back.collect())) == Counter(map(norm, sales.collect()))


def test_partitioned_store_prunes_and_replaces(spark, sales, scratch_dir):
    path = os.path.join(scratch_dir, "sales_by_year")
    publish.store_sales_partitioned(sales, path, buckets_per_year=2)
    publish.store_sales_partitioned(sales, path, buckets_per_year=2)
    stored = spark.read.parquet(path)
    assert stored.count() == sales.count()
    one_year = stored.where(F.col("order_year") == 2021)
    assert one_year.count() == sales.where(F.year("order_date") == 2021).count()
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    pruned = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert pruned and "order_year" in pruned.group(1) and "2021" in pruned.group(1)
    assert any("__HIVE_DEFAULT_PARTITION__" in p for p in os.listdir(path))


def test_views_answer_export_style_sql(spark, sales, tables_small):
    yearly = read_yearly_order_lines(spark, tables_small)
    got = views.sql_over_views(
        spark, sales, yearly,
        "SELECT sum(QTY) AS q, Product_name, DATE FROM market_data1 WHERE Payment_txn_success = 'Y' AND DATE = 2021 "
        "GROUP BY Product_name, DATE ORDER BY q DESC, Product_name LIMIT 5",
    ).collect()
    want = reports.top_products_by_year(yearly, years=(2021,)).orderBy(F.desc("qty"), "product_name").collect()
    assert [(r[0], r[1]) for r in got] == [(r["qty"], r["product_name"]) for r in want]
    param = views.sql_over_views(spark, sales, yearly, "SELECT count(*) FROM market_data WHERE Country = :c", {"c": "China"})
    assert param.first()[0] == sales.where(F.col("country") == "China").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_columns_reach_the_scan(sales):
    plan = _plan(reports.top_countries_by_sales(sales))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(payment_txn_success), EqualTo(payment_txn_success,Y)]" in plan
    assert "ReadSchema: struct<qty:int,price:decimal(10,2),country:string,payment_txn_success:string>" in plan


def test_ranked_and_conditional_reports_plan_without_joins(sales, spark, tables_small):
    yearly = read_yearly_order_lines(spark, tables_small)
    ranked = _plan(reports.top_products_by_year(yearly))
    assert "WindowGroupLimit" in ranked
    for df in (reports.top_product_by_country(sales), reports.top_products_by_year(yearly),
               reports.am_pm_sales(reports.derive_time_sales(sales)), reports.website_free_and_cheap_units(sales)):
        plan = _plan(df)
        assert "Join" not in plan and "EvalPython" not in plan
        assert plan.count("FileScan") == 1


def test_inferred_scan_names_types_and_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Item,Qty,Price,Note\n" + '"rice, ""long""",3,1.50,\n' * 20_000 + "tea,,2.00, x \n")
    whole, split = csv_files.csv_scan_inferred(spark, path), csv_files.csv_scan_inferred(spark, path, line_breaks=False)
    for df in (whole, split):
        assert df.dtypes == [("Item", "string"), ("Qty", "int"), ("Price", "double"), ("Note", "string")]
        assert df.count() == 20_001 and df.where("Item = 'rice, \"long\"' AND Note IS NULL").count() == 20_000
        assert df.where("Qty IS NULL").collect() == [("tea", None, 2.0, " x ")]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert whole.rdd.getNumPartitions() == 1 < csv_files.csv_scan_inferred(spark, path, line_breaks=False).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
