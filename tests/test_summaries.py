"""Reports from shared totals equal the reports from order lines, also after lines were taken out again."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersight.plans import publish, summaries
from ordersight.plans.reports import REPORTS, derive_time_sales
from ordersight.plans.summaries import DATED_GROUPINGS, FROM_TOTALS, YEARLY_GROUPINGS, sales_totals
from ordersight.sources.tables import read_order_lines, read_yearly_order_lines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return read_order_lines(spark, folder), read_yearly_order_lines(spark, folder)


def assert_all_reports(totals, sales, yearly):
    inputs = {"sales": sales, "yearly": yearly, "time_sales": derive_time_sales(sales)}
    for name, report in REPORTS.items():
        want, got = report.build(inputs[report.source]), FROM_TOTALS[name](totals)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema], name
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), name


def test_every_report_follows_from_the_totals(tables):
    sales, yearly = tables
    assert_all_reports(sales_totals(sales, DATED_GROUPINGS).unionByName(sales_totals(yearly, YEARLY_GROUPINGS)).cache(), sales, yearly)


def test_lines_taken_out_leave_no_trace(tables):
    sales, yearly = tables
    kept = F.col("order_id") % 3 > 0
    parts = [sales_totals(sales, DATED_GROUPINGS), sales_totals(sales.where(~kept), DATED_GROUPINGS, F.lit(-1)), sales_totals(yearly, YEARLY_GROUPINGS)]
    totals = summaries.add_totals(parts[0].unionByName(parts[1]).unionByName(parts[2])).cache()
    assert_all_reports(totals, sales.where(kept), yearly)


def test_publishing_reads_each_table_once(tables, scratch_dir, monkeypatch):
    plans = []

    def watched(*args):
        totals = sales_totals(*args)
        plans.append(totals._jdf.queryExecution().executedPlan().toString())
        return totals

    monkeypatch.setattr(publish, "sales_totals", watched)
    assert len(publish.publish_sales_reports(*tables, scratch_dir)) == len(REPORTS)
    assert [p.count("FileScan") for p in plans] == [1, 1]
