"""Learned analyses: held-out quality of the failure model, sane segments and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersight.plans import models
from ordersight.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def sales(spark, tables_mid):
    return read_order_lines(spark, tables_mid)


def auc(scores_and_labels) -> float:
    pos = [s for s, y in scores_and_labels if y]
    neg = [s for s, y in scores_and_labels if not y]
    wins = 0.0
    ordered = sorted(neg)
    import bisect
    for s in pos:
        lo = bisect.bisect_left(ordered, s)
        hi = bisect.bisect_right(ordered, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_failure_model_auc_on_2021(sales):
    scored = models.payment_failure_model(sales)
    labels = (
        sales.where(F.col("payment_txn_success").isin("Y", "N") & (F.year("order_date") == 2021)
                    & F.col("payment_txn_id").isNotNull())
        .groupBy("payment_txn_id").agg(F.max(F.col("payment_txn_success") == "N").alias("failed"))
    )
    rows = scored.join(labels, "payment_txn_id").collect()
    assert scored.count() == labels.count() == len(rows)
    assert all(0.0 <= r["failure_probability"] <= 1.0 for r in rows)
    assert auc([(r["failure_probability"], r["failed"]) for r in rows]) >= 0.70


def test_training_rows_are_spread_however_few_files_hold_them(spark):
    one_file = spark.range(50_000, numPartitions=1)
    spread = models.spread_for_training(one_file, rows_per_task=5_000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) <= 5_500
    assert models.spread_for_training(one_file, rows_per_task=50_000) is one_file


def test_demand_forecast_one_row_per_category(sales):
    got = models.category_demand_forecast(sales).collect()
    months = sales.where((F.col("payment_txn_success") == "Y") & F.col("order_date").isNotNull())
    cats = months.select("product_category").distinct().count()
    last = months.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    nxt = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    assert len(got) == cats
    assert all(r["forecast_month"] == nxt and r["forecast_qty"] >= 0 for r in got)


def test_demand_forecast_beats_last_month_on_held_out_months(sales):
    monthly = {(r[0], r[1]): r[2] for r in models.monthly_category_units(sales).collect()}
    months = sorted({m for _, m in monthly})
    cats = sorted({c for c, _ in monthly}, key=lambda c: (c is None, c or ""))
    ours = naive = total = 0.0
    for i in range(len(months) - 12, len(months)):
        target, previous = months[i], months[i - 1]
        rows = models.category_demand_forecast(sales, as_of=previous.isoformat()).collect()
        assert {r["forecast_month"] for r in rows} == {target}
        got = {r["product_category"]: r["forecast_qty"] for r in rows}
        for c in cats:
            actual = monthly.get((c, target), 0.0)
            ours += abs((got.get(c) or 0.0) - actual)
            naive += abs(monthly.get((c, previous), 0.0) - actual)
            total += actual
    assert ours < naive, (ours / total, naive / total)
