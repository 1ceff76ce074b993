"""Live reports equal those over the merged sales table, whatever the arrival order and the stops."""

from __future__ import annotations

import os
from collections import Counter

from ordersight.operators.clean import accepted_orders, clean_messages
from ordersight.operators.upsert import VERSION_COLUMNS, as_order_lines, latest_per_key
from ordersight.plans.reports import REPORTS, derive_time_sales
from ordersight.plans.summaries import with_year_and_hour
from ordersight.sources.messages import file_message_stream
from ordersight.sources.tables import read_order_messages
from ordersight.streaming import live_reports
from ordersight.streaming.common import BACKFILL_TRIGGER, run_to_completion
from tests.messages import case_messages, variant
from tests.test_streaming import release, split_messages


def as_text(value):
    return None if value is None else str(value)


def wanted(spark, messages):
    merged = as_order_lines(latest_per_key(accepted_orders(clean_messages(messages), keep=VERSION_COLUMNS))).cache()
    inputs = {"sales": merged, "yearly": with_year_and_hour(merged), "time_sales": derive_time_sales(merged)}
    return Counter(
        (name, tuple(map(as_text, row))) for name in live_reports.LIVE_REPORTS for row in REPORTS[name].build(inputs[REPORTS[name].source]).collect()
    )


def found(spark, out):
    return Counter((r["report"], tuple(r["values"])) for r in live_reports.read_live_reports(spark, out).collect())


def test_reports_do_not_depend_on_order_batches_or_stops(spark, tables_small, scratch_dir):
    staged = split_messages(tables_small, scratch_dir)
    messages = read_order_messages(spark, tables_small)
    want = wanted(spark, messages)
    for order in ([[0], [1, 2]], [[2, 1, 0]]):
        run = os.path.join(scratch_dir, f"run-{len(order)}")
        topic = os.path.join(run, "topic")
        os.makedirs(topic)
        assert found(spark, run) == Counter()
        for part in order:
            for i in part:
                os.link(staged[i], os.path.join(topic, f"p{i}.staged"))
                release(os.path.join(topic, f"p{i}.staged"))
            stream = file_message_stream(spark, topic, max_files_per_trigger=len(part))
            run_to_completion(live_reports.live_sales_reports(stream, run, f"{run}/ckpt", BACKFILL_TRIGGER), 300)
        assert found(spark, run) == want
        assert sorted(os.listdir(f"{run}/reports")) == sorted(live_reports.LIVE_REPORTS)
    rejected = live_reports.read_quarantine(spark, run)
    assert rejected.count() == clean_messages(messages).where("outcome = 'rejected'").count() > 0
    assert rejected.where("reject_reason IS NULL").isEmpty()


def test_a_replaced_line_leaves_its_old_groups(spark, scratch_dir):
    """Made-up messages: the line of t1 first sells in China, then a later message moves it to Peru."""
    template = case_messages(spark).limit(1)
    topic = os.path.join(scratch_dir, "topic")
    for n, country in enumerate(["China", "Peru"]):
        moved = template.selectExpr(
            "key", f"cast('{variant(country=country)}' as binary) AS value", "topic", "partition", f"offset + {n} AS offset",
            f"timestamp + INTERVAL {n} HOUR AS timestamp", "timestampType",
        )
        moved.write.mode("append").parquet(topic)
        stream = file_message_stream(spark, topic)
        run_to_completion(live_reports.live_sales_reports(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", BACKFILL_TRIGGER), 300)
        rows = found(spark, f"{scratch_dir}/out")
        assert [values for (name, values) in rows if name == "sales_by_country"] == [(country, "10.00")]


def test_a_batch_builds_each_report_once(spark, scratch_dir, monkeypatch):
    built = []
    for name in live_reports.LIVE_REPORTS:
        build = live_reports.FROM_TOTALS[name]
        monkeypatch.setitem(live_reports.FROM_TOTALS, name, lambda totals, name=name, build=build: built.append(name) or build(totals))
    case_messages(spark).write.parquet(f"{scratch_dir}/topic")
    stream = file_message_stream(spark, f"{scratch_dir}/topic")
    run_to_completion(live_reports.live_sales_reports(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", BACKFILL_TRIGGER), 300)
    assert built.count("units_by_time") == built.count("am_pm_sales") == 1
    assert sorted(os.listdir(f"{scratch_dir}/out/reports")) == sorted(live_reports.LIVE_REPORTS)
