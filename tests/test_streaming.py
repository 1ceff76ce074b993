"""Streaming jobs: exactly-once landing and cleaning across a stop and restart,
running totals without double counting, and arrival-order-independent dedupe."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersight.operators import clean
from ordersight.plans.reports import sales_by_country
from ordersight.sources.messages import file_message_stream
from ordersight.sources.tables import read_order_messages
from ordersight.streaming import dedupe, keyed_table, landing, running, sales_stream, upsert_stream
from ordersight.streaming.common import BACKFILL_TRIGGER, run_to_completion
from ordersight.operators.upsert import latest_per_key


def split_messages(tables_small: str, folder: str, parts: int = 3) -> list[str]:
    """Write the message table as ``parts`` Parquet files, one per group of topic partitions."""
    table = pq.read_table(os.path.join(tables_small, "order_messages.parquet"))
    paths = []
    groups = pc.cast(table["partition"], "int64").to_pylist()
    for i in range(parts):
        mask = [g % parts == i for g in groups]
        path = os.path.join(folder, f"part-{i}.staged")
        pq.write_table(table.filter(pa.array(mask)), path)
        paths.append(path)
    return paths


def release(path: str) -> None:
    os.rename(path, path[: -len(".staged")] + ".parquet")


def _run(query):
    return run_to_completion(query, timeout_seconds=300)


@pytest.fixture()
def feed(tables_small, scratch_dir):
    folder = os.path.join(scratch_dir, "topic")
    os.makedirs(folder)
    staged = split_messages(tables_small, folder)
    return folder, staged


def _stream(spark, folder):
    return file_message_stream(spark, folder, max_files_per_trigger=1)


def _decoded(spark, tables_small):
    return Counter(
        (r[0], r[1]) for r in read_order_messages(spark, tables_small)
        .select(F.col("key").cast("string"), F.col("value").cast("string")).collect()
    )


def test_landing_survives_restart(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    out, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    release(staged[0])
    release(staged[1])
    _run(landing.land_order_stream(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    first = landing.read_landed(spark, out).count()
    release(staged[2])
    _run(landing.land_order_stream(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    _run(landing.land_order_stream(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    landed = Counter((k, "" if v is None else v) for k, v in landing.read_landed(spark, out).collect())
    expected = Counter((k, "" if v is None else v) for k, v in _decoded(spark, tables_small).elements())
    assert 0 < first < sum(expected.values())
    assert landed == expected


def test_stream_cleaning_matches_batch_after_restart(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    out, ckpt = os.path.join(scratch_dir, "cleaned"), os.path.join(scratch_dir, "ckpt")
    release(staged[0])
    _run(sales_stream.stream_orders_to_sales(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    release(staged[1])
    release(staged[2])
    _run(sales_stream.stream_orders_to_sales(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    streamed = Counter(tuple(r) for r in sales_stream.read_sales(spark, out).collect())
    batch = clean.accepted_orders(clean.clean_messages(read_order_messages(spark, tables_small)))
    assert streamed == Counter(tuple(r) for r in batch.collect())
    quarantined = sales_stream.read_quarantine(spark, out).count()
    assert quarantined + sum(streamed.values()) == read_order_messages(spark, tables_small).count()


def test_running_sales_by_country_restart_does_not_double_count(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    release(staged[0])
    _run(running.write_result_table(running.sales_by_country_running(_stream(spark, folder)), out, ckpt, BACKFILL_TRIGGER))
    release(staged[1])
    release(staged[2])
    _run(running.write_result_table(running.sales_by_country_running(_stream(spark, folder)), out, ckpt, BACKFILL_TRIGGER))
    schema = running.sales_by_country_running(_stream(spark, folder)).schema
    got = Counter(tuple(r) for r in running.read_result_table(spark, out, schema).collect())
    assert running.read_result_table(spark, f"{scratch_dir}/nothing-yet", schema).collect() == []
    accepted = clean.accepted_orders(clean.clean_messages(read_order_messages(spark, tables_small)))
    assert got == Counter(tuple(r) for r in sales_by_country(accepted).collect())


def test_message_counts_by_hour_count_every_message_once(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    for p in staged[:2]:
        release(p)
    _run(running.write_result_table(running.message_counts_by_hour_running(_stream(spark, folder)), out, ckpt, BACKFILL_TRIGGER))
    release(staged[2])
    _run(running.write_result_table(running.message_counts_by_hour_running(_stream(spark, folder)), out, ckpt, BACKFILL_TRIGGER))
    got = running.read_result_table(spark, out, running.message_counts_by_hour_running(_stream(spark, folder)).schema)
    total = got.agg(F.sum("messages"), F.sum("value_bytes")).first()
    msgs = read_order_messages(spark, tables_small)
    want = msgs.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length("value"), F.lit(0)))).first()
    assert tuple(total) == tuple(want)
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert got.where(F.minute("window_start") != 0).count() == 0


def test_dedupe_does_not_depend_on_arrival_order(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    results = []
    for order in ([2, 0, 1], [0, 1, 2]):
        run = os.path.join(scratch_dir, f"run-{order[0]}")
        topic = os.path.join(run, "topic")
        os.makedirs(topic)
        for i in order:
            os.link(staged[i], os.path.join(topic, f"p{i}.staged"))
            release(os.path.join(topic, f"p{i}.staged"))
            _run(dedupe.dedupe_order_stream(_stream(spark, topic), f"{run}/batches", f"{run}/ckpt", BACKFILL_TRIGGER))
        results.append(Counter(tuple(r) for r in dedupe.read_deduplicated(spark, f"{run}/batches").collect()))
    assert results[0] == results[1]
    msgs = read_order_messages(spark, tables_small)
    distinct = msgs.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("key", "value").distinct().count()
    nulls = msgs.where(F.col("key").isNull() | F.col("value").isNull()).count()
    assert sum(results[0].values()) == distinct + nulls


def test_upsert_does_not_depend_on_batches(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    for p in staged:
        release(p)
    run = os.path.join(scratch_dir, "merge")
    _run(upsert_stream.merge_order_stream(_stream(spark, folder), f"{run}/batches", f"{run}/ckpt", BACKFILL_TRIGGER))
    merged = Counter(tuple(r) for r in upsert_stream.read_merged(spark, f"{run}/batches").collect())
    accepted = clean.accepted_orders(clean.clean_messages(read_order_messages(spark, tables_small)),
                                     keep=("timestamp", "partition", "offset"))
    once = latest_per_key(accepted).drop("timestamp", "partition", "offset")
    assert merged == Counter(tuple(r) for r in once.collect())
    ids = accepted.where(F.col("payment_txn_id").isNotNull()).select("payment_txn_id").distinct().count()
    assert sum(merged.values()) == ids


def test_default_processing_time_trigger_lands_the_first_batch(spark, tables_small, feed, scratch_dir):
    import time

    folder, staged = feed
    for p in staged:
        release(p)
    out, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    # Without a per-trigger file limit the first micro-batch, which starts at
    # once, takes every file; the next one would only start 1800 seconds later.
    query = landing.land_order_stream(file_message_stream(spark, folder), out, ckpt)
    try:
        deadline = time.monotonic() + 120
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.5)
        progress = query.lastProgress
    finally:
        query.stop()
    assert progress is not None and query.status["isTriggerActive"] is False
    assert landing.read_landed(spark, out).count() == read_order_messages(spark, tables_small).count()


def test_landed_text_cleans_to_the_same_sales_and_report(spark, tables_small, feed, scratch_dir):
    folder, staged = feed
    for p in staged:
        release(p)
    out, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    _run(landing.land_order_stream(_stream(spark, folder), out, ckpt, trigger=BACKFILL_TRIGGER))
    from_landed = clean.accepted_orders(clean.clean_messages(landing.read_landed(spark, out), keep=()), keep=())
    direct = clean.accepted_orders(clean.clean_messages(read_order_messages(spark, tables_small)), keep=())
    assert Counter(tuple(r) for r in from_landed.collect()) == Counter(tuple(r) for r in direct.collect())
    from ordersight.plans.reports import top_countries_by_sales
    assert top_countries_by_sales(from_landed).collect() == top_countries_by_sales(direct).collect()


VERSIONS = "payment_txn_id string, timestamp int, partition int, offset int"


@pytest.fixture()
def versions(spark, scratch_dir):
    """A table of made-up versions of keys, a function that merges rows into it, and one that reads it."""
    def table_at(name):
        return keyed_table.KeyedTable(os.path.join(scratch_dir, name), latest_per_key, spark.createDataFrame([], VERSIONS).schema)

    return table_at, lambda rows: spark.createDataFrame(list(rows), VERSIONS), lambda t: Counter(tuple(r) for r in t.read(spark).collect())


def test_keyed_table_starts_empty_and_replays_change_nothing(spark, versions):
    table_at, rows, read = versions
    table = table_at("table")
    assert read(table) == Counter()
    table.merge_batch(rows([]), 0)
    assert read(table) == Counter()
    table.merge_batch(rows((f"k{i}", 1, 0, i) for i in range(40)), 1)
    want = Counter({(f"k{i}", 1, 0, i): 1 for i in range(40) if i != 3} | {("k3", 2, 0, 50): 1})
    for again in (table, table_at("table")):  # the second one as after a restart
        again.merge_batch(rows([("k3", 2, 0, 50), ("k3", 0, 0, 51)]), 2)
        assert read(again) == want
    assert [tuple(r) for r in table.rows_before(spark, 2, rows([("k3", 9, 9, 9), ("new", 9, 9, 9)]), "payment_txn_id").collect()] == [("k3", 1, 0, 3)]


def folder_bytes(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)


def test_small_batches_write_little_and_leave_little(spark, versions):
    table_at, rows, read = versions
    table = table_at("large")
    base = spark.range(400_000).selectExpr("concat('key-', id) AS payment_txn_id", "1 AS timestamp", "0 AS partition", "int(id) AS offset")
    table.merge_batch(base, 0)
    live = folder_bytes(table.path)
    written = []
    for n in range(1, 51):
        before = folder_bytes(table.path)
        table.merge_batch(base.where(f"offset % 400 = {n}").selectExpr("payment_txn_id", f"{n} + 1 AS timestamp", "partition", "offset"), n)
        written.append(folder_bytes(table.path) - before)
    assert written[0] < live / 20 and folder_bytes(table.path) < 3 * live
    assert table.read(spark).agg(F.count("*"), F.count_if(F.col("timestamp") > 1), F.sum("timestamp")).first()[:] == (400_000, 50_000, 350_000 + 1000 * sum(range(2, 52)))


def test_any_split_into_batches_gives_the_same_table(versions):
    table_at, rows, read = versions
    every = [(f"k{i % 17}", i * 7 % 13, i % 3, i) for i in range(120)]
    found = []
    for name, size in (("one", 120), ("five", 24), ("many", 9)):
        table = table_at(name)
        for n, at in enumerate(range(0, 120, size)):
            table.merge_batch(rows(every[at : at + size]), n)
        found.append(read(table))
    assert found[0] == found[1] == found[2] and sum(found[0].values()) == 17
