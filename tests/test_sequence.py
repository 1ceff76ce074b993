"""Out-of-order detection across offset chunks, against a brute-force scan."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ordersight.operators.sequence import partition_offsets_summary
from ordersight.schema import MESSAGE_SCHEMA
from ordersight.sources.tables import read_order_messages


def brute_force(rows):
    by_part = defaultdict(list)
    for part, offset, ts in rows:
        by_part[part].append((offset, ts))
    found = set()
    for part, items in by_part.items():
        offsets, times = zip(*sorted(items))
        late = sum(b < a for a, b in zip(times, times[1:]))
        found.add((part, len(items), offsets[0], offsets[-1], min(times), max(times), late))
    return found


@pytest.mark.parametrize("chunk", [1, 3, 7, 1 << 20])
def test_summary_matches_brute_force_on_real_messages(spark, tables_small, chunk):
    msgs = read_order_messages(spark, tables_small)
    rows = [tuple(r) for r in msgs.select("partition", "offset", "timestamp").collect()]
    assert {tuple(r) for r in partition_offsets_summary(msgs, chunk_size=chunk).collect()} == brute_force(rows)


def test_gaps_and_empty_chunks(spark):
    # Made-up offsets with gaps, so several chunks of size 4 are empty.
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    spec = [(0, 0, 5), (0, 1, 6), (0, 2, 4), (0, 40, 3), (0, 41, 9), (0, 90, 8), (1, 7, 1), (1, 300, 0)]
    rows = [(None, None, "orders.v1", p, o, base + dt.timedelta(minutes=m), 0) for p, o, m in spec]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    late = {(r[0], r[6]) for r in brute_force([(p, o, m) for p, o, m in spec])}
    assert {(r["partition"], r["out_of_order"]) for r in partition_offsets_summary(df, chunk_size=4).collect()} == late
    summary = {r["partition"]: r for r in partition_offsets_summary(df, chunk_size=4).collect()}
    assert summary[0]["out_of_order"] == 3 and summary[1]["out_of_order"] == 1
    assert (summary[0]["min_offset"], summary[0]["max_offset"], summary[0]["messages"]) == (0, 90, 6)
