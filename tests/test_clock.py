"""Hour-of-day parsing of free-text clock times."""

from __future__ import annotations

import pytest

from ordersight.functions.clock import hour_of_day

CASES = [
    ("9:15 AM", 9), ("09:15 AM", 9), ("21:15", 21), ("9:15:30 PM", 21), ("9:15 pm", 21),
    ("9:15 Am", 9), ("12:00 AM", 0), ("12:59 AM", 0), ("12:00 PM", 12), ("1:00 PM", 13),
    ("11:59 PM", 23), ("0:05", 0), ("00:05", 0), ("12:30", 12), ("23:59:59", 23), ("7:00", 7),
    ("9:15PM", None), ("9:15 AM ", None), (" 9:15 AM", None), ("9:15  AM", None), ("24:00", None),
    ("13:00 PM", None), ("0:15 AM", None), ("00:15 AM", None), ("9:60 AM", None), ("9:5 AM", None),
    ("9:15:60", None), ("noon", None), ("", None), (None, None), ("9:15 A.M.", None), ("123:00", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "order_time string")
    return dict((r[0], r[1]) for r in df.select("order_time", hour_of_day("order_time")).collect())


@pytest.mark.parametrize("text,expected", CASES)
def test_hour_of_day(parsed, text, expected):
    assert parsed[text] == expected
