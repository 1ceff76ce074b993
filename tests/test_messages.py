"""Parsing, lenient casts and cleaning of order messages."""

from __future__ import annotations

import csv
import io
from decimal import Decimal as D

import pytest

from ordersight.operators import clean, parse
from ordersight.schema import ORDER_FIELD_NAMES
from ordersight.sources.messages import decode_messages
from ordersight.sources.tables import read_order_messages
from tests.messages import CASES, case_messages, expected_by_offset


@pytest.fixture(scope="module")
def messages(spark):
    return case_messages(spark).cache()


@pytest.fixture(scope="module")
def cleaned(messages):
    return {r["offset"]: r for r in clean.clean_messages(messages).collect()}


def test_decode_keeps_nulls_and_empty(messages):
    got = decode_messages(messages).collect()
    assert len(got) == len(CASES)
    assert got[3]["value"] == "" and got[4]["value"] is None and got[9]["key"] is None


def test_parse_flags_wrong_field_counts(messages):
    parsed = {r["offset"]: r for r in parse.parse_order_messages(messages).collect()}
    for offset, (name, _) in expected_by_offset().items():
        row = parsed[offset]
        flagged = row["corrupt_record"] is not None
        assert flagged == (name in ("sixteen_fields", "eighteen_fields")), name
    eighteen = parsed[102]
    assert eighteen["failure_reason"] is None and eighteen["order_id"] == "1"
    assert parsed[103]["order_id"] is None and parsed[103]["corrupt_record"] is None
    assert parsed[118]["product_name"] == 'rice, "long" grain'
    assert parsed[120]["failure_reason"] == ""
    assert parsed[108]["country"] == "  China "


def test_reject_reasons(cleaned):
    for offset, (name, reason) in expected_by_offset().items():
        assert cleaned[offset]["reject_reason"] == reason, name
        assert cleaned[offset]["outcome"] == ("accepted" if reason is None else "rejected")


def test_cleaned_values(cleaned):
    assert cleaned[108]["country"] == "China"
    assert cleaned[111]["price"] == D("1.01")
    assert cleaned[115]["qty"] == 3
    assert cleaned[119]["payment_txn_success"] == "y"
    assert cleaned[120]["failure_reason"] is None
    assert cleaned[122]["country"] == "\tChina"
    good = cleaned[100]
    assert [good[c] for c in ("order_id", "qty", "price", "order_time")] == [1, 5, D("2.00"), "9:15 AM"]


def test_lenient_numeric_cast(spark):
    # Made-up order records that differ only in their qty and price text.
    rows = [("1,1,a,1,b,c,d,%s,%s,2021-01-01,9:00 AM,x,y,z,t,Y," % (q, p),) for q, p in
            [(" 7 ", " 2.345"), ("2.0", "abc"), ("-3", "123456789.1"), ("99999999999", "12345678.994"), ("", "")]]
    df = spark.createDataFrame([(r[0].encode(), i) for i, r in enumerate(rows)], "value binary, offset bigint")
    from pyspark.sql import functions as F
    got = clean.lenient_numeric_cast(df.withColumn("partition", F.lit(0))).orderBy("offset").collect()
    assert [(r["qty"], r["price"]) for r in got] == [
        (7, D("2.35")), (None, None), (-3, None), (None, D("12345678.99")), (None, None)
    ]
    assert got[0]["qty_text"] == " 7 " and got[4]["qty_text"] is None


def test_accepted_plus_rejected_is_everything(spark, tables_small):
    cleaned = clean.clean_messages(read_order_messages(spark, tables_small))
    total = read_order_messages(spark, tables_small).count()
    accepted = clean.accepted_orders(cleaned).count()
    rejected = clean.rejected_messages(cleaned).count()
    assert accepted + rejected == total and rejected > 0


def test_parse_matches_python_csv_reader(spark, tables_small):
    parsed = parse.parse_order_messages(read_order_messages(spark, tables_small)).collect()
    raw = {(r["partition"], r["offset"]): r["value"] for r in
           read_order_messages(spark, tables_small).select("partition", "offset", "value").collect()}
    for row in parsed:
        value = raw[(row["partition"], row["offset"])]
        text = None if value is None else bytes(value).decode()
        if not text:
            assert all(row[c] is None for c in ORDER_FIELD_NAMES)
            continue
        fields = next(csv.reader(io.StringIO(text)))
        assert (row["corrupt_record"] is not None) == (len(fields) != 17)
        want = [None if f == "" else f for f in (fields + [None] * 17)[:17]]
        assert [row[c] for c in ORDER_FIELD_NAMES] == want


def test_required_columns_can_be_chosen(messages):
    relaxed = {r["offset"]: r["reject_reason"] for r in
               clean.clean_messages(messages, required=("order_id", "payment_txn_id")).collect()}
    assert relaxed[105] is None and relaxed[106] is None and relaxed[117] is None
    assert relaxed[121] == "null_order_id" and relaxed[101] == "field_count"
