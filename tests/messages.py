"""Order messages built for the tests from the first edge row. All values are made up."""

from __future__ import annotations

import datetime as dt

from ordersight.schema import MESSAGE_SCHEMA

GOOD = "1,1,Ada,10,rice,Food,card,5,2.00,2021-01-05,9:15 AM,China,Wuhan,a.example,t1,Y,"


def variant(**changes) -> str:
    fields = GOOD.split(",")
    names = ["order_id", "customer_id", "customer_name", "product_id", "product_name", "product_category",
             "payment_type", "qty", "price", "order_date", "order_time", "country", "city", "website",
             "payment_txn_id", "payment_txn_success", "failure_reason"]
    for k, v in changes.items():
        fields[names.index(k)] = v
    return ",".join(fields)


# (name, key, value, expected reject reason or None)
CASES = [
    ("good", "t1", GOOD, None),
    ("sixteen_fields", "t1", GOOD[: GOOD.rindex(",")], "field_count"),
    ("eighteen_fields", "t1", GOOD + ",extra", "field_count"),
    ("empty_value", "t1", "", "empty_value"),
    ("null_value", "t1", None, "empty_value"),
    ("qty_word", "t1", variant(qty="many"), "null_qty"),
    ("impossible_date", "t1", variant(order_date="2021-02-30"), "null_order_date"),
    ("day_first_date", "t1", variant(order_date="05/01/2021"), "null_order_date"),
    ("spaced_country", "t1", variant(country="  China "), None),
    ("null_key", None, GOOD, None),
    ("copy", "t1", GOOD, None),
    ("three_decimals", "t1", variant(price="1.005"), None),
    ("exponent_price", "t1", variant(price="1e3"), "null_price"),
    ("wide_price", "t1", variant(price="123456789.00"), "null_price"),
    ("fraction_qty", "t1", variant(qty="2.0"), "null_qty"),
    ("signed_qty", "t1", variant(qty="+3"), None),
    ("overflow_qty", "t1", variant(qty="99999999999"), "null_qty"),
    ("blank_name", "t1", variant(customer_name="  "), "null_customer_name"),
    ("quoted_comma_name", "t1", variant(product_name='"rice, ""long"" grain"'), None),
    ("lower_status", "t1", variant(payment_txn_success="y"), None),
    ("quoted_empty_reason", "t1", GOOD + '""', None),
    ("missing_id", "t1", variant(order_id=""), "null_order_id"),
    ("tab_country", "t1", variant(country="\tChina"), None),
]


def case_messages(spark):
    base = dt.datetime(2021, 1, 5, 9, 15, tzinfo=dt.timezone.utc)
    rows = []
    for i, (_, key, value, _) in enumerate(CASES):
        rows.append((
            None if key is None else key.encode(),
            None if value is None else value.encode(),
            "orders.v1", i % 2, 100 + i, base + dt.timedelta(minutes=i), 0,
        ))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def expected_by_offset() -> dict[int, tuple[str, str | None]]:
    return {100 + i: (name, reason) for i, (name, _, _, reason) in enumerate(CASES)}
