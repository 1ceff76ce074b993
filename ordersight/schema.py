"""Schemas of the order-line tables and of broker records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 order-line columns, in the order of the exported files and of the
# CSV records carried by order messages.
ORDER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("payment_type", T.StringType()),
    ("qty", T.IntegerType()),
    ("price", T.DecimalType(10, 2)),
    ("order_date", T.DateType()),
    ("order_time", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("website", T.StringType()),
    ("payment_txn_id", T.StringType()),
    ("payment_txn_success", T.StringType()),
    ("failure_reason", T.StringType()),
]

ORDER_FIELD_NAMES: list[str] = [name for name, _ in ORDER_COLUMNS]

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_COLUMNS])

# The yearly export replaces order_date/order_time by order_year/order_hour.
YEARLY_SCHEMA = T.StructType(
    [
        T.StructField("order_year", T.IntegerType(), True)
        if n == "order_date"
        else T.StructField("order_hour", T.IntegerType(), True)
        if n == "order_time"
        else T.StructField(n, t, True)
        for n, t in ORDER_COLUMNS
    ]
)

# Every order-line field as text, the shape of a parsed message before casting.
ORDER_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in ORDER_FIELD_NAMES])

# Columns a consumer of the broker topic delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The landed topic: raw key and value text, no header.
LANDED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)

# Column names of the original CSV exports the sales reports were first
# written against, mapped to ours (the category header had two spellings).
EXPORT_HEADER_NAMES: dict[str, str] = {
    "Order_ID": "order_id",
    "Customer_ID": "customer_id",
    "Customer_name": "customer_name",
    "Product_ID": "product_id",
    "Product_Name": "product_name",
    "Product_category": "product_category",
    "ProductCat": "product_category",
    "Payment_Type": "payment_type",
    "Qty": "qty",
    "Price": "price",
    "Date": "order_date",
    "Time": "order_time",
    "Country": "country",
    "City": "city",
    "Ecomerence_website_name": "website",
    "Payment_txn_id": "payment_txn_id",
    "Payment_txn_success": "payment_txn_success",
    "Failure_Reason": "failure_reason",
}
