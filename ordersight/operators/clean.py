"""Cleaning parsed order messages into typed order lines, with a reject reason.

Rules: every field is trimmed of leading and trailing spaces and an empty
result is NULL; ids become BIGINT and qty INT only from optionally signed
digits; price becomes DECIMAL(10,2) from a plain decimal rounded half up to
cents; order_date comes from ``yyyy-MM-dd`` and only for a real calendar day;
other text keeps its case. Unparseable values become NULL.

A message is rejected, with the first reason that applies, when its value is
NULL or empty (``empty_value``), its record does not have 17 fields
(``field_count``), or a column other than ``failure_reason`` is NULL after
cleaning (``null_<column>``, first column in schema order). Accepted plus
rejected messages are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.text import lenient_int, lenient_long, lenient_price, strict_date
from ordersight.operators.parse import CORRUPT, parse_record
from ordersight.schema import ORDER_COLUMNS, ORDER_FIELD_NAMES

OPTIONAL_COLUMNS = ("failure_reason",)
REASON = "reject_reason"
ACCEPTED = "accepted"
REJECTED = "rejected"


def _typed(name: str, text: Column) -> Column:
    kind = dict(ORDER_COLUMNS)[name].simpleString()
    if kind == "bigint":
        return lenient_long(text, strip=False)
    if kind == "int":
        return lenient_int(text, strip=False)
    if kind.startswith("decimal"):
        return lenient_price(text, strip=False)
    if kind == "date":
        return strict_date(text, strip=False)
    return text


def clean_columns(record: Column) -> list[Column]:
    """The 17 typed order-line columns from a parsed record struct."""
    out = []
    for name in ORDER_FIELD_NAMES:
        trimmed = F.nullif(F.trim(record[name]), F.lit(""))
        out.append(_typed(name, trimmed).alias(name))
    return out


def reject_reason(value_text: Column, corrupt: Column, required: tuple[str, ...] | None = None) -> Column:
    """The first reason a message fails cleaning, or NULL when it is accepted.

    Must be evaluated over a frame that already holds the cleaned columns.
    """
    needed = required or tuple(n for n in ORDER_FIELD_NAMES if n not in OPTIONAL_COLUMNS)
    reason = F.when(value_text.isNull() | (value_text == F.lit("")), F.lit("empty_value")).when(
        corrupt.isNotNull(), F.lit("field_count")
    )
    for name in needed:
        reason = reason.when(F.col(name).isNull(), F.lit(f"null_{name}"))
    return reason


def clean_messages(
    messages: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse and clean every message, keeping all of them.

    Output: the ``keep`` columns, ``key`` and ``value`` as text, the 17 typed
    columns, ``reject_reason`` (NULL when accepted) and ``outcome``
    (``accepted`` or ``rejected``). ``required`` lists the columns that must
    not be NULL (default: all but ``failure_reason``). One projection over the
    input: no shuffle.
    """
    value_text = F.col("value").cast("string")
    # The parsed record is expanded by a one-element ``inline`` (a Generate
    # node): filters on the outcome stop above it, so each record is parsed
    # once instead of once per field a pushed-down filter would reference.
    staged = messages.select(
        *keep,
        F.col("key").cast("string").alias("key"),
        value_text.alias("value"),
        F.inline(F.array(parse_record(value_text))),
    )
    record = F.struct(*[F.col(n) for n in ORDER_FIELD_NAMES])
    typed = staged.select(*keep, "key", "value", *clean_columns(record), F.col(CORRUPT))
    reason = reject_reason(F.col("value"), F.col(CORRUPT), required)
    return typed.withColumn(REASON, reason).withColumn(
        "outcome", F.when(F.col(REASON).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    ).drop(CORRUPT)


def accepted_orders(cleaned: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted messages as typed order lines with the ``keep`` columns first."""
    return cleaned.where(F.col("outcome") == F.lit(ACCEPTED)).select(*keep, *ORDER_FIELD_NAMES)


def rejected_messages(cleaned: DataFrame) -> DataFrame:
    """Rejected messages with their raw key and value text and reason."""
    return cleaned.where(F.col("outcome") == F.lit(REJECTED)).select("partition", "offset", "key", "value", REASON)


def reject_reasons_summary(cleaned: DataFrame) -> DataFrame:
    """Rejected messages counted by their first failing reason."""
    return (
        cleaned.where(F.col("outcome") == F.lit(REJECTED))
        .groupBy(F.col(REASON).alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def lenient_numeric_cast(messages: DataFrame) -> DataFrame:
    """Quantity and price text of each message with their lenient numeric casts.

    ``qty_text`` and ``price_text`` are the raw 8th and 9th CSV fields (NULL when
    missing or empty); the casts ignore surrounding spaces.
    """
    record = parse_record(F.col("value").cast("string"))
    staged = messages.select("partition", "offset", record.alias("_record"))
    qty_text = F.nullif(F.col("_record.qty"), F.lit(""))
    price_text = F.nullif(F.col("_record.price"), F.lit(""))
    return staged.select(
        "partition",
        "offset",
        qty_text.alias("qty_text"),
        lenient_int(qty_text).alias("qty"),
        price_text.alias("price_text"),
        lenient_price(price_text).alias("price"),
    )
