"""Parsing order messages: one CSV record of the 17 order-line fields per value.

The record uses a comma separator, optional double quotes around a field and
a doubled quote for a quote inside quotes. Fields are kept as text, untrimmed;
an empty unquoted field is NULL and a quoted empty field is an empty string.
A record with other than 17 fields keeps its whole text in ``corrupt_record``
(the first fields still fill the columns, extra ones are dropped).

Parsing is Spark's own ``from_csv`` expression, so it runs inside whole-stage
codegen and works unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.schema import ORDER_FIELD_NAMES

CORRUPT = "corrupt_record"

# Unquoted empty fields map to this marker and then to NULL, while a quoted
# empty field stays an empty string; the marker never occurs in real text.
_NULL_MARKER = "\u0000"

# More fields than a message of the broker's usual limit of 1 MiB can hold, so that a
# record of nothing but commas is flagged like any other instead of failing the job.
MAX_RECORD_FIELDS = 1_100_000

CSV_RECORD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": _NULL_MARKER,
    "maxColumns": str(MAX_RECORD_FIELDS),
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RECORD_DDL = ", ".join(f"{n} STRING" for n in ORDER_FIELD_NAMES) + f", {CORRUPT} STRING"


def parse_record(value_text: Column) -> Column:
    """A struct of the 17 text fields plus ``corrupt_record`` for one CSV record."""
    return F.from_csv(value_text, _RECORD_DDL, CSV_RECORD_OPTIONS)


def parse_order_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Split each message value into the 17 order-line fields as text.

    Output: the ``keep`` columns, ``key`` as text, the 17 fields and
    ``corrupt_record``. A NULL or empty value gives 17 NULL fields and a NULL
    ``corrupt_record``; repeated messages give repeated rows.
    """
    text = F.col("value").cast("string")
    return messages.select(
        *keep,
        F.col("key").cast("string").alias("key"),
        parse_record(text).alias("_record"),
    ).select(*keep, "key", *[F.col(f"_record.{n}").alias(n) for n in ORDER_FIELD_NAMES], F.col(f"_record.{CORRUPT}").alias(CORRUPT))
