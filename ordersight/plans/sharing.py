"""Copies of the order lines that can be shared without pointing to persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
KEPT = (
    "product_id", "product_name", "product_category", "payment_type", "qty", "price", "order_date", "order_time", "country", "city", "website",
    "payment_txn_success", "failure_reason",
)


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a value's text as hexadecimal; NULL stays NULL. Nobody can compute it without the secret."""
    import hashlib

    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    inner, outer = (bytearray(b ^ pad for b in key.ljust(BLOCK_BYTES, b"\0")) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(F.lit(inner), value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(F.lit(outer), F.unhex(digest)), 256)


def shareable_sales_extract(sales: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Every order line with tokens for the order and customer ids, without names and payment transactions.

    Tokens are the same on every run with the same ``secret``; those of orders and customers can't be matched. ``city`` is
    NULL where fewer than ``k`` customers occur in it, by country and city as stored. The secret is part of the
    query plan, so keep Spark's event logs as safe as the ids. An empty secret is refused.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    large = (
        sales.where(F.col("city").isNotNull()).groupBy(F.col("country").alias("_country"), F.col("city").alias("_city"))
        .agg(F.count_distinct("customer_id").alias("_customers")).where(F.col("_customers") >= k)
    )
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("city") == F.col("_city"))
    tokens = {name: keyed_token(F.concat(F.lit(f"{name}:"), F.col(f"{name}_id").cast("string")), secret).alias(f"{name}_token") for name in ("order", "customer")}
    return sales.join(large, same, "left").select(*tokens.values(), *[F.col("_city").alias(c) if c == "city" else F.col(c) for c in KEPT])
