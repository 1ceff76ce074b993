"""Relational building blocks the reports are written with.

Each fixes one piece of report semantics: exact revenue sums, row and value
counts, and top-k with a decided tie order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.money import line_amount, round_money


def group_revenue(df: DataFrame, keys: Sequence[str], alias: str = "sales") -> DataFrame:
    """Exact sum of qty * price per group, rounded half up to cents after the sum."""
    return df.groupBy(*keys).agg(round_money(F.sum(line_amount())).alias(alias))


def group_count_rows(df: DataFrame, keys: Sequence[str], alias: str = "transactions") -> DataFrame:
    """Rows per group (``COUNT(*)``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_count_values(df: DataFrame, keys: Sequence[str], column: str, alias: str = "transactions") -> DataFrame:
    """Non-NULL values of a column per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def order_columns(by: Sequence[str], descending: bool | Sequence[bool] = False) -> list[Column]:
    """Sort columns: descending keys put NULLs last, ascending keys put them first."""
    flags = [descending] * len(by) if isinstance(descending, bool) else list(descending)
    return [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in zip(by, flags)]


def top_k(df: DataFrame, by: str, k: int, descending: bool = True, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The first k rows by ``by``, ties broken by ``tie_keys`` ascending (NULLs first).

    Sort and limit together plan as ``TakeOrderedAndProject``: each partition
    keeps its own top k and only those rows meet in one task.
    """
    return df.orderBy(*order_columns([by], descending), *order_columns(tie_keys)).limit(k)
