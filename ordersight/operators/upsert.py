"""Keyed upsert of order lines: one row per payment transaction, latest message wins.

The winner of each key is the row with the greatest (timestamp, partition,
offset). Because the choice is a maximum over a total order, merging is
associative and commutative: the merged table does not depend on how rows
were split into batches or on their arrival order. ``max_by`` runs as a
partial and final aggregate, so a hot key is reduced map-side before the
shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.schema import ORDER_FIELD_NAMES

ORDER_KEY = "payment_txn_id"
VERSION_COLUMNS = ("timestamp", "partition", "offset")


def latest_per_key(rows: DataFrame, key: str = ORDER_KEY, version: tuple[str, ...] = VERSION_COLUMNS) -> DataFrame:
    """Keep, for each non-NULL key, the row with the greatest version tuple.

    Output keeps the version columns so the result can be merged again.
    """
    payload = [c for c in rows.columns if c != key]
    winner = F.max_by(F.struct(*payload), F.struct(*version))
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner.alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) if c != key else F.col(key) for c in rows.columns])
    )


def as_order_lines(merged: DataFrame) -> DataFrame:
    """The 17 order-line columns of a merged table."""
    return merged.select(*ORDER_FIELD_NAMES)
