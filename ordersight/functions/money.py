"""Payment status predicates and exact money arithmetic.

Revenue is summed as exact decimals and rounded once, half up, after the sum,
so a report never depends on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS = "payment_txn_success"
MONEY_TYPE = "decimal(38,2)"


def paid(status: str = STATUS) -> Column:
    """A paid line: status exactly 'Y' ('y', ' Y' and NULL are not paid)."""
    return F.col(status) == F.lit("Y")


def failed(status: str = STATUS) -> Column:
    """A failed line: status exactly 'N'."""
    return F.col(status) == F.lit("N")


def line_amount(qty: str = "qty", price: str = "price") -> Column:
    """qty * price as an exact decimal; NULL when either side is NULL."""
    return F.col(qty) * F.col(price)


def round_money(x: Column) -> Column:
    """Round half up to cents and widen to DECIMAL(38,2)."""
    return F.round(x, 2).cast(MONEY_TYPE)


def money(x: Column) -> Column:
    """An unrounded money value widened to DECIMAL(38,2) (already exact at cents)."""
    return x.cast(MONEY_TYPE)


def revenue(condition: Column | None = None) -> Column:
    """Rounded exact sum of line amounts, optionally over the rows meeting a condition."""
    amount = line_amount()
    if condition is not None:
        amount = F.when(condition, amount)
    return round_money(F.sum(amount))


def units(condition: Column | None = None) -> Column:
    """Sum of qty as BIGINT (NULL when every counted qty is NULL)."""
    qty = F.col("qty")
    if condition is not None:
        qty = F.when(condition, qty)
    return F.sum(qty).cast("bigint")


def is_pm(time_col: str = "order_time") -> Column:
    """Clock text ending in exactly 'PM' (case and trailing spaces matter)."""
    return F.col(time_col).endswith("PM")


def is_am(time_col: str = "order_time") -> Column:
    """Clock text ending in exactly 'AM'."""
    return F.col(time_col).endswith("AM")
