"""Column expressions shared by the reports: status filters, money, casts, clock times."""

from ordersight.functions.clock import hour_of_day
from ordersight.functions.money import (
    failed,
    is_am,
    is_pm,
    line_amount,
    money,
    paid,
    revenue,
    round_money,
    units,
)
from ordersight.functions.text import lenient_int, lenient_long, lenient_price, strict_date

__all__ = [
    "failed",
    "hour_of_day",
    "is_am",
    "is_pm",
    "lenient_int",
    "lenient_long",
    "lenient_price",
    "line_amount",
    "money",
    "paid",
    "revenue",
    "round_money",
    "strict_date",
    "units",
]
