"""Hour of day from free-text clock times.

Accepted forms: 12-hour ``h:mm`` or ``h:mm:ss`` with a one- or two-digit hour 1
to 12, one space and an AM/PM marker in any letter case; or 24-hour ``H:mm`` or
``H:mm:ss`` with hour 0 to 23. 12 AM is hour 0 and 12 PM is hour 12. Anything
else, surrounding spaces included, gives NULL. Pure column expressions, so the
parse stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWELVE_HOUR = r"^(0?[1-9]|1[0-2]):[0-5][0-9](:[0-5][0-9])? ([AaPp][Mm])\z"
TWENTY_FOUR_HOUR = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def hour_of_day(time_col: str | Column = "order_time") -> Column:
    """The hour 0-23 named by a clock-time text, or NULL when it is not one."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    hour12 = F.regexp_extract(t, TWELVE_HOUR, 1).try_cast("int")
    marker = F.upper(F.regexp_extract(t, TWELVE_HOUR, 3))
    from_12 = (hour12 % 12) + F.when(marker == "PM", F.lit(12)).otherwise(F.lit(0))
    hour24 = F.regexp_extract(t, TWENTY_FOUR_HOUR, 1).try_cast("int")
    return (
        F.when(t.rlike(TWELVE_HOUR), from_12)
        .when(t.rlike(TWENTY_FOUR_HOUR), hour24)
        .cast("int")
    )


def minute_of_day(time_col: str = "order_time") -> Column:
    """Minutes since midnight of a clock-time text, seconds ignored, or NULL when it is not one."""
    return hour_of_day(time_col) * 60 + F.regexp_extract(time_col, ":([0-5][0-9])", 1).try_cast("int")
