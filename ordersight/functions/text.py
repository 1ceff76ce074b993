"""Lenient casts from text: malformed values become NULL instead of failing.

Spark's own casts accept more than plain numbers (exponents, surrounding
whitespace, fractional text for integers in some modes), so each cast is gated
by a strict pattern and then done with ``try_cast`` / ``try_to_date``, which
also turn overflow and impossible dates into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _strip_spaces(c: Column) -> Column:
    return F.trim(c)


def lenient_int(text: Column, strip: bool = True) -> Column:
    """Optionally signed whole number in INT range, else NULL ('2.0', 'many', overflow)."""
    t = _strip_spaces(text) if strip else text
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def lenient_long(text: Column, strip: bool = True) -> Column:
    """Optionally signed whole number in BIGINT range, else NULL."""
    t = _strip_spaces(text) if strip else text
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def lenient_price(text: Column, strip: bool = True) -> Column:
    """Plain decimal text rounded half up to cents as DECIMAL(10,2); NULL when malformed
    or wider than eight integer digits after rounding."""
    t = _strip_spaces(text) if strip else text
    # Casting the full text straight to DECIMAL(10,2) rounds half up exactly once.
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(10,2)"))


def strict_date(text: Column, strip: bool = True) -> Column:
    """yyyy-MM-dd text that names a real calendar day, else NULL."""
    t = _strip_spaces(text) if strip else text
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
