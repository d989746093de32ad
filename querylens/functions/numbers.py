"""Strict integer parsing for count fields and log positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits, nothing else (no spaces, no letters, no line end).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
DIGITS = r"\A[0-9]+\z"


def parse_long_strict(text: Column) -> Column:
    """Parse ``text`` as a signed 64-bit integer, or null when it is not one.

    A plain cast would accept surrounding spaces; here ``' 7'``, ``'x7'``,
    ``''`` and values beyond the 64-bit range are all null, while ``'+7'``
    is 7.  ``try_cast`` keeps the result independent of ANSI mode.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def is_signed_digits(text: Column) -> Column:
    """True when ``text`` is an optional sign followed by ASCII digits."""
    return F.coalesce(text.rlike(SIGNED_DIGITS), F.lit(False))


def positive_int(text: Column) -> Column:
    """Decimal integer of at least 1 that fits an ``int``, else null."""
    value = F.when(text.rlike(DIGITS), text.try_cast("int"))
    return F.when(value >= 1, value)
