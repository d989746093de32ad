"""Event times, dates and hours, independent of the session time zone.

Event times are written in the log as ``YYYYMMDDHHMMSS`` in UTC.  The
parser appends an explicit ``Z`` so that the result is the same instant
whatever ``spark.sql.session.timeZone`` says, and dates and hours are
derived from epoch seconds rather than from the session's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_TEXT = r"^[0-9]{14}$"


def event_time(text: Column) -> Column:
    """Timestamp of a ``YYYYMMDDHHMMSS`` UTC text, or null when it is not a valid time.

    Exactly fourteen digits are required; impossible dates and times such
    as month 13, February 30 or hour 24 give null.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return F.when(text.rlike(EVENT_TIME_TEXT), parsed)


def epoch_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the whole UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
