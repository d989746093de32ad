"""Typed log records and the checks a line must pass to become one.

A record is good when the line has six or more fields, field 1 is a
valid ``YYYYMMDDHHMMSS`` UTC time, field 2 (user) is non-empty, fields 4
and 5 (result rank and click order) are decimal integers of at least 1
and field 6 (url) is non-empty; the query may be empty.  A line that is
not good is kept apart with the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.functions.numbers import positive_int
from querylens.functions.times import epoch_date

# The record checks in the order they are applied; a bad line is filed
# under the first one it fails.
REASONS = ("too_few_fields", "bad_time", "no_user", "bad_rank", "bad_click_order", "empty_url")

# Per-line columns the checks need (names understood by ``log_columns``).
RECORD_INPUT = ("file_name", "line", "n_fields", "event_time", "user_id", "query", "rank_text", "click_text", "url")

RECORD_COLUMNS = ("line_id", "event_time", "user_id", "query", "result_rank", "click_order", "url", "file_name")


def failing_reason() -> Column:
    """The first failing record check of a line, or null for a good line."""
    return (
        F.when(F.col("n_fields") < 6, F.lit(REASONS[0]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[1]))
        .when(F.col("user_id") == "", F.lit(REASONS[2]))
        .when(positive_int(F.col("rank_text")).isNull(), F.lit(REASONS[3]))
        .when(positive_int(F.col("click_text")).isNull(), F.lit(REASONS[4]))
        .when(F.col("url") == "", F.lit(REASONS[5]))
    )


def with_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the line is a good record)."""
    return lines.withColumn("reason", failing_reason())


def typed_records(checked: DataFrame) -> DataFrame:
    """Good lines as records, with ``event_date`` for partitioning."""
    good = checked.where(F.col("reason").isNull())
    return good.select(
        "line_id",
        "event_time",
        "user_id",
        "query",
        positive_int(F.col("rank_text")).alias("result_rank"),
        positive_int(F.col("click_text")).alias("click_order"),
        "url",
        "file_name",
        epoch_date(F.col("event_time")).alias("event_date"),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Lines that are not good records: ``line_id, file_name, line, reason``."""
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def reason_counts(checked: DataFrame, by: str = "file_name") -> DataFrame:
    """Per ``by`` value: lines, good lines, and lines per first failing reason."""
    return checked.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("good"),
        *[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REASONS],
    )
