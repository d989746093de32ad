"""Counting keys: keyword occurrences, lines per URL, totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.functions.keywords import keywords


def count_by(df: DataFrame, *keys: str | Column, name: str = "cnt") -> DataFrame:
    """One row per distinct key with the number of rows as ``name`` (bigint).

    Spark aggregates each partition before the shuffle, so a hot key (one
    URL with a tenth of all lines) reaches the exchange as one partial
    count per task, not as one row per line.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keyword_occurrences(df: DataFrame, query: str = "query", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per keyword occurrence of the ``query`` column, plus the ``keep`` columns.

    A keyword repeated in one query gives one row per repeat; an empty,
    blank or null query gives no rows.
    """
    return df.select(*keep, F.explode(keywords(F.col(query))).alias("keyword"))


def total_of(df: DataFrame, name: str = "total") -> DataFrame:
    """A one-row frame holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_counts(counts: DataFrame, cnt: str = "cnt", name: str = "total") -> DataFrame:
    """A one-row frame holding the sum of a count column (0 when empty)."""
    return counts.agg(F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint").alias(name))


def with_total(counts: DataFrame, total: DataFrame | int, name: str = "total") -> DataFrame:
    """Attach a single total to every count row.

    ``total`` is a one-row frame (or a caller's number).  A one-row frame
    is broadcast, so the count rows stay where they are.
    """
    if isinstance(total, int):
        return counts.withColumn(name, F.lit(total).cast("bigint"))
    single = total.select(F.col(total.columns[0]).cast("bigint").alias(name))
    return counts.crossJoin(F.broadcast(single))
