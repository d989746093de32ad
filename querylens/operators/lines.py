"""Operators on log lines: picking fields, removing redelivered copies and
checking that lines are well-formed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from querylens.functions.fields import field, n_fields, tab_fields
from querylens.functions.times import epoch_date, event_time

FIELDS = "_fields"


def _builder(name: str) -> Column:
    """The expression for one derived log column, built only when asked for."""
    f = F.col(FIELDS)
    if name == "fields":
        return f
    if name == "n_fields":
        return n_fields(f)
    if name == "event_time":
        return event_time(field(f, 1))
    if name == "event_date":
        return epoch_date(event_time(field(f, 1)))
    positions = {"time_text": 1, "user_id": 2, "query": 3, "rank_text": 4, "click_text": 5, "url": 6}
    return field(f, positions[name])


LOG_COLUMNS = (
    "line",
    "file_name",
    "received_at",
    "fields",
    "n_fields",
    "time_text",
    "event_time",
    "event_date",
    "user_id",
    "query",
    "rank_text",
    "click_text",
    "url",
)


def log_columns(lines: DataFrame, *names: str) -> DataFrame:
    """``line_id`` plus the named columns derived from each log line.

    Available names: line, file_name, received_at, fields, n_fields,
    time_text, event_time, event_date, user_id, query, rank_text,
    click_text, url.  Fields are 1-based positions of the tab split:
    time is field 1, user 2, query 3, rank 4, click order 5, url 6.
    A field the line does not have is null.

    The derived columns pass through a generator with one row per line.  Without it
    the optimizer moves filters on them below the split, where every mention of a
    column cleans and splits the line again.
    """
    unknown = set(names) - set(LOG_COLUMNS)
    if unknown:
        raise ValueError(f"unknown log columns: {sorted(unknown)}")
    carried = [c for c in ("line", "file_name", "received_at") if c in names]
    with_fields = lines.select("line_id", *carried, tab_fields(F.col("line")).alias(FIELDS))
    derived = [n for n in names if n not in carried]
    if not derived:
        return with_fields.select("line_id", *names)
    row = F.explode_outer(F.array(F.struct(*[_builder(n).alias(n) for n in derived])))
    found = with_fields.select("line_id", *carried, row.alias("_row"))
    return found.select("line_id", *[F.col(n if n in carried else f"_row.{n}") for n in names])


def one_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Redelivered copies are equal in every column, and so is anything
    derived from them, so removing duplicate *rows* removes exactly the
    copies.  Callers narrow the rows to the columns they need first: the
    shuffle then moves only those columns.  Grouping on all columns (rather
    than keeping the first value per ``line_id``) lets Spark use its hash
    aggregate, which also drops copies within each task before the
    exchange.  ``line_id`` is a delivery offset, evenly spread, so the
    shuffle has no hot key.
    """
    return df.distinct()


def is_wellformed(n_fields_col: Column, url: Column) -> Column:
    """Six or more fields and a non-empty URL."""
    return (n_fields_col >= 6) & F.coalesce(url != "", F.lit(False))


def drop_short_lines(df: DataFrame, min_fields: int = 3, name: str = "short_lines") -> tuple[DataFrame, Observation]:
    """Rows with at least ``min_fields`` fields, and an observation of the rest.

    ``df`` needs an ``n_fields`` column.  Each short line is left out on
    its own.  After an action on the result, ``observation.get`` holds
    ``dropped`` (short lines) and ``lines`` (all lines seen).
    """
    observation = Observation(name)
    short = (F.col("n_fields") < min_fields).cast("bigint")
    observed = df.observe(
        observation,
        F.coalesce(F.sum(short), F.lit(0)).alias("dropped"),
        F.count(F.lit(1)).alias("lines"),
    )
    return observed.where(F.col("n_fields") >= min_fields), observation


def require_wellformed_lines(df: DataFrame, label: str = "line_id") -> DataFrame:
    """Pass every row through, or fail the query on a malformed line.

    ``df`` needs ``n_fields``, ``url`` and the ``label`` column that names
    a line in the error.  The check sits in a filter, so it runs even when
    the caller only counts rows.
    """
    ok = is_wellformed(F.col("n_fields"), F.col("url"))
    message = F.concat(
        F.lit("malformed log line "),
        F.col(label).cast("string"),
        F.lit(": "),
        F.when(F.col("n_fields") < 6, F.lit("fewer than six fields")).otherwise(F.lit("empty url")),
    )
    return df.where(F.assert_true(ok, message).isNull())
