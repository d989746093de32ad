"""Sessions: a user's lines split wherever the gap between consecutive lines exceeds a limit.

A window over all lines of one user would put them in one task, and a robot can
produce a large share of the log.  Instead each user's time is cut into buckets that
are no longer than the gap, so all lines of a bucket belong to one session.  Where
sessions begin then follows from one summary row per user and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.sources.storage import reliable_checkpoint

#: Longest bucket of a user's time.
BUCKET_SECONDS = 900


def _bucket(time: str, gap_seconds: int) -> Column:
    """Number of the time bucket, which is never longer than the gap."""
    return F.floor(F.unix_seconds(time) / F.lit(max(1, min(BUCKET_SECONDS, gap_seconds)))).alias("bucket")


def _within(later: Column, earlier: Column, gap_seconds: int) -> Column:
    """Whether two times are at most the gap apart."""
    return F.unix_micros(later) - F.unix_micros(earlier) <= gap_seconds * 1_000_000


def session_summary(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``user_id, session_start, session_end, lines, queries`` for each session.

    ``lines`` has ``user_id, event_time, query``, one row per line.  ``queries`` counts
    distinct texts.  Lines are added up per user, bucket and query before they are
    shuffled, so neither a robot nor a repeated query is a hot key.
    """
    searched = lines.groupBy("user_id", _bucket("event_time", gap_seconds), "query").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    searched = reliable_checkpoint(searched)
    buckets = searched.groupBy("user_id", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("bucket")
    goes_on = F.coalesce(_within(F.col("first"), F.lag("last").over(in_order), gap_seconds), F.lit(False))
    starts = buckets.withColumn("start", F.when(~goes_on, F.col("first")))
    starts = starts.select("user_id", "bucket", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return searched.join(starts, ["user_id", "bucket"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("lines"), F.countDistinct("query").alias("queries")
    )


def session_steps(deliveries: DataFrame, value: str, gap_seconds: int = 1800) -> DataFrame:
    """``src, dst``: the ``value`` of every two consecutive lines of a session, where they differ.

    ``deliveries`` has ``line_id, user_id, event_time`` and ``value``; equal rows are
    copies of one line.  Lines are ordered by time, then ``line_id``.  One shuffle by
    user and bucket both drops the copies and orders the lines.  Steps from one bucket
    to the next come from the first and last line of each.
    """
    rows = deliveries.select("line_id", "user_id", _bucket("event_time", gap_seconds), "event_time", F.col(value).alias("dst"))
    rows = rows.repartition("user_id", "bucket").distinct()
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_time", "line_id")
    rows = rows.select(
        "user_id",
        "bucket",
        "event_time",
        F.lag("dst").over(in_bucket).alias("src"),
        "dst",
        F.lag("line_id").over(in_bucket).isNull().alias("opens"),
        F.lead("line_id").over(in_bucket).isNull().alias("closes"),
    )
    rows = reliable_checkpoint(rows.where(F.col("opens") | F.col("closes") | (F.col("src") != F.col("dst"))))
    ends = F.struct("event_time", "dst")
    edges = rows.where(F.col("opens") | F.col("closes")).groupBy("user_id", "bucket").agg(
        F.max(F.when(F.col("opens"), ends)).alias("first"), F.max(F.when(F.col("closes"), ends)).alias("last")
    )
    edges = edges.withColumn("before", F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket")))
    edges = edges.where(_within(F.col("first.event_time"), F.col("before.event_time"), gap_seconds))
    steps = rows.select("src", "dst").union(edges.select("before.dst", "first.dst"))
    return steps.where(F.col("src") != F.col("dst"))
