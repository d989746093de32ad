"""Reports about the people who search: traffic per website and day, returning users, and searches that fail."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.functions.keywords import keywords
from querylens.functions.urls import host_of
from querylens.operators.counting import count_by
from querylens.operators.ranking import materialize, top_dense
from querylens.plans.core import parsed_lines
from querylens.plans.log_sql import PARSED_LOG_CTES


def site_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct visitors per day and website, with subtotals where either is null.

    Lines are first counted per day, website and user.  Each of the four levels adds up that
    stored table on its own, so no task holds the users of more than one level.
    """
    lines = parsed_lines(spark, folder, "event_date", "user_id", "url").where("event_date IS NOT NULL AND url != ''")
    visits = materialize(count_by(lines.select("event_date", host_of(F.col("url")).alias("host"), F.nullif("user_id", F.lit("")).alias("user")), "event_date", "host", "user"))

    def level(*by: str) -> DataFrame:
        per_user = visits if len(by) == 2 else visits.groupBy(*by, "user").agg(F.sum("cnt").alias("cnt"))
        sums = per_user.groupBy(*by).agg(F.sum("cnt").alias("visits"), F.count("user").alias("users"))
        keys = [F.col(c) if c in by else F.lit(None).cast(visits.schema[c].dataType).alias(c) for c in ("event_date", "host")]
        return sums.where("visits > 0").select(*keys, "visits", "users")  # an empty log has no total either

    return level("event_date", "host").union(level("event_date")).union(level("host")).union(level())


SITE_TRAFFIC_ROLLUP_SQL = PARSED_LOG_CTES + """,
visits AS (
  SELECT event_time::DATE AS event_date, nullif(user_id, '') AS user_id, lower(regexp_extract(
             CASE WHEN strpos(trim(url, ' '), '://') > 0
                  THEN substr(trim(url, ' '), strpos(trim(url, ' '), '://') + 3) ELSE trim(url, ' ') END,
             '^([^/?#:]*)', 1)) AS host
  FROM parsed WHERE event_time IS NOT NULL AND url <> '')
SELECT event_date, host, count(*)::BIGINT AS visits, count(DISTINCT user_id)::BIGINT AS users
FROM visits GROUP BY CUBE (event_date, host) HAVING count(*) > 0"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users come back how many days after their first search: ``first_date, days_after, users, share``.

    Each user is reduced to the set of dates on which they searched; the log is never
    joined with itself.
    """
    lines = parsed_lines(spark, folder, "event_date", "user_id").where("event_date IS NOT NULL AND user_id != ''")
    active = lines.groupBy("user_id").agg(F.collect_set("event_date").alias("dates"))  # at most one entry a day
    first = active.select(F.array_min("dates").alias("first_date"), F.explode("dates").alias("date"))
    users = count_by(first.select("first_date", F.date_diff("date", "first_date").alias("days_after")), "first_date", "days_after", name="users")
    everyone = F.max("users").over(Window.partitionBy("first_date"))  # all users of a first date are there on day 0
    return users.withColumn("share", F.col("users") / everyone)


USER_RETENTION_SQL = PARSED_LOG_CTES + """,
days AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM parsed WHERE event_time IS NOT NULL AND user_id <> ''),
firsts AS (SELECT user_id, min(day) AS first_date FROM days GROUP BY user_id)
SELECT first_date, (day - first_date)::INTEGER AS days_after, count(*)::BIGINT AS users,
       count(*) / max(count(*)) OVER (PARTITION BY first_date) AS share
FROM days JOIN firsts USING (user_id) GROUP BY first_date, day"""


def abandoned_queries(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Queries whose result pages most often end without a click on a result they show.

    Returns ``query, pages, abandoned, no_results, share`` for the ``n`` highest numbers of
    abandoned pages, ties kept.  A click on a position that the page doesn't have is none.
    """
    pages = spark.read.parquet(os.path.join(folder, "result_pages.parquet")).where("query IS NOT NULL AND urls IS NOT NULL AND clicks IS NOT NULL")
    shown = F.size("urls")
    clicked = F.coalesce(F.exists("clicks", lambda c: (c >= 1) & (c <= shown)), F.lit(False))  # a null position is no click
    pages = pages.select(F.array_join(keywords(F.col("query")), " ").alias("query"), clicked.alias("clicked"), (shown == 0).alias("empty")).where("query != ''")
    counts = pages.groupBy("query").agg(F.count("*").alias("pages"), F.count_if(~F.col("clicked")).alias("abandoned"), F.count_if("empty").alias("no_results"))
    kept = top_dense(counts.where("abandoned > 0"), n, value="abandoned", rank=None)
    return kept.select("query", "pages", "abandoned", "no_results", (F.col("abandoned") / F.col("pages")).alias("share"))


ABANDONED_QUERIES_SQL = r"""
WITH pages AS (
  SELECT array_to_string(regexp_extract_all(query, '[^ \t\n\r\f]+'), ' ') AS query, len(urls) AS shown,
         len(list_filter(clicks, lambda c: c BETWEEN 1 AND len(urls))) > 0 AS clicked
  FROM result_pages WHERE query IS NOT NULL AND urls IS NOT NULL AND clicks IS NOT NULL),
counts AS (
  SELECT query, count(*)::BIGINT AS pages, count(*) FILTER (NOT clicked)::BIGINT AS abandoned, count(*) FILTER (shown = 0)::BIGINT AS no_results
  FROM pages WHERE query <> '' GROUP BY query)
SELECT query, pages, abandoned, no_results, abandoned / pages AS share FROM counts WHERE abandoned > 0
QUALIFY dense_rank() OVER (ORDER BY abandoned DESC) <= 30"""
