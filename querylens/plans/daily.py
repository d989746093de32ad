"""The nightly job: add a day's log to the saved counts and write both top reports anew.

Every run extends the state that the last one left.  A counts folder holds one version
for each day, complete in itself::

    <counts>/2026-12-01/keywords    cnt TAB keyword, all days up to this one
                       /urls        cnt TAB url
                       /url_total   number of lines with a URL, the denominator of shares
                       /no_url      the day's lines without one, as they came
    <reports>/2026-12-01/keywords   cnt TAB keyword, highest first
                        /urls       url TAB 12.345%

A version appears with a single rename, so counts and total always belong together, and
a stopped run leaves nothing that the next one would read.  A day that has been added is
not added again.  Only the newest version is needed to go on; older ones can be archived.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.percent import percent_text, share
from querylens.operators.counting import count_by, keyword_occurrences
from querylens.operators.lines import is_wellformed, log_columns, one_per_line
from querylens.operators.ranking import materialize, top_dense
from querylens.plans.core import KEYWORD_TOP_N, URL_TOP_N
from querylens.plans.log_sql import PARSED_LOG_CTES
from querylens.sources.log_table import read_log_table, table_path, visible_rows
from querylens.sources.storage import commit_folder, discard_staged, folder_names, path_exists, scratch_path, staging_path
from querylens.sources.text_files import count_line, read_count_table, read_text_lines, write_text_lines

log = logging.getLogger(__name__)


def arrival_date() -> F.Column:
    """UTC date on which a delivery arrived, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))


def saved_days(spark: SparkSession, counts_path: str) -> list[str]:
    """Days that have been added, oldest first."""
    return sorted(name for name in folder_names(spark, counts_path) if re.fullmatch(r"\d{4}-\d\d-\d\d", name))


def _add_up(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Old and new counts per key; adding days in turn gives the same as adding them at once."""
    both = new if old is None else old.select("cnt", key).union(new.select("cnt", key))
    return both.groupBy(key).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def _total(spark: SparkSession, version: str) -> int:
    return int(read_text_lines(spark, f"{version}/url_total").first()[0])


def add_day(spark: SparkSession, deliveries: DataFrame, day: str, counts_path: str) -> bool:
    """Add the log lines that arrived on ``day`` to the saved counts; False if they have been added before.

    ``deliveries`` has ``line_id, file_name, received_at, line``.  Days are added in
    order: one that is older than the newest saved day is refused.
    """
    done = saved_days(spark, counts_path)
    if day in done:
        return False
    if done and day < done[-1]:
        raise ValueError(f"{day} can't be added after {done[-1]}")
    old = f"{counts_path.rstrip('/')}/{done[-1]}" if done else None
    arrived = visible_rows(deliveries.where(arrival_date() == F.lit(day).cast("date")))
    lines = materialize(one_per_line(log_columns(arrived, "line", "n_fields", "query", "url")))
    has_url = is_wellformed(F.col("n_fields"), F.col("url"))
    new = {
        "keyword": count_by(keyword_occurrences(lines, keep=()), "keyword"),
        "url": count_by(lines.where(has_url), "url"),
    }
    version = f"{counts_path.rstrip('/')}/{day}"
    staged = staging_path(version)
    try:
        for key, counts in new.items():
            merged = _add_up(read_count_table(spark, f"{old}/{key}s", key) if old else None, counts, key)
            write_text_lines(merged.orderBy(key).select(count_line("cnt", key).alias("line")), f"{staged}/{key}s")
        aside = lines.where(~has_url)
        write_text_lines(aside.select("line"), f"{staged}/no_url")
        total = lines.agg(F.count_if(has_url) + F.lit(_total(spark, old) if old else 0))
        write_text_lines(total.select(total[0].cast("string").alias("line")), f"{staged}/url_total")
        commit_folder(spark, staged, version)
    except Exception:
        discard_staged(spark, staged)
        raise
    return True


def top_rows(spark: SparkSession, counts_path: str, day: str) -> DataFrame:
    """Both reports of a saved day as rows: ``arrival_date, kind, key, cnt, pct``."""
    version = f"{counts_path.rstrip('/')}/{day}"
    keywords = top_dense(read_count_table(spark, f"{version}/keywords"), KEYWORD_TOP_N, rank=None, materialized=True)
    urls = top_dense(read_count_table(spark, f"{version}/urls"), URL_TOP_N, rank=None, materialized=True)
    pct = percent_text(share(F.col("cnt"), F.lit(_total(spark, version))))
    named = lambda rows, kind, pct: rows.select(F.lit(day).cast("date").alias("arrival_date"), F.lit(kind).alias("kind"), "key", "cnt", pct.alias("pct"))
    return named(keywords, "keyword", F.lit(None).cast("string")).union(named(urls, "url", pct))


def write_reports(spark: SparkSession, counts_path: str, day: str, reports_path: str) -> DataFrame | None:
    """Write both reports of a saved day as text, highest count first, and return their rows; None if they are there already."""
    target = f"{reports_path.rstrip('/')}/{day}"
    if path_exists(spark, target):
        return None
    rows = materialize(top_rows(spark, counts_path, day))
    staged = staging_path(target)
    try:
        for kind, line in (("keyword", count_line("cnt", "key")), ("url", F.concat_ws("\t", "key", "pct"))):
            ordered = rows.where(F.col("kind") == kind).orderBy(F.desc("cnt"), "key")
            write_text_lines(ordered.select(line.alias("line")), f"{staged}/{kind}s")
        commit_folder(spark, staged, target)
    except Exception:
        discard_staged(spark, staged)
        raise
    return rows


def run_days(spark: SparkSession, deliveries: DataFrame, counts_path: str, reports_path: str, days: list[str] | None = None) -> list[DataFrame]:
    """Add each of ``days`` and write its reports; return the rows of those written.

    Without ``days``, all arrival dates of ``deliveries`` that are newer than the saved
    ones are added, and the reports of the newest saved day completed if they are missing.
    """
    if days is None:
        done = saved_days(spark, counts_path)[-1:]
        arrived = visible_rows(deliveries).select(arrival_date().cast("string").alias("day")).distinct()
        days = done + sorted(r.day for r in arrived.where(F.col("day") > done[0] if done else F.lit(True)).collect())  # one row a day
    reports = []
    for day in days:
        added, rows = add_day(spark, deliveries, day, counts_path), write_reports(spark, counts_path, day, reports_path)
        log.info("%s: counts %s, reports %s", day, "added" if added else "there already", "written" if rows else "there already")
        reports += [rows] if rows else []
    return reports


def daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job for every arrival date of the log, in order; return the rows of all reports.

    Counts and reports go to fresh folders under the checkpoint folder.
    """
    deliveries = read_log_table(spark, table_path(folder, "search_log"))
    reports = run_days(spark, deliveries, scratch_path(spark, "daily-counts"), scratch_path(spark, "daily-reports"))
    rows = spark.createDataFrame([], "arrival_date date, kind string, key string, cnt bigint, pct string")
    for report in reports:
        rows = rows.union(report)
    return rows


DAILY_REPORTS_SQL = PARSED_LOG_CTES + """,
days AS (SELECT DISTINCT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date FROM parsed),
found AS (
  SELECT line_id, 'keyword' AS kind, keyword AS key FROM occurrences
  UNION ALL SELECT line_id, 'url', url FROM parsed WHERE wellformed),
so_far AS (
  SELECT d.arrival_date, kind, key, count(*)::BIGINT AS cnt
  FROM found JOIN parsed USING (line_id) JOIN days d ON (received_at AT TIME ZONE 'UTC')::DATE <= d.arrival_date
  GROUP BY ALL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY arrival_date, kind ORDER BY cnt DESC) AS rnk,
         sum(cnt) OVER (PARTITION BY arrival_date, kind) AS total
  FROM so_far)
SELECT arrival_date, kind, key, cnt,
       CASE WHEN kind = 'url' THEN printf('%.3f%%', cnt::DOUBLE / total * 100) END AS pct
FROM ranked WHERE rnk <= CASE WHEN kind = 'url' THEN 10 ELSE 30 END"""
