"""The building-block queries: the log read, split and counted step by step.

Each function takes a Spark session and the folder holding the tables
(``search_log.parquet``, ``log_runs.parquet``, ``saved_counts.parquet``)
and returns a lazy DataFrame.  Constants ending in ``_SQL`` state the
same result in DuckDB SQL over those tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.percent import percent_text, share
from querylens.operators.counting import count_by, keyword_occurrences, sum_counts, total_of, with_total
from querylens.operators.lines import drop_short_lines, is_wellformed, log_columns, one_per_line, require_wellformed_lines
from querylens.operators.ranking import materialize, top_dense, with_position
from querylens.plans.log_sql import PARSED_LOG_CTES
from querylens.sources.log_table import log_lines, table_path

log = logging.getLogger(__name__)

KEYWORD_TOP_N = 30
URL_TOP_N = 10


def search_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log's lines (redelivered copies not yet removed)."""
    return log_lines(spark, table_path(folder, "search_log"))


def parsed_lines(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """One row per log line with ``line_id`` and the named derived columns."""
    return one_per_line(log_columns(search_log(spark, folder), *names))


# ---------------------------------------------------------------- scans and fields


def scan_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log as a directory reader sees it: ``line_id, line``."""
    return parsed_lines(spark, folder, "line")


SCAN_LOG_LINES_SQL = PARSED_LOG_CTES + "SELECT line_id, line FROM log"


def split_tab_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's tab-separated fields, trailing empty ones dropped."""
    return parsed_lines(spark, folder, "fields", "n_fields")


SPLIT_TAB_FIELDS_SQL = PARSED_LOG_CTES + "SELECT line_id, f AS fields, n_fields FROM parsed"


def project_query_field(spark: SparkSession, folder: str) -> DataFrame:
    """The search text (field 3) of each line, null when the line is shorter."""
    return parsed_lines(spark, folder, "query")


PROJECT_QUERY_FIELD_SQL = PARSED_LOG_CTES + "SELECT line_id, query FROM parsed"


def project_url_field(spark: SparkSession, folder: str) -> DataFrame:
    """The visited URL (field 6) of each line, verbatim, null when the line is shorter."""
    return parsed_lines(spark, folder, "url")


PROJECT_URL_FIELD_SQL = PARSED_LOG_CTES + "SELECT line_id, url FROM parsed"


def drop_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a query field (three or more fields); each short line is left out alone.

    The number of dropped lines is logged.  It is only known once all lines have
    been read, so the rows are computed here, in the same pass, and kept.
    """
    rows, observation = drop_malformed_with_count(spark, folder)
    rows = materialize(rows)
    seen = observation.get
    dropped = seen.get("dropped", 0)
    level = logging.WARNING if dropped else logging.INFO
    log.log(level, "%d of %d log lines dropped (fewer than three fields)", dropped, seen.get("lines", 0))
    return rows


def drop_malformed_with_count(spark: SparkSession, folder: str):
    """``(rows, observation)``; after an action ``observation.get['dropped']`` is the count."""
    lines = parsed_lines(spark, folder, "line", "n_fields")
    kept, observation = drop_short_lines(lines, min_fields=3, name="dropped_short_lines")
    return kept.select("line_id", "line"), observation


DROP_MALFORMED_SQL = PARSED_LOG_CTES + "SELECT line_id, line FROM parsed WHERE n_fields >= 3"


def require_wellformed(spark: SparkSession, folder: str) -> DataFrame:
    """All lines, provided every one has six fields and a non-empty URL; otherwise the query fails."""
    lines = parsed_lines(spark, folder, "line", "n_fields", "url")
    return require_wellformed_lines(lines).select("line_id", "line")


# ---------------------------------------------------------------- keywords


def keyword_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per keyword occurrence: ``line_id, keyword`` (lines of three or more fields)."""
    # A line without a third field has a null query, which has no keywords.
    return keyword_occurrences(parsed_lines(spark, folder, "query"))


def tokenize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each query split into keywords, one row per occurrence."""
    return keyword_rows(spark, folder)


TOKENIZE_QUERY_SQL = PARSED_LOG_CTES + "SELECT line_id, keyword FROM occurrences"


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every keyword over the whole log: ``cnt, keyword``."""
    return count_by(keyword_rows(spark, folder), "keyword").select("cnt", "keyword")


KEYWORD_COUNTS_SQL = PARSED_LOG_CTES + "SELECT cnt, keyword FROM kw"


def top_keywords_dense(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Keywords whose count is among the ``n`` highest distinct counts, with the dense rank."""
    return top_dense(keyword_counts(spark, folder), n).select("cnt", "keyword", "rnk")


TOP_KEYWORDS_DENSE_SQL = PARSED_LOG_CTES + """
SELECT cnt, keyword, rnk FROM (
  SELECT cnt, keyword, dense_rank() OVER (ORDER BY cnt DESC)::BIGINT AS rnk FROM kw)
WHERE rnk <= 30"""


def top_keywords_large_n(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """The same ranking for a large ``n``, where many counts tie."""
    return top_keywords_dense(spark, folder, n)


TOP_KEYWORDS_LARGE_N_SQL = PARSED_LOG_CTES + """
SELECT cnt, keyword, rnk FROM (
  SELECT cnt, keyword, dense_rank() OVER (ORDER BY cnt DESC)::BIGINT AS rnk FROM kw)
WHERE rnk <= 2000"""


def hot_keywords(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """The hot-keyword answer: ``cnt, keyword`` for the ``n`` highest distinct counts."""
    return top_dense(keyword_counts(spark, folder), n, rank=None).select("cnt", "keyword")


HOT_KEYWORDS_SQL = PARSED_LOG_CTES + """
SELECT cnt, keyword FROM (
  SELECT cnt, keyword, dense_rank() OVER (ORDER BY cnt DESC) AS rnk FROM kw)
WHERE rnk <= 30"""


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts in report order with their position: count descending, then keyword bytes."""
    counts = keyword_counts(spark, folder)
    return with_position(counts, [F.col("cnt").desc(), F.col("keyword").asc()]).select("pos", "cnt", "keyword")


SORT_BY_COUNT_SQL = PARSED_LOG_CTES + """
SELECT row_number() OVER (ORDER BY cnt DESC, keyword)::BIGINT AS pos, cnt, keyword FROM kw"""


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts in count-table order with their position: keyword bytes ascending."""
    counts = keyword_counts(spark, folder)
    return with_position(counts, [F.col("keyword").asc()]).select("pos", "cnt", "keyword")


SORT_BY_KEY_SQL = PARSED_LOG_CTES + """
SELECT row_number() OVER (ORDER BY keyword)::BIGINT AS pos, cnt, keyword FROM kw"""


# ---------------------------------------------------------------- urls


def wellformed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, url`` of the lines with six or more fields and a non-empty URL."""
    lines = parsed_lines(spark, folder, "n_fields", "url")
    return lines.where(is_wellformed(F.col("n_fields"), F.col("url"))).select("line_id", "url")


def url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per exact URL (no normalising), over well-formed lines: ``cnt, url``."""
    return count_by(wellformed_urls(spark, folder), "url").select("cnt", "url")


URL_COUNTS_SQL = PARSED_LOG_CTES + "SELECT cnt, url FROM urls"


def total_records(spark: SparkSession, folder: str) -> DataFrame:
    """The number of log lines, each line_id once, malformed and empty lines included."""
    return total_of(parsed_lines(spark, folder))


TOTAL_RECORDS_SQL = PARSED_LOG_CTES + "SELECT count(*)::BIGINT AS total FROM log"


def top_urls_dense(spark: SparkSession, folder: str, n: int = URL_TOP_N) -> DataFrame:
    """URLs whose count is among the ``n`` highest distinct counts, with the dense rank."""
    return top_dense(url_counts(spark, folder), n).select("cnt", "url", "rnk")


TOP_URLS_DENSE_SQL = PARSED_LOG_CTES + """
SELECT cnt, url, rnk FROM (
  SELECT cnt, url, dense_rank() OVER (ORDER BY cnt DESC)::BIGINT AS rnk FROM urls)
WHERE rnk <= 10"""


def broadcast_total(spark: SparkSession, folder: str, total: int | None = None) -> DataFrame:
    """Every URL count row with the total of well-formed lines (or a caller's total).

    The total is the sum of the counts, computed from the same shuffle
    output as the counts themselves, so the log is scanned once.
    """
    counts = materialize(url_counts(spark, folder))
    grand = sum_counts(counts) if total is None else total
    return with_total(counts, grand).select("cnt", "url", "total")


BROADCAST_TOTAL_SQL = PARSED_LOG_CTES + "SELECT cnt, url, total FROM urls, url_total"


def url_shares(spark: SparkSession, folder: str) -> DataFrame:
    """``cnt, url, total, share`` for every URL."""
    return broadcast_total(spark, folder).withColumn("share", share(F.col("cnt"), F.col("total")))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's share of all counted lines, as a double."""
    return url_shares(spark, folder).select("url", "share")


SHARE_OF_TOTAL_SQL = PARSED_LOG_CTES + "SELECT url, cnt::DOUBLE / total AS share FROM urls, url_total"


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's share as percent text with three decimals, halves to even."""
    return url_shares(spark, folder).select("url", percent_text(F.col("share")).alias("pct"))


FORMAT_PERCENT_SQL = PARSED_LOG_CTES + """
SELECT url, printf('%.3f%%', cnt::DOUBLE / total * 100) AS pct FROM urls, url_total"""


def top_url_shares_of(lines: DataFrame, n: int = URL_TOP_N) -> DataFrame:
    """Top-URL report rows ``cnt, url, pct`` from one-per-line ``line_id, n_fields, url``.

    Every line must be well-formed, otherwise the query fails.  The total
    is the sum of the URL counts: each line has exactly one URL, so this
    equals the number of lines without a second scan.
    """
    checked = require_wellformed_lines(lines)
    counts = materialize(count_by(checked, "url"))
    kept = top_dense(counts, n, rank=None, materialized=True)
    shares = with_total(kept, sum_counts(counts))
    return shares.select("cnt", "url", percent_text(share(F.col("cnt"), F.col("total"))).alias("pct"))


def top_url_shares(spark: SparkSession, folder: str, n: int = URL_TOP_N) -> DataFrame:
    """The top-URL answer: ``url, pct`` for the ``n`` highest distinct counts.

    Fails when any log line is short or has an empty URL.
    """
    lines = parsed_lines(spark, folder, "n_fields", "url")
    return top_url_shares_of(lines, n).select("url", "pct")
