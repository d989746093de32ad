"""Writing counts and reports of the log as text, and returning what was written.

Each function writes to a new folder (by default a fresh one under the
session's checkpoint folder), fails without touching anything when the
folder exists, and returns the written lines read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.percent import percent_text, share
from querylens.operators.counting import sum_counts, with_total
from querylens.operators.ranking import materialize, top_dense
from querylens.plans.core import KEYWORD_TOP_N, URL_TOP_N, keyword_counts, url_counts
from querylens.plans.log_sql import PARSED_LOG_CTES
from querylens.sources.storage import scratch_path
from querylens.sources.text_files import count_line, read_text_lines, write_count_table, write_text_lines_atomically


def sink_count_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write URL counts as ``cnt TAB url`` lines ordered by URL; return the written lines."""
    output = scratch_path(spark, "url-counts") if output is None else output
    write_count_table(url_counts(spark, folder), output, key="url")
    return read_text_lines(spark, output)


SINK_COUNT_TABLE_SQL = PARSED_LOG_CTES + "SELECT cnt || chr(9) || url AS line FROM urls"


def sink_keyword_report(
    spark: SparkSession, folder: str, output: str | None = None, n: int = KEYWORD_TOP_N
) -> DataFrame:
    """Write the hot-keyword report (``cnt TAB keyword``, highest first); return the lines."""
    output = scratch_path(spark, "keyword-report") if output is None else output
    report = top_dense(keyword_counts(spark, folder), n, rank=None).orderBy(
        F.col("cnt").desc(), F.col("keyword").asc()
    )
    write_text_lines_atomically(report.select(count_line("cnt", "keyword").alias("line")), output)
    return read_text_lines(spark, output)


SINK_KEYWORD_REPORT_SQL = PARSED_LOG_CTES + """
SELECT cnt || chr(9) || keyword AS line FROM (
  SELECT cnt, keyword, dense_rank() OVER (ORDER BY cnt DESC) AS rnk FROM kw)
WHERE rnk <= 30"""


def sink_url_report(spark: SparkSession, folder: str, output: str | None = None, n: int = URL_TOP_N) -> DataFrame:
    """Write the top-URL report (``url TAB pct``, highest count first); return the lines.

    The share's denominator is the sum of all URL counts; the count itself
    is not written.
    """
    output = scratch_path(spark, "url-report") if output is None else output
    counts = materialize(url_counts(spark, folder))
    kept = with_total(top_dense(counts, n, rank=None, materialized=True), sum_counts(counts))
    report = kept.select("cnt", "url", percent_text(share(F.col("cnt"), F.col("total"))).alias("pct")).orderBy(
        F.col("cnt").desc(), F.col("url").asc()
    )
    write_text_lines_atomically(report.select(F.concat_ws("\t", "url", "pct").alias("line")), output)
    return read_text_lines(spark, output)


SINK_URL_REPORT_SQL = PARSED_LOG_CTES + """
SELECT url || chr(9) || printf('%.3f%%', cnt::DOUBLE / total * 100) AS line FROM (
  SELECT cnt, url, total, dense_rank() OVER (ORDER BY cnt DESC) AS rnk FROM urls, url_total)
WHERE rnk <= 10"""
