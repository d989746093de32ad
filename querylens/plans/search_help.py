"""Tables that help people search: corrections of misspelt keywords, and completions of half-typed queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.keywords import keywords
from querylens.operators.completion import completions
from querylens.operators.counting import count_by
from querylens.operators.spelling import corrections
from querylens.plans.core import keyword_counts, parsed_lines
from querylens.plans.log_sql import PARSED_LOG_CTES


def spelling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that are probably misspelt, each with the frequent keyword that was meant."""
    return corrections(keyword_counts(spark, folder))


SPELLING_CORRECTIONS_SQL = PARSED_LOG_CTES + """,
close AS (
  SELECT a.keyword, a.cnt, b.keyword AS correction, b.cnt AS correction_cnt
  FROM kw a JOIN kw b ON b.cnt >= 10 * a.cnt AND abs(length(a.keyword) - length(b.keyword)) <= 1
  WHERE length(a.keyword) >= 4 AND length(a.keyword) = length(b.keyword)
    AND len(list_filter(range(1, length(a.keyword) + 1), lambda i: a.keyword[i] <> b.keyword[i])) = 1
  UNION ALL
  SELECT a.keyword, a.cnt, b.keyword, b.cnt
  FROM kw a JOIN kw b ON b.cnt >= 10 * a.cnt AND abs(length(a.keyword) - length(b.keyword)) = 1
  WHERE length(a.keyword) >= 4 AND len(list_filter(range(1, greatest(length(a.keyword), length(b.keyword)) + 1), lambda i:
      CASE WHEN length(a.keyword) > length(b.keyword) THEN a.keyword[:i - 1] || a.keyword[i + 1:] = b.keyword
           ELSE b.keyword[:i - 1] || b.keyword[i + 1:] = a.keyword END)) > 0)
SELECT keyword, cnt, correction, correction_cnt FROM close
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY correction_cnt DESC, correction) = 1"""


def query_suggestions(spark: SparkSession, folder: str, min_users: int = 2) -> DataFrame:
    """For each beginning of a query the ten most frequent queries that complete it.

    Queries are taken by their keywords, whatever stands between them.  One that fewer
    than ``min_users`` people made is never suggested, as it could give somebody away.
    """
    lines = parsed_lines(spark, folder, "query", "user_id").select(F.array_join(keywords(F.col("query")), " ").alias("suggestion"), F.nullif("user_id", F.lit("")).alias("user"))
    by_user = count_by(lines.where("suggestion != ''"), "suggestion", "user")
    counts = by_user.groupBy("suggestion").agg(F.sum("cnt").alias("cnt"), F.count("user").alias("users"))
    return completions(counts.where(F.col("users") >= min_users))


QUERY_SUGGESTIONS_SQL = PARSED_LOG_CTES + r""",
texts AS (
  SELECT array_to_string(regexp_extract_all(query, '[^ \t\n\r\f]+'), ' ') AS suggestion, user_id FROM parsed WHERE n_fields >= 3),
counted AS (
  SELECT suggestion, count(*)::BIGINT AS cnt FROM texts WHERE suggestion <> ''
  GROUP BY suggestion HAVING count(DISTINCT nullif(user_id, '')) >= 2),
starts AS (SELECT array_slice(suggestion, 1, n) AS prefix, suggestion, cnt FROM counted, LATERAL (SELECT unnest(range(1, length(suggestion) + 1)) AS n))
SELECT prefix, suggestion, cnt, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, suggestion)::INTEGER AS rnk
FROM starts QUALIFY rnk <= 10"""
