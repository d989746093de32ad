"""Reports over the log beyond the two headline answers: per day and hour,
per host and user, co-occurring keywords, sessions and trends.

All of them start from the same per-line columns (``log_columns``),
remove redelivered copies on the narrowed rows, and rank with
``top_dense`` so that ties are kept and no ranking funnels a large table
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.keywords import folded_keywords, keywords, split_folded
from querylens.functions.numbers import positive_int
from querylens.functions.percent import percent_text, share
from querylens.functions.times import epoch_date, hour_start, lag_seconds
from querylens.functions.urls import host_of, norm_url
from querylens.operators.counting import count_by, keyword_occurrences, with_total
from querylens.operators.lines import is_wellformed, log_columns, one_per_line
from querylens.operators.pairs import top_pairs
from querylens.operators.ranking import materialize, top_dense
from querylens.operators.sessions import session_steps, session_summary
from querylens.plans.core import KEYWORD_TOP_N, URL_TOP_N, parsed_lines, search_log
from querylens.plans.log_sql import PARSED_LOG_CTES

def _wellformed() -> F.Column:
    return is_wellformed(F.col("n_fields"), F.col("url"))


def _timed(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Lines with a valid event time, with ``event_time`` plus the named columns."""
    lines = parsed_lines(spark, folder, "event_time", *names)
    return lines.where(F.col("event_time").isNotNull())


# ---------------------------------------------------------------- by day and hour


def hot_keywords_by_day(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Per event date, the keywords with one of the ``n`` highest counts that day."""
    lines = _timed(spark, folder, "query").withColumn("event_date", epoch_date(F.col("event_time")))
    occ = keyword_occurrences(lines, keep=("event_date",))
    counts = count_by(occ, "event_date", "keyword")
    return top_dense(counts, n, by=["event_date"]).select("event_date", "keyword", "cnt", "rnk")


TIMED_CTE = ", timed AS (SELECT *, event_time::DATE AS event_date FROM parsed WHERE event_time IS NOT NULL)"

HOT_KEYWORDS_BY_DAY_SQL = PARSED_LOG_CTES + TIMED_CTE + """,
c AS (SELECT event_date, keyword, count(*)::BIGINT AS cnt
      FROM (SELECT event_date, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
            FROM timed WHERE n_fields >= 3) GROUP BY 1, 2)
SELECT event_date, keyword, cnt, rnk FROM (
  SELECT *, dense_rank() OVER (PARTITION BY event_date ORDER BY cnt DESC)::BIGINT AS rnk FROM c)
WHERE rnk <= 30"""


def top_urls_by_day(spark: SparkSession, folder: str, n: int = URL_TOP_N) -> DataFrame:
    """Per event date, the ``n`` most visited URLs (ties kept) and their share of the day's well-formed lines."""
    lines = _timed(spark, folder, "n_fields", "url").where(_wellformed())
    lines = lines.withColumn("event_date", epoch_date(F.col("event_time")))
    counts = materialize(count_by(lines, "event_date", "url"))
    totals = counts.groupBy("event_date").agg(F.sum("cnt").alias("total"))
    kept = top_dense(counts, n, by=["event_date"], rank=None, materialized=True).join(totals, "event_date")
    pct = percent_text(share(F.col("cnt"), F.col("total")))
    return kept.select("event_date", "url", "cnt", pct.alias("pct"))


TOP_URLS_BY_DAY_SQL = PARSED_LOG_CTES + TIMED_CTE + """,
c AS (SELECT event_date, url, count(*)::BIGINT AS cnt FROM timed WHERE wellformed GROUP BY 1, 2),
t AS (SELECT event_date, sum(cnt) AS total FROM c GROUP BY 1)
SELECT event_date, url, cnt, printf('%.3f%%', cnt::DOUBLE / total * 100) AS pct FROM (
  SELECT c.*, t.total, dense_rank() OVER (PARTITION BY c.event_date ORDER BY cnt DESC) AS rnk
  FROM c JOIN t USING (event_date))
WHERE rnk <= 10"""


def hourly_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences per UTC hour of event time."""
    lines = _timed(spark, folder, "query").withColumn("hour_start", hour_start(F.col("event_time")))
    occ = keyword_occurrences(lines, keep=("hour_start",))
    return count_by(occ, "hour_start", "keyword").select("hour_start", "keyword", "cnt")


HOURLY_KEYWORD_COUNTS_SQL = PARSED_LOG_CTES + TIMED_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start, keyword, count(*)::BIGINT AS cnt
FROM (SELECT event_time, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
      FROM timed WHERE n_fields >= 3)
GROUP BY 1, 2"""


def empty_query_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date, how many lines have a query with no keyword."""
    lines = _timed(spark, folder, "n_fields", "query").where(F.col("n_fields") >= 3)
    empty = (F.size(keywords(F.col("query"))) == 0).cast("bigint")
    per_day = lines.groupBy(epoch_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(empty).alias("empty")
    )
    return per_day.select("event_date", "lines", "empty", (F.col("empty") / F.col("lines")).alias("rate"))


EMPTY_QUERY_RATE_BY_DAY_SQL = PARSED_LOG_CTES + TIMED_CTE + """
SELECT event_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(query, '[^ \t\n\r\f]+')) = 0)::BIGINT AS empty,
       (count(*) FILTER (WHERE len(regexp_extract_all(query, '[^ \t\n\r\f]+')) = 0))::DOUBLE / count(*) AS rate
FROM timed WHERE n_fields >= 3 GROUP BY event_date"""


def log_lines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: lines, well-formed lines and distinct non-empty users."""
    lines = _timed(spark, folder, "n_fields", "url", "user_id")
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return lines.groupBy(epoch_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_wellformed().cast("bigint")).alias("wellformed"),
        F.countDistinct(user).alias("users"),
    )


LOG_LINES_PER_DAY_SQL = PARSED_LOG_CTES + TIMED_CTE + """
SELECT event_date, count(*)::BIGINT AS lines, count(*) FILTER (WHERE wellformed)::BIGINT AS wellformed,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END)::BIGINT AS users
FROM timed GROUP BY event_date"""


def late_arrival_report(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival date (UTC): lines with an event time, how many arrived over an hour late, the largest lag."""
    lines = _timed(spark, folder, "received_at")
    lag_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    late = (lag_micros > F.lit(late_after_seconds * 1_000_000)).cast("bigint")
    return lines.groupBy(epoch_date(F.col("received_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(late).alias("late"),
        F.max(lag_seconds(F.col("received_at"), F.col("event_time"))).alias("max_lag_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = PARSED_LOG_CTES + TIMED_CTE + """
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us(event_time) > 3600000000)::BIGINT AS late,
       max(floor((epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us(event_time)) / 1000000))::BIGINT AS max_lag_seconds
FROM timed GROUP BY 1"""


# ---------------------------------------------------------------- hosts and urls


def top_host_shares(spark: SparkSession, folder: str, n: int = URL_TOP_N) -> DataFrame:
    """Hosts (case-insensitive) with one of the ``n`` highest visit counts and their share of well-formed lines."""
    lines = parsed_lines(spark, folder, "n_fields", "url").where(_wellformed())
    counts = materialize(count_by(lines.select(host_of(F.col("url")).alias("host")), "host"))
    total = counts.agg(F.sum("cnt").alias("total"))
    kept = with_total(top_dense(counts, n, rank=None, materialized=True), total)
    return kept.select("host", "cnt", percent_text(share(F.col("cnt"), F.col("total"))).alias("pct"))


TOP_HOST_SHARES_SQL = PARSED_LOG_CTES + """,
h AS (SELECT lower(regexp_extract(
              CASE WHEN strpos(trim(url, ' '), '://') > 0
                   THEN substr(trim(url, ' '), strpos(trim(url, ' '), '://') + 3) ELSE trim(url, ' ') END,
              '^([^/?#:]*)', 1)) AS host
      FROM parsed WHERE wellformed),
c AS (SELECT host, count(*)::BIGINT AS cnt FROM h GROUP BY host),
t AS (SELECT sum(cnt) AS total FROM c)
SELECT host, cnt, printf('%.3f%%', cnt::DOUBLE / total * 100) AS pct FROM (
  SELECT c.*, t.total, dense_rank() OVER (ORDER BY cnt DESC) AS rnk FROM c, t)
WHERE rnk <= 10"""


def url_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """URLs written in several ways that differ only by case or surrounding spaces."""
    lines = parsed_lines(spark, folder, "n_fields", "url").where(_wellformed())
    per_url = count_by(lines, "url").withColumn("norm_url", norm_url(F.col("url")))
    grouped = per_url.groupBy("norm_url").agg(F.count(F.lit(1)).alias("variants"), F.sum("cnt").alias("cnt"))
    return grouped.where(F.col("variants") >= 2).select("norm_url", "variants", F.col("cnt").cast("bigint"))


URL_CASE_VARIANTS_SQL = PARSED_LOG_CTES + """
SELECT lower(trim(url, ' ')) AS norm_url, count(DISTINCT url)::BIGINT AS variants, count(*)::BIGINT AS cnt
FROM parsed WHERE wellformed GROUP BY 1 HAVING count(DISTINCT url) >= 2"""


def url_query_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines counted per exact (url, query) pair, materialized.

    Queries repeat heavily, so this table is far smaller than the log, and
    it carries everything the URL-keyword reports need: lines per URL and,
    through the keywords of each query, keyword counts per URL.
    """
    lines = parsed_lines(spark, folder, "n_fields", "url", "query").where(_wellformed())
    return materialize(count_by(lines, "url", "query", name="lines"))


def top_keywords_per_url(spark: SparkSession, folder: str, n_urls: int = URL_TOP_N, n: int = 5) -> DataFrame:
    """For each top URL, the keywords with one of its ``n`` highest occurrence counts."""
    pairs = url_query_lines(spark, folder)
    url_lines = pairs.groupBy("url").agg(F.sum("lines").alias("cnt"))
    top_urls = top_dense(url_lines, n_urls, rank=None).select("url")
    on_top = pairs.join(top_urls, "url", "left_semi")
    occ = on_top.select("url", "lines", F.explode(keywords(F.col("query"))).alias("keyword"))
    counts = occ.groupBy("url", "keyword").agg(F.sum("lines").alias("cnt"))
    return top_dense(counts, n, by=["url"], rank=None).select("url", "keyword", "cnt")


TOP_KEYWORDS_PER_URL_SQL = PARSED_LOG_CTES + """,
wf AS (SELECT * FROM parsed WHERE wellformed),
uc AS (SELECT url, count(*) AS cnt FROM wf GROUP BY url),
top_u AS (SELECT url FROM (SELECT url, dense_rank() OVER (ORDER BY cnt DESC) AS r FROM uc) WHERE r <= 10),
c AS (SELECT url, keyword, count(*)::BIGINT AS cnt
      FROM (SELECT url, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
            FROM wf WHERE url IN (SELECT url FROM top_u)) GROUP BY 1, 2)
SELECT url, keyword, cnt FROM (
  SELECT *, dense_rank() OVER (PARTITION BY url ORDER BY cnt DESC) AS r FROM c) WHERE r <= 5"""


def top_urls_per_keyword(spark: SparkSession, folder: str, n_keywords: int = KEYWORD_TOP_N, n: int = 3) -> DataFrame:
    """For each hot keyword (over well-formed lines), the URLs most often visited from queries containing it."""
    pairs = url_query_lines(spark, folder)
    occ = pairs.select("url", "lines", F.explode(keywords(F.col("query"))).alias("keyword"))
    keyword_totals = occ.groupBy("keyword").agg(F.sum("lines").alias("cnt"))
    hot = top_dense(keyword_totals, n_keywords, rank=None).select("keyword")
    # A line counts once per keyword it contains, however often the keyword repeats.
    once = pairs.select("url", "lines", F.explode(F.array_distinct(keywords(F.col("query")))).alias("keyword"))
    counts = once.join(hot, "keyword", "left_semi").groupBy("keyword", "url").agg(F.sum("lines").alias("cnt"))
    return top_dense(counts, n, by=["keyword"], rank=None).select("keyword", "url", "cnt")


TOP_URLS_PER_KEYWORD_SQL = PARSED_LOG_CTES + """,
occ AS (SELECT line_id, url, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
        FROM parsed WHERE wellformed),
kc AS (SELECT keyword, count(*) AS cnt FROM occ GROUP BY keyword),
hot AS (SELECT keyword FROM (SELECT keyword, dense_rank() OVER (ORDER BY cnt DESC) AS r FROM kc) WHERE r <= 30),
c AS (SELECT keyword, url, count(*)::BIGINT AS cnt
      FROM (SELECT DISTINCT line_id, url, keyword FROM occ WHERE keyword IN (SELECT keyword FROM hot))
      GROUP BY 1, 2)
SELECT keyword, url, cnt FROM (
  SELECT *, dense_rank() OVER (PARTITION BY keyword ORDER BY cnt DESC) AS r FROM c) WHERE r <= 3"""


def click_rank_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How clicks spread over result positions (field 4 of lines with six or more fields)."""
    lines = parsed_lines(spark, folder, "n_fields", "rank_text").where(F.col("n_fields") >= 6)
    ranked = lines.select(positive_int(F.col("rank_text")).alias("result_rank")).where(
        F.col("result_rank").isNotNull()
    )
    counts = materialize(count_by(ranked, "result_rank", name="lines"))
    total = counts.agg(F.sum("lines").alias("total"))
    return with_total(counts, total).select("result_rank", "lines", share(F.col("lines"), F.col("total")).alias("share"))


CLICK_RANK_DISTRIBUTION_SQL = PARSED_LOG_CTES + """,
r AS (SELECT TRY_CAST(rank_text AS INTEGER) AS result_rank FROM parsed
      WHERE n_fields >= 6 AND regexp_full_match(rank_text, '[0-9]+') AND TRY_CAST(rank_text AS INTEGER) >= 1)
SELECT result_rank, count(*)::BIGINT AS lines, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM r GROUP BY result_rank"""


# ---------------------------------------------------------------- users


def top_active_users(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Users with the most lines (ties kept), their share of counted lines and distinct queries."""
    lines = parsed_lines(spark, folder, "n_fields", "user_id", "query").where(
        (F.col("n_fields") >= 2) & (F.col("user_id") != "")
    )
    per_user = materialize(
        lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("query").alias("queries"))
    )
    total = per_user.agg(F.sum("lines").alias("total"))
    kept = with_total(top_dense(per_user, n, value="lines", rank=None, materialized=True), total)
    return kept.select("user_id", "lines", share(F.col("lines"), F.col("total")).alias("share"), "queries")


TOP_ACTIVE_USERS_SQL = PARSED_LOG_CTES + """,
u AS (SELECT user_id, count(*)::BIGINT AS lines, count(DISTINCT query)::BIGINT AS queries
      FROM parsed WHERE n_fields >= 2 AND user_id <> '' GROUP BY user_id),
t AS (SELECT sum(lines) AS total FROM u)
SELECT user_id, lines, lines::DOUBLE / total AS share, queries FROM (
  SELECT u.*, t.total, dense_rank() OVER (ORDER BY lines DESC) AS r FROM u, t) WHERE r <= 20"""


def keyword_user_reach(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Keywords searched by the most distinct users (ties kept), with their occurrences."""
    lines = parsed_lines(spark, folder, "user_id", "query")
    occ = keyword_occurrences(lines, keep=("user_id",))
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    reach = occ.groupBy("keyword").agg(F.countDistinct(user).alias("users"), F.count(F.lit(1)).alias("cnt"))
    return top_dense(reach, n, value="users", rank=None).select("keyword", "users", "cnt")


KEYWORD_USER_REACH_SQL = PARSED_LOG_CTES + """,
occ AS (SELECT user_id, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
        FROM parsed WHERE n_fields >= 3),
r AS (SELECT keyword, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END)::BIGINT AS users,
             count(*)::BIGINT AS cnt FROM occ GROUP BY keyword)
SELECT keyword, users, cnt FROM (SELECT *, dense_rank() OVER (ORDER BY users DESC) AS rk FROM r) WHERE rk <= 30"""


def hot_keywords_without_heavy_users(
    spark: SparkSession, folder: str, heavy_share: float = 0.01, n: int = KEYWORD_TOP_N
) -> DataFrame:
    """Hot keywords after leaving out users holding at least ``heavy_share`` of all log lines.

    All lines are first counted per exact (user, query) pair and that
    table is materialized; the log total, the lines per user and the
    keyword counts all come from it.  There are at most ``1 / heavy_share``
    heavy users, so their list is broadcast.
    """
    lines = parsed_lines(spark, folder, "user_id", "query")
    pairs = materialize(count_by(lines, "user_id", "query", name="lines"))
    total = pairs.agg(F.sum("lines").alias("total"))
    users = pairs.where(F.col("user_id") != "").groupBy("user_id").agg(F.sum("lines").alias("user_lines"))
    heavy = users.crossJoin(F.broadcast(total)).where(
        F.col("user_lines") >= F.lit(heavy_share) * F.col("total")
    ).select("user_id")
    kept = pairs.join(F.broadcast(heavy), "user_id", "left_anti")
    occ = kept.select("lines", F.explode(keywords(F.col("query"))).alias("keyword"))
    counts = occ.groupBy("keyword").agg(F.sum("lines").alias("cnt"))
    return top_dense(counts, n, rank=None).select("keyword", "cnt")


HOT_KEYWORDS_WITHOUT_HEAVY_USERS_SQL = PARSED_LOG_CTES + """,
heavy AS (SELECT user_id FROM parsed WHERE user_id <> '' GROUP BY user_id
          HAVING count(*) >= 0.01 * (SELECT count(*) FROM parsed)),
c AS (SELECT keyword, count(*)::BIGINT AS cnt
      FROM (SELECT unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword FROM parsed
            WHERE n_fields >= 3 AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM heavy)))
      GROUP BY keyword)
SELECT keyword, cnt FROM (SELECT *, dense_rank() OVER (ORDER BY cnt DESC) AS r FROM c) WHERE r <= 30"""


# ---------------------------------------------------------------- keywords


def keyword_pair_counts(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Keyword pairs found together in the most lines (each pair once per line), ties kept.

    Equal queries are counted first and split once.
    """
    queries = count_by(parsed_lines(spark, folder, "query"), "query", name="lines")
    return top_pairs(queries.select(keywords(F.col("query")).alias("keywords"), "lines"), n)


KEYWORD_PAIR_COUNTS_SQL = PARSED_LOG_CTES + """,
lk AS (SELECT DISTINCT line_id, keyword FROM occurrences),
p AS (SELECT a.keyword AS first, b.keyword AS second, count(*)::BIGINT AS cnt
      FROM lk a JOIN lk b ON a.line_id = b.line_id AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT first, second, cnt FROM (SELECT *, dense_rank() OVER (ORDER BY cnt DESC) AS r FROM p) WHERE r <= 30"""


def query_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many keywords queries have, as a distribution over lines with a query field."""
    lines = parsed_lines(spark, folder, "n_fields", "query").where(F.col("n_fields") >= 3)
    sized = lines.select(F.size(keywords(F.col("query"))).cast("bigint").alias("n_keywords"))
    counts = materialize(count_by(sized, "n_keywords", name="lines"))
    total = counts.agg(F.sum("lines").alias("total"))
    return with_total(counts, total).select("n_keywords", "lines", share(F.col("lines"), F.col("total")).alias("share"))


QUERY_LENGTH_DISTRIBUTION_SQL = PARSED_LOG_CTES + """
SELECT len(regexp_extract_all(query, '[^ \t\n\r\f]+'))::BIGINT AS n_keywords, count(*)::BIGINT AS lines,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM parsed WHERE n_fields >= 3 GROUP BY 1"""


def keyword_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: earliest and latest event time of a line containing it, and its occurrences."""
    lines = _timed(spark, folder, "query")
    occ = keyword_occurrences(lines, keep=("event_time",))
    return occ.groupBy("keyword").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count(F.lit(1)).alias("cnt")
    )


KEYWORD_FIRST_SEEN_SQL = PARSED_LOG_CTES + TIMED_CTE + """
SELECT keyword, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS cnt
FROM (SELECT event_time, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
      FROM timed WHERE n_fields >= 3)
GROUP BY keyword"""


def rising_keywords(spark: SparkSession, folder: str, min_count: int = 5, n: int = 10) -> DataFrame:
    """Per date after the first, keywords whose count grew most against the day before.

    ``ratio = (cnt + 1) / (prev + 1)`` over keywords with at least
    ``min_count`` occurrences that day; the ``n`` highest distinct ratios
    per date are kept with their ties.
    """
    lines = _timed(spark, folder, "query").withColumn("event_date", epoch_date(F.col("event_time")))
    daily = materialize(count_by(keyword_occurrences(lines, keep=("event_date",)), "event_date", "keyword"))
    first_day = daily.agg(F.min("event_date").alias("first_day"))
    previous = daily.select(
        F.date_add(F.col("event_date"), 1).alias("event_date"), "keyword", F.col("cnt").alias("prev")
    )
    today = daily.where(F.col("cnt") >= min_count).crossJoin(F.broadcast(first_day))
    today = today.where(F.col("event_date") > F.col("first_day"))
    joined = today.join(previous, ["event_date", "keyword"], "left").withColumn(
        "prev", F.coalesce(F.col("prev"), F.lit(0)).cast("bigint")
    )
    rated = joined.withColumn("ratio", (F.col("cnt") + 1).cast("double") / (F.col("prev") + 1).cast("double"))
    return top_dense(rated, n, value="ratio", by=["event_date"], rank=None).select(
        "event_date", "keyword", "cnt", "prev", "ratio"
    )


RISING_KEYWORDS_SQL = PARSED_LOG_CTES + TIMED_CTE + """,
d AS (SELECT event_date, keyword, count(*)::BIGINT AS cnt
      FROM (SELECT event_date, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
            FROM timed WHERE n_fields >= 3) GROUP BY 1, 2),
r AS (SELECT a.event_date, a.keyword, a.cnt, coalesce(b.cnt, 0)::BIGINT AS prev,
             (a.cnt + 1)::DOUBLE / (coalesce(b.cnt, 0) + 1) AS ratio
      FROM d a LEFT JOIN d b ON b.keyword = a.keyword AND b.event_date = a.event_date - INTERVAL 1 DAY
      WHERE a.cnt >= 5 AND a.event_date > (SELECT min(event_date) FROM d))
SELECT event_date, keyword, cnt, prev, ratio FROM (
  SELECT *, dense_rank() OVER (PARTITION BY event_date ORDER BY ratio DESC) AS rk FROM r) WHERE rk <= 10"""


def hot_keywords_case_folded(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Hot keywords after NFKC normalisation and lower-casing, ties kept.

    Equal queries are counted first.  Normalising runs in Python and changes nothing in
    ASCII text, so only distinct queries with other characters go through it.
    """
    lines = parsed_lines(spark, folder, "query").where(F.col("query").isNotNull())
    queries = materialize(count_by(lines, "query", name="lines"))
    ascii_only = F.octet_length("query") == F.length("query")
    plain = queries.where(ascii_only).select(F.explode(split_folded(F.col("query"))).alias("keyword"), "lines")
    other = queries.where(~ascii_only).select(F.explode(folded_keywords(F.col("query"))).alias("keyword"), "lines")
    counts = plain.union(other).groupBy("keyword").agg(F.sum("lines").alias("cnt"))
    return top_dense(counts, n, rank=None).select("keyword", "cnt")


# ---------------------------------------------------------------- sessions


def _session_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of lines with a time, a user and a query; redelivered copies are equal rows."""
    rows = log_columns(search_log(spark, folder), "event_time", "n_fields", "user_id", "query")
    kept = F.col("event_time").isNotNull() & (F.col("n_fields") >= 3) & (F.col("user_id") != "")
    return rows.where(kept).select("line_id", "event_time", "user_id", "query")


def user_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's searches split into sessions at gaps of more than ``gap_minutes``."""
    sessions = session_summary(one_per_line(_session_lines(spark, folder)), gap_seconds=gap_minutes * 60)
    return sessions.select("user_id", "session_start", "session_end", "lines", "queries")


SESSION_CTES = PARSED_LOG_CTES + """,
sl AS (SELECT line_id, user_id, query, event_time FROM parsed
       WHERE event_time IS NOT NULL AND n_fields >= 3 AND user_id <> ''),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, line_id) AS prev_time,
             lag(query) OVER (PARTITION BY user_id ORDER BY event_time, line_id) AS prev_query FROM sl),
f AS (SELECT *, CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM g),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time, line_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM f)"""

USER_SESSIONS_SQL = SESSION_CTES + """
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS lines, count(DISTINCT query)::BIGINT AS queries
FROM s GROUP BY user_id, sno"""


def query_refinements(spark: SparkSession, folder: str, gap_minutes: int = 30, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Most frequent changes from one query to the next within a session, ties kept."""
    steps = session_steps(_session_lines(spark, folder), "query", gap_seconds=gap_minutes * 60)
    changes = steps.where((F.col("src") != "") & (F.col("dst") != "")).select(F.col("src").alias("from_query"), F.col("dst").alias("to_query"))
    return top_dense(count_by(changes, "from_query", "to_query"), n, rank=None).select("from_query", "to_query", "cnt")


QUERY_REFINEMENTS_SQL = SESSION_CTES + """,
c AS (SELECT prev_query AS from_query, query AS to_query, count(*)::BIGINT AS cnt FROM s
      WHERE new = 0 AND prev_query <> '' AND query <> '' AND prev_query <> query GROUP BY 1, 2)
SELECT from_query, to_query, cnt FROM (SELECT *, dense_rank() OVER (ORDER BY cnt DESC) AS r FROM c) WHERE r <= 30"""
