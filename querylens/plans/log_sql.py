"""Reference SQL (DuckDB dialect) for the log as the queries see it.

The tables ``search_log``, ``log_runs`` and ``saved_counts`` are views
over the Parquet files.  ``PARSED_LOG_CTES`` defines ``log`` (one row per
line_id outside hidden files, null line as '', one trailing CR dropped)
and ``parsed`` (its tab fields and the event time).  The query modules
append a final SELECT to state what each query returns, and the tests
compare the Spark plans with these statements.
"""

PARSED_LOG_CTES = r"""
WITH visible AS (
  SELECT line_id, file_name, received_at,
         CASE WHEN coalesce(line, '') LIKE '%' || chr(13)
              THEN left(coalesce(line, ''), length(coalesce(line, '')) - 1)
              ELSE coalesce(line, '') END AS line
  FROM search_log
  WHERE NOT regexp_matches(file_name, '(^|/)[._][^/]*$')
),
log AS (
  SELECT line_id, any_value(file_name) AS file_name, any_value(received_at) AS received_at,
         any_value(line) AS line
  FROM visible GROUP BY line_id
),
parsed AS (
  SELECT line_id, file_name, received_at, line, f, len(f)::BIGINT AS n_fields,
         f[1] AS time_text, f[2] AS user_id, f[3] AS query, f[4] AS rank_text,
         f[5] AS click_text, f[6] AS url,
         CASE WHEN regexp_full_match(coalesce(f[1], ''), '[0-9]{14}')
              THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS event_time,
         len(f) >= 6 AND coalesce(f[6], '') <> '' AS wellformed
  FROM (SELECT *, CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
        FROM log)
),
occurrences AS (
  SELECT line_id, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
  FROM parsed WHERE n_fields >= 3
),
kw AS (SELECT count(*)::BIGINT AS cnt, keyword FROM occurrences GROUP BY keyword),
urls AS (SELECT count(*)::BIGINT AS cnt, url FROM parsed WHERE wellformed GROUP BY url),
url_total AS (SELECT coalesce(sum(cnt), 0)::BIGINT AS total FROM urls)
"""

# Count-table lines of earlier runs, split and parsed as a ranking job does.
SAVED_COUNTS_CTES = r"""
WITH saved AS (
  SELECT s.line_id, s.run_id, s.file_name, s.line, f, len(f)::BIGINT AS n_fields,
         f[1] AS count_text, f[2] AS key,
         CASE WHEN regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(f[1] AS BIGINT) END AS cnt
  FROM (SELECT *, CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
        FROM saved_counts) s
),
valid AS (SELECT * FROM saved WHERE n_fields >= 2 AND cnt IS NOT NULL)
"""
