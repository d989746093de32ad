"""Landing the log as typed records: checks, quarantine, de-duplication,
idempotent appends and partition rebuilds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.operators.lines import log_columns, one_per_line
from querylens.operators.records import RECORD_COLUMNS, RECORD_INPUT, quarantined, reason_counts, typed_records, with_reason
from querylens.plans.log_sql import PARSED_LOG_CTES
from querylens.sources.log_table import hidden_file, log_lines, read_log_table, table_path
from querylens.sources.record_table import (
    QUARANTINE_PARTITION,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    append_new_rows,
    overwrite_partition,
    read_records,
)
from querylens.sources.storage import reliable_checkpoint, scratch_path

CHECKED_CTE = """,
checked AS (
  SELECT *, CASE
      WHEN n_fields < 6 THEN 'too_few_fields'
      WHEN event_time IS NULL THEN 'bad_time'
      WHEN user_id = '' THEN 'no_user'
      WHEN NOT (regexp_full_match(rank_text, '[0-9]+') AND coalesce(TRY_CAST(rank_text AS INTEGER) >= 1, false))
        THEN 'bad_rank'
      WHEN NOT (regexp_full_match(click_text, '[0-9]+') AND coalesce(TRY_CAST(click_text AS INTEGER) >= 1, false))
        THEN 'bad_click_order'
      WHEN url = '' THEN 'empty_url'
    END AS reason
  FROM parsed)"""

RECORDS_SQL = PARSED_LOG_CTES + CHECKED_CTE + """
SELECT line_id, event_time, user_id, query, TRY_CAST(rank_text AS INTEGER) AS result_rank,
       TRY_CAST(click_text AS INTEGER) AS click_order, url, file_name
FROM checked WHERE reason IS NULL"""


def checked_deliveries(lines: DataFrame) -> DataFrame:
    """Each delivery with the record columns' inputs and the first failing ``reason``.

    Lines are checked where they are read.  What follows carries the fields of good lines
    and the text of bad ones, never both.
    """
    checked = with_reason(log_columns(lines, *RECORD_INPUT))
    good = F.col("reason").isNull()
    fields = [F.when(good, F.col(c)).alias(c) for c in ("event_time", "user_id", "query", "rank_text", "click_text", "url")]
    return checked.select("line_id", "file_name", "reason", F.when(~good, F.col("line")).alias("line"), *fields)


def checked_lines(lines: DataFrame) -> DataFrame:
    """``checked_deliveries`` with one row per line."""
    return one_per_line(checked_deliveries(lines))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line that cannot become a record, with the first check it fails."""
    return quarantined(checked_lines(log_lines(spark, table_path(folder, "search_log"))))


QUARANTINE_MALFORMED_LINES_SQL = PARSED_LOG_CTES + CHECKED_CTE + """
SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL"""


def validation_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, good records and lines per first failing check.

    Each delivery is checked where it is read, and only the outcome is shuffled to drop copies.
    """
    deliveries = with_reason(log_columns(log_lines(spark, table_path(folder, "search_log")), *RECORD_INPUT))
    return reason_counts(one_per_line(deliveries.select("line_id", "file_name", "reason")), by="file_name")


VALIDATION_SUMMARY_BY_FILE_SQL = PARSED_LOG_CTES + CHECKED_CTE + """
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS good,
       count(*) FILTER (WHERE reason = 'too_few_fields')::BIGINT AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_time')::BIGINT AS bad_time,
       count(*) FILTER (WHERE reason = 'no_user')::BIGINT AS no_user,
       count(*) FILTER (WHERE reason = 'bad_rank')::BIGINT AS bad_rank,
       count(*) FILTER (WHERE reason = 'bad_click_order')::BIGINT AS bad_click_order,
       count(*) FILTER (WHERE reason = 'empty_url')::BIGINT AS empty_url
FROM checked GROUP BY file_name"""


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries, hidden files included, with redelivered copies removed (one row per line_id)."""
    return one_per_line(read_log_table(spark, table_path(folder, "search_log")))


DEDUPE_REDELIVERED_LINES_SQL = """
SELECT DISTINCT line_id, file_name, received_at AT TIME ZONE 'UTC' AS received_at, line FROM search_log"""


def hidden_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in hidden or temporary files (base name starting with ``.`` or ``_``), one per line_id."""
    rows = read_log_table(spark, table_path(folder, "search_log")).where(hidden_file(F.col("file_name")))
    return one_per_line(rows.select("line_id", "file_name"))


HIDDEN_FILE_ROWS_SQL = """
SELECT DISTINCT line_id, file_name FROM search_log WHERE regexp_matches(file_name, '(^|/)[._][^/]*$')"""


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> dict[str, int]:
    """Append the good records of ``lines`` to the record table and the rest to the quarantine.

    Both tables are keyed by ``line_id``; rows already present are left
    alone, so ingesting the same lines again adds nothing.  The log is read
    and checked once; both tables are filled from the stored outcome, and copies
    are dropped on the way there.
    """
    checked = reliable_checkpoint(checked_deliveries(lines))
    added = append_new_rows(spark, typed_records(checked), table, RECORD_SCHEMA, "event_date")
    set_aside = append_new_rows(spark, quarantined(checked), quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITION)
    return {"records": added, "quarantined": set_aside}


def ingest_log_records(
    spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parse the log into the record table (partitioned by event date) and return the table.

    By default both tables are created fresh under the checkpoint folder.
    """
    table = scratch_path(spark, "records") if table is None else table
    quarantine = scratch_path(spark, "quarantine") if quarantine is None else quarantine
    ingest_lines(spark, log_lines(spark, table_path(folder, "search_log")), table, quarantine)
    return read_records(spark, table)


INGEST_LOG_RECORDS_SQL = RECORDS_SQL


def arrival_days(spark: SparkSession, folder: str) -> list[str]:
    """The arrival-date folders of the log (``querylog/<day>/``), oldest first; a short metadata list."""
    names = log_lines(spark, table_path(folder, "search_log")).select(
        F.regexp_extract("file_name", r"^querylog/([^/]+)/", 1).alias("day")
    )
    return sorted(r["day"] for r in names.where(F.col("day") != "").distinct().collect())


def append_log_batch(spark: SparkSession, folder: str, day: str, table: str, quarantine: str) -> dict[str, int]:
    """Merge one arrival day's batch into the record table by ``line_id``; replays add nothing."""
    lines = log_lines(spark, table_path(folder, "search_log"))
    batch = lines.where(F.col("file_name").startswith(f"querylog/{day}/"))
    return ingest_lines(spark, batch, table, quarantine)


def append_log_batch_idempotent(spark: SparkSession, folder: str, replay: bool = True) -> DataFrame:
    """Apply every arrival day's batch in turn (and, with ``replay``, the first one again); return the table."""
    table = scratch_path(spark, "records")
    quarantine = scratch_path(spark, "quarantine")
    days = arrival_days(spark, folder)
    for day in days + (days[:1] if replay else []):
        append_log_batch(spark, folder, day, table, quarantine)
    if not days:
        return spark.createDataFrame([], RECORD_SCHEMA).select(*RECORD_COLUMNS)
    return read_records(spark, table)


APPEND_LOG_BATCH_IDEMPOTENT_SQL = RECORDS_SQL


def rewrite_day_partition(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Build the record table, then rebuild the partition of event date ``day`` from the whole log.

    The rebuilt partition takes every good record of that date, including
    lines that arrived late in later files.  Only that partition's files
    are replaced (dynamic partition overwrite); both the table and the
    replaced files are made by this call.  By default the earliest event
    date is rebuilt.
    """
    table = scratch_path(spark, "records")
    lines = log_lines(spark, table_path(folder, "search_log"))
    ingest_lines(spark, lines, table, scratch_path(spark, "quarantine"))
    if day is None:
        first = spark.read.schema(RECORD_SCHEMA).parquet(table).agg(F.min("event_date")).first()[0]
        day = first.isoformat() if first is not None else None
    if day is not None:
        records = typed_records(checked_lines(lines)).where(F.col("event_date") == F.lit(day).cast("date"))
        overwrite_partition(records, table)
    return read_records(spark, table)


REWRITE_DAY_PARTITION_SQL = RECORDS_SQL

