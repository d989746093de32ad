"""Record checks, quarantine and the record table."""

from __future__ import annotations

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens.plans import ingest
from querylens.sources import record_table
from querylens.sources.record_table import partition_files, read_records
from querylens.sources.storage import scratch_path

CASES = [
    ("quarantine_malformed_lines", ingest.quarantine_malformed_lines, ingest.QUARANTINE_MALFORMED_LINES_SQL),
    ("validation_summary_by_file", ingest.validation_summary_by_file, ingest.VALIDATION_SUMMARY_BY_FILE_SQL),
    ("dedupe_redelivered_lines", ingest.dedupe_redelivered_lines, ingest.DEDUPE_REDELIVERED_LINES_SQL),
    ("hidden_file_rows", ingest.hidden_file_rows, ingest.HIDDEN_FILE_ROWS_SQL),
    ("ingest_log_records", ingest.ingest_log_records, ingest.INGEST_LOG_RECORDS_SQL),
    ("append_log_batch_idempotent", ingest.append_log_batch_idempotent, ingest.APPEND_LOG_BATCH_IDEMPOTENT_SQL),
    ("rewrite_day_partition", ingest.rewrite_day_partition, ingest.REWRITE_DAY_PARTITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, sql)


def test_rerun_leaves_record_table_unchanged(spark):
    folder = data_folder("sf0.001")
    table, quarantine = scratch_path(spark, "records"), scratch_path(spark, "quarantine")
    lines = ingest.log_lines(spark, ingest.table_path(folder, "search_log"))
    first = ingest.ingest_lines(spark, lines, table, quarantine)
    before = partition_files(spark, table)
    again = ingest.ingest_lines(spark, lines, table, quarantine)
    assert first["records"] > 0 and first["quarantined"] > 0
    assert again == {"records": 0, "quarantined": 0}
    assert partition_files(spark, table) == before


def test_batches_in_any_order_give_the_same_table(spark):
    folder = data_folder("sf0.001")
    days = ingest.arrival_days(spark, folder)
    tables = []
    for order in (days, list(reversed(days))):
        table, quarantine = scratch_path(spark, "records"), scratch_path(spark, "quarantine")
        for day in order:
            ingest.append_log_batch(spark, folder, day, table, quarantine)
        tables.append(sorted(tuple(r) for r in read_records(spark, table).collect()))
    assert tables[0] == tables[1]


def test_known_lines_are_found_on_their_ids(spark, scratch, monkeypatch):
    stored, keep = [], record_table.reliable_checkpoint
    monkeypatch.setattr(record_table, "reliable_checkpoint", lambda df: stored.append(df.columns) or keep(df))
    rows = spark.range(20).selectExpr("id AS line_id", "'f' AS file_name", "'x' AS line", "concat('r', id % 2) AS reason")
    add = lambda some: record_table.append_new_rows(spark, some, f"{scratch}/t", record_table.QUARANTINE_SCHEMA, "reason")
    assert add(rows.where("line_id < 8").union(rows.where("line_id < 3"))) == 8  # three copies
    assert add(rows) == 12 and add(rows) == 0
    assert stored == [["line_id"]] * 2
