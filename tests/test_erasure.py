"""Erasing users from made-up record tables."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import data_folder

from querylens.plans import erasure
from querylens.plans.ingest import ingest_lines
from querylens.sources.log_table import log_lines, table_path
from querylens.sources.record_table import partition_files, read_records

# Made-up log lines: (day of December, user); a null day makes a line for the quarantine.
LINES = [(1, "ann"), (1, "bob"), (1, "ann"), (2, "bob"), (2, "cy"), (3, "ann"), (4, "Ann"), (None, "ann"), (None, "bob"), (None, None)]


@pytest.fixture()
def tables(spark, scratch):
    texts = ["short" if u is None else f"{'x' if d is None else f'2026120{d}120000'}\t{u}\tq\t1\t1\thttp://u" for d, u in LINES]
    lines = spark.createDataFrame([(i, "querylog/a.log", None, t) for i, t in enumerate(texts)], "line_id long, file_name string, received_at timestamp, line string")
    paths = f"{scratch}/records", f"{scratch}/quarantine"
    ingest_lines(spark, lines, *paths)
    return paths


def ids(rows):
    return sorted(r["line_id"] for r in rows.collect())


def put_in_place(removed, tables, output, target):
    """A copy of both tables in which the replacements have taken the place of the old partitions."""
    old = {r["folder"] for r in removed.collect()}
    for kind, table in zip(("records", "quarantine"), tables):
        shutil.copytree(table, f"{target}/{kind}", ignore=lambda at, names: [n for n in names if f"{at}/{n}" in old])
        if os.path.exists(f"{output}/{kind}"):
            shutil.copytree(f"{output}/{kind}", f"{target}/{kind}", dirs_exist_ok=True)
    return f"{target}/records", f"{target}/quarantine"


def test_only_touched_partitions_are_written_again(spark, scratch, tables):
    before = partition_files(spark, tables[0])
    removed = erasure.erase_users(spark, ["ann", "nobody"], *tables, f"{scratch}/out")
    assert {(r["partition"], r["removed"]) for r in removed.collect()} == {("event_date=2026-12-01", 2), ("event_date=2026-12-03", 1), ("reason=bad_time", 1)}
    assert all(os.path.isdir(r["folder"]) for r in removed.collect())
    assert partition_files(spark, tables[0]) == before
    assert set(partition_files(spark, f"{scratch}/out/records")) == {"event_date=2026-12-01"}  # nothing is left of the third
    assert ids(erasure.remaining_records(spark, tables[0], f"{scratch}/out")) == [1, 3, 4, 6]
    assert ids(erasure.remaining_quarantine(spark, tables[1], f"{scratch}/out")) == [8, 9]


def test_in_turn_equals_at_once_and_twice_equals_once(spark, scratch, tables):
    erasure.erase_users(spark, ["ann", "bob"], *tables, f"{scratch}/both")
    both = ids(erasure.remaining_records(spark, tables[0], f"{scratch}/both"))
    now = tables
    for step, user in enumerate(["ann", "bob", "ann"]):
        removed = erasure.erase_users(spark, [user], *now, f"{scratch}/out{step}")
        assert removed.isEmpty() == (step == 2)
        now = put_in_place(removed, now, f"{scratch}/out{step}", f"{scratch}/tables{step}")
    assert ids(read_records(spark, now[0])) == both == [4, 6]
    assert ids(erasure.remaining_quarantine(spark, tables[1], f"{scratch}/both")) == ids(spark.read.parquet(now[1])) == [9]


def test_no_users_and_taken_output(spark, scratch, tables):
    assert erasure.erase_users(spark, [], *tables, f"{scratch}/out").isEmpty()
    assert ids(erasure.remaining_records(spark, tables[0], f"{scratch}/out")) == list(range(7))
    with pytest.raises(FileExistsError):
        erasure.erase_users(spark, ["ann"], *tables, f"{scratch}/out")


def test_most_active_user(spark, tables):
    records = read_records(spark, tables[0])
    assert erasure.most_active_user(records) == ["ann"]
    assert erasure.most_active_user(records.where("user_id <> 'ann'")) == ["bob"]
    assert erasure.most_active_user(records.where("false")) == []


def test_finding_lines_of_users_leaves_the_tables_in_place(spark, scratch, monkeypatch):
    plans, stored = [], erasure.materialize
    monkeypatch.setattr(erasure, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    paths = f"{scratch}/records", f"{scratch}/quarantine"
    ingest_lines(spark, log_lines(spark, table_path(data_folder("sf0.001"), "search_log")), *paths)
    erasure.erase_users(spark, ["nobody"], *paths, f"{scratch}/out")
    assert len(plans) == 2 and not any("hashpartitioning(user_id" in p for p in plans)
