"""The nightly job: each run extends what the last one saved."""

from __future__ import annotations

import os

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens import __main__ as command
from querylens.plans import daily
from querylens.sources.log_table import read_log_table, table_path
from querylens.sources.text_files import read_text_lines

FOLDER = data_folder("sf0.001")


def files(folder):
    """Content of every file below a folder, by path."""
    found = {}
    for top, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(top, name), "rb") as f:
                found[os.path.relpath(os.path.join(top, name), folder)] = f.read()
    return found


@pytest.mark.parametrize("folder", ["odd"])
def test_matches_sql(spark, folder):
    path = data_folder(folder)
    assert_same_rows(daily.daily_reports(spark, path), path, daily.DAILY_REPORTS_SQL)


def test_command_runs_days_in_turn_and_again(spark, scratch):
    log, counts, reports = table_path(FOLDER, "search_log"), f"{scratch}/counts", f"{scratch}/reports"
    days = sorted(str(r[0]) for r in read_log_table(spark, log).select(daily.arrival_date()).distinct().collect())
    command.main(["daily", log, counts, reports, "--day", days[0], "--day", days[1]])
    assert daily.saved_days(spark, counts) == days[:2]
    before = files(scratch)
    command.main(["daily", log, counts, reports, "--day", days[1]])
    assert files(scratch) == before
    command.main(["daily", log, counts, reports])
    assert daily.saved_days(spark, counts) == days
    with pytest.raises(ValueError, match="can't be added"):
        daily.add_day(spark, read_log_table(spark, log), "2000-01-01", counts)

    # All days at once give the same counts, and nothing is left over.
    whole = read_log_table(spark, log).withColumn("received_at", daily.F.lit("2030-01-01").cast("timestamp"))
    daily.run_days(spark, whole, f"{scratch}/once", f"{scratch}/once-reports")
    for part in ("keywords", "urls", "url_total"):
        one, other = (sorted(r[0] for r in read_text_lines(spark, f"{path}/{part}").collect()) for path in (f"{counts}/{days[-1]}", f"{scratch}/once/2030-01-01"))
        assert one == other
    assert not [name for name in os.listdir(counts) + os.listdir(reports) if name.startswith(".")]
    lines = [r[0].split("\t") for r in read_text_lines(spark, f"{reports}/{days[-1]}/keywords").collect()]
    assert [int(cnt) for cnt, _ in lines] == sorted((int(cnt) for cnt, _ in lines), reverse=True)


def test_lines_without_url_are_set_aside(spark, scratch):
    rows = [(1, "a.log", "t\tu\tcat dog\t1\t1\thttp://a/"), (2, "a.log", "t\tu\tcat"), (3, "a.log", None), (4, ".a.tmp", "t\tu\tcat"), (1, "a.log", "t\tu\tcat dog\t1\t1\thttp://a/")]
    table = spark.createDataFrame(rows, "line_id bigint, file_name string, line string").withColumn("received_at", daily.F.lit("2026-01-02 23:59:59Z").cast("timestamp"))
    daily.run_days(spark, table, f"{scratch}/c", f"{scratch}/r")
    assert sorted(r[0] for r in read_text_lines(spark, f"{scratch}/c/2026-01-02/no_url").collect()) == ["", "t\tu\tcat"]
    assert sorted(tuple(r)[1:] for r in daily.top_rows(spark, f"{scratch}/c", "2026-01-02").collect()) == [("keyword", "cat", 2, None), ("keyword", "dog", 1, None), ("url", "http://a/", 1, "100.000%")]


def test_wrong_arguments_fail_before_any_work(capsys):
    with pytest.raises(SystemExit):
        command.main(["top-urls", "log", "counts"])
    assert "report" in capsys.readouterr().err
