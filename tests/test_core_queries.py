"""The building-block queries against their DuckDB statements."""

from __future__ import annotations

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens.plans import core
from querylens.sources.log_table import DELIVERY_SCHEMA

CASES = [
    ("scan_log_lines", core.scan_log_lines, core.SCAN_LOG_LINES_SQL),
    ("split_tab_fields", core.split_tab_fields, core.SPLIT_TAB_FIELDS_SQL),
    ("project_query_field", core.project_query_field, core.PROJECT_QUERY_FIELD_SQL),
    ("project_url_field", core.project_url_field, core.PROJECT_URL_FIELD_SQL),
    ("drop_malformed", core.drop_malformed_lines, core.DROP_MALFORMED_SQL),
    ("tokenize_query", core.tokenize_query, core.TOKENIZE_QUERY_SQL),
    ("keyword_counts", core.keyword_counts, core.KEYWORD_COUNTS_SQL),
    ("top_keywords_dense", core.top_keywords_dense, core.TOP_KEYWORDS_DENSE_SQL),
    ("top_keywords_large_n", core.top_keywords_large_n, core.TOP_KEYWORDS_LARGE_N_SQL),
    ("hot_keywords", core.hot_keywords, core.HOT_KEYWORDS_SQL),
    ("sort_by_count", core.sort_by_count, core.SORT_BY_COUNT_SQL),
    ("sort_by_key", core.sort_by_key, core.SORT_BY_KEY_SQL),
    ("url_counts", core.url_counts, core.URL_COUNTS_SQL),
    ("total_records", core.total_records, core.TOTAL_RECORDS_SQL),
    ("top_urls_dense", core.top_urls_dense, core.TOP_URLS_DENSE_SQL),
    ("broadcast_total", core.broadcast_total, core.BROADCAST_TOTAL_SQL),
    ("share_of_total", core.share_of_total, core.SHARE_OF_TOTAL_SQL),
    ("format_percent", core.format_percent, core.FORMAT_PERCENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, sql)


SINKS = [
    ("sink_count_table", "SINK_COUNT_TABLE_SQL"),
    ("sink_keyword_report", "SINK_KEYWORD_REPORT_SQL"),
    ("sink_url_report", "SINK_URL_REPORT_SQL"),
]


@pytest.mark.parametrize("name,sql", SINKS, ids=[s[0] for s in SINKS])
def test_sinks_return_written_lines(spark, name, sql):
    from querylens.plans import sinks

    path = data_folder("sf0.01")
    assert_same_rows(getattr(sinks, name)(spark, path), path, getattr(sinks, sql))


def test_sink_refuses_existing_folder(spark, scratch):
    from querylens.plans import sinks

    with pytest.raises(Exception):
        sinks.sink_count_table(spark, data_folder("sf0.001"), output=scratch)


def test_top_url_shares_fails_on_malformed_log_even_for_count(spark):
    with pytest.raises(Exception, match="malformed log line"):
        core.top_url_shares(spark, data_folder("sf0.001")).count()
    with pytest.raises(Exception, match="malformed log line"):
        core.require_wellformed(spark, data_folder("sf0.001")).count()


def test_drop_malformed_logs_dropped_count(spark, caplog, scratch):
    lines = [(1, "a.log", None, "t\tu\tq"), (2, "a.log", None, "short"), (3, "a.log", None, None)]
    for name, rows, said in (("some", lines, "2 of 3 log lines dropped"), ("none", [], "0 of 0 log lines dropped")):
        spark.createDataFrame(rows, DELIVERY_SCHEMA).write.parquet(f"{scratch}/{name}/search_log.parquet")
        with caplog.at_level("INFO", logger="querylens"):
            assert core.drop_malformed_lines(spark, f"{scratch}/{name}").count() == len(rows[:1])
        assert said in caplog.text


def test_drop_malformed_reports_dropped_count(spark):
    rows, observation = core.drop_malformed_with_count(spark, data_folder("sf0.01"))
    kept = rows.count()
    seen = observation.get
    assert seen["lines"] - seen["dropped"] == kept and seen["dropped"] > 0
