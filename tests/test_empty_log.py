"""Queries on a log without a single line give results without rows, not errors."""

from __future__ import annotations

import pytest

from querylens.plans import approx, daily, graphs, ingest, release, search_help, visitors
from querylens.sources.log_table import DELIVERY_SCHEMA

QUERIES = [
    approx.approx_heavy_keywords,
    daily.daily_reports,
    graphs.url_pagerank,
    ingest.append_log_batch_idempotent,
    ingest.validation_summary_by_file,
    release.shareable_log_release,
    search_help.query_suggestions,
    search_help.spelling_corrections,
    visitors.user_retention,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_lines(spark, scratch, query):
    spark.createDataFrame([], DELIVERY_SCHEMA).write.parquet(f"{scratch}/search_log.parquet")
    assert query(spark, scratch).count() == 0
