"""Reports on visitors against SQL, and pages with odd clicks."""

from __future__ import annotations

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens.plans import visitors

CASES = {
    visitors.site_traffic_rollup: visitors.SITE_TRAFFIC_ROLLUP_SQL,
    visitors.user_retention: visitors.USER_RETENTION_SQL,
    visitors.abandoned_queries: visitors.ABANDONED_QUERIES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", CASES, ids=lambda q: q.__name__)
def test_matches_sql(spark, folder, query):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, CASES[query])


def test_clicks_outside_the_page_are_none(spark, scratch):
    rows = [("a  b", ["u"], [2]), ("a b", ["u", "v"], [0, -1]), ("a b", ["u", "v"], [5, 2]), ("a b", [], [1]), ("a b", ["u"], []), ("a b", ["u"], None), ("a b", None, [1]), (" ", ["u"], []), (None, ["u"], []), ("c", ["u"], [1]), ("d", ["u"], [None])]
    spark.createDataFrame(rows, "query string, urls array<string>, clicks array<int>").write.parquet(f"{scratch}/result_pages.parquet")
    assert sorted(tuple(r) for r in visitors.abandoned_queries(spark, scratch).collect()) == [("a b", 5, 4, 1, 0.8), ("d", 1, 1, 1 - 1, 1.0)]


def test_levels_of_traffic_are_added_up_apart(spark):
    plan = visitors.site_traffic_rollup(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # which would hold the users of all levels in one task
