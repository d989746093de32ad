"""Reports beyond the headline answers against their DuckDB statements."""

from __future__ import annotations

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens.plans import analytics as a

CASES = [
    ("hot_keywords_by_day", a.hot_keywords_by_day, a.HOT_KEYWORDS_BY_DAY_SQL),
    ("top_urls_by_day", a.top_urls_by_day, a.TOP_URLS_BY_DAY_SQL),
    ("hourly_keyword_counts", a.hourly_keyword_counts, a.HOURLY_KEYWORD_COUNTS_SQL),
    ("empty_query_rate_by_day", a.empty_query_rate_by_day, a.EMPTY_QUERY_RATE_BY_DAY_SQL),
    ("log_lines_per_day", a.log_lines_per_day, a.LOG_LINES_PER_DAY_SQL),
    ("late_arrival_report", a.late_arrival_report, a.LATE_ARRIVAL_REPORT_SQL),
    ("top_host_shares", a.top_host_shares, a.TOP_HOST_SHARES_SQL),
    ("url_case_variants", a.url_case_variants, a.URL_CASE_VARIANTS_SQL),
    ("top_keywords_per_url", a.top_keywords_per_url, a.TOP_KEYWORDS_PER_URL_SQL),
    ("top_urls_per_keyword", a.top_urls_per_keyword, a.TOP_URLS_PER_KEYWORD_SQL),
    ("click_rank_distribution", a.click_rank_distribution, a.CLICK_RANK_DISTRIBUTION_SQL),
    ("top_active_users", a.top_active_users, a.TOP_ACTIVE_USERS_SQL),
    ("keyword_user_reach", a.keyword_user_reach, a.KEYWORD_USER_REACH_SQL),
    ("hot_keywords_without_heavy_users", a.hot_keywords_without_heavy_users, a.HOT_KEYWORDS_WITHOUT_HEAVY_USERS_SQL),
    ("keyword_pair_counts", a.keyword_pair_counts, a.KEYWORD_PAIR_COUNTS_SQL),
    ("query_length_distribution", a.query_length_distribution, a.QUERY_LENGTH_DISTRIBUTION_SQL),
    ("keyword_first_seen", a.keyword_first_seen, a.KEYWORD_FIRST_SEEN_SQL),
    ("rising_keywords", a.rising_keywords, a.RISING_KEYWORDS_SQL),
    ("user_sessions", a.user_sessions, a.USER_SESSIONS_SQL),
    ("query_refinements", a.query_refinements, a.QUERY_REFINEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, sql)
