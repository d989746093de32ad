"""Approximate answers within their error bounds; graph results against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_folder
from oracle import duckdb_rows

from querylens.plans import approx, graphs
from querylens.plans.log_sql import PARSED_LOG_CTES

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, folder):
    path = data_folder(folder)
    _, exact = duckdb_rows(path, PARSED_LOG_CTES + """
        SELECT event_time::DATE, count(DISTINCT user_id) FROM parsed
        WHERE event_time IS NOT NULL AND user_id <> '' GROUP BY ROLLUP (1)""")
    truth = {d: n for d, n in exact}
    got = {r["event_date"]: r["users"] for r in approx.approx_distinct_users(spark, path).collect()}
    assert set(got) == set(truth)
    for day, n in truth.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keywords_within_five_percent(spark, folder):
    path = data_folder(folder)
    _, [(truth,)] = duckdb_rows(path, PARSED_LOG_CTES + "SELECT count(*) FROM kw")
    [(got,)] = [tuple(r) for r in approx.approx_distinct_keywords(spark, path).collect()]
    assert abs(got - truth) <= 0.05 * truth


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_within_one_percent_of_rank(spark, folder):
    path = data_folder(folder)
    _, rows = duckdb_rows(path, PARSED_LOG_CTES + "SELECT length(query) FROM parsed WHERE n_fields >= 3")
    lengths = np.sort(np.array([r[0] for r in rows]))
    n = len(lengths)
    for p, value in approx.approx_query_length_quantiles(spark, path).collect():
        lo = np.searchsorted(lengths, value, side="left")
        hi = np.searchsorted(lengths, value, side="right")
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_url_shares_close_to_truth(spark):
    path = data_folder("sf0.1")
    _, rows = duckdb_rows(path, PARSED_LOG_CTES + "SELECT url, cnt::DOUBLE / total FROM urls, url_total")
    truth = dict(rows)
    wf_total = sum(1 for _ in rows)
    got = approx.sampled_url_shares(spark, path).collect()
    _, [(sample_n,)] = duckdb_rows(path, PARSED_LOG_CTES + "SELECT count(*) FROM parsed WHERE wellformed")
    n = 0.01 * sample_n
    assert got and wf_total > 0
    for url, est in got:
        s = truth[url]
        if s >= 0.01:
            assert abs(est - s) <= 4 * math.sqrt(s * (1 - s) / n)


def test_hash_sample_is_independent_of_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "line_id")
    a = sorted(r[0] for r in approx.hash_sample(df.repartition(3), 0.05, 7).collect())
    b = sorted(r[0] for r in approx.hash_sample(df.repartition(11), 0.05, 7).collect())
    assert a == b and 700 < len(a) < 1300


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    path = data_folder(folder)
    _, edges = duckdb_rows(path, PARSED_LOG_CTES + "SELECT DISTINCT query, url FROM parsed WHERE wellformed AND query <> ''")
    pairs = [(q, "\x00url:" + u) for q, u in edges]
    roots = _union_find(pairs)
    members = {}
    for q, _ in edges:
        members.setdefault(roots[q], set()).add(q)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for q in group:
            expected[q] = smallest
    got = {r["query"]: r["component"] for r in graphs.query_url_components(spark, path).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    path = data_folder("sf0.01")
    edges = [tuple(r) for r in graphs.navigation_edges(spark, path).collect()]
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-12:
            break
        r = nxt
    got = {row["url"]: row["rank"] for row in graphs.url_pagerank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[u] - r[index[u]]) for u in nodes) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-6
