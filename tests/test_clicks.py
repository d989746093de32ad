"""Position bias and URL attractiveness against a pandas brute force and made-up clicks."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_folder
from oracle import duckdb_rows

from querylens.plans import clicks
from querylens.plans.log_sql import PARSED_LOG_CTES
from querylens.sources.log_table import DELIVERY_SCHEMA

CELLS_SQL = PARSED_LOG_CTES + """
SELECT query, url, TRY_CAST(rank_text AS INTEGER) AS r, TRY_CAST(click_text AS INTEGER) AS o FROM parsed
WHERE wellformed AND regexp_full_match(rank_text, '[0-9]+') AND regexp_full_match(click_text, '[0-9]+')
  AND TRY_CAST(rank_text AS INTEGER) >= 1 AND TRY_CAST(click_text AS INTEGER) >= 1"""


def split_rows(df):
    rows = df.collect()
    return {r["url"]: r for r in rows if r["url"] is not None}, {r["result_rank"]: r for r in rows if r["url"] is None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_brute_force(spark, folder):
    path = data_folder(folder)
    _, rows = duckdb_rows(path, CELLS_SQL)
    df = pd.DataFrame(rows, columns=["query", "url", "r", "o"])
    urls, positions = split_rows(clicks.click_position_model(spark, path))
    assert {r: p["clicks"] for r, p in positions.items()} == df.groupby("r").size().to_dict()

    # The bias must explain, for each position, the clicks it got in all comparisons.
    known = df[df["query"] != ""]
    ranks = sorted(positions)
    wins = {(a, b): 1 for a, b in [*zip(ranks, ranks[1:]), *zip(ranks[1:], ranks)]}
    for _, places in known.groupby(["query", "url"]).r:
        n = places.value_counts().to_dict()
        for a in n:
            for b in n:
                if a != b:
                    wins[a, b] = wins.get((a, b), 0) + (n[a] if n[a] > 1 else 0)
    bias = {r: p["bias"] for r, p in positions.items()}
    assert bias[ranks[0]] == 1
    for a in ranks:
        got = sum(wins.get((a, b), 0) for b in ranks)
        expected = sum((wins.get((a, b), 0) + wins.get((b, a), 0)) * bias[a] / (bias[a] + bias[b]) for b in ranks)
        assert got == pytest.approx(expected, rel=1e-6)

    searches = known.groupby(["query", "o"]).size().groupby("query").max()
    pairs = known.assign(w=1 / known.r.map(bias)).groupby(["query", "url"]).w.sum().reset_index()
    pairs["n"] = pairs["query"].map(searches)
    per_url = pairs.groupby("url")[["w", "n"]].sum()
    assert {u: r["clicks"] for u, r in urls.items()} == df.groupby("url").size().to_dict()
    assert {u for u, r in urls.items() if r["attractiveness"] is not None} == set(per_url.index)
    for url, row in per_url.iterrows():
        assert urls[url]["searches"] == row.n
        assert urls[url]["attractiveness"] == pytest.approx(row.w / row.n, rel=1e-9)


def test_known_bias_is_found(spark):
    """Made-up clicks: 3,000 pairs of differing appeal, the better ones higher up."""
    rng, true = np.random.default_rng(5), {1: 1.0, 2: 0.6, 3: 0.35, 4: 0.2}
    rows = []
    for i in range(3000):
        appeal, top = (12.0, 1) if i % 3 == 0 else (3.0, 2)
        for rank in range(top, top + 3):
            n = int(rng.poisson(appeal * true[rank]))
            rows += [(f"q{i}", f"u{i}", rank, 1, n)] * (n > 0)
    cells = spark.createDataFrame(rows, "query string, url string, result_rank int, click_order int, clicks bigint")
    found = {r["result_rank"]: r["bias"] for r in clicks.position_bias(cells).collect()}
    assert found == pytest.approx(true, rel=0.06)


def test_appeal_does_not_grow_with_visits(spark, scratch):
    """Made-up log: a common query whose searches rarely end at ``dull``, a rare one that always ends at ``good``."""
    visits = [("common", "other")] * 60 + [("common", "dull")] * 20 + [("rare", "good")] * 5
    lines = [(i, "querylog/a.log", None, f"t\tuser{i}\t{q}\t1\t1\t{url}") for i, (q, url) in enumerate(visits)]
    spark.createDataFrame(lines, DELIVERY_SCHEMA).write.parquet(os.path.join(scratch, "search_log.parquet"))
    urls, positions = split_rows(clicks.click_position_model(spark, scratch))
    assert {u: r["attractiveness"] for u, r in urls.items()} == {"other": 0.75, "dull": 0.25, "good": 1.0}
    assert positions[1]["bias"] == 1 and positions[1]["clicks"] == 85


def test_absurd_positions_share_their_bias(spark):
    """Made-up clicks at 3,000 positions, most of which no result list has."""
    ranks = [*range(1, 3000), 2**31 - 1]
    cells = spark.createDataFrame(
        [(f"q{r % 7}", f"u{r % 7}", r, 1, 1 + r % 3) for r in ranks],
        "query string, url string, result_rank int, click_order int, clicks bigint",
    )
    found = {r["result_rank"]: r["bias"] for r in clicks.position_bias(cells).collect()}
    assert sorted(found) == ranks
    for first, last in [(101, 200), (201, 400), (401, 800), (801, 1600)]:
        assert found[first] == found[last] != found[last + 1]
    assert len(set(found.values())) <= clicks.EXACT_POSITIONS + 25
