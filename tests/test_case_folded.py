"""Case- and width-folded hot keywords against a Python brute force."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
import regex
from conftest import data_folder
from oracle import duckdb_rows

from querylens.functions.keywords import folded_keywords
from querylens.plans import analytics
from querylens.plans.log_sql import PARSED_LOG_CTES

WORDS = regex.compile(r"[^\p{White_Space}]+")


def brute_force(queries, n=30):
    counts = Counter()
    for q in queries:
        counts.update(WORDS.findall(unicodedata.normalize("NFKC", q).lower()))
    kept = sorted(set(counts.values()), reverse=True)[:n]
    return {(k, c) for k, c in counts.items() if c >= kept[-1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, folder):
    path = data_folder(folder)
    _, rows = duckdb_rows(path, PARSED_LOG_CTES + "SELECT query FROM parsed WHERE n_fields >= 3")
    expected = brute_force(q for (q,) in rows)
    got = {tuple(r) for r in analytics.hot_keywords_case_folded(spark, path).collect()}
    assert got == expected


def test_width_and_case_variants_fold_together(spark):
    # Made-up queries: full-width letters, ideographic and no-break spaces, mixed case.
    df = spark.createDataFrame([("ＡＢＣ　abc",), ("Abc ABC",), ("x\u000by",), (None,)], "q string")
    got = [r[0] for r in df.select(folded_keywords(df.q).alias("k")).collect()]
    assert got == [["abc", "abc"], ["abc", "abc"], ["x", "y"], []]
