"""Corrections and completions against brute force, on made-up words and on the log."""

from __future__ import annotations

import random

import pytest
from conftest import data_folder
from oracle import assert_same_rows

from querylens.operators.completion import completions
from querylens.operators.spelling import corrections
from querylens.plans import search_help


@pytest.mark.parametrize("query,sql", [(search_help.spelling_corrections, search_help.SPELLING_CORRECTIONS_SQL), (search_help.query_suggestions, search_help.QUERY_SUGGESTIONS_SQL)], ids=["spelling", "suggestions"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, sql)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_corrections_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abAB数据é😀", k=rng.randint(2, 6))): rng.choice([1, 2, 9, 10, 20, 100, 1000]) for _ in range(600)}
    words |= {"x" * 5000: 10, "x" * 4999: 1, "aaaa": 1, "aaa": 10, "Aaaa": 10, "aaaaa": 9}
    expected = set()
    for w, n in words.items():
        close = [(-m, v) for v, m in words.items() if m >= 10 * n and one_edit(w, v)]
        if len(w) >= 4 and close:
            m, v = min(close, key=lambda x: (x[0], x[1].encode()))
            expected.add((w, n, v, -m))
    found = corrections(spark.createDataFrame([(n, w) for w, n in words.items()], "cnt bigint, keyword string"))
    assert found.columns == ["keyword", "cnt", "correction", "correction_cnt"]
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 30


def test_long_texts_are_completed(spark):
    long = "é" * 10_000
    rows = [(long, 3), ("é", 3), ("ab", 1)] + [(f"é{i:02}", i) for i in range(12)]
    found = completions(spark.createDataFrame(rows, "suggestion string, cnt bigint")).cache()
    assert found.where(f"suggestion = '{long}'").count() == 9_999  # ten others come first after a single character
    ranked = sorted(((-n, s.encode()) for s, n in rows if s.startswith("é")))[:10]
    assert [r.suggestion.encode() for r in found.where("prefix = 'é'").orderBy("rnk").collect()] == [s for _, s in ranked]
    found.unpersist()
