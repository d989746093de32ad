"""Benchmark leaks against a plain search for every window."""

from __future__ import annotations

import random
import re

import numpy as np
import plain
import pytest

from querylens.llm import decontaminate as leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(plain.lower(text))


def plain_leaks(texts, items, window=10):
    """``[(n_words, n_hit, items)]`` for each text."""
    out = []
    for text in texts:
        w = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            x = words(item)
            n = min(window, len(x))
            wanted = {tuple(x[k : k + n]) for k in range(len(x) - n + 1)} if x else set()
            places = [k for k in range(len(w) - n + 1) if n and tuple(w[k : k + n]) in wanted]
            if places:
                found.add(str(item_id))
                hit.update(p for k in places for p in range(k, k + n))
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def items(rows):
    """Made-up benchmark items: parts of the documents, short ones, repeated ones and odd ones."""
    rng = random.Random(8)
    texts = [w for r in sorted(rows, key=lambda r: r[0]) if len(w := words(r[1])) > 30]
    parts = []
    for w in texts:
        k = rng.randrange(len(w) - 20)
        parts.append("No: " + ", ".join(w[k : k + rng.randint(8, 20)]).upper() + " -- and more?")
    parts += [None, "", "?!", "one", "two words", "AGAIN " * 200, "again " * 10, "x y", "　 x"]
    return list(enumerate(parts + parts[:3], 7))


def test_leaks_equal_plain_search(spark, docs, rows, items):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in leaks.mark_leaks(docs, benchmark).collect()}
    expected = dict(zip((r[0] for r in rows), plain_leaks([r[1] for r in rows], items)))
    assert found == expected
    assert any(n for _, n, _ in found.values()) and not all(n for _, n, _ in found.values())
    kept = leaks.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in expected.items() if not r[1])


def test_a_large_benchmark_is_searched_in_blocks(spark, docs, items, monkeypatch):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    once = leaks.mark_leaks(docs, benchmark).select("doc_id", "n_hit", "items", "hits")
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 300)
    assert len(list(leaks._blocks(benchmark, 10))) > 1
    again = leaks.mark_leaks(docs, benchmark).select("doc_id", "n_hit", "items", "hits")
    assert sorted(once.collect()) == sorted(again.collect())


def test_suffixes_are_in_order():
    rng = np.random.default_rng(4)
    for n, kinds in [(0, 1), (1, 1), (40, 1), (300, 2), (300, 50)]:
        codes = rng.integers(0, kinds, n).astype(np.uint64)
        order = leaks.suffix_array(codes, n).order.tolist()
        assert order == sorted(range(n), key=lambda i: codes[i:].tolist())


def test_longest_matches_and_their_places(spark):
    docs = [(1, "zero a b c d e f g h i j k tail"), (2, "a b c d e f g h i j k l, M! n"), (3, "nothing here"), (4, None), (5, "p q")]
    items = [(1, "start a b c d e f g h i j k l m end"), (2, "q r"), (3, "P-Q"), (4, "b c d e f g h i j x")]
    found = leaks.longest_matches(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == [("1", 13, 1, 2, 0), ("3", 2, 0, 5, 0)]


def test_odd_rows(spark, docs, null_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "a b c"), (None, "d e f")], "item_id int, text string")
    assert sorted((r.n_words, r.n_hit) for r in leaks.mark_leaks(null_docs, benchmark).collect()) == [(0, 0), (0, 0), (0, 0), (6, 3)]
    assert leaks.mark_leaks(no_docs, benchmark).count() == 0 and leaks.longest_matches(no_docs, benchmark).count() == 0
    clean = leaks.mark_leaks(docs, benchmark.where("item_id = 2")).collect()
    assert len(clean) == docs.count() and not any(r.n_hit for r in clean)
