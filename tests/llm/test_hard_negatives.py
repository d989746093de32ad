"""Hard negatives against a comparison with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from querylens.llm import hard_negatives
from querylens.llm.cover_tree import _bounds, build_tree, search

SCHEMA = "vec_id bigint, embedding array<float>, label int, row int, shard string"


def plain_negatives(rows, anchor, positives=5, negatives=3):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in usable.items() if i != a)
        for score, p in [s for s in scored if usable[s[1]][0] == label][:positives]:
            fits = [s for s in scored if usable[s[1]][0] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def made_up():
    """Made-up vectors in clusters, with copies, zero and odd ones, and one label that has half of the rows."""
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(6, 12))
    rows = [(i, (middle[i % 6] + rng.normal(size=12) * rng.choice([0.2, 1])).astype(np.float32).tolist(), 0 if i % 2 else i % 5, 1, "x") for i in range(700)]
    rows += [(i, rows[3][1], i % 3, 1, "x") for i in range(700, 900)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], rows[0][1] + [3.0]]
    rows += [(i, v, 1, 1, "x") for i, v in enumerate(odd, 900)] + [(950, rows[0][1], None, 1, "x"), (951, rows[0][1], 77, 1, "x")]
    return rows


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_equal_to_comparing_all_rows(spark, made_up, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(made_up, SCHEMA), F.col("vec_id") % 9 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain_negatives(made_up, lambda i: i % 9 == 0)


def test_trees_find_the_best_of_each_window_and_skip_the_rest():
    rng = np.random.default_rng(9)
    points = (np.repeat(rng.normal(size=(40, 16)), 50, 0) * 900 + rng.normal(size=(2000, 16)) * 60).astype(np.int64)
    ids, labels = rng.permutation(2000), np.array(["a", "b"] * 1000)
    tree = build_tree(points, ids, labels)
    assert sorted(tree.ids) == list(range(2000))
    queries = points[::200]
    low = np.stack([np.array([(points @ q).max() // 2, -(2**62)]) for q in queries])
    high = np.stack([np.array([(points @ q).max() * 9 // 10, 2**62]) for q in queries])
    kinds = np.arange(len(queries)) % 2
    for scale in (1, 10**5):  # small numbers and such that doubles can't hold
        tree = build_tree(points * scale, ids, labels)
        found = list(zip(*(x.tolist() for x in search(tree, queries, np.full(len(queries), 5), kinds, False, np.maximum(low, -(2**40)) * scale, np.minimum(high, 2**40) * scale, 4))))
        for i, q in enumerate(queries):
            other = (ids != 5) & (labels != ["a", "b"][kinds[i]])
            scores = sorted((-int(s) * scale, int(n)) for s, n in zip((points @ q)[other], ids[other]))
            for j in range(2):
                inside = [s for s in scores if int(low[i, j]) * scale <= -s[0] <= int(high[i, j]) * scale]
                assert [(-s, n) for a, b, n, s in found if (a, b) == (i, j)] == inside[:4]


def test_most_of_a_clustered_shard_is_left_out():
    rng = np.random.default_rng(9)
    points = (np.repeat(rng.normal(size=(40, 16)), 50, 0) * 900 + rng.normal(size=(2000, 16)) * 60).astype(np.int64)
    tree = build_tree(points, np.arange(2000), np.array(["a"] * 2000))
    query = points[:1].astype(np.float64)
    top = float((points @ points[0]).max())
    bounds = _bounds(tree, query, np.linalg.norm(query, axis=1) * tree.length, np.array([top * 0.9]), np.array([top]))
    assert np.diff(tree.ranges[tree.leaf & (bounds[0] > -np.inf)]).sum() < 1000


def test_no_rows_and_no_anchors(spark, made_up):
    rows = spark.createDataFrame(made_up, SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
