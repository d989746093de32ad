"""Near vectors against comparing all pairs, and the recall of the graphs."""

from __future__ import annotations

import numpy as np
import pytest

from querylens.llm import embedding_dedup
from querylens.llm.small_world import audit, build_graph, search

SCHEMA = "vec_id bigint, embedding array<float>, label int, shard int, node string"


def made_up_vectors(seed=5):
    """Groups of near and exact copies among scattered vectors, and all kinds of odd ones."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(300, 16))
    for group in range(12):
        centre = random.normal(size=16)
        vectors[group * 15 : group * 15 + 10] = centre + random.normal(size=(10, 16)) * 0.3
    vectors[200:230] = vectors[200]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-30] * 16, [3e38] * 16]
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 7 == 0) if i < 200 else 2, 1, None) for i, v in enumerate(vectors)]
    return rows + [(1000 + i, v, 3, None, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, 1, None)]


def all_pairs(rows):
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float) / max(map(abs, v))
        return v / np.linalg.norm(v)

    known = [(i, unit(v), label) for i, v, label, *_ in rows]
    links = {i: [] for i, *_ in rows}
    for i, v, label in known:
        for j, w, other in known:
            if i != j and v is not None and w is not None and label == other is not None and len(v) == len(w) and v @ w >= embedding_dedup.COSINE:
                links[i].append(j)
    part = {i: i for i in links}
    for _ in links:
        part = {i: min([part[i], *(part[j] for j in found)]) for i, found in links.items()}
    return {i: (len(found), part[i], part[i] == i) for i, found in links.items()}


@pytest.mark.parametrize("sizes", [(8192, 2048), (40, 25)])
def test_groups_match_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", sizes[0])
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", sizes[1])
    rows = made_up_vectors()
    found = embedding_dedup.find_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == all_pairs(rows)


def test_nulls_repeated_ids_and_no_rows(spark):
    rows = [(None, [1.0, 2.0], 1, 1, ""), (1, [1.0, 2.0], 1, 1, ""), (1, [1.0, 2.0], 1, 1, ""), (1, [2.0, 1.0], 1, 1, ""), (None,) * 5]
    found = embedding_dedup.find_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, False), (0, 0, 0, False), (1, 0, 1, True), (1, 1, 1, True), (1, 1, 1, True)]
    assert embedding_dedup.find_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 17, 3000])
def test_graph_finds_similar_vectors(n):
    random = np.random.default_rng(n)
    vectors = random.normal(size=(n, 32))
    vectors[: n // 5] = vectors[0] + random.normal(size=(n // 5, 32)) * 0.2  # a large group of near copies
    for i in range(n // 2, n - 1, 2):
        vectors[i] = vectors[i + 1] + random.normal(size=32) * 0.25
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors = vectors[random.permutation(n)]
    graph = audit(build_graph(vectors), 0.93)
    row, node = search(graph, vectors, 0.93)
    true = vectors @ vectors.T >= 0.93
    assert true[row, node].all() and len(set(zip(row, node))) == len(row)
    off = ~np.eye(n, dtype=bool)
    assert len(row) - np.count_nonzero(row == node) >= 0.98 * np.count_nonzero(true & off)
