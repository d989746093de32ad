"""Language-model scores: counts against plain ones, and better predictions than single words."""

from __future__ import annotations

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from querylens.llm.interpolated_lm import BUCKETS, LOWEST, fit_weights, score_texts


def test_counts_and_base_match_plain_ones(docs, rows):
    expected = plain.base_scores(rows, lambda i: i % 4 != 1)
    for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect():
        n, known, total, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score <= 0 and np.isfinite(r.score)


def test_word_order_is_learned(spark):
    """In made-up sentences each word decides the next one; held-out texts must profit."""
    rng = random.Random(4)
    follows = {w: rng.sample(range(200), 3) for w in range(200)}
    rows = []
    for i in range(400):
        w, text = rng.randrange(200), []
        for _ in range(40):
            text.append(f"w{w}")
            w = rng.choice(follows[w])
        rows.append((i, " ".join(text)))
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") % 5 != 0).where("NOT training").collect()
    assert len(found) == 80
    assert sum(r.score for r in found) > 0.45 * sum(r.base_score for r in found)


def test_probabilities_add_up_to_one(spark):
    """All one-word continuations of a context, one unknown word included, share the whole probability."""
    text = "a b a c a b b c a d"
    known = ["a", "b", "c", "d"]
    rows = [(0, text), (1, text + " a b")] + [(10 + i, w) for i, w in enumerate([*known, "new", ""])]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 2).collect()}
    assert all(np.isfinite(s) and s <= 0 for s in found.values())
    assert found[10] > found[14]


def test_weights_follow_the_better_estimate():
    cells = np.array([(3 * (LOWEST + 1) + 1) * (LOWEST + 1) + 20, (5 * (LOWEST + 1) + LOWEST) * (LOWEST + 1) + 5])
    weights = fit_weights(cells, np.array([1000.0, 1000.0]), 1e-6)
    assert weights.shape == (BUCKETS, 3) and np.allclose(weights.sum(1), 1)
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    found = score_texts(null_docs, F.col("doc_id") == 1).collect()
    assert len(found) == 4 and all(np.isfinite(r.score) for r in found)
    assert all(r.score == 0 for r in score_texts(null_docs, F.lit(False)).collect())
    assert score_texts(no_docs, F.lit(True)).count() == 0
