"""The quality classifier: held-out accuracy on made-up good and bad texts, and its calibration."""

from __future__ import annotations

import random

import numpy as np
import pytest

from querylens.llm import quality

LABELS = "doc_id bigint, quality int, toxic int"


def sentences_and_junk(n=1500):
    """Plain sentences, label 1, and junk that only a curved border tells apart: very short or very long words."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(n):
        good = i % 2
        length = (lambda: rng.randint(3, 7)) if good else (lambda: rng.choice((1, 2, 10, 12)))
        text = " ".join("".join(rng.choices("abcdefghij", k=length())) for _ in range(rng.randint(20, 60)))
        rows.append((i, text + ("." if rng.random() < 0.5 else ""), None, "web", 0, 0, "x", None, 1))
        labels.append((i, good, 0))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    import plain

    rows, labels = sentences_and_junk()
    found = quality.classify(spark.createDataFrame(rows, plain.SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == len(rows) and 200 < len(held) < 400
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    kept = quality.keep_good(spark.createDataFrame(rows, plain.SCHEMA), spark.createDataFrame(labels, LABELS))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.predicted} and len(kept.columns) == len(rows[0])


def test_held_out_labels_change_nothing(spark):
    import plain

    rows, labels = sentences_and_junk(300)
    docs = spark.createDataFrame(rows, plain.SCHEMA)
    ids = {r.doc_id for r in docs.select("doc_id").where(quality.held_out(docs["doc_id"])).collect()}
    scores = []
    for flip in (False, True):
        changed = [(i, 1 - q if flip and i in ids else q, t) for i, q, t in labels]
        scores.append({r.doc_id: round(r.score, 9) for r in quality.classify(docs, spark.createDataFrame(changed, LABELS)).collect()})
    assert ids and scores[0] == scores[1]


def test_isotonic_curve_is_the_closest_rising_one():
    random_ = np.random.default_rng(2)
    counts = random_.integers(1, 9, 30).astype(float)
    positives = random_.binomial(counts.astype(int), np.linspace(0.1, 0.9, 30)).astype(float)
    curve = quality.isotonic(positives, counts)
    assert (np.diff(curve) >= 0).all() and (curve * counts).sum() == pytest.approx(positives.sum())
    mean = lambda i, j: positives[i : j + 1].sum() / counts[i : j + 1].sum()
    assert curve == pytest.approx([max(min(mean(i, j) for j in range(k, 30)) for i in range(k + 1)) for k in range(30)])


def test_rows_with_nulls_no_labels_and_no_rows(spark, docs, null_docs, no_docs):
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in quality.classify(docs, none).collect()} == {0.5}
    some = spark.createDataFrame([(1, 1, None), (None, 0, 1), (2, None, None)], LABELS)
    assert quality.classify(null_docs, some).count() == 4 and quality.classify(no_docs, some).count() == 0
    assert quality.keep_good(no_docs, none).count() == 0
