"""Near copies against comparing all pairs, and signatures against true similarities."""

from __future__ import annotations

import numpy as np
import plain
import pytest

from querylens.llm import near_dedup


@pytest.mark.parametrize("run", [2, 5])
def test_groups_match_all_pairs(docs, rows, run):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.find_near_copies(docs, run).collect()}
    assert found == {i: (n, part, part == i) for i, (n, part) in plain.near_copies(rows, run).items()}


def test_chains_of_near_copies_are_one_group(spark):
    """Each text differs a little from the next; the first and the last have little in common."""
    text = [f"w{i}" for i in range(100)]
    chain = []
    for i in range(40):
        text = text[2:] + [f"new{i}a", f"new{i}b"]
        chain.append((i, " ".join(text)))
    found = near_dedup.find_near_copies(spark.createDataFrame(chain, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_one_document_of_each_group_stays(docs, rows):
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, part) in plain.near_copies(rows, 5).items() if i == part}


def test_signatures_estimate_similarity():
    random = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.8):
        errors = []
        for _ in range(60):
            codes = random.integers(0, 2**63, 1000, dtype=np.uint64)
            both = int(1000 * share)
            a, b = codes[: both + (1000 - both) // 2], np.r_[codes[:both], codes[both + (1000 - both) // 2 :]]
            slots = near_dedup.signatures(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
            errors.append((slots[0] == slots[1]).mean() - share)
        assert abs(np.mean(errors)) < 0.02
        assert np.std(errors) < 1.1 * (share * (1 - share) / near_dedup.SLOTS) ** 0.5


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    found = near_dedup.find_near_copies(null_docs).collect()
    assert len(found) == 4 and all(r.component_id == r.doc_id for r in found)
    assert near_dedup.find_near_copies(no_docs).count() == 0
    assert near_dedup.drop_near_copies(null_docs).count() == 4


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    """Made-up copies of one text with a few to many changed words, half of them in pairs that only resemble each other."""
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(240, " ".join(base))]
    for i in range(0, 240, 2):
        words = list(base)
        for at in random.choice(150, random.integers(1, 25), replace=False):
            words[at] = f"new{random.integers(0, 10**9)}"
        other = list(words)
        other[random.integers(0, 150)] = f"new{i}"
        rows += [(i, " ".join(words)), (i + 1, " ".join(other))]
    compared, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, sets: compared.append(pairs.count()) or links(pairs, sets))
    found = {r.doc_id: r.component_id for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 2).collect()}
    assert found == {i: part for i, (_, part) in plain.near_copies(rows, 2).items()}
    assert len(set(found.values())) > 20
    assert sum(compared) < 240 * 239 / 2 / 10
