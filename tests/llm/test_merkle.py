"""Merkle manifests against a plain tree of lists, with blocks small enough to need several levels."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from querylens.llm import merkle


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """All levels above ``nodes``, up to a single one."""
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def way(levels, i):
    """The siblings of node ``i`` from below, with the side that they are on."""
    out = []
    for level in levels[:-1]:
        other = [level[i ^ 1]] if i ^ 1 < len(level) else []
        out.append((i & 1, other))
        i >>= 1
    return out


def plain_leaf(doc_id, text, lang, source, n_chars):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_check(rows, changed):
    """``{doc_id: (leaf, subroot, root, proof, folded root)}``; ``changed`` gives a row's present values."""
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([plain_leaf(*r[:5]) for r in groups[g]]) for g in order}
    top = climb([trees[g][-1][0] for g in order])
    out = {}
    for g in order:
        for i, r in enumerate(groups[g]):
            steps = way(trees[g], i) + way(top, order.index(g))
            folded = plain_leaf(*changed(r)[:5])
            for right, other in steps:
                folded = h(*other, folded) if right else h(folded, *other)
            out[r[0]] = (trees[g][0][i], trees[g][-1][0], top[-1][0], h(*(x for _, other in steps for x in other)), folded)
    return out


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_plain_tree(docs, rows, levels):
    changed = lambda r: (*r[:4], r[4] + 1, *r[5:]) if r[0] % 5 == 0 else r
    now = docs.withColumn("n_chars", F.col("n_chars") + (F.col("doc_id") % 5 == 0).cast("int"))
    found = {r.doc_id: r for r in merkle.verify(merkle.build_manifest(docs, levels=levels), now).collect()}
    expected = plain_check(rows, changed)
    assert set(found) == set(expected)
    for i, (leaf, subroot, root, proof, folded) in expected.items():
        r = found[i]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == (leaf, subroot, root, proof, folded)
        assert r.verified == (i % 5 != 0)


def test_places_fill_a_tree_and_keep_subtrees_together():
    for levels in range(1, 11):
        found = merkle.places(levels)
        assert [len(p) for p in found] == [1 << d for d in range(levels)]
        assert sorted(np.concatenate(found)) == list(range((1 << levels) - 1))
    below = merkle.places(8)
    for j in range(16):  # each lower half is one run of places
        inside = np.concatenate([below[d][j << (d - 4) : (j + 1) << (d - 4)] for d in range(4, 8)])
        assert inside.max() - inside.min() == 14


def test_folding_leads_to_the_root_for_every_size():
    rng = random.Random(2)
    for size in [1, 2, 3, 5, 8, 13, 31, 33]:
        leaves = np.frombuffer(rng.randbytes(32 * size), np.uint8).reshape(-1, 32)
        height = (size - 1).bit_length()
        tree = merkle.grow(leaves, height)
        block = {"nodes": tree.tobytes(), "height": height, "leaves": size}
        for leaf, path in zip(leaves, merkle.siblings(block, np.arange(size))):
            assert merkle.fold(leaf.tobytes().hex().encode(), path)[0].decode() == tree[0].tobytes().hex()
            assert merkle.fold(b"0" * 64, path)[0].decode() != tree[0].tobytes().hex()


def test_odd_rows(spark, docs, null_docs, no_docs):
    checked = merkle.verify(merkle.build_manifest(null_docs), null_docs).collect()
    assert len(checked) == 4 and all(r.verified for r in checked)
    known = merkle.build_manifest(docs)
    assert [r.verified for r in merkle.verify(known, null_docs.where("doc_id IS NULL")).collect()] == [False, False]
    assert merkle.verify(known, no_docs).count() == 0
    none = merkle.build_manifest(no_docs)
    assert none.root() is None
    found = merkle.verify(none, docs).collect()
    assert len(found) == docs.count() and not any(r.verified or r.root for r in found)
