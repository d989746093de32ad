"""Exact copies against plain grouping, and the cuckoo filter against a dictionary."""

from __future__ import annotations

import hashlib
import random

import plain
from pyspark.sql import functions as F

from querylens.llm.cuckoo import DigestIndex
from querylens.llm.exact_dedup import digest_index, drop_copies, find_copies, text_digest, update_index


def test_copies_match_plain_grouping(docs, rows):
    found = {r.doc_id: (r.keep_id, r.group_size, bytes(r.digest).hex()) for r in find_copies(docs).collect()}
    assert found == plain.copies(rows)


def test_dropping_copies_keeps_whole_rows(docs, rows):
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {r for r in rows if plain.copies(rows)[r[0]][0] == r[0]}


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(null_docs).collect()}
    assert found == {(None, 1, 3, False), (1, 1, 3, True), (1, 1, 1, True)}
    assert find_copies(no_docs).count() == 0 and drop_copies(no_docs).count() == 0


def test_dropping_copies_spares_other_texts_of_the_same_id(spark):
    rows = [(1, "a b"), (None, "a b"), (None, "only here"), (2, "c d"), (3, "c d"), (3, "also only here")]
    left = drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in left.collect()} == {(1, "a b"), (None, "only here"), (2, "c d"), (3, "also only here")}


def test_index_takes_in_and_forgets_documents(docs, rows):
    keys = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    index = digest_index(keys.where("doc_id < 30"))
    gone = keys.where("doc_id = 3").select("digest")
    left = {bytes(r.digest).hex(): (r.keep_id, r.group_size) for r in update_index(index, keys.where("doc_id >= 30"), gone).collect()}
    forgotten = plain.copies(rows)[3][2]
    assert left == {digest: (keep, n) for keep, n, digest in plain.copies(rows).values() if digest != forgotten}


def test_filter_grows_and_verifies_hits():
    rng, live, index = random.Random(2), {}, DigestIndex()
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    digests += [d[:10] + bytes(22) for d in digests[:50]]  # the same marks as others, but other digests
    for step in range(20_000):
        d = rng.choice(digests)
        if rng.random() < 0.7:
            index.insert(d, step)
            live[d] = [d, live[d][1] if d in live else step, live.get(d, [0, 0, 0])[2] + 1]
        else:
            assert index.delete(d) == (live.pop(d, None) is not None)
    assert index.resized > 0
    assert all(index.find(d) == live.get(d) for d in digests)
