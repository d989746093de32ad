"""Shards: an even table, few moves when a shard goes, and every row placed."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from querylens.llm.shards import assign_shards, lookup_table


def test_table_is_even_and_steady():
    names = [f"s{i}" for i in range(50)]
    table = lookup_table(names, 10_007)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    less = lookup_table(names[:-1], 10_007)
    stayed = table != 49
    assert (table[stayed] == less[stayed]).mean() > 0.85


def test_bad_tables_are_refused():
    for names, size in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            lookup_table(names, size)


def test_every_row_has_a_shard(docs, null_docs, no_docs, rows):
    names = ["a", "b", "c"]
    placed = assign_shards(docs.withColumnRenamed("part", "shard"), names, size=101)
    assert placed.columns == [c for c in docs.columns if c != "part"] + ["slot", "shard"]
    assert {r.shard for r in placed.collect()} == set(names) and placed.count() == len(rows)
    again = {r.doc_id: r.shard for r in assign_shards(docs.repartition(7), names, size=101).collect()}
    assert again == {r.doc_id: r.shard for r in placed.collect()}
    assert Counter(r.doc_id for r in assign_shards(null_docs, names).collect()) == {None: 2, 1: 2}
    assert assign_shards(no_docs, names).count() == 0
