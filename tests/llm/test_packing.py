"""Packing: nothing overlaps or is lost, and few sequences are used."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from querylens.llm.packing import Plan, pack, pack_documents, plan_packing, token_pieces
from querylens.llm.tables import tokenizer_file


def places(plan, counts):
    """``{sequence: [(offset, length)]}`` of every item."""
    found = defaultdict(list)
    for length, n in counts.items():
        runs = plan.places[length] + [(n, 1, 0, 0)]
        for (first, each, sequence, offset), (end, *_) in zip(runs, runs[1:]):
            for k in range(end - first):
                found[sequence + k // each].append((offset + k % each * length, length))
    return found


def fewest(items, capacity):
    """The smallest number of sequences, by trying everything."""
    best = len(items)

    def put(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            i = rooms.index(room)
            put(rest[1:], rooms[:i] + [room - rest[0]] + rooms[i + 1 :])
        put(rest[1:], [*rooms, capacity - rest[0]])

    put(sorted(items, reverse=True), [])
    return best


def check(counts, capacity):
    plan = plan_packing(counts, capacity)
    found = places(plan, counts)
    assert set(found) == set(range(plan.sequences))
    for row in found.values():
        at = 0
        for offset, length in sorted(row):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(len(row) for row in found.values()) == sum(counts.values())
    return plan.sequences


def test_plans_are_whole_and_nearly_as_short_as_possible():
    rng = random.Random(3)
    for _ in range(150):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = {x: items.count(x) for x in items}
        assert check(counts, 20) <= fewest(items, 20) + (len(items) > 6)


def test_reduction_alone_never_costs_a_sequence():
    for items in product((3, 7, 9, 11, 13), repeat=5):
        plan = Plan({x: items.count(x) for x in items}, 20)
        plan.reduce()
        left = [x for x, n in plan.left.items() for _ in range(n)]
        assert plan.sequences + fewest(left, 20) == fewest(items, 20)


def test_large_counts_are_planned_by_length():
    rng = random.Random(4)
    counts = {length: rng.randint(1, 10**5) for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert plan.sequences * 2048 <= 1.02 * sum(k * n for k, n in counts.items()) + 2048 or plan.sequences <= 1.02 * sum(n for k, n in counts.items() if k > 1024)
    assert {k: plan.given[k] for k in counts} == counts


def test_documents_are_cut_and_placed_whole(docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    found = pack_documents(docs, path, capacity=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_document[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_document) == {r[0] for r in rows}
    for pieces in by_document.values():
        at = 0
        for k, (piece, start, length) in enumerate(sorted(pieces)):
            assert (piece, start) == (k, at) and (length == 256 or k == 0)
            at += length
    for row in by_sequence.values():
        assert sum(n for _, n in row) <= 256
        assert [o for o, _ in sorted(row)] == [sum(n for _, n in sorted(row)[:k]) for k in range(len(row))]
    assert len(by_sequence) <= 1.05 * sum(r.length for r in found) / 256 + 1


def test_sequences_can_be_read_from_the_packed_ids(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    found = pack_documents(docs, path, capacity=256, keep_ids=True).collect()
    by_document = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        assert len(r.ids) == r.length and zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) == r.ids_crc32
        by_document[r.doc_id] += r.ids
    assert by_document == {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}


def test_long_texts_leave_a_task_in_several_batches(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, " a" * 2_200_000), (3, "a b")], "doc_id long, text string").coalesce(1)
    found = token_pieces(texts, tokenizer_file("byte_bpe_50k.json"), 0, keep_ids=True)
    sizes = found.groupBy("doc_id").agg(F.sum(F.size("ids")).alias("n")).collect()
    assert {r.doc_id: r.n for r in sizes} == {1: 3, 2: 2_200_001, 3: 3}


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    found = pack_documents(null_docs, path).collect()
    assert sorted(r.length for r in found) == [1, 1, 1, 7] and len({(r.sequence_id, r.offset) for r in found}) == 4
    assert pack_documents(no_docs, path).count() == 0 and token_pieces(no_docs, path, 0).count() == 0


def test_equal_rows_get_places_of_their_own(spark):
    items = spark.createDataFrame([(1, 5, "x")] * 40 + [(2, 3, "y")] * 7, "id int, length int, offset string")
    packed = pack(items, 16, order=("id",))
    assert packed.columns == ["id", "length", "sequence_id", "offset"]
    found = packed.collect()
    assert len({(r.sequence_id, r.offset) for r in found}) == 47


@pytest.mark.parametrize("capacity", [1, 2, 7])
def test_small_sequences(capacity):
    check({k: 5 for k in range(1, capacity + 1)}, capacity)
