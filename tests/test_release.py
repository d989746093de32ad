"""The shareable log against a plain pruning of records, and its tokens."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from conftest import data_folder
from pyspark.sql import functions as F

from querylens.operators import anonymity
from querylens.operators.anonymity import shared_by_many
from querylens.plans import ingest, release


def largest_part(rows, k):
    """Rows (user, query, url, ...) without those whose query or URL too few users share, until nothing changes."""
    while True:
        users = defaultdict(set)
        for user, query, url, *_ in rows:
            users["query", query].add(user)
            users["url", url].add(user)
        kept = [r for r in rows if len(users["query", r[1]]) >= k and len(users["url", r[2]]) >= k]
        if len(kept) == len(rows):
            return kept
        rows = kept


def test_release_is_the_largest_safe_part(spark, scratch):
    folder = data_folder("sf0.01")
    records = [(r.user_id, r.query, r.url, r.event_time.date(), r.result_rank, r.click_order) for r in ingest.ingest_log_records(spark, folder).collect()]
    expected = largest_part(records, 5)
    found = release.shareable_log_release(spark, folder, f"{scratch}/out").collect()
    assert 0 < len(found) < len(records)
    assert Counter((r.query, r.url, r.event_date, r.result_rank, r.click_order) for r in found) == Counter(r[1:] for r in expected)
    # As many tokens as there are users a day, and none is a user's id.
    assert len({(r.event_date, r.user_token) for r in found}) == len({r.user_token for r in found}) == len({(r[3], r[0]) for r in expected})
    assert not {r.user_token for r in found} & {r[0] for r in records}


def test_one_row_can_force_out_others(spark):
    rng = random.Random(1)
    rows = [(f"u{rng.randrange(9)}", f"q{i % 40}" if i % 40 else None, f"v{rng.randrange(30)}") for i in range(300)]
    rows += [(f"u{i}", f"chain{(i + j) // 2}", f"link{(i + j + 1) // 2}") for i in range(12) for j in (0, 1)]
    table = spark.createDataFrame(rows, "user_id string, query string, url string")
    sizes = []
    for k in (1, 2, 4, 6, 100):
        found = sorted(map(str, map(tuple, shared_by_many(table, ("query", "url"), k).collect())))
        assert found == sorted(map(str, largest_part(rows, k)))
        sizes.append(len(found))
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == 0


def test_given_secret_gives_the_same_tokens(spark, scratch):
    records = spark.sql("SELECT TIMESTAMP'2026-01-01' + make_interval(0, 0, 0, id % 2) AS event_time, concat('u', id DIV 2) AS user_id, 'q' AS query, 1 AS result_rank, 1 AS click_order, 'v' AS url FROM range(12)")
    tokens = []
    for name, secret in (("a", b"one"), ("b", b"one"), ("c", b"two"), ("d", None)):
        assert release.release_records(records, f"{scratch}/{name}", 6, secret) == 0
        tokens.append({r.user_token for r in spark.read.parquet(f"{scratch}/{name}").collect()})
    assert tokens[0] == tokens[1] and len(set.union(*tokens)) == 36
    assert release.release_records(records, f"{scratch}/e", 7) == 12


def test_values_with_the_same_number_are_told_apart(spark, monkeypatch):
    code = anonymity._code
    # Made up: the first numbering gives all values of one length the same number.
    monkeypatch.setattr(anonymity, "_code", lambda column, seed: F.length(column).cast("bigint") if column != "user_id" and not seed else code(column, seed))
    rows = [(f"u{i}", f"q{i % 4}", f"v{i % 2}") for i in range(8)] + [("u8", "q0", "v0")]
    table = spark.createDataFrame(rows, "user_id string, query string, url string")
    assert sorted(map(tuple, shared_by_many(table, ("query", "url"), 3).collect())) == sorted(largest_part(rows, 3)) == [("u0", "q0", "v0"), ("u4", "q0", "v0"), ("u8", "q0", "v0")]
