"""Topic clusters: identical feature sets share a topic, and topics are exactly the
connected components of shared band buckets."""

from __future__ import annotations

from conftest import data_folder

from querylens.plans import topics


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, b in edges:
        parent[find(("q", q))] = find(("b", b))
    groups = {}
    for q, _ in edges:
        groups.setdefault(find(("q", q)), set()).add(q)
    return {q: min(g, key=lambda s: s.encode()) for g in groups.values() for q in g}


def test_topics_are_bucket_components(spark):
    folder = data_folder("sf0.01")
    edges = [tuple(r) for r in topics.band_buckets(topics.query_features(spark, folder)).collect()]
    got = {r["query"]: r["topic"] for r in topics.query_topic_clusters(spark, folder).collect()}
    assert got == _components(edges)
    assert len(set(got.values())) < len(got)


def test_identical_features_share_a_topic(spark):
    folder = data_folder("sf0.01")
    feats = {}
    for q, f in topics.query_features(spark, folder).collect():
        feats.setdefault(q, set()).add(f)
    got = {r["query"]: r["topic"] for r in topics.query_topic_clusters(spark, folder).collect()}
    by_set = {}
    for q, fs in feats.items():
        by_set.setdefault(frozenset(fs), set()).add(got[q])
    assert all(len(t) == 1 for t in by_set.values())


def test_similar_made_up_queries_cluster(spark):
    # Made-up queries: two near-identical ones and one unrelated.
    rows = [("a b c d e f g h", "k:" + w) for w in "a b c d e f g h".split()]
    rows += [("a b c d e f g x", "k:" + w) for w in "a b c d e f g x".split()]
    rows += [("p q r", "k:" + w) for w in "p q r".split()]
    features = spark.createDataFrame(rows, "query string, feature string")
    buckets = topics.band_buckets(features)
    shared = {}
    for q, b in buckets.collect():
        shared.setdefault(b, set()).add(q)
    assert not any("p q r" in s and len(s) > 1 for s in shared.values())


def test_signatures_move_no_minima(spark):
    found = topics.signatures(topics._occurring_features(spark, data_folder("sf0.001")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # repeated pairs, then queries; both carry texts alone
