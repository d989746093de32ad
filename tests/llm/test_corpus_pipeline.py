"""The stages together: what each one must keep, drop or cut."""

from __future__ import annotations

import plain

import corpus_pipeline


def test_stages_act_on_what_is_left(spark, rows, scratch):
    docs = spark.createDataFrame(rows, plain.SCHEMA).select("doc_id", "text", "lang", "source", "n_chars")
    labels = [(i, int(i % 3 > 0), 0) for i, *_ in rows]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES:
        left.append(stage(spark, left[-1], scratch))
    for before, after in zip(left, left[1:-1]):
        assert after.columns == docs.columns
        assert {r.doc_id for r in after.collect()} <= {r.doc_id for r in before.collect()}
    texts = [plain.SPACE.sub(" ", r.text or "") for r in left[2].collect()]
    assert len(texts) == len(set(texts))
    assert {r.doc_id for r in left[-1].collect()} == {r.doc_id for r in left[-2].collect()}
    assert corpus_pipeline.run(spark, scratch).count() == left[-1].count()


def test_no_documents(spark, no_docs, scratch):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = no_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.count() == 0
