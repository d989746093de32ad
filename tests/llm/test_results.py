"""Column names and types that each query on documents or embeddings returns."""

from __future__ import annotations

import os

import pytest

from querylens.llm import byte_bpe, decontaminate, embedding_dedup, exact_dedup, interpolated_lm, near_dedup, packing, quality, shards, substring_dedup, token_files

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
RESULTS = {
    quality.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    substring_dedup.document_repeats: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    interpolated_lm.document_log_probabilities: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    near_dedup.document_near_copies: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    byte_bpe.document_token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    token_files.stored_token_ids: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    packing.packed_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    embedding_dedup.embedding_near_copies: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    exact_dedup.document_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    decontaminate.document_leaks: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
}


@pytest.mark.parametrize("query", RESULTS, ids=lambda q: q.__name__)
def test_columns(spark, query):
    found = query(spark, FOLDER)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) == RESULTS[query]


def test_every_document_has_a_shard(spark):
    found = shards.document_shards(spark, FOLDER)
    assert found.count() == spark.read.parquet(f"{FOLDER}/documents.parquet").count()
