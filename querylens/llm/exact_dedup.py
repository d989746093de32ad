"""Exact de-duplication of documents through cuckoo-filter indexes.

Texts count as equal when they are identical after each run of ASCII white space
is replaced by one space.  Spark reduces every text to a SHA-256 digest; from
then on only digests and ids move.  Copies within a batch of rows are counted
where they are read, so that a text with very many copies reaches its index as a
few rows.  Each index holds the digests of one part of the digest space.

An index is a table of live digests and can be kept: ``update_index`` adds the
digests of new documents to it and takes out those that are given as deleted.

Null texts count as empty.  Of equal texts the smallest id stays; a null id
stays only if no copy has one.  Rows that share both id and text stay or go
together.  An empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.cuckoo import DigestIndex
from querylens.llm.tables import partitions, read_documents
from querylens.sources.storage import reliable_checkpoint

INDEX_COLUMNS = "digest binary, keep_id bigint, group_size bigint"
_INDEX_SCHEMA = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def _combine_copies(batches):
    """One row per digest of each batch: its smallest id and how many rows it has."""
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("digest", "count")])
        yield from grouped.select(["digest", "doc_id_min", "digest_count"]).rename_columns(_INDEX_SCHEMA.names).cast(_INDEX_SCHEMA).to_batches()


def _apply_changes(table: pa.Table) -> pa.Table:
    """Take deleted digests (group size 0) out of one index and count the others in."""
    digests, ids, sizes = (table[c].to_pylist() for c in ("digest", "keep_id", "group_size"))
    index = DigestIndex(len(digests))
    for digest, doc_id, n in zip(digests, ids, sizes):
        if n:
            index.insert(digest, doc_id, n)
    for digest, n in zip(digests, sizes):
        if not n:
            index.delete(digest)
    columns = zip(*index.entries()) if index.buckets else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, _INDEX_SCHEMA.types)], schema=_INDEX_SCHEMA)


def _indexes(changes: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("digest"), F.lit(partitions(changes.sparkSession))).cast("int")
    return changes.withColumn("part", bucket).groupBy("part").applyInArrow(_apply_changes, INDEX_COLUMNS)


def digest_index(keys: DataFrame) -> DataFrame:
    """The live digests of ``keys`` (``doc_id, digest``): ``digest, keep_id, group_size``."""
    return _indexes(keys.select("digest", F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(_combine_copies, INDEX_COLUMNS))


def update_index(index: DataFrame, added: DataFrame, deleted: DataFrame) -> DataFrame:
    """``index`` with the documents ``added`` (``doc_id, digest``) and without the digests ``deleted``."""
    new = added.select("digest", F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(_combine_copies, INDEX_COLUMNS)
    gone = deleted.select("digest", F.lit(None).cast("bigint").alias("keep_id"), F.lit(0).cast("bigint").alias("group_size"))
    return _indexes(index.select("digest", "keep_id", "group_size").union(new).union(gone))


def find_copies(docs: DataFrame) -> DataFrame:
    """Which row stays for each row of ``docs``: ``doc_id, keep_id, group_size, kept, digest``."""
    keys = reliable_checkpoint(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    copied = digest_index(keys).where("group_size > 1").withColumnRenamed("digest", "_digest")
    found = keys.join(copied, F.col("digest") == F.col("_digest"), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = find_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_gone"), F.col("digest").alias("_gone_digest")).distinct()
    # Ids can be null or repeated, so only id and text together say which row is meant.
    same = F.col("doc_id").eqNullSafe(F.col("_gone")) & (F.col("_digest") == F.col("_gone_digest"))
    return docs.withColumn("_digest", text_digest(F.col("text"))).join(gone, same, "left_anti").drop("_digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, one row per document."""
    found = find_copies(read_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
