"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table, which is written and
read again as the next stage's documents.  All but the last return the columns of
the documents that they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.llm import exact_dedup, near_dedup, packing, quality, substring_dedup
from querylens.llm.tables import read_documents, tokenizer_file
from querylens.sources.storage import reliable_checkpoint


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.read_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, on runs of five words."""
    return near_dedup.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of the texts that already occur earlier in the corpus."""
    return substring_dedup.cut_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences, ready to be read by a trainer."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
