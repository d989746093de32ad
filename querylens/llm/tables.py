"""Reading the document tables, and small helpers that the operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def partitions(spark: SparkSession) -> int:
    """How many parts a shuffle of this session has; the setting that a cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
