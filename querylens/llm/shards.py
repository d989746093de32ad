"""Even and steady placement of documents on shards through a lookup table.

Each shard has its own order of preference over the slots of a table whose size
is a prime number.  The shards take turns, each claiming the free slot it likes
best, until the table is full; every shard then has as many slots as any other,
to within one.  A document's id picks a slot, and the slot names the shard.  When
a shard is added or lost, nearly all other slots keep their shard, so few
documents move.

The table has a fixed size, whatever the number of documents, so it is broadcast
and each document is placed by one lookup.  A null id has a slot like any other
value; rows with the same id share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.tables import read_documents

#: Slots of the table, a prime number far above the number of shards.
TABLE_SIZE = 65_537
#: Shards that documents are spread over by default.
SHARDS = 256


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names and at most one shard per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be prime")
    seeds = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    offsets = [int.from_bytes(s[:8], "little") % size for s in seeds]
    steps = [int.from_bytes(s[8:], "little") % (size - 1) + 1 for s in seeds]
    table, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            slot = offsets[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            offsets[shard] = (slot + step) % size
            free -= 1
            if not free:
                break
    return np.array(table, np.int32)


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, replacing any of those names."""
    spark = docs.sparkSession
    slots = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, size).tolist())], "slot int, shard string")
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot").select(*[placed[c] for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and the size of its text: ``doc_id, n_bytes, slot, shard``."""
    docs = read_documents(spark, folder).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return assign_shards(docs, [f"shard-{i:05d}" for i in range(SHARDS)])
