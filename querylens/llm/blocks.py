"""Counting word sequences of a whole corpus in packed form.

Counting billions of short word sequences as rows costs far more than the texts
themselves.  Here documents are dealt to blocks, and the space of fingerprints to
slabs.  A block sends each slab one row: its own distinct fingerprints there, in
order and compressed.  The slab's task adds up what all blocks have sent and
answers each block in the same order.  The documents are shuffled once, and Spark
reuses that shuffle for every step that reads them again.

What is common all over the corpus, a word or a copied passage, is a single entry
in each block's message, so no slab gets more than one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.words import passes, text_bytes, words_of


def in_blocks(docs: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """``docs`` dealt to ``n`` blocks by a hash of their id, in a further column ``block``."""
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).repartition(n, "block")


def block_words(texts: pa.ChunkedArray, lower: bool = False, **how) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a block's texts, and the index of each text's first word."""
    codes, first, n = [np.zeros(0, np.uint64)], [], 0
    for chunk in texts.chunks:
        data, offsets = text_bytes(chunk)
        for a, b in passes(offsets):
            words = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower, **how)
            codes.append(words.codes)
            first.append(words.first[:-1] + n)
            n += len(words.codes)
    return np.concatenate(codes), np.concatenate([*first, [n]]).astype(np.int64)


def slab_bounds(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal parts of the 64-bit range begins in sorted ``keys``, and the end."""
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return np.r_[np.searchsorted(keys, edges), len(keys)]


def squeeze(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Integers as compressed bytes; ``rising`` ones by their differences."""
    numbers = np.ascontiguousarray(numbers)
    if rising and len(numbers):
        numbers = np.r_[numbers[:1], np.diff(numbers)]
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T  # high bytes are mostly 0
    return zstandard.ZstdCompressor(level=1, write_content_size=True).compress(planes.tobytes())


def expand(data: bytes, kind: type, rising: bool = False) -> np.ndarray:
    """The integers of ``squeeze``."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    numbers = np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(numbers, dtype=kind) if rising else numbers


#: What blocks and slabs send each other.
MESSAGE = "block int, slab int, parts array<binary>"


def messages(blocks: list[int], slabs: list[int], parts: list[list[bytes]]) -> pa.Table:
    """A table of messages."""
    columns = [pa.array(blocks, pa.int32()), pa.array(slabs, pa.int32()), pa.array(parts, pa.list_(pa.binary()))]
    return pa.table(columns, ["block", "slab", "parts"])


def received(table: pa.Table, key: str) -> list[tuple[int, list[bytes]]]:
    """The messages of a table in order of ``key``, with their parts."""
    return sorted(zip(table[key].to_pylist(), table["parts"].to_pylist()))
