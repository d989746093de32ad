"""Byte-level BPE encoding and decoding from a local file of ranks.

``encode_documents`` turns texts into token ids and ``decode_documents`` turns
ids back into the texts' bytes.  Ids travel as little-endian unsigned 32-bit
integers in a binary column, which Spark moves without looking inside.

A very long text is cut before it is encoded, always between a visible
character and the white space after it: no match of the split pattern spans
such a place, so the ids are those of the whole text while the memory in use
stays that of one part.  Long white space is encoded apart, because the pattern
would have to step back through all of it: up to its last character, which the
pattern leaves to the word that follows, it is a single match.

Null texts are encoded as empty ones, which have no ids; null ids decode to no
bytes.  Rows are independent, so repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from querylens.llm.tables import read_documents, tokenizer_file
from querylens.llm.words import slices

#: How texts are split before merges apply; the ranks were made for this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe place.
PART_CHARS = 1 << 18

#: White space from this length on is encoded apart.
LONG_SPACE = 4096
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \s stands for in the pattern
_SAFE_END = re.compile(r"[!-~](?=[ \t\n\r\f\v])")


@lru_cache(maxsize=4)
def load_ranks(path: str, pattern: str = SPLIT_PATTERN):
    """The encoding of a rank file (a base64 token and its rank on each line), without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of ``text`` that can be encoded on their own; joined they give the text."""
    begin = 0
    while len(text) - begin > size and (cut := _SAFE_END.search(text, begin + size - 1)):
        yield text[begin : cut.end()]
        begin = cut.end()
    yield text[begin:]


def _long_spaces_apart(text: str, long: int) -> Iterator[tuple[str, bool]]:
    """Pieces of ``text``, and whether each is long white space that has to stay whole."""
    begin = 0
    for run in re.finditer(f"[{_SPACES}]{{{long},}}", text):
        end = run.end() - (run.end() < len(text))
        yield text[begin : run.start()], False
        yield text[run.start() : end], True
        begin = end
    yield text[begin:], False


def encode_text(text: str, path: str, size: int = PART_CHARS, long: int = LONG_SPACE) -> bytes:
    """Ids of one text as little-endian 32-bit integers."""
    pieces = (piece for part in safe_parts(text, size) for piece in _long_spaces_apart(part, long))
    return b"".join(load_ranks(path, r"[\s\S]+" if whole else SPLIT_PATTERN).encode_to_numpy(piece).astype("<u4").tobytes() for piece, whole in pieces)


def encode_documents(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens, ids`` for each row of ``docs``; ``ranks`` is a path that every executor can open."""

    def encode(batches):
        for rows in slices(batches, "text"):
            ids = [encode_text(text or "", ranks) for text in rows.column(1).to_pylist()]
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), sizes, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema[0].dataType.simpleString()}, n_tokens bigint, ids binary").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, ranks: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the texts' bytes in a further column ``decoded``."""

    def decode(batches):
        encoding = load_ranks(ranks)
        for rows in slices(batches, ids_column):
            texts = [encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows.column(ids_column).to_pylist()]
            yield rows.append_column("decoded", pa.array(texts, pa.binary()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to.

    One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, the
    last equal to the digest of the text itself.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = decode_documents(encode_documents(read_documents(spark, folder), ranks), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
