"""Packing documents into training sequences of a fixed length.

Only how many items there are of each length matters for how full the sequences
get, so the packing is planned on that histogram, which has at most ``capacity``
entries however many documents there are.  The plan first applies the dominance
rule of Martello and Toth: a sequence that no other choice for its longest item
can beat is fixed for good.  What is left goes by best fit, longest items first.
Spark then hands the planned places to the items of each length in parallel.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.llm.subwords import encode_texts
from querylens.llm.tables import partitions, read_documents, tokenizer_file
from querylens.sources.storage import reliable_checkpoint

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Bytes of token ids after which a task hands on its pieces.
BATCH_BYTES = 1 << 23


class Plan:
    """Places for items by length.  ``places[length]``: rows of first rank, items per sequence, first sequence, offset."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n and length}
        self.capacity, self.sequences = capacity, 0
        self.places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
        self.given = dict.fromkeys(counts, 0)

    def _place(self, length: int, sequence: int, n: int, each: int, offset: int) -> None:
        """Put ``each`` items of a length into every one of ``n`` sequences, from ``offset`` on."""
        self.places[length].append((self.given[length], each, sequence, offset))
        self.given[length] += n * each
        self.left[length] -= n * each
        if not self.left[length]:
            del self.left[length]

    def reduce(self) -> None:
        """Fix every sequence that dominates all others with the same longest item.

        An item that nothing fits beside stands alone.  A partner that fills the
        sequence, or the largest partner where no two items fit, can replace
        whatever else a packing puts there without needing more sequences.
        """
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                n, room = self.left.get(length, 0), self.capacity - length
                if not n:
                    continue
                others = sorted(x for x in self.left if x != length or n > 1)
                if not others or others[0] > room:
                    self._place(length, self._new(n), n, 1, 0)
                    changed = True
                    continue
                partner = others[bisect_left(others, room + 1) - 1]
                smallest = others[0]
                second = smallest if self.left[smallest] - (smallest == length) > 1 else others[1] if len(others) > 1 else room
                if partner == room or smallest + second > room:
                    pairs = n // 2 if partner == length else min(n, self.left[partner])
                    at = self._new(pairs)
                    self._place(length, at, pairs, 1, 0)
                    self._place(partner, at, pairs, 1, length)
                    changed = True

    def _new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def best_fit(self) -> None:
        """Put what is left, longest first, where the least room remains."""
        rooms: list[int] = []  # ascending
        open_: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences

        def add(room: int, at: int, n: int) -> None:
            if room and n:
                if room not in open_:
                    insort(rooms, room)
                open_.setdefault(room, []).append((at, n))

        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                k = bisect_left(rooms, length)
                if k < len(rooms):
                    room = rooms[k]
                    at, there = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[k]
                else:
                    room = self.capacity
                    there = -(-n // (room // length))
                    at = self._new(there)
                each, offset = room // length, self.capacity - room
                full = min(there, n // each)
                if full:
                    self._place(length, at, full, each, offset)
                    add(room - each * length, at, full)
                rest = n - full * each
                if full < there and rest:
                    self._place(length, at + full, 1, rest, offset)
                    add(room - rest * length, at + full, 1)
                    full += 1
                add(room, at + full, there - full)


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan where ``counts[length]`` items of each length go."""
    plan = Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan


def pack(items: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ()) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: a place in sequences of ``capacity`` for each row.

    Lengths lie between 1 and ``capacity``.  Items of one length are numbered in
    parallel: by group of a hash of ``order`` (columns that tell rows apart), then
    within the group, so that one very common length is no bottleneck.  An empty
    table stays empty.  ``items`` should be a stored table, as it is read twice;
    its own columns ``sequence_id`` and ``offset``, if any, are replaced.
    """
    spark, items = items.sparkSession, items.drop("sequence_id", "offset")
    keyed = items.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(partitions(spark))).cast("int"))
    counts = reliable_checkpoint(keyed.groupBy(F.col(length).alias("_length"), "_group").agg(F.count("*").alias("_n")))
    histogram = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    places = {k: np.array(v, np.int64).T for k, v in plan_packing(histogram, capacity).places.items()}
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(length, "_group").orderBy(*order)
    ranked = (
        keyed.withColumn("_rank", F.row_number().over(within) - 1)
        .withColumnRenamed("_group", "_g")
        .join(firsts, (F.col(length) == F.col("_length")) & (F.col("_g") == F.col("_group")))
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
        .drop("_g", "_group", "_first", "_length")
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        for one in np.unique(size):
            at = np.flatnonzero(size == one)
            first, each, run, begin = places[int(one)]
            k = np.searchsorted(first, rank[at], "right") - 1
            nth = rank[at] - first[k]
            sequence[at], offset[at] = run[k] + nth // each[k], begin[k] + nth % each[k] * one
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("_place", place(length, "_rank")).select(*items.columns, "_place.sequence_id", "_place.offset")


def _piece_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    """Pieces ``(doc_id, piece, start, ids)`` as a batch; the ids are little-endian 32-bit integers."""
    doc_ids, pieces, starts, ids = zip(*rows) if rows else [()] * 4
    lengths = [len(x) // 4 for x in ids]
    offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(doc_ids, kind),
        "piece": pa.array(pieces, pa.int32()),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
        "ids": pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32))),
    })


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Documents' ids, each followed by ``end_id``, cut where they exceed a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, the
    ``ids`` themselves.  Of a longer document only the first piece may be shorter
    than a sequence.  A null text counts as empty and has the end id alone.
    """
    end = struct.pack("<I", end_id)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches):
        for batch in batches:
            rows, size, kind = [], 0, batch.schema[0].type
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), tokenizer)):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                size += len(ids)
                if size > BATCH_BYTES:
                    yield _piece_batch(rows, kind).select(names)
                    rows, size = [], 0
            yield _piece_batch(rows, kind).select(names)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ids = ", ids array<int>" if keep_ids else ""
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{ids}")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents: ``token_pieces`` with ``sequence_id`` and ``offset``.

    With ``keep_ids``, a training sequence is the ``ids`` of its pieces in the order of ``offset``.
    """
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer, end_id, capacity, keep_ids))
    return pack(pieces, capacity, order=("doc_id", "piece", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
