"""Finding benchmark texts in training documents, by suffix arrays of the documents.

Documents are read in shards of bounded size.  A shard's suffix array holds the places
of all its words, ordered by the words that follow.  Every suffix of a benchmark text
is looked up in it by binary search, one word after the other: the range of places
that still agree shrinks, and what is left at the end are all locations of the longest
verbatim match.  Texts are searched where they are read, and none is shuffled.

The benchmark is broadcast in blocks of at most ``BLOCK_WORDS`` words.  One block is
enough as a rule; a larger benchmark takes a further pass over the documents for each.

Words are runs of letters, digits and characters outside ASCII, with A-Z in lower case,
so changed punctuation or spacing hides nothing.  A match counts from ``WINDOW_WORDS``
consecutive words of an item on.  An item with fewer words has to occur whole, and one
without words, or null, occurs nowhere.  A null document has no words.  Repeated rows
get equal results, and an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.blocks import block_words
from querylens.llm.words import PUNCTUATION, passes, text_bytes
from querylens.sources.storage import reliable_checkpoint

#: Words that an item and a document must have in common, one after the other.
WINDOW_WORDS = 10
#: Bytes of text in a shard; a longer document is a shard of its own.
SHARD_BYTES = 1 << 22
#: Benchmark words that are broadcast at once (8 bytes each).
BLOCK_WORDS = 1 << 22
#: Longest piece in which an item is searched; pieces overlap, so that no window is lost.
_PIECE_WORDS = 1 << 16

#: Columns that ``mark_leaks`` adds; ``hits`` has a bit for each word of the document.
MARKS = "n_words bigint, n_hit bigint, items array<string>, hits binary"


class Items(NamedTuple):
    """Words of benchmark texts, with a 0 after each, and whose they are."""

    codes: np.ndarray
    owner: np.ndarray  # index into ids, for each word
    left: np.ndarray  # words from here to the end of the text
    need: np.ndarray  # words that a match starting here must have
    ids: list[str]


class Suffixes(NamedTuple):
    """A suffix array: words of texts, with a 0 after each text, and their places in order of what follows."""

    codes: np.ndarray
    order: np.ndarray


def _with_gaps(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``codes`` with a 0 after the words of each text."""
    return np.insert(np.maximum(codes, 1), first[1:], 0)


def suffix_array(codes: np.ndarray, depth: int) -> Suffixes:
    """Order all places in ``codes`` by the ``depth`` words from there on, or more.

    Places that agree so far are ordered by the rank of what follows them, which
    doubles the number of words that count each time; most are told apart by a few.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, key, known = np.arange(n), codes[order], 1
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.r_[True, key[1:] != key[:-1]][: len(key)]
        start = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]  # a rank is the first slot of its group
        rank[order[slots]] = start
        tied = ~new | np.r_[~new[1:], False][: len(key)]
        slots = slots[tied]
        if known >= depth or not len(slots):
            return Suffixes(codes, order)
        places = order[slots]
        key = rank[places] * (n + 1) + np.where(places + known < n, rank[np.minimum(places + known, n)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[slots], key = places[by_key], key[by_key]
        known *= 2


def _edge(suffixes: Suffixes, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many ranges at once: the first place whose word at ``depth`` is not before (``after``: is behind) the wanted one."""
    codes, order = suffixes
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        word = codes[np.minimum(order[middle] + depth, len(codes) - 1)]
        right = word <= wanted[open_] if after else word < wanted[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def search(suffixes: Suffixes, items: Items, longest: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Look up every suffix of the items: those that match, the ranges of their places, and the words that agree.

    A match is followed as far as it must go, or with ``longest`` as far as it goes.
    """
    at = np.flatnonzero(items.left >= items.need) if len(suffixes.codes) else np.zeros(0, np.int64)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(suffixes.codes))
    done, depth = [(at[:0], low[:0], high[:0], low[:0])], 0
    while len(at):
        wanted = items.codes[at + depth]
        a = _edge(suffixes, low, high, depth, wanted, after=False)
        b = _edge(suffixes, a, high, depth, wanted, after=True)
        going = a < b
        if longest:
            ended = ~going & (depth >= items.need[at])
            done.append((at[ended], low[ended], high[ended], np.full(ended.sum(), depth)))
        at, low, high, depth = at[going], a[going], b[going], depth + 1
        full = (items.left if longest else items.need)[at] == depth
        done.append((at[full], low[full], high[full], np.full(full.sum(), depth)))
        at, low, high = at[~full], low[~full], high[~full]
    return tuple(map(np.concatenate, zip(*done)))


def _covered(suffixes: Suffixes, first: np.ndarray, items: Items) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words of a shard lie in a match, and the items of each text that has one."""
    at, low, high, size = search(suffixes, items)
    ranges, which = np.unique(np.stack([low, high, size], 1), axis=0, return_inverse=True)  # equal windows have equal ranges
    change, documents = np.zeros(len(suffixes.codes) + 1, np.int32), {}
    owners = np.split(items.owner[at][np.argsort(which, kind="stable")], np.cumsum(np.bincount(which, minlength=len(ranges)))[:-1])
    gaps = first[1:] + np.arange(len(first) - 1)  # where each text ends among the words with gaps
    for (a, b, n), own in zip(ranges.tolist(), owners):
        places = suffixes.order[a:b]
        np.add.at(change, places, 1)
        np.add.at(change, places + n, -1)
        names = {items.ids[i] for i in np.unique(own)}
        for text in np.unique(np.searchsorted(gaps, places)).tolist():
            documents.setdefault(text, set()).update(names)
    return np.delete(np.cumsum(change[:-1]) > 0, gaps), documents


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch, with their words and the first word of each text."""
    _, offsets = text_bytes(batch.column("text"))
    for a, b in passes(offsets, SHARD_BYTES):
        rows = batch.slice(a, b - a)
        yield rows, *block_words(pa.chunked_array([rows.column("text")]), lower=True, gaps=PUNCTUATION)


def _pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """Words of the benchmark's items: ``id, codes, need``; long items in pieces that overlap."""

    def cut(batches):
        for batch in batches:
            for rows, codes, first in _shards(batch):
                found = [(i, codes[k : min(k + _PIECE_WORDS, b)].tobytes(), min(window, b - a)) for i, a, b in zip(rows.column("id").to_pylist(), first, first[1:]) for k in range(a, max(b - window + 1, a + (b > a)), _PIECE_WORDS - window + 1)]
                columns = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.int32()))], ["id", "codes", "need"])

    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).where("id IS NOT NULL")
    return items.mapInArrow(cut, "id string, codes binary, need int")


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; an empty one is a single empty block."""
    ids, codes, needs, size = [], [], [], 0
    for piece in _pieces(benchmark, window).toLocalIterator():
        if size and size + len(piece.codes) // 8 > BLOCK_WORDS:
            yield _block(ids, codes, needs)
            ids, codes, needs, size = [], [], [], 0
        ids.append(piece.id)
        codes.append(np.frombuffer(piece.codes, np.uint64))
        needs.append(piece.need)
        size += len(codes[-1])
    yield _block(ids, codes, needs)


def _block(ids: list[str], codes: list[np.ndarray], needs: list[int]) -> Items:
    sizes = np.array([len(c) for c in codes], np.int64)
    left = np.concatenate([np.arange(n, -1, -1) for n in sizes] or [sizes])
    owner = np.repeat(np.arange(len(ids)), sizes + 1)
    words = _with_gaps(np.concatenate(codes or [np.zeros(0, np.uint64)]), np.r_[0, np.cumsum(sizes)])
    return Items(words, owner, left, np.array(needs, np.int64)[owner] if ids else left, ids)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words, n_hit, items, hits``: which words each text shares with which benchmark items.

    ``docs`` needs a column ``text``; columns with the names of the new ones are
    replaced.  ``benchmark`` has ``item_id, text``.  Items are sorted as strings.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "items", "hits").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), MARKS])
    names = docs.columns
    for block in _blocks(benchmark, window):
        if "hits" in docs.columns:
            docs = reliable_checkpoint(docs)  # so that no job needs more than one block
        docs = docs.mapInArrow(_marker(spark.sparkContext.broadcast(block), names, window), schema)
    return docs


def _marker(sent, names: list[str], window: int):
    def mark(batches):
        items = sent.value
        for batch in batches:
            for rows, codes, first in _shards(batch):
                suffixes = suffix_array(_with_gaps(codes, first), window)
                hit, found = _covered(suffixes, first, items)
                before = "hits" in rows.schema.names
                marks = []
                for i, (a, b) in enumerate(zip(first, first[1:])):
                    own, ids = hit[a:b], found.get(i, set())
                    if before:
                        own = own | np.unpackbits(np.frombuffer(rows.column("hits")[i].as_py(), np.uint8), count=b - a).astype(bool)
                        ids = ids | set(rows.column("items")[i].as_py())
                    marks.append((b - a, own.sum(), sorted(ids), np.packbits(own).tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *(pa.array(c, k) for c, k in zip(zip(*marks), kinds))], [*names, "n_words", "n_hit", "items", "hits"])

    return mark


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each benchmark item that occurs: its longest verbatim match and where that lies.

    Returns ``item_id, words, item_start, doc_id, start``, with places counted in words
    from 0.  Of equally long ones the smallest document and place are given.
    """
    spark = docs.sparkSession
    schema = "item_id string, words bigint, item_start bigint, doc_id bigint, start bigint"

    def finder(sent):
        def find(batches):
            items = sent.value
            depth = int(items.left.max(initial=1))
            for batch in batches:
                for rows, codes, first in _shards(batch):
                    suffixes = suffix_array(_with_gaps(codes, first), depth)
                    at, low, high, size = search(suffixes, items, longest=True)
                    ends = first[1:] + np.arange(len(first) - 1)
                    ids = rows.column("doc_id").to_pylist()
                    best = {}
                    for k in np.lexsort((at, -size)):
                        best.setdefault(items.ids[items.owner[at[k]]], k)
                    found = []
                    for item, k in best.items():
                        place = suffixes.order[low[k] : high[k]].min()
                        text = int(np.searchsorted(ends, place))
                        begin = np.searchsorted(items.owner, items.owner[at[k]])
                        found.append((item, size[k], at[k] - begin, ids[text], place - first[text] - text))
                    kinds = (pa.string(), *[pa.int64()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 5, kinds)], schema.replace(",", "").split()[::2])

        return find

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = [texts.mapInArrow(finder(spark.sparkContext.broadcast(block)), schema) for block in _blocks(benchmark, window)]
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    best = F.min_by(F.struct("words", "item_start", "doc_id", "start"), F.struct(-F.col("words"), "doc_id", "start", "item_start"))
    return found.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark, in the same columns."""
    apart = docs.toDF(*(c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)))
    clean = mark_leaks(apart, benchmark, window).where("n_hit = 0")
    return clean.select(*(F.col(c).alias(name) for c, name in zip(apart.columns, docs.columns)))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    marked = mark_leaks(docs.select("doc_id", "text"), benchmark)
    digest = F.sha2(F.array_join("items", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
