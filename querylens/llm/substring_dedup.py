"""Removing passages that already occur elsewhere in the corpus.

A window is a fixed number of consecutive words of one document.  A word goes if
it lies in a window whose words also start earlier: in a document with a smaller
id, or earlier in the same one.  The first occurrence of every passage stays.

Two passes find those windows.  The first builds count-min sketches: every block
of documents counts its windows in two rows of cells, the sketches are merged, and
each block learns which of its cells were hit more than once.  A sketch never
counts too low, so a window that repeats is always found; the few that only share
their cells with others are sorted out by the second pass, which groups the
suspected windows exactly, by 128-bit fingerprints of their words.  Sketches are
kept per slab of the fingerprints, so they grow with the corpus and none is ever
held whole.

Words are runs of characters other than ASCII white space.  A null text has no
words.  A null id counts as larger than any other; rows with the same id are taken
in the order of their texts, so that the second of two equal rows loses what it
shares with the first.  A document shorter than a window keeps all its words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.blocks import MESSAGE, block_words, expand, in_blocks, messages, received, slab_bounds, squeeze
from querylens.llm.tables import partitions, read_documents
from querylens.llm.words import sequence_codes, starts_in_text

#: Words of a window.
WINDOW_WORDS = 20
#: Cells of one row of a slab's sketch, as a power of two.
CELL_BITS = 24

_CELL = np.uint64((1 << CELL_BITS) - 1)
_LAST = np.iinfo(np.int64).max


class _Windows:
    """The windows of a block's documents, in order of document and start."""

    def __init__(self, table: pa.Table, length: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # nulls last
        self.words, self.first = block_words(self.table["text"])
        self.at = starts_in_text(self.first, length)
        self.codes = [sequence_codes(self.words, length, seed)[self.at] for seed in (0, 1)]

    def ids(self, windows: np.ndarray) -> np.ndarray:
        """Id of the document that each window lies in."""
        ids = self.table["doc_id"].fill_null(_LAST).to_numpy()
        return ids[np.searchsorted(self.first, self.at[windows], "right") - 1]

    def cells(self, row: int, n: int) -> np.ndarray:
        """In one row of the sketch: the slab and cell of every window as one number."""
        slab = ((self.codes[0] >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        slab <<= np.uint64(CELL_BITS)
        slab |= self.codes[row] & _CELL
        return slab

    def firsts(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the given windows: the earliest of each kind, by fingerprint, and all later ones."""
        order = windows[np.argsort(self.codes[0][windows], kind="stable")]
        a, b = (c[order] for c in self.codes)
        again = np.r_[False, (a[1:] == a[:-1]) & (b[1:] == b[:-1])][: len(order)]
        return order[~again], order[again]


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and which of them occur more than once; ``numbers`` are sorted on the way."""
    numbers.sort()
    new = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]][: len(numbers)])
    return numbers[new], np.diff(np.r_[new, len(numbers)]) > 1


def _among(numbers: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which numbers are among the ``known`` ones, which are in order."""
    found = np.zeros(len(numbers), bool)
    for a in range(0, len(numbers) if len(known) else 0, 1 << 18):
        part = numbers[a : a + (1 << 18)]
        found[a : a + len(part)] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
    return found


def _slab_bounds_of_cells(cells: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(cells, np.arange(n + 1, dtype=np.uint64) << np.uint64(CELL_BITS))


def find_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and with ``n_words`` and ``n_removed``.

    Needs the columns ``doc_id`` (an integer) and ``text``; others are passed on, but
    for a column ``block``, ``n_words`` or ``n_removed``, which is left out.
    A changed text has its words joined by single spaces, any other is as it was.
    """
    n = partitions(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "block").withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")})
    blocks = in_blocks(docs, 2 * n)  # a block takes several times the memory of its texts
    names = docs.columns

    def sketch(table: pa.Table) -> pa.Table:
        """To each slab: the cells that a block's windows hit, and which of them twice or more."""
        parts = [[] for _ in range(n)]
        windows = _Windows(table, length)
        for row in (0, 1):
            cells, twice = _distinct(windows.cells(row, n))
            bounds = _slab_bounds_of_cells(cells, n)
            for slab, (a, b) in enumerate(zip(bounds, bounds[1:])):
                parts[slab] += [squeeze((cells[a:b] & _CELL).astype(np.uint32), rising=True), np.packbits(twice[a:b]).tobytes()]
        return messages([table["block"][0].as_py()] * n, list(range(n)), parts)

    def merge(table: pa.Table) -> pa.Table:
        """Add up a slab's sketches; to each block: which of its cells were hit more than once in all."""
        total = np.zeros((2, 1 << CELL_BITS), np.uint8)
        sent = [(block, [(expand(p[i], np.uint32, rising=True), p[i + 1]) for i in (0, 2)]) for block, p in received(table, "block")]
        for _, rows in sent:
            for count, (cells, twice) in zip(total, rows):
                count[cells] = np.minimum(count[cells] + 1 + _bits(twice, len(cells)), 2)
        replies = [[np.packbits(count[cells] > 1).tobytes() for count, (cells, _) in zip(total, rows)] for _, rows in sent]
        return messages([block for block, _ in sent], [table["slab"][0].as_py()] * len(sent), replies)

    def suspect(table: pa.Table, replies: pa.Table) -> pa.Table:
        """To each slab: the fingerprints of windows whose cells all repeat, with the first document of each."""
        if not len(table):
            return messages([], [], [])
        windows, answered = _Windows(table, length), received(replies, "slab")
        repeats = np.ones(len(windows.at), bool)
        for row in (0, 1):
            cells, _ = _distinct(windows.cells(row, n))
            sizes = np.diff(_slab_bounds_of_cells(cells, n))
            often = np.concatenate([_bits(parts[row], size) for (_, parts), size in zip(answered, sizes)]).astype(bool)
            repeats &= _among(windows.cells(row, n), cells[often])
        first, _ = windows.firsts(np.flatnonzero(repeats))
        ids, (a, b) = windows.ids(first), (codes[first] for codes in windows.codes)
        bounds = slab_bounds(a, n)
        parts = [[squeeze(a[i:j], rising=True), b[i:j].tobytes(), squeeze(ids[i:j])] for i, j in zip(bounds, bounds[1:])]
        return messages([table["block"][0].as_py()] * n, list(range(n)), parts)

    def confirm(table: pa.Table) -> pa.Table:
        """Group a slab's windows exactly; to each block: the fingerprints that a smaller document has too."""
        sent = received(table, "block")
        sizes = [len(parts[1]) // 8 for _, parts in sent]
        a = np.concatenate([expand(parts[0], np.uint64, rising=True) for _, parts in sent])
        b = np.frombuffer(b"".join(parts[1] for _, parts in sent), np.uint64)
        ids = np.concatenate([expand(parts[2], np.int64) for _, parts in sent])
        order = np.lexsort((ids, b, a))
        later = np.zeros(len(a), bool)
        later[order[1:]] = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
        ends = np.cumsum(sizes)
        replies = [[squeeze(a[end - size : end][later[end - size : end]], rising=True)] for size, end in zip(sizes, ends)]
        return messages([block for block, _ in sent], [table["slab"][0].as_py()] * len(sent), replies)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Take the words of all windows that also start earlier out of a block's texts."""
        windows = _Windows(table, length)
        known = np.concatenate([expand(parts[0], np.uint64, rising=True) for _, parts in received(replies, "slab")] or [np.zeros(0, np.uint64)])
        here, twice = _distinct(windows.codes[0].copy())
        _, again = windows.firsts(np.flatnonzero(_among(windows.codes[0], here[twice])))
        gone = _among(windows.codes[0], known)
        gone[again] = True
        starts = windows.at[gone]
        change = np.zeros(len(windows.words) + length + 1, np.int32)
        change[starts] += 1
        change[starts + length] -= 1
        kept = np.cumsum(change)[: len(windows.words)] == 0
        bounds, table = windows.first, windows.table
        n_words = np.diff(bounds)
        n_removed = n_words - np.diff(np.r_[0, np.cumsum(kept)][bounds])
        changed, texts = [], table["text"].combine_chunks()
        for i in np.flatnonzero(n_removed).tolist():
            words = texts[i].as_py().encode().split()  # bytes are split at ASCII white space only
            changed.append(b" ".join(compress(words, kept[bounds[i] : bounds[i + 1]].tolist())).decode())
        texts = pc.replace_with_mask(texts, pa.array(n_removed > 0), pa.array(changed, texts.type))
        columns = [texts if name == "text" else table[name] for name in names]
        return pa.table([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"])

    counted = blocks.groupBy("block").applyInArrow(sketch, MESSAGE).groupBy("slab").applyInArrow(merge, MESSAGE)
    suspected = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(suspect, MESSAGE)
    confirmed = suspected.groupBy("slab").applyInArrow(confirm, MESSAGE)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return blocks.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(remove, f"{schema}, n_words bigint, n_removed bigint")


def cut_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without repeated passages, in the same columns; ``n_chars``, if there, follows the changed texts."""
    names = docs.columns
    apart = docs.toDF(*(c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(names)))  # no name clashes with those of the search
    found = find_repeats(apart, length)
    columns = {name: F.col(c) for name, c in zip(names, apart.columns)}
    if "n_chars" in columns:
        changed = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, changed).otherwise(columns["n_chars"])
    return found.select(*(c.alias(name) for name, c in columns.items()))


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages: ``doc_id, n_words, n_removed, kept_sha256``."""
    found = find_repeats(read_documents(spark, folder).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
