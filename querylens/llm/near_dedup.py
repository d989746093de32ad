"""Groups of near copies among documents, by SuperMinHash signatures.

A text is the set of its runs of a few consecutive words.  Its signature has one
slot per hash function; the chance that two texts agree in a slot is the
similarity of their sets.  SuperMinHash lets every element visit the slots in an
order of its own and stops as soon as no slot can change, which takes about one
step per element for usual texts and gives less varying estimates than independent
hash functions.

Signatures are cut into bands, and texts that agree in a band are candidates.  With
40 bands of 6 slots, a pair at the threshold of 0.8 is missed once in 200,000
times.  Texts with equal sets are one node from the start.  Every group of a band has
a hub, the member that agrees with most others, and each text is first compared with
one hub, on full sets; union-find joins those that are linked.  Where a group then
still falls apart, its members are described by how they differ from the hub.  A text
that isn't linked with the hub can only be linked with another if it shares about half
of that one's differences, so only texts with a difference in common are compared.
A large group of near copies therefore costs about as many comparisons as it has
members, and no link is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower case.
A text with fewer words than a run has them all as its only element.  A text
without words, or null, is linked with nothing, and so is a row without an id.
Rows that share an id are one document with the elements of the first of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from querylens.llm.blocks import expand, squeeze
from querylens.llm.tables import read_documents
from querylens.llm.words import mix, passes, sequence_codes, text_bytes, words_of
from querylens.operators.components import connected_components
from querylens.sources.storage import reliable_checkpoint

#: Slots of a signature: a prime number, of which all but one are used in bands.
SLOTS = 241
BANDS = 40
ROWS = (SLOTS - 1) // BANDS
#: Linked are texts whose sets share at least this many hundredths of their union.
SIMILARITY = 80

_LEVEL = np.uint64(56)  # a slot's value: the step at which it was visited, then random bits


def text_sets(data: np.ndarray, offsets: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of each text's runs of ``run`` words, sorted within the text, and the texts' bounds."""
    words = words_of(data, offsets, lower=True)
    n_words = np.diff(words.first)
    counts = np.where(n_words >= run, n_words - run + 1, 0)
    text = np.repeat(np.arange(len(n_words)), counts)
    at = np.arange(counts.sum()) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)
    codes = sequence_codes(words.codes, run)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < run))
    whole = [sequence_codes(words.codes[words.first[i] : words.first[i + 1]], int(n_words[i]))[0] for i in short]
    text, codes = np.r_[text, short].astype(np.int64), np.r_[codes, np.array(whole, np.uint64)]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.r_[True, (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])][: len(codes)]
    text, codes = text[new], codes[new]
    return codes, np.searchsorted(text, np.arange(len(n_words) + 1))


def signatures(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` numbers per set; those of empty sets mean nothing.

    An element's order of slots is an arithmetic sequence modulo the number of
    slots, which is prime.  Any two of its places are then as random as in a
    shuffled order, and that is all the variance of the estimate depends on.
    """
    n = len(bounds) - 1
    slots = np.full(n * SLOTS, np.iinfo(np.uint64).max)
    row = np.repeat(np.arange(n) * SLOTS, np.diff(bounds))
    seeds = mix(codes + np.uint64(0x632BE59BD9B4E019))
    slot = (seeds % np.uint64(SLOTS)).astype(np.int64)
    step = (seeds // np.uint64(SLOTS) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for level in range(SLOTS):
        random = mix(codes + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) >> np.uint64(8)
        np.minimum.at(slots, row + slot, random | (np.uint64(level) << _LEVEL))
        open_ = slots.reshape(n, SLOTS).max(1) >> _LEVEL > level  # some slot is still free
        going = open_[row // SLOTS]
        if not going.any():
            break
        codes, row, slot, step = codes[going], row[going], slot[going], step[going]
        slot = (slot + step) % SLOTS
    return slots.reshape(n, SLOTS)


def band_codes(slots: np.ndarray) -> np.ndarray:
    """One fingerprint per band; equal ones mean that a band's slots agree."""
    weights = np.random.default_rng(5).integers(0, 2**63, SLOTS - 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sums = (mix(slots[:, 1:]) * weights).reshape(len(slots), BANDS, ROWS).sum(2, dtype=np.uint64)
    return mix(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sets_of(batch: pa.RecordBatch, run: int):
    data, offsets = text_bytes(batch.column(1))
    for a, b in passes(offsets):
        for i in range(a, b, 4096):  # signatures of very many tiny texts would be large
            j = min(i + 4096, b)
            yield slice(i, j), *text_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], run)


def sign(docs: DataFrame, run: int) -> DataFrame:
    """``doc_id, n_shingles, low, high, bands``: the set's size, two fingerprints of it, and its bands."""

    def measure(batches):
        for batch in batches:
            for rows, codes, bounds in _sets_of(batch, run):
                sums = [np.r_[np.uint64(0), np.cumsum(mix(codes + np.uint64(k)))] for k in (1, 2)]
                low, high = (np.diff(s[bounds]).view(np.int64) for s in sums)
                bands = band_codes(signatures(codes, bounds))
                columns = [batch.column(0)[rows], *map(pa.array, (np.diff(bounds), low, high))]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "n_shingles", "low", "high", "bands"])

    return _texts(docs).mapInArrow(measure, "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def full_sets(docs: DataFrame, run: int) -> DataFrame:
    """``doc_id, members``: the whole set of each document, compressed."""

    def measure(batches):
        for batch in batches:
            for rows, codes, bounds in _sets_of(batch, run):
                packed = [squeeze(codes[a:b], rising=True) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(packed, pa.binary())], ["doc_id", "members"])

    return _texts(docs).mapInArrow(measure, "doc_id bigint, members binary")


@F.pandas_udf(BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two compressed sets reach the similarity, exactly."""

    def check(x: bytes, y: bytes) -> bool:
        x, y = expand(x, np.uint64, rising=True), expand(y, np.uint64, rising=True)
        both = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * both >= SIMILARITY * (len(x) + len(y) - both)

    return pd.Series([check(x, y) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(StructType().add("linked", BooleanType()).add("changes", ArrayType(IntegerType())).add("marks", IntegerType()).add("size", IntegerType()))
def differences(text: pd.Series, hub: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    """Whether a set is similar to its hub's, and where ``wanted`` the elements that only one of both has.

    Those that the hub lacks come first, each kind in one order for all texts.  Let x be a set that is not similar to the
    hub, and y one that is similar to x.  The sizes of x, y, their intersection and
    their differences from the hub then imply that x has more than
    ``(|y's changes| + q * (|hub| - |y|)) / 2`` of y's changes, where
    ``q = (100 - SIMILARITY) / (100 + SIMILARITY)``.  All but that many of y's changes
    are its ``marks``: x has at least one of them, whichever are chosen.
    Elements are cut to 32 bits, which can add candidates but loses none.
    """
    rows = []
    for x, y, want in zip(text, hub, wanted):
        x, y = expand(x, np.uint64, rising=True), expand(y, np.uint64, rising=True)
        added, missing = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
        linked = 100 * (len(x) - len(added)) >= SIMILARITY * (len(x) + len(missing))
        n, total = len(added) + len(missing), 100 + SIMILARITY
        marks = n - (total * n + (100 - SIMILARITY) * (len(y) - len(x))) // (2 * total)
        rows.append((linked, np.r_[added, missing].astype(np.uint32).view(np.int32) if want else np.zeros(0, np.int32), marks, len(x)))
    return pd.DataFrame(rows, columns=["linked", "changes", "marks", "size"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar."""
    one, other = (sets.select(F.col("doc_id").alias(f"_{c}"), F.col("members").alias(f"{c}_members")) for c in "ab")
    joined = pairs.join(one, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b"))
    return reliable_checkpoint(joined.where(similar("a_members", "b_members")).select("a", "b"))


def _with_parts(nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """``nodes`` with the component of each ``node`` as ``part``; a node without links is its own."""
    joined = nodes.join(parts.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    return joined.select(*nodes.columns, F.coalesce("component", "node").alias("part"))


def find_near_copies(docs: DataFrame, run: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    A component is named by its smallest id, whose row is the one to keep.
    """
    signed = reliable_checkpoint(sign(docs, run))
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = reliable_checkpoint(usable.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))

    # Groups of two or more that agree in a band, each with its hub.
    banded = classes.select("node", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("band", "_band")
    grouped = reliable_checkpoint(banded.join(groups, F.col("band") == F.col("_band")).select("band", "node", "n"))
    weights = grouped.groupBy(F.col("node").alias("_node")).agg(F.sum("n").alias("weight"))
    weighed = grouped.join(weights, F.col("node") == F.col("_node")).select("band", "node", "n", F.struct("weight", "node").alias("rank"))
    hubs = weighed.groupBy(F.col("band").alias("_band")).agg(F.max("rank").alias("hub"))
    members = reliable_checkpoint(grouped.join(hubs, F.col("band") == F.col("_band")).select("band", "node", "n", "hub"))
    involved = members.select(F.col("node").alias("_node")).distinct()
    texts = _texts(docs).join(involved, F.col("doc_id") == F.col("_node"), "left_semi").dropDuplicates(["doc_id"])
    sets = reliable_checkpoint(full_sets(texts, run))

    nearest = members.where("hub.node != node").groupBy(F.col("node").alias("a")).agg(F.max("hub").alias("hub")).select("a", F.col("hub.node").alias("b"))
    links = _links(nearest, sets)

    # Where a group still has several parts: all its members against its hub, then those with a difference in common.
    placed = reliable_checkpoint(_with_parts(members.select("band", "node", "n", F.col("hub.node").alias("hub")), connected_components(links)))
    split = placed.groupBy(F.col("band").alias("_band")).agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    spokes = placed.join(split, F.col("band") == F.col("_band")).where("node != hub").groupBy("node", "hub").agg((F.max("n") > 2).alias("crowded"))
    one, other = (sets.select(F.col("doc_id").alias(f"_{c}"), F.col("members").alias(f"{c}_members")) for c in ("node", "hub"))
    spokes = spokes.join(one, F.col("node") == F.col("_node")).join(other, F.col("hub") == F.col("_hub"))
    spokes = reliable_checkpoint(spokes.select("node", "hub", differences("node_members", "hub_members", "crowded").alias("found")).select("node", "hub", "found.*"))
    links = links.union(spokes.where("linked").select("node", "hub"))
    spokes = _with_parts(spokes, connected_components(links))
    changed = spokes.select("hub", "node", "part", "linked", "marks", "size", F.size("changes").alias("n"), F.posexplode("changes").alias("at", "change"))
    marked = changed.where("at < marks").select("hub", "change", "part", "size", "n", "at", F.col("node").alias("b"))
    apart = changed.where("NOT linked").select(*(F.col(c).alias(f"_{c}") for c in ("hub", "change", "part", "size", "n", "at")), F.col("node").alias("a"))
    # The first change in common is followed by all the others, so enough must be left for the similarity.
    left = F.least(F.col("n") - F.col("at"), F.col("_n") - F.col("_at"))
    enough = (100 + SIMILARITY) * (F.col("n") + F.col("_n") - 2 * left) <= (100 - SIMILARITY) * (F.col("size") + F.col("_size"))
    across = marked.join(apart, (F.col("hub") == F.col("_hub")) & (F.col("change") == F.col("_change")) & (F.col("part") != F.col("_part")) & enough)
    pairs = across.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    parts = connected_components(links.union(_links(pairs, sets)))

    named = classes.join(parts.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    named = named.select(*(F.col(c).alias(f"_{c}") for c in ("n_shingles", "low", "high")), F.coalesce("component", "node").alias("component_id"))
    same = (F.col("n_shingles") == F.col("_n_shingles")) & (F.col("low") == F.col("_low")) & (F.col("high") == F.col("_high"))
    found = signed.select("doc_id", "n_shingles", "low", "high").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, run: int = 5) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    gone = find_near_copies(docs, run).where("doc_id IS NOT NULL AND NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents, on runs of two words."""
    return find_near_copies(read_documents(spark, folder).select("doc_id", "text"), run=2)
