"""Mining hard negatives for training embeddings, through cover trees.

An anchor's positives are the rows of its own label that it has the highest inner
products with.  Hard negatives are rows of other labels that come close to a positive,
but not so close that they are probably mislabelled: their score lies in a window
below the positive's.

Rows are dealt to shards of equal size in the order of their labels, and each shard gets
a cover tree.  Anchors go in blocks to the shards of their label for positives, then to
all shards for negatives, and each tree returns the few best rows of each window.
All scores are exact inner products of integers; they have to fit into 64 bits.

A row takes no part if it has no id, label or vector, or if a component is null or not
finite.  Missing components of a shorter vector count as 0.  Equal scores are ordered
by id; rows that share an id are separate candidates, but never each other's.  An
anchor without positives, or without rows in the window, has no result, and neither
has an empty table.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.llm.cover_tree import build_tree, search
from querylens.operators.ranking import with_position
from querylens.sources.storage import reliable_checkpoint

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows of a shard and of a block of anchors, at most or on average.
SHARD_ROWS, BLOCK_ANCHORS = 8192, 512
#: A negative's score is at least and at most so many hundredths of the positive's.
LOW, HIGH = 50, 95

_FOUND = "anchor bigint, nth int, id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray, fill: int = 0) -> np.ndarray:
    """Lists as rows of a matrix; short ones are filled up."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.full((len(sizes), sizes.max(initial=0)), fill, np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _plant(table: pa.Table) -> pa.Table:
    """The cover tree of a shard."""
    table = table.sort_by("row")
    tree = build_tree(_matrix(table["vector"]), table["vec_id"].to_numpy(), np.array(table["label"].to_pylist()))
    return pa.table([table["shard"][:1], pa.array([pickle.dumps(tree, protocol=5)], pa.binary())], ["shard", "tree"])


def _answers(asked: pa.Table, trees: pa.Table, k: int, same: bool) -> pa.Table:
    """Search a shard's tree for the anchors of a block; every window has its lowest and highest score."""
    found = [np.zeros(0, np.int64)] * 4
    if len(asked) and len(trees):
        tree = pickle.loads(trees["tree"][0].as_py())
        kinds = np.array([tree.labels.index(x) if x in tree.labels else -1 for x in asked["label"].to_pylist()])
        windows = (_matrix(asked[c], fill) for c, fill in (("low", 1), ("high", 0)))  # an anchor with fewer windows gets empty ones
        anchor, *found = search(tree, _matrix(asked["vector"]), asked["vec_id"].to_numpy(), kinds, same, *windows, k)
        found = [asked["row"].to_numpy()[anchor], *found]
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, pa.int64()).cast(t) for c, t in zip(found, kinds)], ["anchor", "nth", "id", "score"])


def _search_all(asked: DataFrame, trees: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of each window over all shards asked: ``anchor, nth, id, score, rank``."""
    asked = reliable_checkpoint(asked)
    wanted = asked.select(F.col("shard").alias("_shard"), F.col("block").alias("_block")).distinct()
    copies = trees.join(wanted, F.col("shard") == F.col("_shard")).select("shard", F.col("_block").alias("block"), "tree")
    found = asked.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInArrow(lambda a, t: _answers(a, t, k, same), _FOUND)
    best = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """Hard negatives for each anchor and positive, from ``vectors`` (``vec_id, embedding, label``).

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    ``is_anchor`` is a condition on the columns of ``vectors``.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is larger than any number
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    rows = reliable_checkpoint(with_position(rows, [F.col("label"), F.col("vec_id")], "row"))
    each = -(-n // -(-n // SHARD_ROWS)) if (n := rows.count()) else 1
    rows = rows.withColumn("shard", F.floor((F.col("row") - 1) / each).cast("int"))
    trees = reliable_checkpoint(rows.select("shard", "row", "vec_id", "label", "vector").groupBy("shard").applyInArrow(_plant, "shard int, tree binary"))

    anchors = rows.where("is_anchor").select("row", "vec_id", "label", "vector")
    counts = rows.agg(F.max("shard"), F.count_if("is_anchor")).first()
    last, blocks = counts[0] or 0, -(-counts[1] // BLOCK_ANCHORS) or 1
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    of_label = rows.groupBy(F.col("label").alias("_label")).agg(F.min("shard").alias("_first"), F.max("shard").alias("_last"))
    everything = {"low": F.array(F.lit(-(2**63)).cast("bigint")), "high": F.array(F.lit(2**63 - 1).cast("bigint"))}
    asked = anchors.join(of_label, F.col("label") == F.col("_label")).withColumns(everything)
    asked = asked.select(*anchors.columns, "low", "high", F.explode(F.sequence("_first", "_last")).alias("shard"))
    best = reliable_checkpoint(_search_all(asked, trees, positives, same=True).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("nth")))

    # 100 * negative lies between LOW and HIGH times the positive; whole numbers, rounded inwards.
    down = lambda x: F.floor(x / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    score = F.col("positive_score").cast("decimal(20,0)")
    windows = best.withColumns({"low": -down(-score * LOW), "high": down(score * HIGH)})
    windows = windows.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("nth", "low", "high"))).alias("windows"))  # at most `positives` each
    asked = anchors.join(windows, F.col("row") == F.col("anchor")).select(*anchors.columns, F.col("windows.low").alias("low"), F.col("windows.high").alias("high"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    found = _search_all(asked, trees, negatives, same=False).select("anchor", "nth", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return found.join(best, ["anchor", "nth"]).join(named, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
