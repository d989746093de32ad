"""A Merkle manifest of a table: one digest that vouches for every row.

Every row has a leaf, the SHA-256 digest of its values.  Within each group (a
language) leaves are ordered by id and hashed pairwise, level by level, until one
digest is left; the groups' digests are hashed the same way into the root.  Whoever
holds the root can check any row with a few digests, its siblings on the way up.

No task holds a whole tree.  A tree is cut into aligned blocks of ``BLOCK_LEVELS``
levels, each built by one task, and the blocks' roots are the leaves of the next
blocks.  Inside a block the nodes lie in van Emde Boas order: the upper half of the
levels first, then each lower subtree, both laid out by the same rule.  A way from a
leaf to the root then touches few neighbouring places, whatever the cache size.

A null value has a mark of its own, so it differs from an empty text.  Rows that
share a group and an id are ordered by their leaves.  Rows without an id are looked
up by their values.  An empty table gives an empty manifest, which knows no row.
"""

from __future__ import annotations

from binascii import hexlify
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.llm.tables import partitions
from querylens.operators.ranking import with_position
from querylens.sources.storage import reliable_checkpoint

#: Levels of hashing within a block, unless told otherwise; a full block has 2**BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
#: Columns of a document that its leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK = "level int, tree string, block bigint, first bigint, leaves int, height int, nodes binary, root binary"
_PATH = "tree string, position bigint, path binary"
_FOUND = "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"


class Manifest(NamedTuple):
    """The stored parts of a manifest; all are plain tables that can be written and read again."""

    leaves: DataFrame  # doc_id, tree (the group), block, position in the tree, leaf
    blocks: DataFrame  # of the groups' trees: level, tree, block, position of the first leaf, leaves, height, nodes, root
    groups: DataFrame  # tree, position among the groups, subroot
    tops: DataFrame  # blocks of the tree of groups

    def root(self) -> str | None:
        """The digest of everything, or None for an empty table."""
        top = self.tops.orderBy(F.desc("level")).select(F.lower(F.hex("root"))).first()
        return top and top[0]


@lru_cache(maxsize=64)
def places(levels: int) -> list[np.ndarray]:
    """Van Emde Boas places of a full binary tree's nodes: for each depth, from left to right."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    below = (1 << top) - 1 + np.arange(1 << top)[:, None] * ((1 << (levels - top)) - 1)
    return places(top) + [(below + lower).ravel() for lower in places(levels - top)]


def grow(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes of a block, in their places; a node without a sibling is hashed alone."""
    tree = np.zeros(((2 << height) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        tree[places(height + 1)[depth][: len(leaves)]] = leaves
        text = hexlify(leaves.tobytes())
        pairs = (sha256(text[i : i + 128]).digest() for i in range(0, len(text) if depth else 0, 128))
        leaves = np.frombuffer(b"".join(pairs), np.uint8).reshape(-1, 32)
    return tree


def siblings(block: dict, leaves: np.ndarray) -> Iterator[bytes]:
    """For each leaf of a stored block its steps up to the block's root: ``<`` or ``>`` and the digest on that side, or ``.`` for none."""
    tree, height, size, steps = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32), block["height"], block["leaves"], []
    for up in range(height):
        other = (leaves >> up) ^ 1
        there = other < -(-size >> up)
        digests = hexlify(tree[places(height + 1)[height - up][np.where(there, other, 0)]].tobytes())
        marks = np.where(there, np.where(other & 1, ord(">"), ord("<")), ord(".")).tolist()
        steps.append([b"%c%b" % (mark, digests[64 * i : 64 * i + 64]) if mark != 46 else b"." for i, mark in enumerate(marks)])
    yield from map(b"".join, zip(*steps)) if steps else [b""] * len(leaves)


def fold(leaf: bytes, path: bytes) -> tuple[bytes, bytes]:
    """The root that a leaf and the steps of its path lead to, and the digests on the path one after the other."""
    at, proof = 0, []
    while at < len(path):
        other = path[at + 1 : at + 65] if path[at] != 46 else b""
        leaf = sha256(other + leaf if path[at] == 60 else leaf + other).hexdigest().encode()
        proof.append(other)
        at += 1 + len(other)
    return leaf, b"".join(proof)


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read the same."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in columns)), 256)


def _leaves(docs: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(group).cast("string").alias("tree"), leaf_digest(columns).alias("leaf"))


def _in_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``position`` in their tree and its ``size``; a tree of any size is spread over many tasks."""
    ordered = leaves.orderBy("tree", "doc_id", "leaf").withColumn("_row", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered.withColumn("_part", F.shiftright("_row", 33)))
    runs = ordered.groupBy("tree", "_part").agg(F.count("*").alias("n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("_tree"), F.col("_part").alias("_run"), "_first", before.alias("_before"), F.sum("n").over(tree).alias("size"))
    joined = ordered.join(runs, (F.col("_part") == F.col("_run")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return joined.select("doc_id", "tree", "leaf", (F.col("_row") - F.col("_first") + F.col("_before")).alias("position"), "size")


def _grow_trees(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of all levels above ``nodes`` (``tree, position, size, digest``), and each tree's last block."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        digests = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
        height = min(levels, (table["size"][0].as_py() - 1).bit_length())  # only a tree's last block is lower
        tree = grow(digests, height)
        own = [table["position"][0].as_py(), len(table), height, tree.tobytes(), tree[0].tobytes()]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        columns = [*(table[c][:1] for c in ("level", "tree", "block")), *(pa.array([v], k) for v, k in zip(own, kinds))]
        return pa.table(columns, ["level", "tree", "block", "first", "leaves", "height", "nodes", "root"])

    found = None
    for level in count():
        numbered = nodes.withColumns({"level": F.lit(level), "block": F.shiftright("position", levels)})
        blocks = reliable_checkpoint(numbered.groupBy("tree", "block").applyInArrow(build, _BLOCK))
        found = found.union(blocks) if found else blocks
        above = nodes.select(F.shiftright(F.col("size") + F.lit((1 << levels) - 1), levels).alias("size"), "tree").distinct()
        if (above.agg(F.max("size")).first()[0] or 0) <= 1:
            return found, blocks
        above = above.select("size", F.col("tree").alias("_tree"))
        nodes = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", F.col("block").alias("position"), "size", F.col("root").alias("digest"))


def build_manifest(docs: DataFrame, group: str = "lang", columns: Sequence[str] = COLUMNS, levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``docs``: a tree of the ``columns`` of each ``group``, ordered by ``doc_id``, and one of the groups."""
    leaves = reliable_checkpoint(_in_order(reliable_checkpoint(_leaves(docs, group, columns))).withColumn("block", F.shiftright("position", levels)))
    blocks, last = _grow_trees(leaves.select("tree", "position", "size", F.unhex("leaf").alias("digest")), levels)
    groups = with_position(last.select("tree", F.col("root").alias("subroot")), [F.col("tree").asc_nulls_first()], "place")
    groups = reliable_checkpoint(groups.select("tree", (F.col("place") - 1).alias("position"), "subroot"))
    nodes = groups.select(F.lit(None).cast("string").alias("tree"), "position", F.lit(groups.count()).cast("bigint").alias("size"), F.col("subroot").alias("digest"))
    return Manifest(leaves.select("doc_id", "tree", "block", "position", "leaf"), blocks, groups, _grow_trees(nodes, levels)[0])


def _with_path(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """``blocks`` with the ``path`` from each block's root to the manifest's."""
    named = paths.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), "path")
    return blocks.join(named, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_position"))).select(*blocks.columns, "path")


def _paths_below(batches):
    """The path of every leaf of the blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            leaves = np.arange(row["leaves"])
            paths = [steps + row["path"] for steps in siblings(row, leaves)]
            columns = [pa.array([row["tree"]] * len(leaves), pa.string()), pa.array(row["first"] + leaves), pa.array(paths, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "position", "path"])


def _descend(blocks: DataFrame, paths: DataFrame, last: int) -> DataFrame:
    """Carry ``paths`` from the top of the trees down to the leaves of the blocks of level ``last``."""
    top = blocks.agg(F.max("level")).first()[0] or 0
    for level in range(top, last - 1, -1):
        paths = _with_path(blocks.where(F.col("level") == level), paths).mapInArrow(_paths_below, _PATH)
    return paths


def _check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Fold the leaves that a block's rows have now, with the siblings that the manifest holds."""
    n, block = len(rows), blocks.to_pylist()
    found = [[None] * n] * 3
    if n and block:
        steps_up = siblings(block[0], rows["position"].to_numpy() - block[0]["first"])
        folded = [fold(now.encode(), steps + block[0]["path"]) for now, steps in zip(rows["now"].to_pylist(), steps_up)]
        found = [[block[0]["subroot"]] * n, [sha256(proof).hexdigest() for _, proof in folded], [root.decode() for root, _ in folded]]
    return pa.table([rows["doc_id"], rows["leaf"], *(pa.array(c, pa.string()) for c in found)], ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def verify(manifest: Manifest, docs: DataFrame, group: str = "lang", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check each row of ``docs`` against a manifest: is it as it was when the manifest was made?

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.  The
    first five are the manifest's: ``proof_sha256`` is the digest of the siblings from
    leaf to root.  ``folded_root`` is where the row's present values lead.  A row that
    the manifest doesn't know has only its id, and isn't verified.  Rows that share an
    id are compared in the order of their leaves.
    """
    root = manifest.root()
    spark = docs.sparkSession
    of_groups = _descend(manifest.tops, spark.createDataFrame([(None, 0, b"")], _PATH), 0).drop("tree")
    subroots = of_groups.join(manifest.groups, "position").select("tree", F.lit(0).cast("bigint").alias("position"), "path")
    blocks = _with_path(manifest.blocks.where("level = 0"), _descend(manifest.blocks, subroots, 1))
    named = manifest.groups.select(F.col("tree").alias("_group"), F.lower(F.hex("subroot")).alias("subroot"))
    blocks = blocks.join(named, F.col("tree").eqNullSafe(F.col("_group"))).drop("_group", "root")

    def numbered(leaves: DataFrame) -> DataFrame:
        key = F.coalesce(F.col("doc_id").cast("string"), F.col("leaf"))  # a row without an id is found by its values
        return leaves.withColumn("_key", key).withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("leaf")))

    now = numbered(_leaves(docs, group, columns)).select("doc_id", F.col("leaf").alias("now"), "_key", "_copy")
    rows = now.join(numbered(manifest.leaves).drop("doc_id"), ["_key", "_copy"], "left")
    unknown = -1 - F.pmod(F.xxhash64("_key"), F.lit(partitions(spark)))
    rows = rows.select("doc_id", "leaf", "now", "tree", "position", F.coalesce("block", unknown).alias("block"))
    found = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_check, _FOUND)
    known = F.when(F.col("leaf").isNotNull(), F.lit(root))
    return found.select("doc_id", "leaf", "subroot", known.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == known, F.lit(False)).alias("verified"))

