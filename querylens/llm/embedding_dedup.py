"""Near copies among embeddings, by small-world graphs over shards of the vectors.

Only vectors with the same label and the same number of components are compared.
Equal vectors are one node from the start.  The nodes of a label are dealt to
shards of a bounded size, and each shard gets a graph whose beam an audit has
widened until it finds what it should.  All vectors of the label, in blocks, are
then looked up in every shard.  Each pair that a graph proposes is checked by its
cosine in double precision.

A lookup returns one row per vector, with how many others it is linked to and the
smallest node that the lookup's links lead to, so a large group of near copies
never becomes a table of all its pairs.

A vector is linked with nothing if it is null, empty or zero, holds a null or
non-finite component, or has no label or id; a row without an id has no component.
Rows that share an id are one node, and links between them don't count.
"""

from __future__ import annotations

import os
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.small_world import TOGETHER, audit, build_graph, search
from querylens.operators.components import connected_components
from querylens.sources.storage import reliable_checkpoint

#: Linked are vectors whose cosine is at least this.
COSINE = 0.93
#: Vectors of a shard and of a block of lookups, on average.
SHARD_VECTORS, BLOCK_VECTORS = 8192, 2048


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is larger than any number
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a[i], b[i]`` and the smallest node that each can reach."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    lowest = np.arange(len(nodes))
    while True:
        new = lowest.copy()
        np.minimum.at(new, a, lowest[b])
        np.minimum.at(new, b, lowest[a])
        new = new[new]
        if (new == lowest).all():
            return nodes, nodes[lowest]
        lowest = new


def _index(table: pa.Table) -> pa.Table:
    """A shard's audited graph, with its nodes and how many rows each stands for."""
    table = table.sort_by("node").take(np.random.default_rng(3).permutation(len(table)))
    units = _units(table["vector"])
    graph = audit(build_graph(units.astype(np.float32)), COSINE)
    packed = pickle.dumps((graph._replace(vectors=None), units, table["node"].to_numpy(), table["n"].to_numpy()), protocol=5)
    first = table.slice(0, 1).select(["label", "width", "shard", "blocks"])
    return first.append_column("graph", pa.array([packed], pa.large_binary()).cast(pa.binary()))


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    """``node, root, linked`` of a block's vectors in one shard, and of those that they are linked to."""
    nodes, links = asked["node"].to_numpy(), np.zeros((2, 0), np.int64)
    linked = np.zeros(len(nodes), np.int64)
    if len(nodes) and len(index):
        graph, units, others, sizes = pickle.loads(index["graph"][0].as_py())
        graph, own = graph._replace(vectors=units.astype(np.float32)), _units(asked["vector"])
        for a in range(0, len(own), TOGETHER):
            row, found = search(graph, own[a : a + TOGETHER].astype(np.float32), COSINE - 1e-5)
            row = row + a
            keep = nodes[row] != others[found]
            row, found = row[keep], found[keep]
            exact = np.concatenate([np.einsum("nd,nd->n", own[row[i : i + 65536]], units[found[i : i + 65536]]) for i in range(0, len(row), 65536)] or [np.zeros(0)])
            row, found = row[exact >= COSINE], found[exact >= COSINE]
            linked += np.bincount(row, sizes[found], len(nodes)).astype(np.int64)
            links = np.stack(smallest_linked(np.r_[links[0], nodes[row]], np.r_[links[1], others[found]]))
    node = np.r_[links[0], nodes[linked > 0]]
    root = np.r_[links[1], nodes[linked > 0]]
    return pa.table({"node": node, "root": root, "linked": np.r_[np.zeros(len(links[0]), np.int64), linked[linked > 0]]})


def find_near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    A component is named by its smallest id, whose row is the one to keep.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = comparable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    nodes = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")).withColumn("width", F.size("vector"))
    nodes = reliable_checkpoint(nodes)
    sizes = nodes.groupBy("label", "width").agg(F.count("*").alias("of_label"))
    parts = {name: F.ceil(F.col("of_label") / size).cast("int") for name, size in (("shards", SHARD_VECTORS), ("blocks", BLOCK_VECTORS))}
    dealt = nodes.join(sizes.withColumns(parts), ["label", "width"])

    kind = rows.schema["label"].dataType.simpleString()
    shards = dealt.select("label", "width", "node", "vector", "n", "blocks", F.pmod(F.xxhash64("node"), "shards").cast("int").alias("shard"))
    graphs = shards.groupBy("label", "width", "shard").applyInArrow(_index, f"label {kind}, width int, shard int, blocks int, graph binary")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = dealt.select("label", "width", "node", "vector", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    key = ["label", "width", "shard", "block"]
    found = reliable_checkpoint(blocks.groupBy(*key).cogroup(graphs.groupBy(*key)).applyInArrow(_look_up, "node bigint, root bigint, linked bigint"))

    counts = found.groupBy(F.col("node").alias("_counted")).agg(F.sum("linked").alias("linked"))
    parts = connected_components(found.select("node", "root")).withColumnRenamed("node", "_placed")
    known = nodes.join(counts, F.col("node") == F.col("_counted"), "left").join(parts, F.col("node") == F.col("_placed"), "left")
    known = known.select(F.col("label").alias("_label"), F.col("vector").alias("_vector"), (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    placed = rows.withColumn("usable", usable).join(known, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, one row per vector."""
    return find_near_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
