"""Connected components of a graph that no single machine holds.

Every round first runs union-find over runs of the links that each task holds, which
leaves one link per node and run, and then joins the tasks' findings by two star steps:
each node links its neighbours to the smallest of them.  The number of rounds
grows with the logarithm of the number of nodes, not with the longest chain.
Only two numbers about each round reach Spark's driver.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.sources.storage import reliable_checkpoint

#: Nodes that a task's union-find holds at once; it hands on what it has found and starts afresh beyond that.
NODES_AT_ONCE = 100_000


def _find(parents: dict, node):
    root = node
    while (above := parents[root]) != root:
        root = above
    while (above := parents[node]) != root:
        parents[node], node = root, above
    return root


def _unite(parents: dict, links) -> None:
    """Add pairs of nodes to a forest in which the smallest node of each component is its root."""
    for a, b in links:
        parents.setdefault(a, a)
        parents.setdefault(b, b)
        a, b = _find(parents, a), _find(parents, b)
        if a != b:
            parents[max(a, b)] = min(a, b)


def _contract(batches):
    """Replace a task's links by one link from each node to the smallest one that it reaches.

    A large task does so for one run of links after another, so its memory doesn't grow
    with the links; the star steps join what the runs have found, as they do for tasks.
    """
    parents, schema = {}, None

    def forest():
        found = [(node, root) for node in parents if (root := _find(parents, node)) != node]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        _unite(parents, zip(*(column.to_pylist() for column in batch.columns)))
        if len(parents) > NODES_AT_ONCE:
            yield from forest()
            parents.clear()
    yield from forest()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links``, whose first two columns are the linked nodes.

    A component is named by its smallest node.  Links with a null end, and of a
    node with itself, are left out, so a node that has no others is not returned.
    """
    a, b = links.columns[:2]
    kind = links.schema[a].dataType.simpleString()
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = links.where(links[2]).select("node", "root")
    before = None
    while True:
        forest = links.mapInArrow(_contract, f"node {kind}, root {kind}")
        both = forest.union(forest.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("near")).select(F.col("node").alias("centre"), F.least("node", "near").alias("near"))
        large = both.join(smallest, both["node"] == F.col("centre")).where("root > node").select(F.col("root").alias("node"), F.col("near").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("near")).withColumnRenamed("node", "centre")
        small = large.join(lowest, large["node"] == F.col("centre")).select(F.when(F.col("root") == F.col("near"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("near").alias("root"))
        links = reliable_checkpoint(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("root").alias("component"))
        before = state
