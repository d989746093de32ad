"""Graph algorithms as repeated joins and aggregations.

A short driver loop runs over iterations, never over data: each round is one
distributed join-and-aggregate, and the state between rounds is checkpointed to
the shared folder so the lineage stays short and a lost executor only costs the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.components import connected_components
from querylens.sources.storage import reliable_checkpoint


def bipartite_components(edges: DataFrame, left: str = "query", right: str = "url") -> DataFrame:
    """Connected components of a bipartite graph, labelled by their smallest ``left`` value.

    ``edges`` holds ``(left, right)`` pairs; two left nodes are linked when they
    share a right node.  Each right node links all its left nodes to the smallest
    of them, which keeps one link per edge however many nodes share it.  Returns
    ``left, component``.
    """
    edges = reliable_checkpoint(edges.select(left, right).distinct())
    smallest = edges.groupBy(right).agg(F.min(left).alias("centre"))
    found = connected_components(edges.join(smallest, right).select(left, "centre")).withColumnRenamed("node", left)
    nodes = edges.select(left).distinct()
    return nodes.join(found, left, "left").select(left, F.coalesce("component", left).alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, src: str = "src", dst: str = "dst") -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, weight``; returns ``node, rank`` (ranks sum to 1).

    A random surfer follows an out-edge with probability ``damping``
    (choosing edges in proportion to their weight) and otherwise jumps to
    a node chosen uniformly; from a node without out-edges it always jumps.
    Rounds repeat until the ranks move by less than ``tolerance`` in total.
    """
    edges = reliable_checkpoint(edges.select(src, dst, F.col("weight").cast("double").alias("weight")))
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    nodes = reliable_checkpoint(nodes)
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy(src).agg(F.sum("weight").alias("out_weight"))
    links = reliable_checkpoint(
        edges.join(out_weight, src).select(src, dst, (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    ranks = reliable_checkpoint(nodes.withColumn("rank", F.lit(1.0 / n)))
    while True:
        flow = links.join(ranks.withColumnRenamed("node", src), src).groupBy(dst).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        dangling = ranks.join(out_weight.withColumnRenamed(src, "node"), "node", "left_anti").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling")
        )
        nxt = (
            ranks.join(flow.withColumnRenamed(dst, "node"), "node", "left")
            .crossJoin(F.broadcast(dangling))
            .select(
                "node",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.col("dangling") / F.lit(n))
                ).alias("rank"),
                F.col("rank").alias("_old"),
            )
        )
        nxt = reliable_checkpoint(nxt)
        moved = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = nxt.select("node", "rank")
        if moved is None or moved < tolerance:
            return ranks
