"""Graph views of the log: queries linked through the URLs they lead to,
and URLs linked by users moving from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.operators.counting import count_by
from querylens.operators.graph import bipartite_components, pagerank
from querylens.operators.lines import is_wellformed, log_columns
from querylens.operators.sessions import session_steps
from querylens.plans.core import parsed_lines, search_log


def query_url_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of queries linked by clicks on the same exact URL.

    Nodes are exact non-empty query texts of well-formed lines; each query
    is labelled with the smallest query text (UTF-8 bytes) of its group.
    """
    lines = parsed_lines(spark, folder, "n_fields", "query", "url")
    edges = lines.where(is_wellformed(F.col("n_fields"), F.col("url")) & (F.col("query") != "")).select("query", "url")
    return bipartite_components(edges, "query", "url")


def navigation_edges(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """``src, dst, weight``: how often a user visited ``dst`` right after ``src`` within a session."""
    rows = log_columns(search_log(spark, folder), "event_time", "n_fields", "user_id", "url")
    visits = rows.where(
        F.col("event_time").isNotNull()
        & (F.col("user_id") != "")
        & is_wellformed(F.col("n_fields"), F.col("url"))
    )
    return count_by(session_steps(visits, "url", gap_seconds=gap_minutes * 60), "src", "dst", name="weight")


def url_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """URLs ranked by PageRank on the user navigation graph: ``url, rank`` (ranks sum to 1)."""
    ranks = pagerank(navigation_edges(spark, folder), damping=damping)
    return ranks.select(F.col("node").alias("url"), "rank")
