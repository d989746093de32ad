"""Examination bias of result positions, and URL attractiveness corrected for it.

The log records clicks only, never the results a user saw without clicking.

**Bias.**  When a query leads to the same URL at several positions, its appeal is
the same at each, so its clicks differ only by how often users look there
(taking it that the URL was shown equally often at these positions).  For every
two positions, the clicks of all such (query, URL) pairs are compared, and one
bias per position is fitted to all comparisons.  A pair is only seen at a
position once it was clicked there, which would make rarely examined positions
look better; counting single clicks as none cancels this exactly for
Poisson-distributed clicks (Plackett's estimator for counts without zeros).
Few users get beyond the first hundred results, so positions there share their bias
with neighbours, in groups twice as wide each time: 101 to 200, 201 to 400 and so on.

**Attractiveness.**  Each click counts ``1 / bias`` of its position, and a URL's
attractiveness is its weighted clicks per search of the queries that led to it:
the clicks a search would bring had the URL always stood at the top.  It doesn't
grow with how often these queries are searched.  It is a rate, which can exceed 1
where clicks are few.  A search has at most one click of each order, so a
query's searches are its clicks of the most frequent order.  Clicks without a
query text belong to no known search; they only count as clicks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.numbers import positive_int
from querylens.operators.counting import count_by
from querylens.operators.lines import is_wellformed
from querylens.operators.ranking import materialize
from querylens.plans.core import parsed_lines


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """``query, url, result_rank, click_order, clicks`` of well-formed lines with valid positions, materialized.

    An empty query is null.
    """
    lines = parsed_lines(spark, folder, "n_fields", "query", "url", "rank_text", "click_text")
    good = lines.where(is_wellformed(F.col("n_fields"), F.col("url"))).select(
        F.when(F.col("query") != "", F.col("query")).alias("query"),
        "url",
        positive_int(F.col("rank_text")).alias("result_rank"),
        positive_int(F.col("click_text")).alias("click_order"),
    )
    per_cell = good.where(F.col("result_rank").isNotNull() & F.col("click_order").isNotNull())
    return materialize(count_by(per_cell, "query", "url", "result_rank", "click_order", name="clicks"))


EXACT_POSITIONS = 100


def bias_group(rank: Column) -> Column:
    """The first of the positions that share their bias with ``rank``; there are at most 125 groups."""
    doublings = F.length(F.bin(F.floor((rank - 1) / EXACT_POSITIONS))) - 1
    first = (F.lit(EXACT_POSITIONS) * F.pow(F.lit(2), doublings) + 1).cast("int")
    return F.when(rank <= EXACT_POSITIONS, rank).otherwise(first)


def compared_positions(click_cells: DataFrame) -> DataFrame:
    """``result_rank, other_rank, repeated``: clicks at one position of the pairs also clicked at the other."""
    cells = click_cells.where("query IS NOT NULL").groupBy("query", "url", "result_rank").agg(F.sum("clicks").alias("n"))
    repeated = F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)).alias("repeated")
    places = cells.groupBy("query", "url").agg(F.collect_list(F.struct("result_rank", repeated)).alias("places"))
    ones = places.where(F.size("places") > 1).select("places", F.explode("places").alias("one"))
    both = ones.select("one", F.explode("places.result_rank").alias("other_rank"))
    return (
        both.where(F.col("one.result_rank") != F.col("other_rank"))
        .groupBy(F.col("one.result_rank").alias("result_rank"), "other_rank")
        .agg(F.sum("one.repeated").alias("repeated"))
    )


def fit_bias(wins: np.ndarray) -> np.ndarray:
    """Bias per position, the first one's being 1, from ``wins[i, j]``: clicks at i of pairs also clicked at j.

    The Bradley-Terry model, fitted by minorization-maximization.  Neighbouring
    positions get one more click each way, so that a position without
    comparisons takes its neighbour's bias.
    """
    n = len(wins)
    wins = wins + np.eye(n, k=1) + np.eye(n, k=-1)
    both, bias = wins + wins.T, np.ones(n)
    for _ in range(20_000 if n > 1 else 0):
        new = wins.sum(axis=1) / (both / (bias[:, None] + bias)).sum(axis=1)
        new /= new[0]
        done = np.allclose(new, bias, rtol=1e-11, atol=0)
        bias = new
        if done:
            break
    return bias


def position_bias(click_cells: DataFrame) -> DataFrame:
    """``result_rank, bias`` for every clicked position.

    Only the comparisons between groups of positions reach the driver, at most
    125 times 125 numbers, also if the log holds absurd positions.
    """
    grouped = click_cells.withColumn("result_rank", bias_group(F.col("result_rank")))
    groups = sorted(r["result_rank"] for r in grouped.select("result_rank").distinct().collect())
    at = {first: i for i, first in enumerate(groups)}
    wins = np.zeros((len(groups), len(groups)))
    for r in compared_positions(grouped).collect():
        wins[at[r["result_rank"]], at[r["other_rank"]]] = r["repeated"]
    found = click_cells.sparkSession.createDataFrame(list(zip(groups, fit_bias(wins).tolist())), "first int, bias double")
    ranks = click_cells.select("result_rank").distinct()
    return ranks.join(F.broadcast(found), bias_group(F.col("result_rank")) == F.col("first")).drop("first")


def url_attractiveness(click_cells: DataFrame, bias: DataFrame) -> DataFrame:
    """``url, clicks, searches, weighted_clicks, attractiveness``; the last three are null without a known query."""
    per_order = click_cells.where("query IS NOT NULL").groupBy("query", "click_order").agg(F.sum("clicks").alias("n"))
    searches = per_order.groupBy("query").agg(F.max("n").alias("searches"))
    weight = F.when(F.col("query").isNotNull(), F.col("clicks") / F.col("bias"))
    per_pair = click_cells.join(bias, "result_rank").groupBy("query", "url").agg(
        F.sum("clicks").alias("clicks"), F.sum(weight).alias("weighted_clicks")
    )
    per_url = per_pair.join(searches, "query", "left").groupBy("url").agg(
        *[F.sum(c).alias(c) for c in ("clicks", "searches", "weighted_clicks")]
    )
    return per_url.withColumn("attractiveness", F.col("weighted_clicks") / F.col("searches"))


def click_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row per URL and one per result position.

    URL rows have ``url, clicks, searches, weighted_clicks, attractiveness``,
    position rows ``result_rank, clicks, bias``; the other columns are null.
    """
    cells = clicks(spark, folder)
    bias = materialize(position_bias(cells))
    per_rank = cells.groupBy("result_rank").agg(F.sum("clicks").alias("clicks"))
    positions = per_rank.join(bias, "result_rank")
    both = url_attractiveness(cells, bias).unionByName(positions, allowMissingColumns=True)
    return both.select("url", "result_rank", "clicks", "searches", "weighted_clicks", "attractiveness", "bias")
