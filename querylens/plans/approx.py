"""Approximate answers: distinct counts, quantiles, heavy hitters and sampling.

Sketches are mergeable: distinct users are sketched once per event date
and the overall figure is the union of those sketches, so the log is
aggregated once and no task ever holds a set of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.operators.counting import count_by, keyword_occurrences
from querylens.operators.heavy_hitters import frequent_values
from querylens.operators.lines import is_wellformed, log_columns
from querylens.operators.ranking import materialize, top_dense
from querylens.plans.core import URL_TOP_N, parsed_lines, search_log

# HyperLogLog sketch size: 2^14 registers, a relative standard error of about 0.8%.
HLL_LG_K = 14

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty users per event date, and overall (``event_date`` null)."""
    lines = log_columns(search_log(spark, folder), "event_date", "user_id").where(  # copies of a line can't change a distinct count
        F.col("event_date").isNotNull() & (F.col("user_id") != "")
    )
    per_day = materialize(lines.groupBy("event_date").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch")))
    days = per_day.select("event_date", F.hll_sketch_estimate("sketch").alias("users"))
    overall = per_day.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("date").alias("event_date"), F.hll_sketch_estimate("sketch").alias("users")
    )
    return days.unionByName(overall)


def approx_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct keywords in the log."""
    occ = keyword_occurrences(log_columns(search_log(spark, folder), "query"), keep=())
    return occ.agg(F.hll_sketch_estimate(F.hll_sketch_agg("keyword", HLL_LG_K)).alias("keywords"))


def approx_query_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Query length in characters at the quartiles and the 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded summary per task; the rank error
    is at most ``1 / accuracy`` of the number of lines.
    """
    lines = parsed_lines(spark, folder, "n_fields", "query").where(F.col("n_fields") >= 3)
    lengths = lines.select(F.char_length("query").cast("bigint").alias("length"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    summary = lengths.agg(F.percentile_approx("length", probs, accuracy).alias("q"))
    pairs = summary.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("v"))).alias("z"))
    return pairs.select(F.col("z.p").cast("double").alias("p"), F.col("z.v").cast("bigint").alias("length_at_p"))


def approx_heavy_keywords(spark: SparkSession, folder: str, share_at_least: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Keywords making up at least ``share_at_least`` of all keyword occurrences: ``keyword, est_cnt``.

    Estimates are at most ``error`` of all occurrences too high and never too low.  No
    table of all keywords is made: each task keeps a summary of bounded size.
    """
    occurrences = keyword_occurrences(parsed_lines(spark, folder, "query"), keep=())
    return frequent_values(occurrences, "keyword", share_at_least, error)


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str = "line_id") -> DataFrame:
    """A Bernoulli sample: each row kept with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, not on how the data
    is partitioned, so the same seed draws the same sample on any cluster.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale))
    return df.where(draw < F.lit(int(round(fraction * scale))))


def sampled_url_shares(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42, n: int = URL_TOP_N
) -> DataFrame:
    """Top URL shares estimated from a ``fraction`` sample of well-formed lines, ties kept."""
    lines = parsed_lines(spark, folder, "n_fields", "url").where(is_wellformed(F.col("n_fields"), F.col("url")))
    sample = hash_sample(lines, fraction, seed)
    counts = materialize(count_by(sample, "url"))
    size = counts.agg(F.sum("cnt").alias("n"))
    shares = counts.crossJoin(F.broadcast(size)).select(
        "url", (F.col("cnt").cast("double") / F.col("n").cast("double")).alias("share_est")
    )
    return top_dense(shares, n, value="share_est", rank=None, materialized=True).select("url", "share_est")

