"""Topic clusters of queries from their keywords and clicked URLs.

Each exact query text is described by a set of features: its keywords and
the URLs clicked from it.  Queries whose feature sets overlap strongly
belong to one topic.  Comparing every pair of queries is out of the
question, so similar queries are found with MinHash locality-sensitive
hashing: ``bands * rows`` seeded hashes of each feature, the minimum per
query and seed (one aggregation, combined before the shuffle), and for
each band a bucket key made of its ``rows`` minima.  Two queries land in
the same bucket of a band with probability ``J ** rows`` for Jaccard
similarity ``J``, so near-duplicates share a bucket almost surely and
unrelated queries almost never.  Queries sharing any bucket are linked,
and a topic is a connected component of those links; each bucket links its
queries to one of them, so no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.keywords import keywords
from querylens.operators.components import connected_components
from querylens.operators.lines import is_wellformed, log_columns
from querylens.operators.ranking import materialize
from querylens.plans.core import search_log

BANDS = 8
ROWS = 4


def _occurring_features(spark: SparkSession, folder: str) -> DataFrame:
    """``query, feature`` with repeats, all rows of a query in one partition.

    Redelivered lines add nothing to a set of features, so they go together with other
    repeats of a query and URL.
    """
    lines = log_columns(search_log(spark, folder), "n_fields", "query", "url").where(
        is_wellformed(F.col("n_fields"), F.col("url")) & (F.col("query") != "")
    )
    pairs = lines.select("query", "url").distinct().repartition("query")
    words = F.transform(keywords(F.col("query")), lambda w: F.concat(F.lit("k:"), w))
    return pairs.select("query", F.explode(F.concat(words, F.array(F.concat(F.lit("u:"), F.col("url"))))).alias("feature"))


def query_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``query, feature`` pairs: keywords (``k:``) and clicked URLs (``u:``) of non-empty queries."""
    return _occurring_features(spark, folder).distinct()


def signatures(features: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``query, buckets``: one bucket key per band, the band's number and its minima."""
    minima = features.groupBy("query").agg(
        *[F.min(F.xxhash64(F.col("feature"), F.lit(seed))).alias(f"h{seed}") for seed in range(bands * rows)]
    )
    keys = [
        F.struct(F.lit(band).alias("band"), *[F.col(f"h{band * rows + r}").alias(f"m{r}") for r in range(rows)])
        for band in range(bands)
    ]
    return minima.select("query", F.array(*keys).alias("buckets"))


def band_buckets(features: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``query, bucket``: one bucket key per band from the query's MinHash signature."""
    return signatures(features, bands, rows).select("query", F.explode("buckets").alias("bucket"))


def query_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``query, topic``: each query with the smallest query text (UTF-8 bytes) of its topic.

    Queries are linked by number, so their texts move only at the start and at the end.
    """
    queries = materialize(signatures(_occurring_features(spark, folder)).withColumn("id", F.monotonically_increasing_id()))
    buckets = queries.select("id", F.explode("buckets").alias("bucket"))
    smallest = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    links = materialize(buckets.join(smallest, "bucket").where("id != centre").select("id", "centre").distinct())
    found = connected_components(links).withColumnRenamed("node", "id")
    placed = materialize(queries.select("id", "query").join(found, "id", "left").select("query", F.coalesce("component", "id").alias("component")))
    names = placed.groupBy("component").agg(F.min("query").alias("topic"))
    return placed.join(names, "component").select("query", "topic")
