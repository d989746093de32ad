"""A table that completes the beginning of a text with the most frequent whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.operators.ranking import with_position
from querylens.sources.storage import reliable_checkpoint


def completions(counts: DataFrame, n: int = 10) -> DataFrame:
    """For every beginning of a text in ``counts`` (``suggestion, cnt``) its ``n`` most frequent texts.

    Returns ``prefix, suggestion, cnt, rnk``; of equally frequent texts the smaller one
    comes first.  While the best are chosen, a text is a number, its place in that order,
    and a beginning is a hash, so even a very long text makes only small rows.  Every task
    cuts each beginning to its own best ``n`` before the shuffle; otherwise a beginning of
    one character would send a large part of all texts to one task.
    """
    ranked = reliable_checkpoint(with_position(counts.select("suggestion", "cnt"), [F.desc("cnt"), F.col("suggestion")], "place"))
    text = F.col("suggestion")
    keys = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.struct(i.alias("length"), F.xxhash64(F.substr(text, F.lit(1), i)).alias("a"), F.xxhash64(F.lit("again"), F.substr(text, F.lit(1), i)).alias("b")))
    starts = ranked.select("place", F.explode(keys).alias("start"))
    best = starts.withColumn("rnk", F.row_number().over(Window.partitionBy("start").orderBy("place"))).where(F.col("rnk") <= n)
    named = best.select("place", "start.length", "rnk").join(ranked, "place")
    return named.select(F.substr(text, F.lit(1), F.col("length")).alias("prefix"), "suggestion", "cnt", "rnk")
