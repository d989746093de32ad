"""Keyword pairs that occur together in the same line, ranked by line count.

Listing every pair of every query costs the square of the query length,
and the log holds queries thousands of characters long.  A pair found in
at least ``t`` lines needs both of its keywords in at least ``t`` lines
(the a-priori rule), so pairs are only formed from keywords that are that
frequent.  Counts of such pairs are exact.  If at least ``n`` distinct
pair counts reach ``t``, the ``n`` highest distinct counts and all their
ties are among them; otherwise ``t`` is lowered and the pass repeated.
Only when pairs of a single line belong to the answer are all pairs formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.ranking import top_dense
from querylens.sources.storage import reliable_checkpoint

# Start from the line frequency of about the this-many-th most frequent keyword.
START_RANK = 1000


def _pairs_from(sets: DataFrame) -> DataFrame:
    """``first, second, lines`` for each unordered pair of a sorted keyword set."""
    pairs = F.flatten(
        F.transform(
            F.col("kw"),
            lambda x, i: F.transform(
                F.slice(F.col("kw"), i + 2, F.greatest(F.size("kw") - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("first"), y.alias("second")),
            ),
        )
    )
    return sets.select(F.explode(pairs).alias("p"), "lines").select("p.first", "p.second", "lines")


def top_pairs(queries: DataFrame, n: int = 30) -> DataFrame:
    """``first, second, cnt`` of the keyword pairs with the ``n`` highest distinct line counts.

    ``queries`` has ``keywords`` (an array) and ``lines``, the number of lines
    with these keywords.  Repeats within a line count once.  ``first < second``
    by UTF-8 bytes.
    """
    # Numbered before they are filtered: the optimizer would split each line's query for a filter on the log otherwise.
    sets = queries.select(F.array_sort(F.array_distinct("keywords")).alias("kw"), "lines", F.monotonically_increasing_id().alias("query"))
    sets = reliable_checkpoint(sets.where(F.size("kw") > 1))
    single = sets.select("query", "lines", F.explode("kw").alias("keyword"))
    frequency = reliable_checkpoint(single.groupBy("keyword").agg(F.sum("lines").alias("of_keyword")))
    start = frequency.orderBy(F.col("of_keyword").desc()).limit(START_RANK).agg(F.min("of_keyword")).first()[0]
    threshold = max(1, int(start or 1))
    while True:
        chosen = sets
        if threshold > 1:
            frequent = frequency.where(F.col("of_keyword") >= threshold)
            chosen = single.join(frequent, "keyword", "left_semi").groupBy("query", "lines").agg(F.array_sort(F.collect_list("keyword")).alias("kw"))
        counts = _pairs_from(chosen).groupBy("first", "second").agg(F.sum("lines").alias("cnt"))
        counts = reliable_checkpoint(counts.where(F.col("cnt") >= threshold))
        if threshold == 1 or counts.select("cnt").distinct().limit(n).count() >= n:
            return top_dense(counts, n, rank=None, materialized=True).select("first", "second", "cnt")
        threshold = max(2, threshold // 4) if threshold > 2 else 1
