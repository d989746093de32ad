"""Top-N with ties kept, and global positions in a sort order.

"Top N" means the rows whose value is among the N highest *distinct*
values, every tie kept: a dense rank, not a row limit.  The result can be
as large as the input when all values are equal, so the ranking is never
done by sending the rows to one task.  Instead the distinct values are
ranked (there are few of them: T occurrences make fewer than sqrt(2T)
distinct counts), and the rows are joined back to the kept values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.sources.storage import reliable_checkpoint


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used where one intermediate result feeds several branches of a plan.
    Spark can reuse a shuffle between branches only when the optimizer
    leaves both branches identical, and pushed-down filters or joins
    often make them differ, so each branch would scan and shuffle the log
    again.  A checkpoint is written once, survives the loss of executors
    and cuts the lineage; callers materialize the narrowest aggregate
    that all branches need.
    """
    return reliable_checkpoint(df)


def top_dense(
    df: DataFrame,
    n: int,
    value: str = "cnt",
    by: Sequence[str] = (),
    rank: str | None = "rnk",
    materialized: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``value`` is among the ``n`` highest distinct values.

    With ``by``, the ranking is done within each group.  ``rank`` names a
    bigint column holding the dense rank (1 for the highest); ``None``
    leaves it out.

    Plan: distinct (group, value) pairs, a dense rank over those pairs
    (Spark cuts each partition to its own top ``n`` before the exchange
    when ``n`` is small), then a join of the rows back to the kept pairs.
    Adaptive execution broadcasts the kept table when its measured size
    allows and otherwise splits skewed join partitions.
    ``df`` is read twice, so it is materialized first unless the caller
    says it already is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if not materialized:
        df = materialize(df)
    by = list(by)
    rank_col = rank or "_rnk"
    levels = df.select(*by, value).where(F.col(value).isNotNull()).distinct()
    order = Window.orderBy(F.col(value).desc())
    window = Window.partitionBy(*by).orderBy(F.col(value).desc()) if by else order
    kept = levels.withColumn(rank_col, F.dense_rank().over(window).cast("bigint")).where(F.col(rank_col) <= n)
    out = df.join(kept, on=[*by, value], how="inner")
    return out if rank else out.drop(rank_col)


def with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    The order must be total (end with a unique key) so positions are
    reproducible.  The rows are range-partitioned and sorted across all
    tasks, tagged with a per-partition sequence id and checkpointed, and
    each partition's offset comes from a small table of partition sizes.
    No task ever holds more than its own range.
    """
    tagged = df.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col("_seq"), 33)
    local = F.col("_seq").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(pos, (F.col("_offset") + local + 1).cast("bigint")).drop("_part", "_offset", "_seq")
