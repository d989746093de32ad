"""Frequent values in bounded memory, by summaries that can be merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.sources.storage import reliable_checkpoint


def _reduce(counts: pa.Table, size: int) -> tuple[pa.Table, int]:
    """At most ``size`` counters: all are lowered by the highest count that has no room."""
    if len(counts) <= size:
        return counts, 0
    n = counts["n"].to_numpy()
    cut = int(np.partition(n, len(n) - size - 1)[len(n) - size - 1])
    kept = counts.filter(pa.array(n > cut))
    return kept.set_column(1, "n", pc.subtract(kept["n"], cut)), cut


def frequent_values(rows: DataFrame, column: str, at_least: float, error: float) -> DataFrame:
    """Values that make up at least the share ``at_least`` of all rows: ``<column>, est_cnt``.

    Every such value is returned, and none whose share is below ``at_least - error``.  An
    estimate is never too low, and too high by at most ``error`` of all rows.  Each task
    keeps ``1 / error`` counters (a Misra-Gries summary).  When a new value finds no room,
    all counters are lowered together, so each lowering stands for at least that many rows
    of each of ``1 / error`` values, and can't happen too often.  Counts and lowerings of
    all tasks simply add up.  Null values count as rows, but are never returned.
    """
    size = int(np.ceil(1 / error))
    kind = rows.schema[column].dataType.simpleString()

    def summarise(batches):
        counts, lowered, total = None, 0, 0
        for batch in batches:
            total += len(batch)
            found = batch.column(0).drop_null().value_counts()
            new = pa.table([found.field(0), found.field(1)], ["value", "n"])
            merged = new if counts is None else pa.concat_tables([counts, new]).group_by("value").aggregate([("n", "sum")]).rename_columns(["value", "n"])
            counts, cut = _reduce(merged, size)
            lowered += cut
        if total:
            yield from counts.combine_chunks().to_batches()
            nothing = pa.nulls(1, counts.schema.field("value").type)
            for n in (total, -lowered):  # two rows without a value: how many rows there were, and the lowering as a negative number
                yield pa.RecordBatch.from_arrays([nothing, pa.array([n], pa.int64())], ["value", "n"])

    summary = reliable_checkpoint(rows.select(column).mapInArrow(summarise, f"value {kind}, n bigint"))
    of_all = summary.where("value IS NULL").agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.least("n", F.lit(0)))).first()
    total, lowered = of_all[0] or 0, -(of_all[1] or 0)
    counts = summary.where("value IS NOT NULL").groupBy(F.col("value").alias(column)).agg((F.sum("n") + F.lit(lowered)).cast("bigint").alias("est_cnt"))
    return counts.where(F.col("est_cnt") >= F.lit(at_least) * F.lit(total))
