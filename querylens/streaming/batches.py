"""What the micro-batches of a stream leave behind, each written exactly once.

Everything lies in folders named ``batch_id=<n>`` that appear with one rename.  A batch
that is run again after a failure finds its folder and writes nothing.

Running counts have two such sets of folders::

    <root>/increments/batch_id=<n>   the counts of batch n alone
    <root>/snapshots/batch_id=<n>    the counts of all batches up to n

A snapshot takes the place of all increments up to its batch, so the current counts
never need more than one snapshot and the few increments after it, however long the
stream has been running.  Older folders aren't read any more and can be archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.sources.storage import commit_folder, folder_names, path_exists, staging_path

SNAPSHOT_EVERY = 10


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet at ``path`` unless an earlier attempt already committed it."""
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    staged = staging_path(path)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staged)
    commit_folder(spark, staged, path)


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches with a folder below ``root``, in order."""
    prefix = "batch_id="
    return sorted(int(name.removeprefix(prefix)) for name in folder_names(spark, root) if name.startswith(prefix))


def latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What the newest batch wrote below ``root``; no rows before the first one."""
    newest = batch_ids(spark, root)[-1:]
    return _read(spark, [f"{root}/batch_id={n}" for n in newest], schema)


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _newest_parts(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """The newest snapshot, if any, and the increments that it lacks."""
    snapshot = batch_ids(spark, f"{root}/snapshots")[-1:]
    return snapshot, [n for n in batch_ids(spark, f"{root}/increments") if not snapshot or n > snapshot[0]]


def current_counts(spark: SparkSession, root: str, keys: str) -> DataFrame:
    """The counts of all batches so far: the ``keys`` (columns with types, as in ``"url string"``) and ``cnt``."""
    snapshot, increments = _newest_parts(spark, root)
    paths = [f"{root}/snapshots/batch_id={n}" for n in snapshot] + [f"{root}/increments/batch_id={n}" for n in increments]
    counts = _read(spark, paths, f"{keys}, cnt bigint")
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def add_counts(counts: DataFrame, root: str, batch_id: int, keys: str, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add the counts of one batch, and take a snapshot once ``snapshot_every`` increments have gathered."""
    spark = counts.sparkSession
    write_once(counts, f"{root}/increments/batch_id={batch_id}")
    _, increments = _newest_parts(spark, root)
    if len(increments) >= snapshot_every:
        write_once(current_counts(spark, root, keys), f"{root}/snapshots/batch_id={increments[-1]}")
