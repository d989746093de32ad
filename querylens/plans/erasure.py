"""Erasing users from the record table and its quarantine.

An erasure reads the existing tables and writes a replacement for every partition that
holds lines of the users, and for no other::

    <output>/records/event_date=<date>   what is left of a date with erased records
    <output>/quarantine/reason=<reason>  what is left of a reason with erased lines
    <output>/removed                     rows removed from each partition, with its folder

This library deletes only what it has just made, so the last step is the caller's: drop
the old folders that ``removed`` names and move the new ones into their place.  Until
then the users' lines still exist in the old folders, while ``remaining_records`` already
reads the table without them.  A partition of which nothing is left has no replacement.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.fields import field, tab_fields
from querylens.operators.records import RECORD_COLUMNS
from querylens.operators.ranking import materialize
from querylens.sources.record_table import QUARANTINE_PARTITION, QUARANTINE_SCHEMA, RECORD_SCHEMA
from querylens.sources.storage import commit_folder, discard_staged, path_exists, staging_path

REMOVED_SCHEMA = "kind string, partition string, removed bigint, folder string"


def most_active_user(records: DataFrame) -> list[str]:
    """The user with the most records, among equals the smallest id; none of an empty table."""
    per_user = records.groupBy("user_id").agg(F.count("*").alias("n"))
    return [r["user_id"] for r in per_user.orderBy(F.desc("n"), "user_id").limit(1).collect()]


def _replace_partitions(rows: DataFrame, users: DataFrame, kind: str, by: str, path: str, staged: str) -> DataFrame:
    """Write what is left of the partitions that hold rows of ``users``; return how many rows each one loses."""
    partition = F.concat(F.lit(f"{by}="), F.col(by).cast("string"))
    lost = materialize(rows.join(users, "user_id", "left_semi").groupBy(by).agg(F.count("*").alias("removed")))
    touched = [r[by] for r in lost.select(by).collect()]  # one value a partition
    if touched:
        left = rows.where(F.col(by).isin(touched)).join(users, "user_id", "left_anti")
        left.select(*[c for c in rows.columns if kind == "records" or c != "user_id"]).write.partitionBy(by).parquet(f"{staged}/{kind}")
    folder = F.concat(F.lit(f"{path.rstrip('/')}/"), partition)
    return lost.select(F.lit(kind).alias("kind"), partition.alias("partition"), "removed", folder.alias("folder"))


def erase_users(spark: SparkSession, users: Iterable[str], records: str, quarantine: str, output: str) -> DataFrame:
    """Prepare the removal of all lines of ``users`` (exact ids); return ``kind, partition, removed, folder``.

    ``records`` and ``quarantine`` are the tables that ``ingest_lines`` keeps.  Ids
    without lines change nothing.  ``output`` must not exist; it appears with one
    rename, so a stopped run leaves no half erasure.
    """
    if path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")
    ids = F.broadcast(spark.createDataFrame([(u,) for u in set(users)], "user_id string"))  # the caller's list, so the tables stay in place
    good = spark.read.schema(RECORD_SCHEMA).parquet(records)
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).withColumn("user_id", field(tab_fields(F.col("line")), 2))
    staged = staging_path(output)
    try:
        removed = _replace_partitions(good, ids, "records", "event_date", records, staged).union(
            _replace_partitions(bad, ids, "quarantine", QUARANTINE_PARTITION, quarantine, staged)
        )
        removed.write.parquet(f"{staged}/removed")
        commit_folder(spark, staged, output)
    except Exception:
        discard_staged(spark, staged)
        raise
    return spark.read.schema(REMOVED_SCHEMA).parquet(f"{output}/removed")


def _remaining(spark: SparkSession, kind: str, by: str, schema: str, path: str, output: str) -> DataFrame:
    removed = spark.read.schema(REMOVED_SCHEMA).parquet(f"{output}/removed").where(F.col("kind") == kind)
    touched = [r["partition"].partition("=")[2] for r in removed.select("partition").collect()]  # one value a partition
    old = spark.read.schema(schema).parquet(path)
    kept = old.where(~F.col(by).isin([F.lit(t).cast(old.schema[by].dataType) for t in touched])) if touched else old
    replaced = f"{output.rstrip('/')}/{kind}"
    return kept.unionByName(spark.read.schema(schema).parquet(replaced)) if path_exists(spark, replaced) else kept


def remaining_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """The record table after the erasure in ``output``: untouched dates from the table, the others from their replacements."""
    return _remaining(spark, "records", "event_date", RECORD_SCHEMA, records, output).select(*RECORD_COLUMNS)


def remaining_quarantine(spark: SparkSession, quarantine: str, output: str) -> DataFrame:
    """The quarantine after the erasure in ``output``."""
    return _remaining(spark, "quarantine", QUARANTINE_PARTITION, QUARANTINE_SCHEMA, quarantine, output)
