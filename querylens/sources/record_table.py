"""The typed record table: Parquet, partitioned by event date.

Records are only ever added, keyed by ``line_id``: appending a batch
first removes the line_ids the table already holds, so replaying a batch,
or applying batches in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from querylens.operators.records import RECORD_COLUMNS
from querylens.sources.storage import path_exists, reliable_checkpoint

RECORD_SCHEMA = (
    "line_id bigint, event_time timestamp, user_id string, query string, result_rank int, "
    "click_order int, url string, file_name string, event_date date"
)
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line string, reason string"
QUARANTINE_PARTITION = "reason"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The record table's rows (``event_date`` comes from the partition folders)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, schema: str, partition_by: str) -> int:
    """Append the rows whose ``line_id`` the table at ``path`` lacks; return how many were added.

    ``rows`` should be a stored table, as it is read more than once; equal rows are
    copies, of which one is added.  Existing rows are never rewritten or removed.  The
    table is partitioned, so a batch with nothing new adds no data file.

    Rows move once: ordered by partition and ``line_id``, copies meet and each task
    writes to few partitions.  Which lines the table already has is found out on their
    ids alone, and stored, so that few such lines don't make the others move again.
    """
    if path_exists(spark, path):
        existing = spark.read.schema(schema).parquet(path).select("line_id")
        known = reliable_checkpoint(existing.join(rows.select("line_id"), "line_id", "left_semi"))
        rows = rows.join(known, "line_id", "left_anti")
    written = Observation("appended_rows")
    rows = rows.repartitionByRange(partition_by, "line_id").distinct()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(partition_by).parquet(path)
    return int(written.get["rows"])


def overwrite_partition(records: DataFrame, path: str) -> None:
    """Replace the event-date partitions present in ``records``, leaving every other partition's files as they are."""
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def partition_files(spark: SparkSession, path: str) -> dict[str, list[tuple[str, int, int]]]:
    """``{partition folder: [(file name, length, modification time), ...]}`` of a table."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing: dict[str, list[tuple[str, int, int]]] = {}
    for status in fs.listStatus(root):
        if status.isDirectory():
            files = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(status.getPath())]
            listing[status.getPath().getName()] = sorted(files)
    return listing


def record_count(spark: SparkSession, path: str) -> int:
    return spark.read.schema(RECORD_SCHEMA).parquet(path).count() if path_exists(spark, path) else 0

