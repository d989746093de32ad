"""Plain-text folders: logs, count tables and reports.

Text is read and written with Spark's text source, never the CSV one:
the CSV reader would treat a leading quote in a search query as the start
of a quoted field, turn empty fields into nulls, and the CSV writer would
quote and trim keys.  Lines are written exactly as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.fields import TAB, field, tab_fields
from querylens.functions.numbers import parse_long_strict
from querylens.sources.log_table import clean_line, hidden_file
from querylens.sources.storage import commit_folder, discard_staged, staging_path


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, as column ``line``.

    Files and folders whose names start with ``.`` or ``_`` are skipped,
    as in any Hadoop directory listing; LF, CR and CRLF all end a line;
    ``.gz`` files are decompressed; invalid UTF-8 becomes U+FFFD.
    Nested date folders are read too (``recursiveFileLookup``).
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    visible = raw.where(~hidden_file(F.col("_metadata.file_name")))  # Spark itself reads names like _x=1.log
    return visible.select(clean_line(F.col("value")).alias("line"))


def write_text_lines(df: DataFrame, path: str) -> None:
    """Write the single string column of ``df`` as text lines under a new folder.

    Part files are numbered in partition order, so a sorted ``df`` reads
    back in order when its parts are read by name.  The write fails,
    touching nothing, when ``path`` exists.
    """
    (df.select(F.col(df.columns[0]).alias("value")).write.mode("errorifexists").option("compression", "none").text(path))


def write_text_lines_atomically(df: DataFrame, path: str) -> None:
    """Like ``write_text_lines``, but ``path`` appears only once complete.

    The lines are written to a hidden staging folder beside ``path`` and
    committed with one rename.  A run stopped part-way leaves ``path``
    absent, so a rerun starts from scratch; readers never see partial
    output because the staging folder's name starts with ``.``.  A write
    that fails takes its staging folder with it.
    """
    spark = df.sparkSession
    staged = staging_path(path)
    try:
        write_text_lines(df, staged)
        commit_folder(spark, staged, path)
    except Exception:
        discard_staged(spark, staged)
        raise


def count_line(cnt: str, key: str) -> F.Column:
    """``cnt TAB key`` text of a count row."""
    return F.concat(F.col(cnt).cast("string"), F.lit(TAB), F.col(key))


def write_count_table(counts: DataFrame, path: str, key: str, cnt: str = "cnt") -> None:
    """Write a count table as ``cnt TAB key`` lines ordered by key bytes.

    The rows are range-partitioned by key across all tasks (no single
    writer), so the table is several part files whose name order is key
    order.  The folder is committed atomically.
    """
    lines = counts.orderBy(F.col(key)).select(count_line(cnt, key).alias("line"))
    write_text_lines_atomically(lines, path)


def parsed_count_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_fields``, ``count_text``, ``cnt`` and ``key`` to count-table lines.

    A line is split on tab with trailing empty fields dropped; field 1 is
    the count, field 2 the key, further fields are ignored.  ``cnt`` is
    null unless field 1 is an optional sign and digits within 64 bits.
    """
    fields = tab_fields(F.col(line))
    return (
        lines.withColumn("_f", fields)
        .withColumn("n_fields", F.size("_f").cast("bigint"))
        .withColumn("count_text", field(F.col("_f"), 1))
        .withColumn("cnt", parse_long_strict(field(F.col("_f"), 1)))
        .withColumn("key", field(F.col("_f"), 2))
        .drop("_f")
    )


def valid_count_line() -> F.Column:
    """True for a count line a ranking job accepts."""
    return (F.col("n_fields") >= 2) & F.col("cnt").isNotNull()


def require_valid_counts(parsed: DataFrame, label: str = "line") -> DataFrame:
    """Fail the query on the first count line that is not valid.

    The check sits in a filter, so it also runs for a bare ``count()``.
    """
    message = F.concat(F.lit("invalid count line: "), F.col(label).cast("string"))
    return parsed.where(F.assert_true(valid_count_line(), message).isNull())


def read_count_table(spark: SparkSession, folder: str, key: str = "key") -> DataFrame:
    """Read a saved ``cnt TAB key`` table back as ``cnt, <key>``; a bad line fails the job."""
    parsed = parsed_count_lines(read_text_lines(spark, folder))
    return require_valid_counts(parsed).select("cnt", F.col("key").alias(key))
