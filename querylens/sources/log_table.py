"""The search log as a table of deliveries.

Collectors deliver one row per log record: ``line_id`` (the stream
offset), ``file_name`` (the log file the record went to), ``received_at``
and the raw ``line``.  A record can be delivered twice; both copies carry
the same ``line_id`` and are equal in every column.

``log_lines`` turns deliveries into the log as a directory reader sees
it: rows of hidden or temporary files are left out, a null line becomes
the empty string, one trailing carriage return is removed and invalid
UTF-8 is replaced by U+FFFD.  Redelivered copies are still present; use
``querylens.operators.lines.one_per_line`` after narrowing the columns,
so that the de-duplication shuffle carries only what the query needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


# Columns of the delivery table; giving the schema skips inferring it from the files.
DELIVERY_SCHEMA = "line_id bigint, file_name string, received_at timestamp, line string"


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """All deliveries, as stored: ``line_id, file_name, received_at, line``."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def base_name(file_name: Column) -> Column:
    """Text after the last ``/`` of a file path."""
    return F.substring_index(file_name, "/", -1)


def hidden_file(file_name: Column) -> Column:
    """True for files a directory reader skips: base name starting with ``.`` or ``_``.

    Such files are in-progress or temporary copies, not part of the log.
    """
    name = base_name(file_name)
    return name.startswith(".") | name.startswith("_")


def clean_line(line: Column) -> Column:
    """Line text as a text reader returns it.

    Null becomes ``''``; invalid UTF-8 bytes become U+FFFD; one trailing
    carriage return (from CRLF line ends) is removed.  Nothing else is
    touched: spaces, inner tabs and byte-order marks stay.
    """
    text = F.make_valid_utf8(F.coalesce(line, F.lit("")))
    return F.when(text.endswith("\r"), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def visible_rows(deliveries: DataFrame) -> DataFrame:
    """Deliveries outside hidden files, with the line cleaned."""
    return deliveries.where(~hidden_file(F.col("file_name"))).select(
        "line_id", "file_name", "received_at", clean_line(F.col("line")).alias("line")
    )


def log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The log's lines with redelivered copies still present.

    Columns ``line_id, file_name, received_at, line``.
    """
    return visible_rows(read_log_table(spark, path))
