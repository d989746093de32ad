"""Splitting a log line into its tab-separated fields.

Log lines have no quoting or escaping: a field is whatever lies between
two tabs.  Splitting follows the convention of Java's ``String.split``:
inner empty fields are kept, trailing empty fields are dropped.  An empty
line, or a line of only tabs, therefore has no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def tab_fields(line: Column) -> Column:
    """``array<string>`` of the fields of ``line``, trailing empty fields dropped."""
    body = F.rtrim(line, F.lit(TAB))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, TAB))


def n_fields(fields: Column) -> Column:
    """Number of fields as a ``bigint``."""
    return F.size(fields).cast("bigint")


def field(fields: Column, position: int) -> Column:
    """The field at 1-based ``position``, or null when the line is shorter.

    ``get`` is used instead of ``fields[i]`` so that a short line yields
    null even when ANSI mode turns out-of-range indexing into an error.
    """
    return F.get(fields, position - 1)
