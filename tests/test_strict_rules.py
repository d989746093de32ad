"""Rules that one odd value would break: strict counts, hidden files, and clocks that run ahead.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from querylens.functions.numbers import parse_long_strict
from querylens.sources.text_files import read_text_lines


def test_counts_with_line_ends_are_no_counts(spark):
    texts = ["7", "+7", "7\n", "7\r", "7\r\n", " 7", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_long_strict(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in found} == {t: 7 if t in ("7", "+7") else None for t in texts}


def test_hidden_names_are_skipped(spark, scratch):
    for name in ("a.log", "_x=1.log", "_b.log", ".c.log"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(name + "\n")
    assert [r.line for r in read_text_lines(spark, scratch).collect()] == ["a.log"]
