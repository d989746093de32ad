"""Hand-written cases for the field, keyword, ranking, percent and file operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from querylens.functions.fields import field, tab_fields
from querylens.functions.keywords import keywords
from querylens.functions.numbers import parse_long_strict
from querylens.operators.ranking import top_dense
from querylens.sources.text_files import read_count_table, read_text_lines

TINY_LOG = [
    "t1\tu1\t天气 预报\t1\t1\thttp://a.example/",
    "t2\tu2\t天气\t1\t1\thttp://a.example/",
    "t2\tu2\t天气\t1\t1\thttp://a.example/",
    "t3\tu1\tspark  spark Spark\t2\t1\thttp://a.example/x",
    "t4\tu3\t\t1\t1\thttp://b.example/",
    "t5\tu3\t预报\t3\t2\thttp://b.example/\textra",
]


def write_lines(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


FIELD_CASES = [
    ("t\tu\tq\t1\t1\tx", "q", "x"),
    ("t\tu\t\t1\t1\tx", "", "x"),
    ('t\tu\t"a b\t1\t1\t x ', '"a b', " x "),
    ("t\tu\tq\t1\t1\t", "q", None),
    ("t\tu\tq\t1\t1\t\textra", "q", ""),
    ("t\tu\tq", "q", None),
    ("t\tu\t\t\t\t", None, None),
    ("t\tu", None, None),
    ("", None, None),
]


def test_java_style_fields(spark):
    df = spark.createDataFrame([(c[0],) for c in FIELD_CASES], "line string")
    f = tab_fields(F.col("line"))
    got = df.select(field(f, 3).alias("q"), field(f, 6).alias("u")).collect()
    assert [(r.q, r.u) for r in got] == [(c[1], c[2]) for c in FIELD_CASES]


TOKEN_CASES = [
    (" a  b a ", ["a", "b", "a"]),
    ("a\fb", ["a", "b"]),
    ("a\u000bb", ["a\u000bb"]),
    ("a　b", ["a　b"]),
    ("a b", ["a b"]),
    ("[A+a]", ["[A+a]"]),
    ("天气预报", ["天气预报"]),
    ("   ", []),
    ("", []),
    (None, []),
]


def test_keyword_delimiters(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES], "q string")
    got = [r[0] for r in df.select(keywords(F.col("q"))).collect()]
    assert got == [c[1] for c in TOKEN_CASES]


TIE_CASES = [
    ([9, 9, 7, 7, 5], 2, [9, 9, 7, 7]),
    ([1, 1, 1, 1], 1, [1, 1, 1, 1]),
    ([100, 20, 9], 2, [100, 20]),
    ([3, 2], 30, [3, 2]),
    ([], 10, []),
]


@pytest.mark.parametrize("counts,n,kept", TIE_CASES)
def test_dense_top_keeps_ties(spark, counts, n, kept):
    df = spark.createDataFrame([(c, f"k{i}") for i, c in enumerate(counts)], "cnt bigint, keyword string")
    got = sorted((r.cnt for r in top_dense(df, n).collect()), reverse=True)
    assert got == kept


PERCENT_CASES = [(1, 1, "100.000%"), (1, 3, "33.333%"), (2, 3, "66.667%"), (1, 64, "1.562%"),
                 (3, 64, "4.688%"), (1, 5000000, "0.000%"), (1234567, 1234567, "100.000%")]


def test_text_reader_line_ends_bom_gzip_hidden_and_bad_bytes(spark, scratch):
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write("﻿a\r\nb\rc\n\nd".encode("utf-8"))
    with gzip.open(os.path.join(folder, "x.log.gz"), "wb") as f:
        f.write(b"g1\ng2\n")
    for hidden in ("_h.log", ".h.log"):
        write_lines(folder, hidden, ["hidden"])
    with open(os.path.join(folder, "bad.log"), "wb") as f:
        f.write(b"a\xff\na\xfe\n")
    got = sorted(r.line for r in read_text_lines(spark, folder).collect())
    assert got == sorted(["a", "b", "c", "", "d", "g1", "g2", "a�", "a�"])


def test_count_parsing_is_strict(spark):
    values = ["x", " 7", "", "9223372036854775808", "+7", "3000000000", "-2", "7 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_long_strict(F.col("t"))).collect()]
    assert got == [None, None, None, None, 7, 3000000000, -2, None]


@pytest.mark.parametrize("line", ["x\tk", " 7\tk", "7\t", "9223372036854775808\tk", "7"])
def test_count_table_rejects_bad_line(spark, scratch, line):
    write_lines(scratch, "part-00000", ["3\tok", line])
    with pytest.raises(Exception, match="invalid count line"):
        read_count_table(spark, scratch).collect()


def test_count_table_accepts_sign_large_and_extra_field(spark, scratch):
    write_lines(scratch, "part-00000", ["+7\tk", "3000000000\tk", "7\tk\textra", '5\t"a b', "2\t x "])
    got = sorted(tuple(r) for r in read_count_table(spark, scratch).collect())
    assert got == sorted([(7, "k"), (3000000000, "k"), (7, "k"), (5, '"a b'), (2, " x ")])


def test_positions_are_exact_when_every_count_ties(spark):
    # Made-up keywords, all with the same count, spread over many partitions.
    rows = [(1, f"kw{i:05d}") for i in range(5000)] + [(7, "top"), (3, "mid")]
    df = spark.createDataFrame(rows, "cnt bigint, keyword string").repartition(13)
    from querylens.operators.ranking import with_position

    got = with_position(df, [F.col("cnt").desc(), F.col("keyword").asc()]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5003))
    assert [r.keyword for r in got[:3]] == ["top", "mid", "kw00000"]
    assert got[-1].keyword == "kw04999"
    assert top_dense(df, 1, rank=None).count() == 1
    assert top_dense(df, 3, rank=None).count() == 5002
