"""Frequent values: bounds that hold for every order of the rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import data_folder

from querylens.operators.heavy_hitters import frequent_values
from querylens.plans import approx, core


def check(found, counts, total, at_least, error):
    for value, n in counts.items():
        assert n < at_least * total or value in found
    for value, estimate in found.items():
        assert counts[value] <= estimate <= counts[value] + error * total
        assert counts[value] >= (at_least - error) * total


@pytest.mark.parametrize("order", ["mixed", "frequent first", "frequent last"])
def test_bounds(spark, order):
    rng = random.Random(3)
    values = [int(rng.paretovariate(0.6)) for _ in range(60_000)]
    counts = Counter(values)
    if order != "mixed":
        values.sort(key=lambda v: counts[v], reverse=order == "frequent first")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)  # many small steps
    try:
        rows = spark.createDataFrame([(v,) for v in values], "v bigint").coalesce(2)
        found = {r.v: r.est_cnt for r in frequent_values(rows, "v", 0.01, 0.005).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) > 5
    check(found, counts, len(values), 0.01, 0.005)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keywords_of_the_log(spark, folder):
    path = data_folder(folder)
    counts = Counter({r.keyword: r.cnt for r in core.keyword_counts(spark, path).collect()})
    found = approx.approx_heavy_keywords(spark, path)
    assert found.columns == ["keyword", "est_cnt"]
    check({r.keyword: r.est_cnt for r in found.collect()}, counts, counts.total(), 0.001, 0.0005)


def test_no_rows(spark):
    assert frequent_values(spark.createDataFrame([], "v string"), "v", 0.1, 0.05).count() == 0
    assert frequent_values(spark.createDataFrame([(None,)] * 3, "v string"), "v", 0.1, 0.05).count() == 0
