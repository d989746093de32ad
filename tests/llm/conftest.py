"""Fixtures for the tests of the document operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import plain


@pytest.fixture(scope="session")
def rows():
    return plain.made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, plain.SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], plain.SCHEMA)


@pytest.fixture(scope="session")
def null_docs(spark):
    """Rows that are null in every column, and two rows with one id."""
    empty = (None,) * 9
    return spark.createDataFrame([empty, empty, (1, *empty[1:]), (1, "a b c d e f", *empty[2:])], plain.SCHEMA)
