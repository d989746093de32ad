"""Splitting search text into keywords.

A keyword is a maximal run of characters other than the five ASCII
delimiters space, tab, line feed, carriage return and form feed (the
classic tokenizer set).  Every other character, including ideographic
space U+3000, no-break space U+00A0 and vertical tab, stays inside a
keyword.  Chinese text is not segmented and case is kept.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The five delimiter characters: space, tab, line feed, carriage return, form feed.
KEYWORD_PATTERN = r"[^ \t\n\r\f]+"

# After NFKC folding, any Unicode white space separates keywords.
FOLDED_KEYWORD_PATTERN = r"[^\p{IsWhite_Space}]+"


def keywords(query: Column) -> Column:
    """``array<string>`` of the keywords of ``query`` in order; repeats are kept.

    A null query (a line without a third field) gives an empty array.
    """
    found = F.regexp_extract_all(query, F.lit(KEYWORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


@functools.cache
def _nfkc_udf():
    # Built on first use, since a pandas UDF needs a running Spark context.
    # The batch function is defined here so that it travels to the Python
    # workers by value: they need nothing from this package.
    def nfkc_batch(text: pd.Series) -> pd.Series:
        import unicodedata

        return text.map(lambda s: unicodedata.normalize("NFKC", s) if isinstance(s, str) else s)

    return pandas_udf(nfkc_batch, "string")


def nfkc(text: Column) -> Column:
    """Unicode NFKC normalisation of a string column.

    Spark has no built-in Unicode normalisation, so this one step runs in
    Python, a whole Arrow batch per call; splitting and lower-casing stay
    in the JVM.
    """
    return _nfkc_udf()(text)


def split_folded(normalised: Column) -> Column:
    """Lower-cased keywords of NFKC-normalised text, split at any Unicode white space; none for a null."""
    found = F.regexp_extract_all(F.lower(normalised), F.lit(FOLDED_KEYWORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def folded_keywords(query: Column) -> Column:
    """Keywords after Unicode NFKC normalisation and lower-casing.

    NFKC maps width variants (full-width Latin, ideographic space) to
    their plain forms, so ``ＡＢＣ`` and ``abc`` become one keyword, and
    any Unicode white space then separates keywords.
    """
    return split_folded(nfkc(query))
