"""Column expressions: pure functions from Columns to Columns.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation without any Python in the data path.
"""

from querylens.functions.fields import field, n_fields, tab_fields
from querylens.functions.keywords import folded_keywords, keywords
from querylens.functions.numbers import parse_long_strict, positive_int
from querylens.functions.times import epoch_date, event_time, hour_start, lag_seconds
from querylens.functions.urls import host_of, norm_url

__all__ = [
    "epoch_date",
    "event_time",
    "field",
    "folded_keywords",
    "host_of",
    "hour_start",
    "keywords",
    "lag_seconds",
    "n_fields",
    "norm_url",
    "parse_long_strict",
    "positive_int",
    "tab_fields",
]
