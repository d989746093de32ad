"""URL helpers.  Counting always uses the exact URL text; these
expressions exist for the reports that group URLs more loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_url(url: Column) -> Column:
    """URL with leading and trailing spaces removed, lower-cased."""
    return F.lower(F.btrim(url, F.lit(" ")))


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL.

    Spaces around the URL are trimmed, the text after the first ``://``
    is taken (or the whole URL when there is none) and cut at the first
    ``/``, ``?``, ``#`` or ``:``.
    """
    trimmed = F.btrim(url, F.lit(" "))
    scheme_end = F.instr(trimmed, "://")
    rest = F.when(scheme_end > 0, F.substr(trimmed, scheme_end + 3)).otherwise(trimmed)
    return F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))
