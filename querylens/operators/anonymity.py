"""Releasing records so that no value in them can be tied to a few people."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.sources.storage import reliable_checkpoint


def _code(column: str, seed: int) -> Column:
    """A number that stands for a value; two values rarely have the same one, and never for every seed."""
    return F.xxhash64(F.lit(seed), F.col(column).cast("string"))


def _ambiguous(rows: DataFrame, column: str, seed: int) -> bool:
    """Whether two values of ``column`` have the same number."""
    values = rows.select(column, _code(column, seed).alias("_code")).distinct()
    return not values.groupBy("_code").agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def shared_by_many(rows: DataFrame, columns: Sequence[str], k: int, user: str = "user_id") -> DataFrame:
    """The largest part of ``rows`` in which every value of each column comes from ``k`` distinct users or more.

    Leaving out a row can bring another value below ``k``, so values are checked again
    until none fails.  That ends with the same rows in whatever order they go, as a row
    that has to go now could never stay later.  ``rows`` should be a stored table, as it
    is read several times.

    The rounds work on distinct combinations of numbers that stand for the user and the
    values, and each one stores only which values are left.  Values with the same number
    could pass together where each alone fails, so what is left is searched for such
    values, and if there are any, all is done again with other numbers.
    """
    seed = 0
    while True:
        while _ambiguous(rows, user, seed):
            seed += 1
        coded = reliable_checkpoint(rows.select(*(_code(c, seed).alias(c) for c in (user, *columns))).distinct())
        kept: dict[str, DataFrame] = {}
        sizes, before = {}, None
        while sizes != before:
            before = dict(sizes)
            for column in columns:
                left = coded
                for other, values in kept.items():
                    left = left.join(values, other, "left_semi")
                # Distinct users per value are counted in two steps, so a value that everybody has is no bottleneck.
                users = left.select(column, user).distinct().groupBy(column).agg(F.count("*").alias("_users"))
                kept[column] = reliable_checkpoint(users.where(F.col("_users") >= k).select(column))
                sizes[column] = kept[column].count()
        found = rows
        for column, values in kept.items():
            found = found.join(values.withColumnRenamed(column, "_code"), _code(column, seed) == F.col("_code"), "left_semi")
        if not any(_ambiguous(found, column, seed) for column in columns):
            return found
        seed += 1


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in hex: equal texts have equal tokens, which nobody can work out without the secret.

    Python computes it, because a secret within a built-in expression would show up in
    query plans and event logs.
    """

    @F.arrow_udf("string")
    def token(texts: pa.Array) -> pa.Array:
        found = [None if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts.to_pylist()]
        return pa.array(found, pa.string())

    return token(text)
