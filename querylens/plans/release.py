"""A version of the search log that can be given to researchers."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.times import epoch_date
from querylens.operators.anonymity import keyed_token, shared_by_many
from querylens.operators.ranking import materialize
from querylens.operators.records import typed_records
from querylens.plans.ingest import checked_lines
from querylens.sources.log_table import log_lines, table_path
from querylens.sources.storage import scratch_path

log = logging.getLogger(__name__)

#: Distinct users that every released query and URL has at least.
MIN_USERS = 5


def release_records(records: DataFrame, output: str, k: int = MIN_USERS, secret: bytes | None = None) -> int:
    """Write what can be shared of ``records`` to ``output``; return how many records were held back.

    Every query and every URL in the release comes from at least ``k`` users.  A user has
    one token a day, so searches of a day stay together, but days can't be linked.  The
    secret behind the tokens is made anew for each release and forgotten, unless one is
    given: then later releases carry the same tokens for the same days.
    """
    records = materialize(records.select("event_time", "user_id", "query", "result_rank", "click_order", "url"))
    day = epoch_date(F.col("event_time"))
    token = keyed_token(F.concat_ws(" ", day.cast("string"), F.col("user_id")), secret or secrets.token_bytes(32))
    shared = shared_by_many(records, ("query", "url"), k)
    shared.select(day.alias("event_date"), token.alias("user_token"), "query", "result_rank", "click_order", "url").write.mode("errorifexists").parquet(output)
    return records.count() - records.sparkSession.read.parquet(output).count()


def shareable_log_release(spark: SparkSession, folder: str, output: str | None = None, k: int = MIN_USERS) -> DataFrame:
    """Release the log's good records, by default to a fresh folder; return the released table."""
    output = output or scratch_path(spark, "shareable-log")
    held_back = release_records(typed_records(checked_lines(log_lines(spark, table_path(folder, "search_log")))), output, k)
    log.info("log release: %d records held back, because fewer than %d users share their query or URL", held_back, k)
    return spark.read.parquet(output)
