"""Run a job from the command line; ``python -m querylens --help`` lists them.

On a cluster, pass this file to ``spark-submit`` with the same arguments.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from querylens.plans import daily, jobs
from querylens.sources.log_table import read_log_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="querylens", description="Count a search log and report what is searched and visited most.")
    commands = parser.add_subparsers(dest="job", required=True)
    texts = {
        "hot-keywords": "count keywords and report the 30 highest counts, ties kept",
        "top-urls": "count URLs and report the 10 highest counts with their share of all lines",
        "daily": "add each new day's log to the saved counts and write both reports",
    }
    for name, text in texts.items():
        job = commands.add_parser(name, help=text, description=text)
        job.add_argument("log", help="Parquet table of deliveries" if name == "daily" else "folder of text logs")
        job.add_argument("counts", help="folder for the count table" + ("s, which each run extends" if name == "daily" else "; must not exist"))
        job.add_argument("report", help="folder for the report" + ("s" if name == "daily" else "; must not exist"))
        if name == "daily":
            job.add_argument("--day", action="append", metavar="YYYY-MM-DD", help="arrival date to add (default: all new ones); can be repeated")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments first, so that a wrong call fails before any work is done."""
    given = _parser().parse_args(arguments)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"querylens {given.job}").getOrCreate()
    if given.job == "daily":
        daily.run_days(spark, read_log_table(spark, given.log), given.counts, given.report, given.day)
    elif given.job == "hot-keywords":
        jobs.hot_keywords_job(spark, given.log, given.counts, given.report)
    else:
        jobs.top_url_shares_job(spark, given.log, given.counts, given.report)


if __name__ == "__main__":
    main()
