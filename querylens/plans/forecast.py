"""Next-day volume of the hot keywords, from a linear trend over their daily counts.

For each hot keyword, daily occurrence counts ``y`` over the event dates
of the log (day index ``x = 0 .. n-1``, a day without occurrences counting
as 0) are fitted with a least-squares line, and the line is read at the
next day.  The fit needs only five sums, so it runs as plain aggregates:
per keyword ``sum(y)`` and ``sum(x*y)`` over the days it occurs, and the
day-index sums ``n, sum(x), sum(x*x)`` over the whole date range, which
account for the zero days without listing them.  Forecasts below zero are
reported as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions.times import epoch_date
from querylens.operators.counting import count_by, keyword_occurrences
from querylens.operators.ranking import materialize, top_dense
from querylens.plans.core import KEYWORD_TOP_N, parsed_lines


def daily_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``event_date, keyword, cnt`` over lines with a valid event time."""
    lines = parsed_lines(spark, folder, "event_time", "query").where(F.col("event_time").isNotNull())
    dated = lines.withColumn("event_date", epoch_date(F.col("event_time")))
    return count_by(keyword_occurrences(dated, keep=("event_date",)), "event_date", "keyword")


def linear_trend_forecast(daily: DataFrame, keywords: DataFrame, last_day=None) -> DataFrame:
    """Fit and read the trend line of each keyword in ``keywords`` one day after the fitted range.

    ``daily`` holds ``event_date, keyword, cnt``; days after ``last_day``
    (a date, or None for all) are left out of the fit, which is how a
    forecast is checked against a held-out day.
    """
    if last_day is not None:
        daily = daily.where(F.col("event_date") <= F.lit(last_day).cast("date"))
    span = daily.agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    span = span.withColumn("n", (F.datediff("last_day", "first_day") + 1).cast("double"))
    # Day-index sums over 0 .. n-1.
    span = span.withColumn("sx", F.col("n") * (F.col("n") - 1) / 2).withColumn(
        "sxx", (F.col("n") - 1) * F.col("n") * (2 * F.col("n") - 1) / 6
    )
    scoped = daily.join(keywords, "keyword", "left_semi").crossJoin(F.broadcast(span.select("first_day")))
    x = F.datediff("event_date", "first_day").cast("double")
    sums = scoped.groupBy("keyword").agg(
        F.sum(F.col("cnt").cast("double")).alias("sy"),
        F.sum(x * F.col("cnt")).alias("sxy"),
        F.max_by("cnt", "event_date").alias("_last_seen_cnt"),
        F.max("event_date").alias("_last_seen"),
    )
    fit = sums.crossJoin(F.broadcast(span))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("trend", slope).withColumn("intercept", (F.col("sy") - F.col("trend") * F.col("sx")) / F.col("n"))
    forecast = F.greatest(F.col("intercept") + F.col("trend") * F.col("n"), F.lit(0.0))
    last_count = F.when(F.col("_last_seen") == F.col("last_day"), F.col("_last_seen_cnt")).otherwise(F.lit(0))
    return fit.select(
        "keyword",
        F.date_add("last_day", 1).alias("forecast_date"),
        forecast.alias("forecast"),
        "trend",
        last_count.cast("bigint").alias("last_count"),
    )


def keyword_volume_forecast(spark: SparkSession, folder: str, n: int = KEYWORD_TOP_N) -> DataFrame:
    """Tomorrow's expected occurrences of each hot keyword: ``keyword, forecast_date, forecast, trend, last_count``.

    Hot keywords are those with one of the ``n`` highest occurrence counts
    over the dated lines.
    """
    daily = materialize(daily_keyword_counts(spark, folder))
    totals = daily.groupBy("keyword").agg(F.sum("cnt").alias("cnt"))
    hot = top_dense(totals, n, rank=None).select("keyword")
    return linear_trend_forecast(daily, hot)
