"""Keyword volume forecast against a brute-force least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import data_folder
from oracle import duckdb_rows

from querylens.plans import forecast
from querylens.plans.log_sql import PARSED_LOG_CTES

DAILY_SQL = PARSED_LOG_CTES + """
SELECT event_time::DATE AS d, keyword, count(*) AS cnt
FROM (SELECT event_time, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS keyword
      FROM parsed WHERE event_time IS NOT NULL AND n_fields >= 3)
GROUP BY 1, 2"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_matches_polyfit(spark, folder):
    path = data_folder(folder)
    _, rows = duckdb_rows(path, DAILY_SQL)
    first = min(r[0] for r in rows)
    last = max(r[0] for r in rows)
    n = (last - first).days + 1
    series = {}
    for d, k, c in rows:
        series.setdefault(k, np.zeros(n))[(d - first).days] += c
    got = forecast.keyword_volume_forecast(spark, path).collect()
    assert got
    for r in got:
        y = series[r["keyword"]]
        slope, intercept = np.polyfit(np.arange(n), y, 1)
        assert r["forecast_date"] == last + dt.timedelta(days=1)
        assert r["trend"] == pytest.approx(slope, abs=1e-9)
        assert r["forecast"] == pytest.approx(max(0.0, intercept + slope * n), abs=1e-6)
        assert r["last_count"] == int(y[-1])
    totals = sorted(((float(y.sum()), k) for k, y in series.items()), reverse=True)
    top_counts = sorted({t for t, _ in totals}, reverse=True)[:30]
    assert {r["keyword"] for r in got} == {k for t, k in totals if t >= top_counts[-1]}
