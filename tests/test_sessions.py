"""Sessions and steps from bucketed time against a plain per-user scan, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from querylens.operators.sessions import session_steps, session_summary

BASE = dt.datetime(2026, 12, 1, 0, 0, 0)
SCHEMA = "line_id bigint, user_id string, event_time timestamp, query string"


def plain_scan(rows, gap):
    """Sessions as ``(user, start, end, lines, queries)``, and the steps between differing queries."""
    by_user, sessions, steps = {}, [], Counter()
    for line_id, user, t, q in rows:
        by_user.setdefault(user, []).append((t, line_id, q))
    for user, lines in by_user.items():
        lines.sort()
        current = []
        for line in lines:
            if current and (line[0] - current[-1][0]).total_seconds() > gap:
                sessions.append((user, current))
                current = []
            if current and current[-1][2] != line[2]:
                steps[current[-1][2], line[2]] += 1
            current.append(line)
        sessions.append((user, current))
    found = {(user, s[0][0], s[-1][0], len(s), len({q for _, _, q in s})) for user, s in sessions}
    return found, steps


def made_up_rows():
    seconds = [0, 1800, 3601, 3601, 5402, 9000]          # exact gap, just over, equal times
    seconds += [20000 + 600 * i for i in range(40)]      # one session across many buckets
    seconds += [60000, 200000]                           # isolated lines
    rows = [(i, "u1", BASE + dt.timedelta(seconds=s), f"q{i % 3}") for i, s in enumerate(seconds)]
    rows += [(1000 + i, "u2", BASE + dt.timedelta(seconds=900 * i + (i % 2)), "x") for i in range(30)]
    rows += [(3000 - i, "u3", BASE + dt.timedelta(seconds=i // 4), f"q{i * i % 5}") for i in range(50)]  # ids against the order of time
    return rows


@pytest.mark.parametrize("gap", [0, 1, 599, 600, 1800, 7200])
def test_sessions_and_steps_match_a_plain_scan(spark, gap):
    rows = made_up_rows()
    sessions, steps = plain_scan(rows, gap)
    lines = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in session_summary(lines, gap).collect()} == sessions
    copies = lines.union(lines.where("line_id % 3 = 0"))
    assert Counter(tuple(r) for r in session_steps(copies, "query", gap).collect()) == steps


def test_no_lines_have_no_sessions(spark):
    lines = spark.createDataFrame([], SCHEMA)
    assert session_summary(lines).count() == session_steps(lines, "query").count() == 0
