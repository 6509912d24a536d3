"""Region resolution and request validation against DuckDB, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from regioncast.operators import late_sums as LS


def _aliases(spark, rows):
    return spark.createDataFrame(rows, "alias string, state string, level string")


def test_late_sums_equal_a_plain_count(spark):
    """Random rows and requests, many arriving in the same hour or at the very moment of a request."""
    draw = random.Random(5)
    first, moment = dt.date(2021, 1, 1), lambda: dt.datetime(2021, 3, 1) + dt.timedelta(minutes=15 * draw.randrange(30))
    day = lambda: first + dt.timedelta(days=draw.randrange(37))
    rows = [(draw.choice("ab"), day(), moment(), draw.randrange(9), 1) for _ in range(300)]
    requests = [(i, draw.choice("ab"), *sorted((day(), day() + dt.timedelta(days=draw.choice([0, 0, 400])))), moment()) for i in range(120)]
    expected = {}
    for i, region, start, end, at in requests:
        late = [r for r in rows if r[0] == region and start <= r[1] <= end and r[2] > at]
        if late:
            expected[i] = (sum(r[3] for r in late), len(late), len(late))
    found = LS.sums_after(
        spark.createDataFrame(rows, "region string, date date, reported_at timestamp, cases long, deaths long"),
        spark.createDataFrame(requests, "request_id long, region string, start_date date, end_date date, requested_at timestamp"),
        first, first + dt.timedelta(days=36))
    assert {r.request_id: (r.cases, r.deaths, r.rows) for r in found.collect()} == expected
