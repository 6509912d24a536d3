"""Hand-checked results of every report shape on a twelve-row table (made-up counts)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regioncast.operators import aggregates as A
from regioncast.operators import reports as R
from regioncast.operators.cleaning import drop_incomplete
from regioncast.plans.forecast import beside_actuals
from regioncast.settings import OBSERVATIONS_SCHEMA

T = dt.datetime(2020, 2, 1)
ROWS = [
    ("2020-01-21", "Ash", "Washington", "53001", 1, 0),
    ("2020-01-22", "Ash", "Washington", "53001", 2, 0),
    ("2020-01-22", "Birch", "Washington", "53003", 4, 1),
    ("2020-01-23", "Ash", "Washington", "53001", 3, 1),
    ("2020-01-23", "Birch", "Washington", "53003", 2, 0),
    ("2020-01-23", "Ash", "California", "06001", 5, 0),
    ("2020-01-24", "Cedar", "California", "06003", 7, 1),
    ("2020-01-24", "Unknown", "California", None, 100, 9),
    ("2020-01-24", "Dune", "Guam", "66010", 3, 0),
    ("2020-01-26", "Cedar", "California", "06003", 8, 0),
    ("2020-01-26", "Elm", "New York", "36001", 12, 4),
    ("2020-01-26", "Fir", "New York", "36003", 50, None),
]
D = dt.date.fromisoformat
START, END = "2020-01-22", "2020-01-24"


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame([(D(d), c, s, a, x, y, T) for d, c, s, a, x, y in ROWS], OBSERVATIONS_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_drop_keeps_ten(obs):
    assert drop_incomplete(obs).count() == 10


def test_range_reports(obs):
    assert rows(A.daily_totals(obs, START, END)) == [(D("2020-01-22"), 6, 1), (D("2020-01-23"), 10, 1), (D("2020-01-24"), 10, 1)]
    assert rows(A.daily_totals(obs, START, END, "Washington")) == [(D("2020-01-22"), 6, 1), (D("2020-01-23"), 5, 1)]
    assert rows(A.state_totals(obs, START, END)) == [("Guam", 3, 0), ("Washington", 11, 2), ("California", 12, 1)]
    assert rows(A.state_totals(obs, START, END, ["cases"], "cases")) == [("Guam", 3), ("Washington", 11), ("California", 12)]
    assert rows(A.state_totals(obs, START, END, ["deaths"], "deaths")) == [("Guam", 0), ("California", 1), ("Washington", 2)]
    assert rows(A.county_totals(obs, "Washington", START, END)) == [("Ash", 5, 1), ("Birch", 6, 1)]
    assert rows(A.county_totals(obs, "Washington", START, END, ["cases"], "cases")) == [("Ash", 5), ("Birch", 6)]


def test_all_time_reports(obs):
    assert rows(A.daily_totals(obs)) == [(D("2020-01-21"), 1, 0), (D("2020-01-22"), 6, 1), (D("2020-01-23"), 10, 1),
                                         (D("2020-01-24"), 10, 1), (D("2020-01-26"), 20, 4)]
    assert rows(A.daily_totals(obs, state="California")) == [(D("2020-01-23"), 5, 0), (D("2020-01-24"), 7, 1), (D("2020-01-26"), 8, 0)]
    # ties on cases (New York and Washington, 12 each) break by name
    assert rows(A.state_totals(obs)) == [("Guam", 3, 0), ("New York", 12, 4), ("Washington", 12, 2), ("California", 20, 1)]
    assert rows(A.state_totals(obs, measures=["deaths"], order_by="deaths")) == [("Guam", 0), ("California", 1), ("Washington", 2), ("New York", 4)]


def test_shares_and_map(spark, obs):
    totals = A.grouped_sums(drop_incomplete(obs), ["state"])
    shares = {r.region: r.share for r in R.share_of_total(totals, "state").collect()}
    assert shares == pytest.approx({"Guam": 3 / 47, "New York": 12 / 47, "Washington": 12 / 47, "California": 20 / 47})
    areas = spark.createDataFrame([("Washington", "US-WA"), ("California", "US-CA"), ("New York", "US-NY")], "state string, area string")
    got = {(r.area, r.measure): (r.value, r.intensity) for r in R.map_values(totals, areas).collect()}
    assert got[("US-CA", "cases")] == (20, 1.0) and got[("US-WA", "cases")] == (12, 0.6) and got[("US-NY", "cases")] == (12, 0.6)
    assert ("US-GU", "cases") not in got and len(got) == 6


def test_actuals_joined_by_date(spark, obs):
    series = A.daily_totals(obs, state="California").select("date", F.col("cases").alias("label"))
    days = spark.range(7).select(F.date_add(F.lit(D("2020-01-21")), F.col("id").cast("int")).alias("date"), F.lit(0.0).alias("prediction"))
    assert [r.actual for r in beside_actuals(days, series).collect()] == [None, None, 5, 7, None, 8, None]


def test_reversed_range_and_case_give_nothing(obs):
    assert A.daily_totals(obs, END, START).count() == 0
    assert A.daily_totals(obs, state="california").count() == 0
