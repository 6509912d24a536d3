"""Dedupe, as-of, increments, latest totals and quality checks against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from regioncast.operators import quality as Qy
from regioncast.plans import quality as QP
from tests.conftest import assert_same_rows, duck_rows

JOBS = ["dedupe_observations", "observations_as_of", "daily_new_from_cumulative",
        "latest_cumulative_by_state", "observation_quality_report", "county_day_gaps",
        "state_new_cases_range", "national_new_cases_average", "weekly_situation_report",
        "recover_incomplete_observations", "repair_daily_counts"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = getattr(QP, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, getattr(QP, name.upper() + "_SQL")))


def test_as_of_after_everything_equals_dedupe(spark, sf_odd):
    obs = spark.read.parquet(f"{sf_odd}/observations.parquet")
    late = Qy.as_of(obs, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert late.exceptAll(Qy.dedupe(obs)).count() == 0 and Qy.dedupe(obs).exceptAll(late).count() == 0


def test_dedupe_laws(spark, sf_odd):
    obs = spark.read.parquet(f"{sf_odd}/observations.parquet")
    out = Qy.dedupe(obs)
    assert out.exceptAll(obs).count() == 0
    assert out.groupBy("date", "state", "county").count().where("count > 1").count() == 0


def test_increments_of_a_county(spark):
    rows = [(dt.date(2021, 1, d), "Ash", "W", "1", c, 0, dt.datetime(2021, 1, d + 1)) for d, c in [(1, 5), (2, 7), (5, 6)]]
    rows.append((dt.date(2021, 1, 2), "Ash", "W", "1", 9, 1, dt.datetime(2021, 1, 9)))
    obs = spark.createDataFrame(rows, "date date, county string, state string, area_code string, cases long, deaths long, reported_at timestamp")
    got = [(r.date.day, r.new_cases, r.new_deaths) for r in Qy.daily_new(obs).orderBy("date").collect()]
    assert got == [(1, 5, 0), (2, 4, 1), (5, -3, -1)]


def test_the_quality_report_shuffles_the_table_once(spark, sf_odd):
    plan = Qy.quality_report(spark.read.parquet(f"{sf_odd}/observations.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and plan.count("Scan parquet") == 1  # the rows, and the sums of each state
