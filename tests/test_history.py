"""History jobs against their DuckDB statements, plus order and law checks."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from regioncast.operators import reports
from regioncast.plans import history as H
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (H.national_daily_all, H.NATIONAL_DAILY_ALL_SQL),
    (H.state_daily_all, H.STATE_DAILY_ALL_SQL),
    (H.state_totals_all, H.STATE_TOTALS_ALL_SQL),
    (H.state_cases_all, H.STATE_CASES_ALL_SQL),
    (H.state_deaths_all, H.STATE_DEATHS_ALL_SQL),
    (H.drop_incomplete_rows, H.DROP_INCOMPLETE_SQL),
    (H.date_range_rows, H.FILTER_DATE_RANGE_SQL),
    (H.region_rows, H.FILTER_REGION_SQL),
    (H.national_daily_range, H.NATIONAL_DAILY_RANGE_SQL),
    (H.national_daily_sql, H.NATIONAL_DAILY_RANGE_SQL),
    (H.state_daily_range, H.STATE_DAILY_RANGE_SQL),
    (H.state_totals_range, H.STATE_TOTALS_RANGE_SQL),
    (H.state_cases_range, H.STATE_CASES_RANGE_SQL),
    (H.state_deaths_range, H.STATE_DEATHS_RANGE_SQL),
    (H.county_totals_range, H.COUNTY_TOTALS_RANGE_SQL),
    (H.county_cases_range, H.COUNTY_CASES_RANGE_SQL),
    (H.state_county_rollup, H.STATE_COUNTY_ROLLUP_SQL),
    (H.trend_series, H.TREND_SERIES_SQL),
    (H.region_comparison, H.REGION_COMPARISON_SQL),
    (H.county_comparison, H.COUNTY_COMPARISON_SQL),
    (H.region_share, H.REGION_SHARE_SQL),
    (H.county_share, H.COUNTY_SHARE_SQL),
    (H.region_map_values, H.REGION_MAP_VALUES_SQL),
    (H.national_history_report, H.NATIONAL_HISTORY_REPORT_SQL),
    (H.state_history_report, H.STATE_HISTORY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, sql))


def test_report_orders(spark, sf_odd):
    rows = H.state_totals_range(spark, sf_odd).collect()
    keys = [(r.cases, r.state) for r in rows]
    assert keys == sorted(keys)
    dates = [r.date for r in H.national_daily_range(spark, sf_odd).collect()]
    assert dates == sorted(dates)
    pos = [r.position for r in H.region_comparison(spark, sf_odd).collect()]
    assert pos == list(range(1, len(pos) + 1))


def test_reversed_range_and_unknown_state_give_nothing(spark, sf_small):
    assert H.national_daily_range(spark, sf_small, "2021-12-31", "2021-01-01").count() == 0
    assert H.state_daily_range(spark, sf_small, state="quinquinbran").count() == 0
    assert H.state_county_rollup(spark, sf_small, "2021-12-31", "2021-01-01").count() == 0


def test_rollup_levels_add_up(spark, sf_odd):
    df = H.state_county_rollup(spark, sf_odd)
    country = df.where("level = 'country'").first()
    states = df.where("level = 'state'").agg(F.sum("cases"), F.sum("deaths")).first()
    counties = df.where("level = 'county'").agg(F.sum("cases"), F.sum("deaths")).first()
    assert (country.cases, country.deaths) == tuple(states) == tuple(counties)


def test_history_report_is_one_scan(spark, sf_small):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        H.national_history_report(spark, sf_small).explain("formatted")
    scans = [line for line in out.getvalue().splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_shares_add_to_one(spark, sf_odd):
    total = H.region_share(spark, sf_odd).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_numbering_in_parts_equals_one_window(spark):
    rows = spark.range(5000).selectExpr(
        "concat('c', id) AS county", "CASE WHEN id % 3 = 0 THEN 0 ELSE id * 7919 % 1000 END AS cases", "id AS deaths")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = reports.ranked_in_parts(rows, "county", f"{tempfile.mkdtemp()}/totals")
        assert out.select(F.col("position")).distinct().count() == 5000
        assert sorted(out.collect()) == sorted(reports.ranked(rows, "county").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_share_aggregates_the_observations_once(spark, sf_odd):
    out = H.county_share(spark, sf_odd)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Window" not in plan
