"""Properties of the reports on generated tables: levels reconcile and ranges add up."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regioncast.operators import aggregates as A
from regioncast.operators import reports as R
from regioncast.settings import OBSERVATIONS_SCHEMA

D0 = dt.date(2021, 1, 1)

row = st.tuples(
    st.integers(0, 20),                      # day offset
    st.sampled_from(["Ash", "Elm", "Fir"]),  # county
    st.sampled_from(["Aland", "Bo", "Bo "]),  # state (a trailing space is another state)
    st.one_of(st.none(), st.just("01")),     # area code, sometimes missing
    st.integers(0, 1000),
    st.one_of(st.none(), st.integers(0, 50)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _obs(spark, rows):
    data = [(D0 + dt.timedelta(days=d), c, s, a, x, y, dt.datetime(2021, 2, 1)) for d, c, s, a, x, y in rows]
    return spark.createDataFrame(data, OBSERVATIONS_SCHEMA)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40), cut=st.integers(0, 21))
def test_adjacent_ranges_add_up(spark, rows, cut):
    obs = _obs(spark, rows)
    mid = D0 + dt.timedelta(days=cut)
    whole = {r.state: (r.cases, r.deaths) for r in A.state_totals(obs, D0, D0 + dt.timedelta(days=30)).collect()}
    left = {r.state: (r.cases, r.deaths) for r in A.state_totals(obs, D0, mid - dt.timedelta(days=1)).collect()}
    right = {r.state: (r.cases, r.deaths) for r in A.state_totals(obs, mid, D0 + dt.timedelta(days=30)).collect()}
    for state, (c, d) in whole.items():
        lc, ld = left.get(state, (0, 0))
        rc, rd = right.get(state, (0, 0))
        assert (c, d) == (lc + rc, ld + rd)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_levels_reconcile_and_shares_sum_to_one(spark, rows):
    obs = _obs(spark, rows)
    report = R.national_history(obs, D0, D0 + dt.timedelta(days=30)).collect()
    by_date = [(r.cases, r.deaths) for r in report if r.level == "date"]
    by_state = [(r.cases, r.deaths) for r in report if r.level == "state"]
    assert tuple(map(sum, zip(*by_date))) == tuple(map(sum, zip(*by_state))) or (not by_date and not by_state)
    totals = A.grouped_sums(obs.na.drop(), ["state"], ["cases"])
    shares = R.share_of_total(totals, "state").agg(F.sum("share"), F.sum("value")).first()
    if shares[1]:
        assert abs(shares[0] - 1.0) < 1e-9
    for state in {r.region for r in report if r.level == "state"}:
        drill = R.state_history(obs, state, D0, D0 + dt.timedelta(days=30)).collect()
        days = sum(r.cases for r in drill if r.level == "date")
        counties = sum(r.cases for r in drill if r.level == "county")
        assert days == counties == next(r.cases for r in report if r.level == "state" and r.region == state)
