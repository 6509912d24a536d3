"""Recovered rows and complete daily counts on small tables built by the test (all names are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regioncast.operators import repair as Rp
from regioncast.settings import OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA

AT = dt.datetime(2021, 1, 9)


def _observed(spark, rows):
    return spark.createDataFrame([(dt.date(2021, 1, d), *rest, AT) for d, *rest in rows], OBSERVATIONS_SCHEMA)


def _aliases(spark):
    rows = [("A", "Aland", "state"), ("a2", "Aland", "state"), ("B", "Bo", "state"), ("b", "BO", "state"), ("all", None, "country")]
    return spark.createDataFrame(rows, "alias string, state string, level string")


def test_places_are_recovered_only_without_doubt(spark):
    cases = [  # county, state, area code; then what they become and the status
        (("Ash", "Aland", "01"), ("Ash", "Aland", "01", "complete")),
        (("Ash", " ALAND ", "01"), ("Ash", "Aland", "01", "repaired")),
        (("Ash", "Aland", None), ("Ash", "Aland", "01", "repaired")),
        ((None, None, "03"), ("Ash", "Cee", "03", "repaired")),
        (("Ash", None, None), ("Ash", None, None, "incomplete")),  # neither the code nor both others
        (("Elm", "Bo", "02"), ("Elm", "Bo", "02", "complete")),
        (("Fir", "Bo", "02"), ("Fir", "Bo", "02", "complete")),
        ((None, "Bo", "02"), (None, "Bo", "02", "incomplete")),  # two counties share the code
        (("Fir", None, "02"), ("Fir", "Bo", "02", "repaired")),
        (("Oak", "Bo", None), ("Oak", "Bo", None, "incomplete")),  # no complete row of that county
        (("Elm", "bo", "02"), ("Elm", "bo", "02", "complete")),  # like two names
        (("Ash", "Cee", "03"), ("Ash", "Cee", "03", "complete")),
        (("Fir", "Aland", "01"), ("Fir", "Aland", "01", "complete")),
        ((None, None, None), (None, None, None, "incomplete")),
    ]
    obs = _observed(spark, [(1, *place, i, 0) for i, (place, _) in enumerate(cases)])
    found = Rp.recover_incomplete(obs.unionByName(obs), _aliases(spark))
    assert found.count() == 2 * len(cases)
    got = {r.cases: (r.county, r.state, r.area_code, r.status) for r in found.collect()}
    assert got == {i: wanted for i, (_, wanted) in enumerate(cases)}
    again = Rp.recover_incomplete(found.drop("status"), _aliases(spark))
    columns = list(OBSERVATION_COLUMNS)
    assert again.select(columns).exceptAll(found.select(columns)).isEmpty()


def test_daily_counts_fall_and_skip_days(spark):
    rows = [(1, 10, 1), (2, 16, 2), (3, 13, 2), (6, 19, 2)]
    obs = _observed(spark, [(d, "Ash", "Aland", None, c, x) for d, c, x in rows])
    got = [(r.date.day, r.reported, r.new_cases, r.new_deaths) for r in Rp.complete_daily_counts(obs).orderBy("date").collect()]
    assert got == [(1, True, 10, 1), (2, True, 3, 1), (3, True, 0, 0), (4, False, 2, 0), (5, False, 2, 0), (6, True, 2, 0)]


def test_daily_counts_add_up(spark, sf_odd):
    obs = spark.read.parquet(f"{sf_odd}/observations.parquet")
    days = Rp.complete_daily_counts(obs)
    sums = days.groupBy("state", "county").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"), F.min("date").alias("first"))
    last = Rp.latest_counts(obs).groupBy("state", "county").agg(F.max(F.struct("date", "cases", "deaths")).alias("last"))
    wrong = sums.join(last, ["state", "county"]).where("abs(cases - last.cases) > 1e-6 * last.cases or abs(deaths - last.deaths) > 1e-6 * last.deaths")
    assert wrong.isEmpty() and sums.count() == last.count()
    assert days.join(sums.select("state", "county", "first"), ["state", "county"]).where("date > first and (new_cases < 0 or new_deaths < 0)").isEmpty()
