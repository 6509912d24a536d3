"""Weekly curves and stable groups of counties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from regioncast.ml.grouping import group_curves, weekly_curves
from regioncast.operators.quality import latest_counts
from regioncast.plans.similarity import group_similar_counties
from regioncast.settings import OBSERVATIONS_SCHEMA

CURVES = "state string, county string, curve array<double>"


def _plain_curves(kept):
    """{(state, county): curve} computed day by day from the kept rows."""
    first, last = kept.date.min(), kept.date.max()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sundays = [d for d in days if d.weekday() == 6]
    found = {}
    for place, rows in kept.sort_values("date").groupby(["state", "county"]):
        total = rows.cases.iloc[-1]
        if total > 0:
            so_far = [rows.cases[rows.date <= d] for d in sundays]
            found[place] = [s.iloc[-1] / total if len(s) else 0.0 for s in so_far]
    return found


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_groups_are_stable(spark, request, which):
    data_dir = request.getfixturevalue(which)
    obs = spark.read.parquet(f"{data_dir}/observations.parquet")
    expected = _plain_curves(latest_counts(obs).toPandas())
    curves = {(r.state, r.county): r.curve for r in weekly_curves(obs).collect()}
    assert curves.keys() == expected.keys() and all(np.allclose(curves[p], expected[p], atol=1e-12) for p in curves)
    found = group_similar_counties(spark, data_dir, k=5).toPandas()
    places = list(zip(found.state, found.county))
    assert len(places) == len(set(places)) == len(curves)
    values, group = np.array([curves[p] for p in places]), found.group.to_numpy()
    assert set(group) == set(range(1, min(5, len(np.unique(values, axis=0))) + 1))
    centres = np.array([values[group == g].mean(axis=0) for g in sorted(set(group))])
    distances = np.linalg.norm(values[:, None] - centres[None], axis=2)
    own = distances[np.arange(len(group)), group - 1]
    assert np.allclose(own, found.distance, atol=1e-9) and (distances.min(axis=1) >= 0.99 * own - 1e-12).all()


def test_few_different_curves_have_groups_of_their_own(spark):
    rows = [("A", str(i), [float(i % 3), 1.0]) for i in range(9)]
    curves = spark.createDataFrame(rows, CURVES)
    found = group_curves(curves, 4).toPandas()
    assert (found.distance == 0).all() and found.groupby(found.county.astype(int) % 3).group.nunique().tolist() == [1, 1, 1]
    assert sorted(found.group.unique()) == [1, 2, 3]
    assert group_curves(curves.limit(0), 4).isEmpty()
    one = group_curves(curves, 1).toPandas()
    assert set(one.group) == {1} and sorted(one.distance.round(9).unique()) == [0, 1]
    with pytest.raises(ValueError, match="k must"):
        group_curves(curves, 0)


def test_no_group_is_empty(spark):
    """Many copies of two curves and a few others: each of the five groups still gets a county."""
    rows = [("A", str(i), [float(i % 2), 0.0]) for i in range(200)] + [("B", str(i), [0.5 + i / 100, 0.01 * i]) for i in range(4)]
    found = group_curves(spark.createDataFrame(rows, CURVES), 5).toPandas()
    assert len(found) == len(rows) and set(found.group) == {1, 2, 3, 4, 5}


def test_tables_without_counts(spark):
    none = weekly_curves(spark.createDataFrame([], OBSERVATIONS_SCHEMA))
    assert none.columns == ["state", "county", "curve"] and none.isEmpty()
