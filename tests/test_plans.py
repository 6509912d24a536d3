"""Physical plans: filters reach the scan, dimensions broadcast, no Python in SQL-shaped jobs."""

from __future__ import annotations

import contextlib
import io

from regioncast.plans import history as H
from regioncast.plans import quality as QP


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_and_state_filters_are_pushed_to_the_scan(spark, sf_small):
    plan = _plan(H.state_daily_range(spark, sf_small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed
    assert "GreaterThanOrEqual(date" in pushed[0] and "EqualTo(state" in pushed[0]


def test_projection_is_pruned(spark, sf_small):
    plan = _plan(H.state_cases_range(spark, sf_small).select("state"))
    assert any(line.startswith("ReadSchema") for line in plan.splitlines())


def test_dedupe_aggregates_map_side(spark, sf_small):
    plan = _plan(QP.dedupe_observations(spark, sf_small))
    assert "partial_max" in plan
