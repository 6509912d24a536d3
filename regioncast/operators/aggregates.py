"""Grouped sums of the counted measures, and their report orders.

Each report is ``SUM`` of the measures grouped by one key.  Sums are of the stored values as
64-bit integers and keep the measure's name.  Grouping runs as a partial (map-side) aggregate
followed by one hash shuffle on the key; sorting happens only on the aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.operators.cleaning import cleaned
from regioncast.settings import MEASURES


def grouped_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """``SUM`` of each measure per group, as bigint, named like the measure."""
    return df.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def sort_by_date(series: DataFrame, column: str = "date") -> DataFrame:
    """Total ascending order by date (dates are unique in a daily series)."""
    return series.orderBy(column)


def sort_by_total(totals: DataFrame, measure: str, key: str) -> DataFrame:
    """Ascending by the summed value, ties broken by the group key (binary string order)."""
    return totals.orderBy(F.col(measure).asc(), F.col(key).asc())


def daily_totals(
    obs: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    state: str | None = None,
) -> DataFrame:
    """(date, cases, deaths): sums per day of the cleaned rows, for one region or the country."""
    return sort_by_date(grouped_sums(cleaned(obs, start, end, state), ["date"]))


def state_totals(
    obs: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    measures: Sequence[str] = MEASURES,
    order_by: str = "cases",
) -> DataFrame:
    """(state, measures...): sums per state value of the cleaned rows in the range."""
    sums = grouped_sums(cleaned(obs, start, end).select("state", *measures), ["state"], measures)
    return sort_by_total(sums, order_by, "state")


def county_totals(
    obs: DataFrame,
    state: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    measures: Sequence[str] = MEASURES,
    order_by: str = "cases",
) -> DataFrame:
    """(county, measures...): sums per county name of one state's cleaned rows in the range."""
    rows = cleaned(obs, start, end, state).select("county", *measures)
    return sort_by_total(grouped_sums(rows, ["county"], measures), order_by, "county")
