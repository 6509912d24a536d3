"""The labelled daily series a forecast trains on, and the calendar it scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.functions.dates import calendar_feature_columns, to_date_value
from regioncast.operators.aggregates import daily_totals
from regioncast.operators.quality import daily_new
from regioncast.settings import MEASURES


def check_measure(measure: str) -> str:
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {', '.join(MEASURES)}")
    return measure


def select_measure(series: DataFrame, measure: str) -> DataFrame:
    """(date, label): the chosen measure of a daily series.  An unknown measure is an error."""
    check_measure(measure)
    return series.select("date", F.col(measure).alias("label"))


def region_series(obs: DataFrame, state: str | None, measure: str) -> DataFrame:
    """(date, label): sums of ``measure`` per date over the cleaned rows of one region
    (``state=None`` for the whole country).  One row per date with rows; gaps stay absent."""
    check_measure(measure)
    return select_measure(daily_totals(obs, state=state), measure)


def increment_series(obs: DataFrame, state: str | None, measure: str) -> DataFrame:
    """(date, label): new cases or deaths per reported day of one region (``None`` for the
    country), summed from its counties' daily increments (latest report per county and day)."""
    check_measure(measure)
    rows = daily_new(obs)
    if state is not None:
        rows = rows.where(F.col("state") == F.lit(state))
    return rows.groupBy("date").agg(F.sum(f"new_{measure}").cast("long").alias("label"))


def history_bounds(obs: DataFrame) -> tuple[dt.date, dt.date]:
    """Least and greatest date of the table (all rows, before cleaning).  One tiny aggregate."""
    row = obs.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if row is None or row["first"] is None:
        raise ValueError("the observation table has no dates")
    return row["first"], row["last"]


def scoring_calendar(
    spark: SparkSession,
    first: str | dt.date,
    last: str | dt.date,
    horizon: int,
    with_features: bool = True,
) -> DataFrame:
    """The consecutive dates ``first + i`` for ``i = 0 .. (last - first) + horizon - 1``.

    ``horizon = 1`` ends on ``last`` and ``horizon = 0`` stops a day before it.  ``is_future`` is
    true after ``last``.  Dates come from ``spark.range``, so they are generated in parallel
    on the executors rather than built as a list on the driver.  A negative horizon is an error.
    """
    if horizon is None or int(horizon) != horizon or horizon < 0:
        raise ValueError(f"horizon must be a whole number >= 0, got {horizon!r}")
    first, last = to_date_value(first), to_date_value(last)
    n = max((last - first).days + int(horizon), 0)
    dates = spark.range(n).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )
    dates = dates.select("date", (F.col("date") > F.lit(last)).alias("is_future"))
    if with_features:
        dates = dates.select("date", "is_future", *calendar_feature_columns("date"))
    return dates
