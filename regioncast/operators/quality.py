"""Deduplication, point-in-time rebuilds, new-per-day counts and data-quality checks.

Winner-per-key selections use ``max(struct(...))`` aggregates (map-side partial aggregation, one
shuffle on the key), so a key holding a large share of the rows never lands whole in one task.
Windows are only used after deduplication, where a (state, county) holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.functions.dates import utc_midnight
from regioncast.operators.cleaning import drop_incomplete, latest_per_key
from regioncast.settings import OBSERVATION_COLUMNS

KEY = ("date", "state", "county")
LATE_AFTER_DAYS = 15


def dedupe(obs: DataFrame) -> DataFrame:
    """One row per (date, state, county), nulls equal: latest reported_at, then larger cases,
    larger deaths, larger area_code (nulls lowest).  All seven columns as stored."""
    best = latest_per_key(obs, KEY, ("reported_at", "cases", "deaths", "area_code"))
    return best.select(*OBSERVATION_COLUMNS)


def as_of(obs: DataFrame, moment: dt.datetime) -> DataFrame:
    """The table as it stood at ``moment``: rows reported by then, deduplicated."""
    return dedupe(obs.where(F.col("reported_at") <= F.lit(moment)))


def latest_counts(obs: DataFrame) -> DataFrame:
    """Rows with county, state, cases and deaths, reduced to the latest report per key."""
    rows = drop_incomplete(obs, ["county", "state", "cases", "deaths"])
    return latest_per_key(rows, KEY, ("reported_at", "cases", "deaths"), keep=[*KEY, "cases", "deaths"])


def daily_new(obs: DataFrame) -> DataFrame:
    """(date, state, county, new_cases, new_deaths): differences of each county's running totals
    between consecutive reported days.  Gaps are not filled; negative values stay."""
    kept = latest_counts(obs)
    w = Window.partitionBy("state", "county").orderBy("date")
    out = kept.select(
        *KEY,
        (F.col("cases") - F.coalesce(F.lag("cases").over(w), F.lit(0))).alias("new_cases"),
        (F.col("deaths") - F.coalesce(F.lag("deaths").over(w), F.lit(0))).alias("new_deaths"),
    )
    return out.select("date", "state", "county", "new_cases", "new_deaths")


def latest_cumulative(obs: DataFrame, day: dt.date) -> DataFrame:
    """(state, as_of, cases, deaths, counties): each county's latest report on or before ``day``
    summed per state.  One ``max(struct(date, reported_at, cases, deaths))`` per county picks
    the greatest date and, within it, the latest report."""
    rows = drop_incomplete(obs, ["county", "state", "cases", "deaths"]).where(F.col("date") <= F.lit(day))
    last = rows.groupBy("state", "county").agg(
        F.max(F.struct("date", "reported_at", "cases", "deaths")).alias("_b")
    )
    return last.groupBy("state").agg(
        F.sum("_b.cases").cast("long").alias("cases"),
        F.sum("_b.deaths").cast("long").alias("deaths"),
        F.count("*").cast("long").alias("counties"),
    ).select("state", F.lit(day).alias("as_of"), "cases", "deaths", "counties")


def quality_report(obs: DataFrame) -> DataFrame:
    """Defect counts per state value (null state is its own row).

    The table is shuffled once, by day and county.  There its rows are collapsed to distinct ones with their copy
    counts, those to the figures of each key, and these are added up per state.
    """
    cols = list(OBSERVATION_COLUMNS)
    parts = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = obs.select(*cols).repartition(parts, *KEY).groupBy(*cols).agg(F.count("*").alias("n"))
    n = F.col("n")
    late = F.col("reported_at") >= utc_midnight("date", LATE_AFTER_DAYS)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    # Two or more distinct (cases, deaths) pairs, nulls as values, exactly when the least and greatest pair differ.
    pair = F.struct("cases", "deaths")
    figures = {
        "rows": F.sum(n),
        "null_county": rows_where(F.col("county").isNull()),
        "null_area_code": rows_where(F.col("area_code").isNull()),
        "null_cases": rows_where(F.col("cases").isNull()),
        "null_deaths": rows_where(F.col("deaths").isNull()),
        "incomplete": rows_where(any_null),
        "repeat_rows": F.sum(n - 1),
        "conflict_keys": (F.col("county").isNotNull() & ~F.min(pair).eqNullSafe(F.max(pair))).cast("long"),
        "late_rows": rows_where(late),
    }
    keys = copies.groupBy(*KEY).agg(*[figure.alias(name) for name, figure in figures.items()])
    return keys.groupBy("state").agg(*[F.sum(name).cast("long").alias(name) for name in figures])


def day_gaps(obs: DataFrame) -> DataFrame:
    """(state, county, first_date, last_date, observed_days, missing_days) per county."""
    rows = obs.where(F.col("state").isNotNull() & F.col("county").isNotNull())
    agg = rows.groupBy("state", "county").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").cast("long").alias("observed_days"),
    )
    span = F.datediff("last_date", "first_date").cast("long") + 1
    return agg.withColumn("missing_days", span - F.col("observed_days"))


def increments_in_range(obs: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """(state, new_cases, new_deaths): per state, the daily increments of its counties summed over
    reported days in ``[start, end]`` -- the number of new cases and deaths in the range, which a
    plain sum of running totals is not."""
    rows = daily_new(obs)
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows.groupBy("state").agg(
        F.sum("new_cases").cast("long").alias("new_cases"), F.sum("new_deaths").cast("long").alias("new_deaths")
    )


def national_new_with_average(obs: DataFrame, days: int = 7) -> DataFrame:
    """(date, new_cases, new_deaths, avg_new_cases, avg_new_deaths): the country's daily
    increments and their trailing ``days``-day calendar average (missing days count as absent,
    the average divides by the days present in the window).  The window runs over one row per
    day, so it stays small at any data volume."""
    daily = daily_new(obs).groupBy("date").agg(
        F.sum("new_cases").cast("long").alias("new_cases"), F.sum("new_deaths").cast("long").alias("new_deaths")
    )
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "date", "new_cases", "new_deaths",
        F.avg("new_cases").over(w).alias("avg_new_cases"), F.avg("new_deaths").over(w).alias("avg_new_deaths"),
    )


def weekly_report(obs: DataFrame) -> DataFrame:
    """(state, week_start, new_cases, new_deaths, previous_cases, change, top_county,
    top_county_cases) per state and week from Monday to Sunday with reported days.

    ``previous_cases`` is that of the calendar week directly before, null without rows there;
    ``change`` is relative to it, null unless it is positive.  The top county is the one with the
    most new cases, ties going to the first name.  The window runs over one row per week.
    """
    county_weeks = daily_new(obs).groupBy("state", F.trunc("date", "week").alias("week_start"), "county").agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    weeks = county_weeks.groupBy("state", "week_start").agg(
        F.sum("cases").cast("long").alias("new_cases"), F.sum("deaths").cast("long").alias("new_deaths"),
        F.min(F.struct((-F.col("cases")).alias("fewest"), "county")).alias("top"))
    by_week = Window.partitionBy("state").orderBy(F.unix_date("week_start"))
    previous = F.sum("new_cases").over(by_week.rangeBetween(-7, -7))
    return weeks.withColumn("previous_cases", previous).select(
        "state", "week_start", "new_cases", "new_deaths", "previous_cases",
        F.when(F.col("previous_cases") > 0, F.col("new_cases") / F.col("previous_cases") - 1).alias("change"),
        F.col("top.county").alias("top_county"), (-F.col("top.fewest")).alias("top_county_cases"))
