"""Chart-ready report tables: line, bar, map and pie data, and combined history reports.

Windows in this module only ever run over already-aggregated rows (one row per region or per
county), never over raw observations.  Only rows of states, of which there are few, may meet in
one unpartitioned window; counties are totalled and numbered in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regioncast.operators.cleaning import cleaned
from regioncast.settings import MEASURES


def trend_series(series: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(date, measure, value): each measure of a daily series as a named series on one axis."""
    return series.unpivot("date", list(measures), "measure", "value").select(
        "date", "measure", F.col("value").cast("long").alias("value")
    )


def ranked(totals: DataFrame, key: str, measure: str = "cases") -> DataFrame:
    """(position, region, cases, deaths): ascending by ``measure``, ties by name, no gaps.

    ``totals`` holds one row per state: the ordering window gathers them in one task.
    """
    w = Window.orderBy(F.col(measure).asc(), F.col(key).asc())
    return _positions(totals, key, F.row_number().over(w))


def ranked_in_parts(totals: DataFrame, key: str, staged: str, measure: str = "cases") -> DataFrame:
    """As :func:`ranked`, for any number of rows.

    The rows are split into ranges of the order and written to ``staged``, which fixes the ranges;
    a row's position is its number within its range plus the sizes of the ranges before it.
    """
    parts = totals.repartitionByRange(measure, key).withColumn("_part", F.spark_partition_id())
    parts.write.parquet(staged)
    parts = totals.sparkSession.read.parquet(staged)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(measure, key)
    return _positions(parts.join(sizes, "_part"), key, F.row_number().over(within) + F.col("_before"))


def _positions(totals: DataFrame, key: str, position: Column) -> DataFrame:
    return totals.select(position.cast("int").alias("position"), F.col(key).alias("region"), *MEASURES)


def share_of_total(totals: DataFrame, key: str, measure: str = "cases") -> DataFrame:
    """(region, value, share): each row's part of the sum of ``measure``; null when it is 0.

    The sum is a subquery over ``totals``, whose shuffled sums both sides use.
    """
    total = totals.agg(F.sum(measure).cast("double")).scalar()
    value = F.col(measure).cast("long")
    share = F.when(total != 0, value.cast("double") / total)
    return totals.select(F.col(key).alias("region"), value.alias("value"), share.alias("share"))


def map_values(totals: DataFrame, areas: DataFrame, lo: float = 0.0, hi: float | None = None) -> DataFrame:
    """(area, measure, value, intensity) for every state found exactly in ``areas.state``.

    ``intensity = (value - lo) / (hi - lo)`` clamped to 0..1 on one scale shared by both
    measures; ``hi`` defaults to the largest value of either measure over the kept rows, and
    the intensity is null when ``hi == lo``.  ``areas`` is a dimension of one row per region;
    the planner broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    kept = totals.join(areas.select("state", "area"), "state", "inner")
    long = kept.unpivot(["area"], list(MEASURES), "measure", "value").select(
        "area", "measure", F.col("value").cast("long").alias("value")
    )
    top = F.lit(hi).cast("double") if hi is not None else F.max("value").over(Window.partitionBy()).cast("double")
    low = F.lit(float(lo))
    scaled = (F.col("value").cast("double") - low) / (top - low)
    intensity = F.when(top != low, F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))
    return long.select("area", "measure", "value", intensity.alias("intensity"))


def two_level_report(
    rows: DataFrame,
    region_key: str,
    region_level: str,
) -> DataFrame:
    """(level, date, region, cases, deaths): daily sums and per-``region_key`` sums together.

    Both levels come from one scan through ``GROUPING SETS ((date), (region_key))``: the rows are
    expanded twice in the map-side partial aggregate and shuffled once.  Order: the level
    ``date`` rows by date, then the other level by cases ascending with ties by name.
    """
    agg = rows.groupingSets([["date"], [region_key]], "date", region_key).agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.grouping_id().alias("_gid"),
    )
    by_date = F.col("_gid") == 1
    out = agg.select(
        F.when(by_date, F.lit("date")).otherwise(F.lit(region_level)).alias("level"),
        F.when(by_date, F.col("date")).alias("date"),
        F.when(~by_date, F.col(region_key)).alias("region"),
        *[F.col(m) for m in MEASURES],
        F.when(by_date, 0).otherwise(1).alias("_level_rank"),
    )
    return out.orderBy(
        "_level_rank",
        F.col("date").asc(),
        F.when(F.col("_level_rank") == 1, F.col("cases")).asc(),
        F.col("region").asc(),
    ).drop("_level_rank")


def national_history(obs: DataFrame, start=None, end=None) -> DataFrame:
    """Whole-country history: daily country totals plus per-state totals over the range."""
    return two_level_report(cleaned(obs, start, end), "state", "state")


def state_history(obs: DataFrame, state: str, start=None, end=None) -> DataFrame:
    """One-state drill-down: the state's daily totals plus per-county totals over the range."""
    return two_level_report(cleaned(obs, start, end, state), "county", "county")


def county_state_country_rollup(
    obs: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> DataFrame:
    """(level, state, county, cases, deaths) per county, per state and for the country.

    ``ROLLUP(state, county)`` in one aggregate.  On an empty range there are no groups, so the
    country row is present only when the range has rows.
    """
    agg = cleaned(obs, start, end).rollup("state", "county").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("county"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("country"))
    )
    return agg.select(level.alias("level"), "state", "county", *MEASURES)
