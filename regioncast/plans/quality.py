"""Jobs that judge and repair the observation table before reports use it.

Observation rows can repeat exactly, come again for the same day and county with other counts
and a later arrival time, arrive late, or miss values.  These jobs deduplicate, rebuild the
table as of a past moment, derive per-day increments from running totals, take each county's
latest running total, and count the defects per region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regioncast.functions.dates import to_date_value
from regioncast.operators import quality as Qy
from regioncast.operators import repair as Rp
from regioncast.sources.tables import observations, read_table
from regioncast.storage import new_run_dir

DEFAULT_AS_OF = dt.datetime(2021, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF_DAY = "2022-05-13"


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (date, state, county): the latest report."""
    return Qy.dedupe(observations(spark, data_dir))


_DEDUPE_BODY = """
SELECT date, county, state, area_code, cases, deaths, reported_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, state, county
    ORDER BY reported_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST, area_code DESC NULLS LAST) AS rn
  FROM observations {where}) WHERE rn = 1
"""
DEDUPE_OBSERVATIONS_SQL = _DEDUPE_BODY.format(where="")


def observations_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood at ``as_of`` (a UTC instant unless it carries its own zone)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return Qy.as_of(observations(spark, data_dir), as_of)


OBSERVATIONS_AS_OF_SQL = _DEDUPE_BODY.format(where="WHERE reported_at <= TIMESTAMPTZ '2021-06-30 00:00:00+00'")


def daily_new_from_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per county and reported day, from the running totals."""
    return Qy.daily_new(observations(spark, data_dir))


_COUNTED_SQL = """
SELECT date, state, county, cases, deaths FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, state, county ORDER BY reported_at DESC, cases DESC, deaths DESC) AS rn
  FROM observations WHERE county IS NOT NULL AND state IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL)
WHERE rn = 1
"""
DAILY_NEW_FROM_CUMULATIVE_SQL = f"""
SELECT date, state, county,
       cases - COALESCE(LAG(cases) OVER w, 0) AS new_cases,
       deaths - COALESCE(LAG(deaths) OVER w, 0) AS new_deaths
FROM ({_COUNTED_SQL}) WINDOW w AS (PARTITION BY state, county ORDER BY date)
"""


def latest_cumulative_by_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF_DAY) -> DataFrame:
    """Running totals per state as of a day, from each county's latest report on or before it."""
    return Qy.latest_cumulative(observations(spark, data_dir), to_date_value(as_of))


LATEST_CUMULATIVE_BY_STATE_SQL = f"""
SELECT state, DATE '{DEFAULT_AS_OF_DAY}' AS as_of, CAST(SUM(cases) AS BIGINT) AS cases,
       CAST(SUM(deaths) AS BIGINT) AS deaths, COUNT(*) AS counties
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY state, county ORDER BY date DESC) AS k
      FROM ({_COUNTED_SQL}) WHERE date <= DATE '{DEFAULT_AS_OF_DAY}')
WHERE k = 1 GROUP BY state
"""


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per region, to judge a load before use."""
    return Qy.quality_report(observations(spark, data_dir))


OBSERVATION_QUALITY_REPORT_SQL = """
WITH o AS (SELECT *, COUNT(*) OVER (PARTITION BY date, county, state, area_code, cases, deaths, reported_at) AS n,
                  ROW_NUMBER() OVER (PARTITION BY date, county, state, area_code, cases, deaths, reported_at) AS k
           FROM observations),
c AS (SELECT state, COUNT(*) AS conflict_keys FROM (
        SELECT state, date, county FROM observations WHERE county IS NOT NULL
        GROUP BY state, date, county HAVING COUNT(DISTINCT (cases, deaths)) >= 2) GROUP BY state),
s AS (SELECT state, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE county IS NULL) AS null_county,
        COUNT(*) FILTER (WHERE area_code IS NULL) AS null_area_code,
        COUNT(*) FILTER (WHERE cases IS NULL) AS null_cases,
        COUNT(*) FILTER (WHERE deaths IS NULL) AS null_deaths,
        COUNT(*) FILTER (WHERE date IS NULL OR county IS NULL OR state IS NULL OR area_code IS NULL
                         OR cases IS NULL OR deaths IS NULL OR reported_at IS NULL) AS incomplete,
        COUNT(*) FILTER (WHERE k > 1) AS repeat_rows,
        COUNT(*) FILTER (WHERE reported_at >= CAST(date + 15 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows
      FROM o GROUP BY state)
SELECT s.state, s.rows, s.null_county, s.null_area_code, s.null_cases, s.null_deaths, s.incomplete,
       s.repeat_rows, COALESCE(c.conflict_keys, 0) AS conflict_keys, s.late_rows
FROM s LEFT JOIN c ON s.state IS NOT DISTINCT FROM c.state
"""


def county_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing between each county's first and last reported day."""
    return Qy.day_gaps(observations(spark, data_dir))


COUNTY_DAY_GAPS_SQL = """
SELECT state, county, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS observed_days,
       CAST(MAX(date) - MIN(date) + 1 - COUNT(DISTINCT date) AS BIGINT) AS missing_days
FROM observations WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY state, county
"""


DEFAULT_START = "2021-01-01"
DEFAULT_END = "2021-12-31"


def state_new_cases_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """New cases and deaths per state over a date range, from the counties' daily increments."""
    return Qy.increments_in_range(observations(spark, data_dir), to_date_value(start), to_date_value(end))


STATE_NEW_CASES_RANGE_SQL = f"""
SELECT state, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
FROM ({DAILY_NEW_FROM_CUMULATIVE_SQL}) WHERE date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
GROUP BY state
"""


def national_new_cases_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The country's new cases and deaths per day with their trailing 7-day average."""
    return Qy.national_new_with_average(observations(spark, data_dir), days).orderBy("date")


NATIONAL_NEW_CASES_AVERAGE_SQL = f"""
WITH d AS (SELECT date, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
           FROM ({DAILY_NEW_FROM_CUMULATIVE_SQL}) GROUP BY date)
SELECT date, new_cases, new_deaths,
       AVG(new_cases) OVER w AS avg_new_cases, AVG(new_deaths) OVER w AS avg_new_deaths
FROM d WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def weekly_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's new cases and deaths by week, the change from the week before, and the county
    hit hardest."""
    return Qy.weekly_report(observations(spark, data_dir))


WEEKLY_SITUATION_REPORT_SQL = f"""
WITH c AS (SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start, county,
                  CAST(SUM(new_cases) AS BIGINT) AS cases, CAST(SUM(new_deaths) AS BIGINT) AS deaths
           FROM ({DAILY_NEW_FROM_CUMULATIVE_SQL}) GROUP BY ALL),
w AS (SELECT state, week_start, CAST(SUM(cases) AS BIGINT) AS new_cases, CAST(SUM(deaths) AS BIGINT) AS new_deaths
      FROM c GROUP BY ALL),
t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state, week_start ORDER BY cases DESC, county) AS k FROM c)
SELECT w.state, w.week_start, w.new_cases, w.new_deaths, p.new_cases AS previous_cases,
       CASE WHEN p.new_cases > 0 THEN w.new_cases / p.new_cases - 1 END AS change, t.county, t.cases
FROM w JOIN t ON t.state = w.state AND t.week_start = w.week_start AND t.k = 1
LEFT JOIN w p ON p.state = w.state AND p.week_start = w.week_start - 7
"""


def recover_incomplete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its region's spelling corrected and its gaps filled from the other rows, as far as
    they leave no doubt.  The repaired table is written to the folder of the run and read back."""
    table = f"{new_run_dir(spark, 'recover_incomplete_observations')}/observations"
    Rp.recover_incomplete(observations(spark, data_dir), read_table(spark, data_dir, "aliases")).write.parquet(table)
    return spark.read.parquet(table)


RECOVER_INCOMPLETE_OBSERVATIONS_SQL = """
WITH n AS (SELECT DISTINCT state AS name FROM aliases WHERE level = 'state' AND state IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER () AS id FROM observations),
s AS (SELECT o.* REPLACE (CASE WHEN state IN (SELECT name FROM n) THEN state
                               WHEN l.names = 1 THEN l.name ELSE state END AS state), o.state AS old_state
      FROM o LEFT JOIN (SELECT lower(trim(name)) AS folded, COUNT(*) AS names, MIN(name) AS name FROM n GROUP BY folded) l
      ON lower(trim(o.state)) = l.folded),
d AS (SELECT DISTINCT area_code AS a, state AS s, county AS c FROM s
      WHERE area_code IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL),
g AS (SELECT DISTINCT area_code, state, county FROM s
      WHERE (area_code IS NULL AND state IS NOT NULL AND county IS NOT NULL)
         OR (area_code IS NOT NULL AND (state IS NULL OR county IS NULL))),
f AS (SELECT g.*, MIN(a) AS a, MIN(s) AS s, MIN(c) AS c FROM g JOIN d
      ON (area_code IS NULL OR area_code = a) AND (state IS NULL OR state = s) AND (county IS NULL OR county = c)
      GROUP BY ALL HAVING COUNT(*) = 1),
r AS (SELECT s.date, COALESCE(s.county, f.c) AS county, COALESCE(s.state, f.s) AS state,
             COALESCE(s.area_code, f.a) AS area_code, s.cases, s.deaths, s.reported_at,
             s.county AS old_county, s.old_state, s.area_code AS old_code
      FROM s LEFT JOIN f ON s.area_code IS NOT DISTINCT FROM f.area_code
        AND s.state IS NOT DISTINCT FROM f.state AND s.county IS NOT DISTINCT FROM f.county)
SELECT date, county, state, area_code, cases, deaths, reported_at,
       CASE WHEN date IS NULL OR county IS NULL OR state IS NULL OR area_code IS NULL OR cases IS NULL
              OR deaths IS NULL OR reported_at IS NULL THEN 'incomplete'
            WHEN (county, state, area_code) IS DISTINCT FROM (old_county, old_state, old_code) THEN 'repaired'
            ELSE 'complete' END AS status
FROM r
"""


def repair_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths for every day of every county, without negative days after corrections or jumps after
    missing days."""
    return Rp.complete_daily_counts(observations(spark, data_dir))


REPAIR_DAILY_COUNTS_SQL = f"""
WITH k AS (SELECT state, county, date,
                  MIN(cases) OVER later AS cases, MIN(deaths) OVER later AS deaths
           FROM ({_COUNTED_SQL})
           WINDOW later AS (PARTITION BY state, county ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
p AS (SELECT *, LAG(date) OVER w AS since, cases - COALESCE(LAG(cases) OVER w, 0) AS c,
             deaths - COALESCE(LAG(deaths) OVER w, 0) AS d
      FROM k WINDOW w AS (PARTITION BY state, county ORDER BY date)),
e AS (SELECT *, UNNEST(range(CASE WHEN since IS NULL THEN 1 ELSE date - since END)) AS back FROM p)
SELECT state, county, CAST(date - CAST(back AS INTEGER) AS DATE) AS date, back = 0 AS reported,
       c / COALESCE(date - since, 1) AS new_cases, d / COALESCE(date - since, 1) AS new_deaths
FROM e
"""
