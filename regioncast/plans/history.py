"""History jobs: daily and per-region sums of the observation table over a date range.

These are the history action of the application: the country's or one region's daily series
(the line chart), per-region and per-county totals (bar, map and pie charts), and combined
reports that compute several of them in one scan.

"Cleaned rows" are observation rows with no null in any column (even columns no report reads);
repeated rows count each time.  Sums are of the stored running totals, so totals over a range
add the running total of every day again; they are meaningful as-is only for per-day
increments, and are kept that way so results stay comparable with existing reports.

Each job has a DuckDB statement beside it (``*_SQL``) stating the same result over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regioncast.operators import aggregates as agg
from regioncast.operators import reports
from regioncast.functions.dates import to_date_value
from regioncast.operators.cleaning import cleaned, drop_incomplete, filter_date_range
from regioncast.sources.sql import parameterized_sql, register_view
from regioncast.sources.tables import observations, read_table
from regioncast.storage import new_run_dir

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2021-12-31"
DEFAULT_STATE = "Quinquinbran"

# Predicate of a complete observation row, shared by the SQL statements below.
_COMPLETE = (
    "date IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL AND area_code IS NOT NULL "
    "AND cases IS NOT NULL AND deaths IS NOT NULL AND reported_at IS NOT NULL"
)
_RANGE = f"{_COMPLETE} AND date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'"
_STATE_RANGE = f"{_RANGE} AND state = '{DEFAULT_STATE}'"


# --- full-history series and totals -------------------------------------------------------

def national_daily_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country's full daily series (date, cases, deaths): the whole-country forecast input."""
    return agg.daily_totals(observations(spark, data_dir))


NATIONAL_DAILY_ALL_SQL = f"""
SELECT date, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_COMPLETE} GROUP BY date ORDER BY date
"""


def state_daily_all(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One region's full daily series: the forecast input for that region."""
    return agg.daily_totals(observations(spark, data_dir), state=state)


STATE_DAILY_ALL_SQL = f"""
SELECT date, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_COMPLETE} AND state = '{DEFAULT_STATE}' GROUP BY date ORDER BY date
"""


def state_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per state value, by cases then state."""
    return agg.state_totals(observations(spark, data_dir))


STATE_TOTALS_ALL_SQL = f"""
SELECT state, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_COMPLETE} GROUP BY state ORDER BY cases, state
"""


def state_cases_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time cases per state value."""
    return agg.state_totals(observations(spark, data_dir), measures=["cases"], order_by="cases")


STATE_CASES_ALL_SQL = f"""
SELECT state, CAST(SUM(cases) AS BIGINT) AS cases
FROM observations WHERE {_COMPLETE} GROUP BY state ORDER BY cases, state
"""


def state_deaths_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time deaths per state value."""
    return agg.state_totals(observations(spark, data_dir), measures=["deaths"], order_by="deaths")


STATE_DEATHS_ALL_SQL = f"""
SELECT state, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_COMPLETE} GROUP BY state ORDER BY deaths, state
"""


# --- row selections -------------------------------------------------------------------------

def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Observation rows with no null in any column of ``subset`` (default: all seven)."""
    return drop_incomplete(observations(spark, data_dir), subset)


DROP_INCOMPLETE_SQL = f"SELECT * FROM observations WHERE {_COMPLETE}"


def date_range_rows(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Cleaned rows with start <= date <= end; a missing bound means no limit."""
    return drop_incomplete(filter_date_range(observations(spark, data_dir), start, end))


FILTER_DATE_RANGE_SQL = f"SELECT * FROM observations WHERE {_RANGE}"


def region_rows(
    spark: SparkSession, data_dir: str, state: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Cleaned rows of one region in a date range; ``state=None`` keeps the whole country."""
    return cleaned(observations(spark, data_dir), start, end, state)


FILTER_REGION_SQL = FILTER_DATE_RANGE_SQL


# --- range reports ----------------------------------------------------------------------------

def national_daily_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Country totals per day over an inclusive date range."""
    return agg.daily_totals(observations(spark, data_dir), start, end)


NATIONAL_DAILY_RANGE_SQL = f"""
SELECT date, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE} GROUP BY date ORDER BY date
"""


# The daily-totals report as SQL over a registered view, with the range bound as parameters.
DAILY_TOTALS_VIEW_SQL = """
SELECT date, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM {view} WHERE date BETWEEN :start AND :end GROUP BY date ORDER BY date
"""


def national_daily_sql(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, view: str = "observations_clean"
) -> DataFrame:
    """Country totals per day through SQL: the cleaned table is exposed as the view ``view``
    and queried with the range bound as typed parameters (never spliced into the text)."""
    register_view(drop_incomplete(observations(spark, data_dir)), view)
    return parameterized_sql(
        spark, DAILY_TOTALS_VIEW_SQL.format(view=view),
        start=to_date_value(start), end=to_date_value(end),
    )


def state_daily_range(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """One region's totals per day over an inclusive date range."""
    return agg.daily_totals(observations(spark, data_dir), start, end, state)


STATE_DAILY_RANGE_SQL = f"""
SELECT date, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_STATE_RANGE} GROUP BY date ORDER BY date
"""


def state_totals_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Totals per state over a date range, by cases then state."""
    return agg.state_totals(observations(spark, data_dir), start, end)


STATE_TOTALS_RANGE_SQL = f"""
SELECT state, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE} GROUP BY state ORDER BY cases, state
"""


def state_cases_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cases per state over a date range (map and pie input)."""
    return agg.state_totals(observations(spark, data_dir), start, end, ["cases"], "cases")


STATE_CASES_RANGE_SQL = f"""
SELECT state, CAST(SUM(cases) AS BIGINT) AS cases
FROM observations WHERE {_RANGE} GROUP BY state ORDER BY cases, state
"""


def state_deaths_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Deaths per state over a date range (map input)."""
    return agg.state_totals(observations(spark, data_dir), start, end, ["deaths"], "deaths")


STATE_DEATHS_RANGE_SQL = f"""
SELECT state, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE} GROUP BY state ORDER BY deaths, state
"""


def county_totals_range(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Totals per county of one state over a date range, by cases then county."""
    return agg.county_totals(observations(spark, data_dir), state, start, end)


COUNTY_TOTALS_RANGE_SQL = f"""
SELECT county, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_STATE_RANGE} GROUP BY county ORDER BY cases, county
"""


def county_cases_range(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Cases per county of one state over a date range (pie input)."""
    return agg.county_totals(observations(spark, data_dir), state, start, end, ["cases"], "cases")


COUNTY_CASES_RANGE_SQL = f"""
SELECT county, CAST(SUM(cases) AS BIGINT) AS cases
FROM observations WHERE {_STATE_RANGE} GROUP BY county ORDER BY cases, county
"""


def state_county_rollup(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Totals per county, per state and for the country over a range, in one aggregate."""
    return reports.county_state_country_rollup(observations(spark, data_dir), start, end)


STATE_COUNTY_ROLLUP_SQL = f"""
SELECT CASE GROUPING(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'country' END AS level,
       state, county, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE}
GROUP BY ROLLUP (state, county)
HAVING COUNT(*) > 0
"""


# --- chart data -------------------------------------------------------------------------------

def trend_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Line-chart data: the country's daily cases and deaths as two named series."""
    return reports.trend_series(agg.daily_totals(observations(spark, data_dir), start, end))


TREND_SERIES_SQL = f"""
WITH d AS (SELECT date, SUM(cases) AS cases, SUM(deaths) AS deaths FROM observations WHERE {_RANGE} GROUP BY date)
SELECT date, 'cases' AS measure, CAST(cases AS BIGINT) AS value FROM d
UNION ALL
SELECT date, 'deaths' AS measure, CAST(deaths AS BIGINT) AS value FROM d
"""


def region_comparison(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Bar-chart data: states ranked by cases over the range, deaths beside them."""
    totals = agg.grouped_sums(cleaned(observations(spark, data_dir), start, end), ["state"])
    return reports.ranked(totals, "state").orderBy("position")


REGION_COMPARISON_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cases, state) AS INTEGER) AS position, state AS region, cases, deaths
FROM (SELECT state, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
      FROM observations WHERE {_RANGE} GROUP BY state)
ORDER BY position
"""


def county_comparison(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Bar-chart data: the counties of one state ranked by cases over the range."""
    totals = agg.grouped_sums(cleaned(observations(spark, data_dir), start, end, state), ["county"])
    staged = f"{new_run_dir(spark, 'county_comparison')}/totals"
    return reports.ranked_in_parts(totals, "county", staged).orderBy("position")


COUNTY_COMPARISON_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cases, county) AS INTEGER) AS position, county AS region, cases, deaths
FROM (SELECT county, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
      FROM observations WHERE {_STATE_RANGE} GROUP BY county)
ORDER BY position
"""


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: each state's part of all-time cases."""
    totals = agg.grouped_sums(cleaned(observations(spark, data_dir)).select("state", "cases"), ["state"], ["cases"])
    return reports.share_of_total(totals, "state")


REGION_SHARE_SQL = f"""
WITH t AS (SELECT state, CAST(SUM(cases) AS BIGINT) AS value FROM observations WHERE {_COMPLETE} GROUP BY state)
SELECT state AS region, value,
       CASE WHEN (SELECT SUM(value) FROM t) <> 0
            THEN CAST(value AS DOUBLE) / CAST((SELECT SUM(value) FROM t) AS DOUBLE) END AS share
FROM t
"""


def county_share(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Pie-chart data: each county's part of one state's cases over the range."""
    rows = cleaned(observations(spark, data_dir), start, end, state).select("county", "cases")
    return reports.share_of_total(agg.grouped_sums(rows, ["county"], ["cases"]), "county")


COUNTY_SHARE_SQL = f"""
WITH t AS (SELECT county, CAST(SUM(cases) AS BIGINT) AS value FROM observations WHERE {_STATE_RANGE} GROUP BY county)
SELECT county AS region, value,
       CASE WHEN (SELECT SUM(value) FROM t) <> 0
            THEN CAST(value AS DOUBLE) / CAST((SELECT SUM(value) FROM t) AS DOUBLE) END AS share
FROM t
"""


def region_map_values(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Map data: both measures per map area over the range, on one shared colour scale."""
    totals = agg.grouped_sums(cleaned(observations(spark, data_dir), start, end), ["state"])
    return reports.map_values(totals, read_table(spark, data_dir, "areas"))


REGION_MAP_VALUES_SQL = f"""
WITH t AS (SELECT state, CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
           FROM observations WHERE {_RANGE} GROUP BY state),
k AS (SELECT a.area, t.cases, t.deaths FROM t JOIN areas a ON a.state = t.state),
l AS (SELECT area, 'cases' AS measure, cases AS value FROM k
      UNION ALL SELECT area, 'deaths' AS measure, deaths AS value FROM k),
h AS (SELECT CAST(MAX(value) AS DOUBLE) AS hi FROM l)
SELECT area, measure, value,
       CASE WHEN h.hi <> 0.0 THEN GREATEST(0.0, LEAST(1.0, (CAST(value AS DOUBLE) - 0.0) / (h.hi - 0.0))) END AS intensity
FROM l, h
"""


def national_history_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Whole-country history: daily country totals and per-state totals, from one scan."""
    return reports.national_history(observations(spark, data_dir), start, end)


NATIONAL_HISTORY_REPORT_SQL = f"""
SELECT 'date' AS level, date, CAST(NULL AS VARCHAR) AS region,
       CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE} GROUP BY date
UNION ALL
SELECT 'state' AS level, CAST(NULL AS DATE) AS date, state AS region,
       CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_RANGE} GROUP BY state
"""


def state_history_report(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """One-state drill-down: daily totals of the state and per-county totals, from one scan."""
    return reports.state_history(observations(spark, data_dir), state, start, end)


STATE_HISTORY_REPORT_SQL = f"""
SELECT 'date' AS level, date, CAST(NULL AS VARCHAR) AS region,
       CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_STATE_RANGE} GROUP BY date
UNION ALL
SELECT 'county' AS level, CAST(NULL AS DATE) AS date, county AS region,
       CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM observations WHERE {_STATE_RANGE} GROUP BY county
"""
