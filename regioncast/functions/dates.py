"""Date parsing and calendar features as built-in Spark expressions.

All expressions are independent of the session time zone: epoch seconds are derived from the
day number (``unix_date``), never from a local-time conversion, and stay exact after 2038.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from regioncast.settings import SECONDS_PER_DAY

# Exactly four digits, hyphen, two digits, hyphen, two digits (ASCII digits only).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd``: the calendar day, or null for any other text (never an error).

    ``2020-02-29`` parses; ``2021-02-30``, ``2021/03/01``, ``03/01/2021``, `` 2021-03-01`` and
    ``yesterday`` give null.
    """
    c = col_of(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def as_date(value: Column | str) -> Column:
    """A date column, or a ``yyyy-MM-dd`` text column parsed strictly."""
    c = col_of(value)
    return c.cast("date") if isinstance(value, Column) else parse_iso_date(c)


def to_date_value(value: str | dt.date | None) -> dt.date | None:
    """A Python date from a date or ``yyyy-MM-dd`` text; None stays None."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def epoch_seconds(date: Column | str) -> Column:
    """Seconds from 1970-01-01 to the date's midnight in UTC, as a 64-bit integer."""
    return F.unix_date(col_of(date)).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_midnight(date: Column | str, plus_days: int = 0) -> Column:
    """The instant of midnight UTC at the start of ``date + plus_days``."""
    days = F.unix_date(col_of(date)).cast("long") + F.lit(plus_days)
    return F.timestamp_seconds(days * F.lit(SECONDS_PER_DAY))


def calendar_feature_columns(date: Column | str = "date") -> list[Column]:
    """year, day_of_week (1 = Sunday .. 7 = Saturday), month, day of month, timestamp."""
    d = col_of(date)
    return [
        F.year(d).alias("year"),
        F.dayofweek(d).alias("day_of_week"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        epoch_seconds(d).alias("timestamp"),
    ]


# The same features as SQL, for an ML pipeline stage that must travel with a saved model.
CALENDAR_FEATURES_SQL = (
    "SELECT *, year(date) AS year, dayofweek(date) AS day_of_week, month(date) AS month, "
    "dayofmonth(date) AS day, CAST(unix_date(date) AS BIGINT) * 86400 AS timestamp "
    "FROM __THIS__"
)
