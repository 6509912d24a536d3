"""Row cleaning and selection on the observation table.

The reports read "cleaned rows": rows with no null in any column, including columns no report
reads.  Repeated rows are kept and count each time, as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.functions.dates import to_date_value


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a null (or NaN) in any column of ``subset`` (default: all columns).

    Written as one ``IS NOT NULL`` predicate per column rather than ``na.drop``, so each
    predicate reaches the Parquet scan as a pushed filter.
    """
    columns = list(subset) if subset is not None else df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("float", "double"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def filter_date_range(
    df: DataFrame,
    start: str | dt.date | None,
    end: str | dt.date | None,
    column: str = "date",
) -> DataFrame:
    """Keep rows with ``start <= date <= end``; a missing bound means no limit on that side.

    Bounds become typed date literals, so the comparison reaches the Parquet scan as a pushed
    filter, and a reversed range simply matches nothing.
    """
    start, end = to_date_value(start), to_date_value(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond) if (start is not None or end is not None) else df


def filter_region(df: DataFrame, state: str | None, column: str = "state") -> DataFrame:
    """Keep rows of one region, matched exactly (case and spaces count); None keeps all."""
    if state is None:
        return df
    return df.where(F.col(column) == F.lit(state))


def cleaned(
    df: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    state: str | None = None,
) -> DataFrame:
    """Complete rows, optionally restricted to a date range and a region.

    The range and region predicates are applied before the null drop so they sit directly on
    the scan; the order does not change the result.
    """
    return drop_incomplete(filter_region(filter_date_range(df, start, end), state))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls lowest).

    Implemented as ``max(struct(order..., rest...))`` per key, a hash aggregate with a map-side
    partial step: a key holding a third of all rows (say, thousands of exact copies) is reduced
    inside each input task before the shuffle, so no single task receives the hot key's rows.
    Keys compare with nulls equal to each other.  Full ties (exact repeats) collapse to one row.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    rest = [c for c in keep if c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])
