"""Sums of rows that arrived after a moment, for many date ranges and moments at once.

A range of dates is cut into blocks of 1, 2, 4, ... days, at most two of each size, and every row is counted once in
the block of each size that holds its date.  What arrived later than a request is then a running total per
block from the latest arrival down.  It is taken by the hour first and within the request's own hour second, so no
running total spans more than the hours of the calendar or the arrivals of one hour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.operators.range_sums import COUNTED
from regioncast.settings import MEASURES

BLOCK = ("region", "size", "block")


def _blocks_of_days(rows: DataFrame, sizes: int) -> DataFrame:
    """``rows`` once for each size of block, with the block that holds their ``day``."""
    blocks = F.expr(f"transform(sequence(0, {sizes}), k -> struct(k as size, shiftright(day, k) as block))")
    return rows.select("*", F.inline(blocks)).drop("day")


def _blocks_of_ranges(ranges: DataFrame, sizes: int) -> DataFrame:
    """``ranges`` once for each of the fewest blocks that make up the days from ``start`` to ``end``."""
    bounds = F.expr(
        f"transform(sequence(0, {sizes}), k -> struct(k as size,"
        " shiftright(start + shiftleft(1, k) - 1, k) as low, shiftright(end + 1, k) as high))")
    bounds = ranges.select("*", F.inline(bounds)).where("low < high").drop("start", "end")
    ends = F.expr("filter(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null)), b -> b is not null)")
    return bounds.select("*", F.explode(ends).alias("block")).drop("low", "high")


def _sums_after(arrivals: DataFrame, asked: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``asked`` with the sums of the ``arrivals`` of the same keys whose ``time`` is later than its own."""
    rows = arrivals.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # Of equal times the question comes first, so it does not count them.
    from_latest = Window.partitionBy(*keys).orderBy(F.col(time).desc(), F.col("asked").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(from_latest), F.lit(0)) for c in COUNTED}
    return rows.withColumns(sums).where("asked").drop("asked")


def sums_after(rows: DataFrame, requests: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(request_id, cases, deaths, rows) of the rows in each request's range that arrived after it; requests without
    any are absent.

    ``rows``: region, date, reported_at, cases, deaths.  ``requests``: request_id, region, start_date, end_date,
    requested_at.  All dates of ``rows`` lie between ``first`` and ``last``.
    """
    sizes = ((last - first).days + 1).bit_length()
    day = lambda date: F.datediff(date, F.lit(first))
    hour = lambda moment: F.date_trunc("hour", moment)
    moments = rows.groupBy("region", day(F.col("date")).alias("day"), F.col("reported_at").alias("moment")).agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count("*").alias("rows"))
    arrivals = _blocks_of_days(moments, sizes).groupBy(*BLOCK, "moment").agg(
        *[F.sum(c).alias(c) for c in COUNTED]).withColumn("hour", hour("moment"))
    asked = _blocks_of_ranges(requests.select(
        "request_id", "region", F.col("requested_at").alias("moment"), hour("requested_at").alias("hour"),
        F.greatest(day(F.col("start_date")), F.lit(0)).alias("start"),
        F.least(day(F.col("end_date")), F.lit((last - first).days)).alias("end"),
    ).where("start <= end"), sizes)
    by_hour = arrivals.groupBy(*BLOCK, "hour").agg(*[F.sum(c).alias(c) for c in COUNTED])
    later_hours = _sums_after(by_hour, asked.select(*BLOCK, "hour").distinct(), BLOCK, "hour")
    same_hour = _sums_after(arrivals, asked, [*BLOCK, "hour"], "moment").select("request_id", *BLOCK, "hour", *COUNTED)
    parts = same_hour.select("request_id", *COUNTED).unionByName(
        asked.select("request_id", *BLOCK, "hour").join(later_hours, [*BLOCK, "hour"]).select("request_id", *COUNTED))
    return parts.groupBy("request_id").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTED]).where(F.col("rows") > 0)
