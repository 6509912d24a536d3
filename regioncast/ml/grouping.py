"""Groups of counties whose epidemics took the same course, whatever their size."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.operators.quality import latest_counts

#: A group is left for another one only if that one's centre is nearer by more than this part of the distance.
SLACK = 0.005


def weekly_curves(obs: DataFrame) -> DataFrame:
    """(state, county, curve) per county with cases: on every Sunday from the first date of all counties to the last,
    the total of the latest report so far as a part of the county's last total.

    A curve has one value a week, so the calendar bounds it.
    """
    kept = latest_counts(obs).select("state", "county", "date", "cases")
    first, last = kept.agg(F.min("date"), F.max("date")).first()
    sunday = first + dt.timedelta(days=(6 - first.weekday()) % 7) if first else None
    if sunday is None:
        return kept.select("state", "county", F.array().cast("array<double>").alias("curve"))
    weeks = max(0, (last - sunday).days // 7 + 1)
    by_date = Window.partitionBy("state", "county").orderBy("date")
    # A total holds from the first Sunday on or after its date until the next report's.
    week = lambda date: F.ceil(F.datediff(date, F.lit(sunday)) / 7).cast("int")
    spans = kept.select("state", "county", "date", "cases", week("date").alias("start"), F.coalesce(
        week(F.lead("date").over(by_date)), F.lit(weeks)).alias("end"))
    counties = spans.groupBy("state", "county").agg(
        F.max_by("cases", "date").alias("total"), F.min("start").alias("missing"),
        F.sort_array(F.collect_list(F.struct("start", "end", "cases"))).alias("spans"))
    held = F.expr("flatten(transform(spans, s -> array_repeat(s.cases / total, s.end - s.start)))")
    curve = F.concat(F.expr("array_repeat(0D, missing)"), held)
    return counties.where("total > 0").select("state", "county", curve.alias("curve"))


def _distances(curves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((curves - c) ** 2).sum(axis=1)) for c in centres], axis=1)


def nearest(curves: DataFrame, centres: np.ndarray) -> DataFrame:
    """``curves`` with the ``group`` (from 1) of the nearest of ``centres`` and the ``distance`` to it."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            distances = _distances(np.stack(pdf["curve"]), centres) if len(pdf) else np.empty((0, len(centres)))
            yield pdf.assign(group=distances.argmin(axis=1) + 1, distance=distances.min(axis=1))

    return curves.mapInPandas(assign, "state string, county string, curve array<double>, group int, distance double")


def _means(grouped: DataFrame) -> np.ndarray:
    """The mean curve of each group, by group: as many rows as groups, each as long as the calendar."""
    values = grouped.select("group", F.posexplode("curve").alias("week", "value"))
    means = values.groupBy("group", "week").agg(F.avg("value").alias("value"))
    rows = means.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("week", "value"))).alias("curve")).orderBy("group")
    return np.array([r.curve for r in rows.select(F.col("curve.value").alias("curve")).collect()])


def group_curves(curves: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """(state, county, group, distance): ``curves`` in ``k`` groups, none empty, by Euclidean distance.

    ``distance`` is that to the mean curve of the group.  The grouping is stable: no other group's mean is nearer to a
    county by more than ``SLACK`` of its distance.  With fewer than ``k`` different curves each has its own group.
    ``curves`` are read in every pass, so they should be a written table.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    different = [r.curve for r in curves.select("curve").distinct().limit(k + 1).collect()]
    if len(different) <= k:
        return nearest(curves, np.array(different)).drop("curve") if different else curves.select(
            "state", "county", F.lit(1).alias("group"), F.lit(0.0).alias("distance"))
    if k == 1:
        centres = np.array(different[:1])
    else:
        model = KMeans(k=k, seed=seed, maxIter=100).fit(curves.select(array_to_vector("curve").alias("features")))
        centres = np.array(model.clusterCenters())
    while True:
        grouped = nearest(curves, centres)
        means = _means(grouped)
        if len(means) < k:  # a group without counties starts anew at the curve that fits its own group worst
            centres = np.vstack([means, nearest(curves, means).orderBy(F.desc("distance")).first().curve])
            continue
        own = nearest_and_own(grouped, means)
        if own.where(F.col("nearest") < (1 - SLACK) * F.col("distance")).isEmpty():
            return own.drop("nearest")
        centres = means


def nearest_and_own(grouped: DataFrame, means: np.ndarray) -> DataFrame:
    """(state, county, group, distance, nearest): the distance to the mean of the own group and to the nearest mean."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            distances = _distances(np.stack(pdf["curve"]), means) if len(pdf) else np.empty((0, len(means)))
            own = distances[np.arange(len(pdf)), pdf["group"].to_numpy() - 1]
            yield pdf[["state", "county", "group"]].assign(distance=own, nearest=distances.min(axis=1))

    return grouped.mapInPandas(measure, "state string, county string, group int, distance double, nearest double")


# Runs inside Python workers: serialised by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
