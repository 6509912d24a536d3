"""Alerts for counties whose weekly new cases rise sharply, kept right as late and corrected counts arrive.

The stream keeps each county's latest report of every day as state, which the calendar bounds.  Counties are dealt to a
fixed number of groups, each with one packed state, so a batch handles many counties at a time.  It computes the
alerts of the groups it touches anew and passes on only those that it adds, changes or withdraws.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regioncast.operators.cleaning import drop_incomplete
from regioncast.storage import commit_parts, read_parts, write_parts
from regioncast.streaming.observations import observation_stream

KEY = ["state", "county", "date"]
#: ``week_cases`` is null for an alert that was withdrawn; ``month`` counts months from year 0.
ALERTS_SCHEMA = "state string, county string, date date, week_cases bigint, previous_cases bigint, month int"
CHANGES_SCHEMA = "state string, county string, date date, week_cases bigint, previous_cases bigint"
#: Groups that the counties are dealt to.  A checkpoint holds for one number of them.
GROUPS = 2048
#: The counties of a group, by number, and its packed reports.
STATE_SCHEMA = "states array<string>, counties array<string>, size bigint, reports binary"
#: A report: its county's number, days since 1970, arrival in microseconds, and cases.
REPORT = ["place", "day", "reported", "cases"]


def latest_reports(reports: np.ndarray) -> np.ndarray:
    """The last report (see ``REPORT``) of each county and day: the latest arrival, then more cases."""
    place, day, reported, cases = reports
    reports = reports[:, np.lexsort((cases, reported, day, place))]
    last = np.ones(reports.shape[1], dtype=bool)
    last[:-1] = (reports[:2, 1:] != reports[:2, :-1]).any(axis=0)
    return reports[:, last]


def pack_reports(reports: np.ndarray) -> bytes:
    """Sorted reports in few bytes: neighbours differ little."""
    return pa.compress(np.diff(reports, axis=1, prepend=0).tobytes(), codec="zstd", asbytes=True)


def unpack_reports(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` reports that :func:`pack_reports` was given."""
    steps = pa.decompress(bytes(packed), decompressed_size=8 * len(REPORT) * size, codec="zstd", asbytes=True)
    return np.frombuffer(steps, dtype=np.int64).reshape(len(REPORT), size).cumsum(axis=1)


def find_alerts(reports: np.ndarray, least: int, rise: float) -> np.ndarray:
    """(place, day, week_cases, previous_cases) of the sharp rises among sorted reports of running totals.

    The total of a day without a report is that of the county's last report before it.  Days without a report at
    least 14 days earlier cannot be judged and give none.
    """
    place, day, _, cases = reports
    when = (place << 32) + day
    week, fortnight = (np.searchsorted(when, when - back, side="right") - 1 for back in (7, 14))
    new, before = cases - cases[week], cases[week] - cases[fortnight]
    judged = (fortnight >= 0) & (place[fortnight] == place)
    sharp = judged & (new >= least) & (new >= rise * before)
    return np.stack([place, day, new, before])[:, sharp]


def changed_alerts(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The alerts of ``new`` that ``old`` has not or has with other counts, and those of ``old`` that are withdrawn."""
    before, now = ((alerts[0] << 32) + alerts[1] for alerts in (old, new))
    same = np.isin(now, before)
    same[same] = (new[:, same] == old[:, np.searchsorted(before, now[same])]).all(axis=0)
    return new[:, ~same], old[:, ~np.isin(before, now)]


def number_places(batch: pd.DataFrame, places: dict[tuple[str, str], int]) -> np.ndarray:
    """The number of each row's county in ``places``, which takes up new ones."""
    (state, states), (county, counties) = (pd.factorize(batch[c]) for c in ("state", "county"))
    pairs, at = np.unique(state * len(counties) + county, return_inverse=True)
    found = [(states[i], counties[j]) for i, j in zip(*np.divmod(pairs, len(counties)))]
    return np.array([places.setdefault(place, len(places)) for place in found], dtype=np.int64)[at]


def alert_changes(reports: DataFrame, least: int, rise: float) -> DataFrame:
    """The alerts that each batch of the stream ``reports`` adds, changes or withdraws."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, places = np.empty((len(REPORT), 0), np.int64), {}
        if state.exists:
            states, counties, size, packed = state.get
            held, places = unpack_reports(packed, size), {place: i for i, place in enumerate(zip(states, counties))}
        arrived = held[:, :0]
        for batch in batches:  # a group's rows come in pieces, each reduced to one row a county and day
            if len(batch):
                rows = np.vstack([number_places(batch, places), *(batch[c].to_numpy(np.int64) for c in REPORT[1:])])
                arrived = latest_reports(np.hstack([arrived, rows]))
        kept = latest_reports(np.hstack([held, arrived]))
        state.update((*map(list, zip(*places)), kept.shape[1], pack_reports(kept)))
        added, gone = changed_alerts(*(find_alerts(r, least, rise) for r in (held, kept)))
        place, day, new, before = np.hstack([added, gone])
        if len(place):
            names, withdrawn = list(places), np.arange(len(place)) >= added.shape[1]
            yield pd.DataFrame({
                "state": [names[p][0] for p in place], "county": [names[p][1] for p in place],
                "date": pd.to_datetime(day, unit="D").date,
                "week_cases": pd.arrays.IntegerArray(new, withdrawn),
                "previous_cases": pd.arrays.IntegerArray(before, withdrawn),
            })

    rows = drop_incomplete(reports, ["date", "county", "state", "cases", "deaths"]).select(
        F.pmod(F.xxhash64("state", "county"), F.lit(GROUPS)).alias("group"),
        "state", "county", F.unix_date("date").cast("long").alias("day"),
        F.coalesce(F.unix_micros("reported_at"), F.lit(-(1 << 63))).alias("reported"), "cases")
    return rows.groupBy("group").applyInPandasWithState(
        follow, CHANGES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def _apply(changes: DataFrame, root: str) -> None:
    """Put ``changes`` into the alert table at ``root``, rewriting only the months they touch.

    Applying the same changes again leaves the same table, so a batch may be replayed.
    """
    spark = changes.sparkSession
    changes = changes.withColumn("month", (F.year("date") * 12 + F.month("date")).cast("int")).persist()
    try:
        months = [r.month for r in changes.select("month").distinct().collect()]
        if not months:
            return
        alerts, held = changes, read_parts(spark, root, "month", ALERTS_SCHEMA)
        if held is not None:
            alerts = held.where(F.col("month").isin(months)).join(changes, KEY, "left_anti").unionByName(changes)
        commit_parts(write_parts(alerts, root, "month"), root, "month")
    finally:
        changes.unpersist()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """(state, county, date, week_cases, previous_cases): the alert table at ``root`` as it stands."""
    alerts = read_parts(spark, root, "month", ALERTS_SCHEMA)
    if alerts is None:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return alerts.where("week_cases is not null").drop("month")


def outbreak_alerts(
    spark: SparkSession, source: str, result_root: str, checkpoint: str, least: int = 100, rise: float = 1.5,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Follow the observation files under ``source`` until all are read, and return the alerts.

    A county's report is an alert when the cases of the seven days up to it number at least ``least`` and at least
    ``rise`` times those of the seven days before.  The result depends neither on how files fall into batches nor on
    restarts.
    """
    changes = alert_changes(observation_stream(spark, source, max_files_per_trigger), least, rise)
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _apply(df, result_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_alerts(spark, result_root)


# Runs inside Python workers: serialised by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
