"""Repairs of the observation table: rows with misspelt or missing labels, and faulty running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.operators.quality import latest_counts
from regioncast.settings import LEVEL_STATE, MEASURES, OBSERVATION_COLUMNS

#: The columns that say where a row was counted.
PLACE = ("area_code", "state", "county")


def correct_spelling(obs: DataFrame, aliases: DataFrame) -> DataFrame:
    """``obs`` with states that differ from one region name only in case or outer spaces renamed to it.

    Names are the states of the alias dictionary.  A state that is a name, or is like several, stays.
    """
    like = lambda column: F.lower(F.trim(column))
    names = aliases.where((F.col("level") == LEVEL_STATE) & F.col("state").isNotNull())
    names = names.groupBy(like("state").alias("_like")).agg(F.collect_set("state").alias("_names"))
    renamed = (F.size("_names") == 1) & ~F.array_contains("_names", F.col("state"))
    return obs.withColumn("_like", like("state")).join(names, "_like", "left").withColumn(
        "state", F.when(renamed, F.col("_names")[0]).otherwise(F.col("state"))).drop("_like", "_names")


def directory_lookup(obs: DataFrame) -> DataFrame:
    """(area_code, state, county, found) for what a row with gaps may still have: its area code with or without
    one of the others, or both others.  The rest is null.

    ``found`` is the only place of the complete rows that agrees with it; what fits several places is left out.
    """
    known = obs.where(" and ".join(f"{c} is not null" for c in PLACE)).select(*PLACE).distinct()
    place = known.withColumn("place", F.struct(*PLACE))
    sets = [["area_code"], ["area_code", "state"], ["area_code", "county"], ["state", "county"]]
    return place.groupingSets(sets, *PLACE).agg(F.count("*").alias("places"), F.min("place").alias("found")).where(
        "places = 1").select(*PLACE, "found")


def recover_incomplete(obs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every row of ``obs`` with its place mended where the other rows leave no doubt, and its ``status``.

    States are spelt as in the alias dictionary first.  Then a row that lacks its state, county or area code takes
    them from the one place among the complete rows that agrees with what it has.  status: ``incomplete`` when any
    column is still null, else ``repaired`` when the place changed, else ``complete``.

    Only rows with gaps are shuffled to the directory of places, which grows with the number of counties.
    """
    columns = list(OBSERVATION_COLUMNS)
    spelt = correct_spelling(obs.select(*columns, F.struct(*PLACE).alias("_before")), aliases)
    has = {c: F.col(c).isNotNull() for c in PLACE}
    gap = ~(has["area_code"] & has["state"] & has["county"])
    fillable = gap & (has["area_code"] | (has["state"] & has["county"]))
    lookup = directory_lookup(spelt).select(*[F.col(c).alias(f"_{c}") for c in PLACE], "found")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    filled = spelt.where(fillable).join(lookup, same, "left").withColumns(
        {c: F.coalesce(c, f"found.{c}") for c in PLACE}).select(*columns, "_before")
    rows = spelt.where(~fillable).select(*columns, "_before").unionByName(filled)
    incomplete = F.greatest(*[F.col(c).isNull() for c in columns])
    changed = ~F.struct(*PLACE).eqNullSafe(F.col("_before"))
    status = F.when(incomplete, "incomplete").when(changed, "repaired").otherwise("complete")
    return rows.select(*columns, status.alias("status"))


def complete_daily_counts(obs: DataFrame) -> DataFrame:
    """(state, county, date, reported, new_cases, new_deaths) for every day from a county's first report to its last.

    A total that falls corrects the earlier ones: each day counts with the least total from there on, so no day after
    the first is negative.  The rise between two reports is spread evenly over the days between them.
    The windows run over one row per day of a county.
    """
    latest_first = Window.partitionBy("state", "county").orderBy(F.col("date").desc())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    corrected = latest_counts(obs).withColumns({m: F.min(m).over(so_far) for m in MEASURES})
    steps = corrected.withColumns({
        "_since": F.lead("date").over(latest_first),
        **{f"_{m}": F.col(m) - F.coalesce(F.lead(m).over(latest_first), F.lit(0)) for m in MEASURES},
    }).withColumn("_since", F.coalesce("_since", F.date_sub("date", 1)))
    days = F.sequence(F.date_add("_since", 1), F.col("date"))
    return steps.select("state", "county", F.col("date").alias("_reported"), F.explode(days).alias("date"), *[
        (F.col(f"_{m}") / F.datediff("date", "_since")).alias(f"new_{m}") for m in MEASURES
    ]).select("state", "county", "date", (F.col("date") == F.col("_reported")).alias("reported"), "new_cases", "new_deaths")
