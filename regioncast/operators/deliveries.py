"""Validating delivery lines, and merging deliveries into the observation table.

A data line is valid when it has exactly six fields (date, county, state, fips, cases, deaths),
its date is a real calendar day written ``yyyy-MM-dd``, and cases and deaths are each empty or a
non-negative whole number that fits 64 bits.  Invalid lines are kept apart with a reason, so
every data line lands in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.functions.dates import parse_iso_date
from regioncast.operators.cleaning import latest_per_key

DELIVERY_FIELDS = ("date", "county", "state", "fips", "cases", "deaths")


def _field(i: int):
    return F.try_element_at(F.col("fields"), F.lit(i))


def _count_ok(text):
    return (text == "") | (text.rlike("^[0-9]+$") & text.try_cast("long").isNotNull())


def _text_or_null(text):
    return F.when(text != "", text)


def checked_lines(unpacked: DataFrame) -> DataFrame:
    """Data lines with their parsed fields and ``reason`` (null for a valid line)."""
    lines = unpacked.where(F.col("kind") == "line")
    date = parse_iso_date(_field(1))
    reason = (
        F.when(F.size("fields") != 6, "field_count")
        .when(date.isNull(), "bad_date")
        .when(~(_count_ok(_field(5)) & _count_ok(_field(6))), "bad_count")
    )
    return lines.select(
        "path", "member", "line_no", "modified_at", "line", "fields",
        _field(1).alias("date_text"), reason.alias("reason"),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """(path, member, line_no, modified_at, date, county, state, fips, cases, deaths)."""
    ok = checked.where(F.col("reason").isNull())
    return ok.select(
        "path", "member", "line_no", "modified_at",
        parse_iso_date(_field(1)).alias("date"),
        _text_or_null(_field(2)).alias("county"),
        _text_or_null(_field(3)).alias("state"),
        _text_or_null(_field(4)).alias("fips"),
        F.when(_field(5) != "", _field(5).cast("long")).alias("cases"),
        F.when(_field(6) != "", _field(6).cast("long")).alias("deaths"),
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """(path, member, line_no, line, reason) of every invalid data line."""
    return checked.where(F.col("reason").isNotNull()).select("path", "member", "line_no", "line", "reason")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    """(path, member, modified_at, error) of archives (or members) that could not be read."""
    return unpacked.where(F.col("kind") == "unreadable").select("path", "member", "modified_at", "error")


def member_inventory(unpacked: DataFrame) -> DataFrame:
    """(path, member, readable, is_csv, data_lines, valid_lines, bad_lines) per archive member,
    plus one row with member null and readable false per archive that cannot be opened."""
    members = unpacked.where(F.col("kind") == "member").select("path", "member")
    counts = checked_lines(unpacked).groupBy("path", "member").agg(
        F.count("*").cast("long").alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("long").alias("bad_lines"),
    )
    listed = members.join(counts, ["path", "member"], "left").select(
        "path", "member", F.lit(True).alias("readable"), F.col("member").endswith(".csv").alias("is_csv"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("data_lines", "valid_lines", "bad_lines")],
    )
    broken = unpacked.where((F.col("kind") == "unreadable") & F.col("member").isNull()).select(
        "path", F.lit(None).cast("string").alias("member"), F.lit(False).alias("readable"),
        F.lit(None).cast("boolean").alias("is_csv"),
        *[F.lit(None).cast("long").alias(c) for c in ("data_lines", "valid_lines", "bad_lines")],
    )
    return listed.unionByName(broken)


def delivery_dates(checked: DataFrame) -> DataFrame:
    """(date_text, parsed_date, lines) per distinct first field of the data lines."""
    return checked.groupBy("date_text").agg(F.count("*").cast("long").alias("lines")).select(
        "date_text", parse_iso_date("date_text").alias("parsed_date"), "lines"
    )


# --- merging into the observation table --------------------------------------------------------

MERGE_KEY = ("date", "state", "county")
#: Parts into which a month's keys are dealt while they are merged.
MONTH_SLOTS = 32


def merge_candidates(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both inputs as candidate rows (key, time, from_delivery, path, area_code, cases, deaths)."""
    return observed_candidates(observations).unionByName(delivered_candidates(deliveries))


def observed_candidates(observations: DataFrame) -> DataFrame:
    """Observation rows as candidates."""
    return observations.where(F.col("state").isNotNull() & F.col("county").isNotNull()).select(
        *MERGE_KEY, F.col("reported_at").alias("updated_at"), F.lit(0).alias("from_delivery"),
        F.lit(None).cast("string").alias("path"), "area_code", "cases", "deaths",
    )


def delivered_candidates(deliveries: DataFrame) -> DataFrame:
    """Valid delivery rows as candidates."""
    return deliveries.where(F.col("state").isNotNull() & F.col("county").isNotNull()).select(
        *MERGE_KEY, F.col("modified_at").alias("updated_at"), F.lit(1).alias("from_delivery"),
        "path", F.col("fips").alias("area_code"), "cases", "deaths",
    )


_WINNER_ORDER = ("updated_at", "from_delivery", "path", "cases", "deaths")


def upsert(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (date, state, county) found in either input: the newest candidate wins.

    Ties prefer a delivery row, then the larger path, larger cases, larger deaths (nulls
    lowest).  The winner per key is a ``max(struct)`` aggregate, so hot keys are reduced map-side.
    Running the merge again with the same deliveries gives the same table.
    """
    return merged_rows(newest_candidates(merge_candidates(observations, deliveries)))


def newest_candidates(candidates: DataFrame) -> DataFrame:
    """The winning candidate of each key, with all it takes to stand against later ones."""
    return latest_per_key(candidates, MERGE_KEY, _WINNER_ORDER)


def newest_candidates_by_month(candidates: DataFrame) -> DataFrame:
    """As :func:`newest_candidates`, for candidates with the ``month`` of their date.

    One shuffle brings both the rows of a key and few months to each task, so the winners can be written by month as
    they are.  A month is dealt to ``MONTH_SLOTS`` parts by region and county.
    """
    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64("state", "county"), F.lit(MONTH_SLOTS)).alias("_slot")
    dealt = candidates.select("*", slot).repartition(tasks, "month", "_slot")
    return latest_per_key(dealt, ("month", "_slot", *MERGE_KEY), _WINNER_ORDER).select(*candidates.columns)


def merged_rows(winners: DataFrame) -> DataFrame:
    """Winning candidates as rows of the merged table."""
    return winners.select(
        *MERGE_KEY, "area_code", "cases", "deaths",
        F.when(F.col("from_delivery") == 1, "delivery").otherwise("observations").alias("source"),
        "updated_at",
    )


def merged_as_observations(merged: DataFrame) -> DataFrame:
    """The merged table in the observation layout, so it can be merged into again."""
    return merged.select("date", "county", "state", "area_code", "cases", "deaths",
                         F.col("updated_at").alias("reported_at"))


def revisions(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keys held in both inputs where the latest delivery changes cases or deaths.

    Observations of days that no delivery has are dropped before the shuffle.  The delivered days are broadcast: the
    calendar bounds them, however large the tables are.
    """
    days = F.broadcast(deliveries.select("date").distinct())
    cands = merge_candidates(observations.join(days, "date", "left_semi"), deliveries)
    old = latest_per_key(cands.where("from_delivery = 0"), MERGE_KEY, _WINNER_ORDER, keep=("cases", "deaths"))
    new = latest_per_key(cands.where("from_delivery = 1"), MERGE_KEY, _WINNER_ORDER, keep=("cases", "deaths", "path"))
    joined = old.select(*MERGE_KEY, F.col("cases").alias("old_cases"), F.col("deaths").alias("old_deaths")).join(
        new.select(*MERGE_KEY, F.col("cases").alias("new_cases"), F.col("deaths").alias("new_deaths"), "path"),
        list(MERGE_KEY),
    )
    changed = ~F.col("old_cases").eqNullSafe(F.col("new_cases")) | ~F.col("old_deaths").eqNullSafe(F.col("new_deaths"))
    return joined.where(changed).select(*MERGE_KEY, "old_cases", "new_cases", "old_deaths", "new_deaths", "path")


# --- what each delivery changes in the daily totals ----------------------------------------------

#: The daily report of a merged table: one row per region and day with complete rows.
REPORT_SCHEMA = "state string, date date, cases bigint, deaths bigint"
CHANGES_SCHEMA = (
    "path string, state string, date date, cases_before bigint, cases_after bigint, "
    "deaths_before bigint, deaths_after bigint"
)

_COUNTS = ("complete", "cases", "deaths")


def _counts(row):
    """What a winner adds to the totals of its region and day: nothing while one of its values is missing."""
    complete = row["area_code"].isNotNull() & row["cases"].isNotNull() & row["deaths"].isNotNull()
    return F.struct(
        complete.cast("long").alias("complete"),
        *(F.when(complete, row[m]).otherwise(0).alias(m) for m in ("cases", "deaths")),
    )


def daily_report(winners: DataFrame) -> DataFrame:
    """(state, date, cases, deaths) over the complete rows among winning candidates."""
    whole = winners.where(F.col("area_code").isNotNull() & F.col("cases").isNotNull() & F.col("deaths").isNotNull())
    return whole.groupBy("state", "date").agg(*(F.sum(m).alias(m) for m in ("cases", "deaths")))


def report_changes(held: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(path, state, date, cases_before, cases_after, deaths_before, deaths_after): each archive's changes to the
    daily report when the archives are applied one after another, by time and then by path.

    ``held`` are the winning candidates before.  All archives are applied in one pass: the rows of a key, ordered by
    archive, give its winner after each of them, and the winners' differences, summed by region and day, add up to
    the totals.  A total without complete rows is null.
    """
    touched = deliveries.select("state", "date").distinct()
    best = latest_per_key(delivered_candidates(deliveries), (*MERGE_KEY, "path"), _WINNER_ORDER)
    rows = held.select(*best.columns).join(touched, ["state", "date"], "left_semi").withColumn("step", F.lit(0)).unionByName(
        best.withColumn("step", F.lit(1)))
    order = [F.when(F.col("step") == 1, F.struct("updated_at", "path"))]
    key = Window.partitionBy(*MERGE_KEY).orderBy(*order)
    winner = F.max(F.struct(*_WINNER_ORDER, "area_code")).over(key.rowsBetween(Window.unboundedPreceding, 0))
    steps = rows.select(*MERGE_KEY, order[0].alias("archive"), _counts(winner).alias("now"))
    was = F.lag("now").over(Window.partitionBy(*MERGE_KEY).orderBy("archive"))
    added = steps.withColumn("was", was).groupBy("state", "date", "archive").agg(
        *(F.sum(F.col("now")[c] - F.coalesce(F.col("was")[c], F.lit(0))).alias(c) for c in _COUNTS))

    day = Window.partitionBy("state", "date").orderBy("archive").rowsBetween(Window.unboundedPreceding, 0)
    after = added.select("state", "date", "archive", *(F.col(c).alias(f"{c}_added") for c in _COUNTS),
                         *(F.sum(c).over(day).alias(f"{c}_after") for c in _COUNTS))
    before = {c: F.col(f"{c}_after") - F.col(f"{c}_added") for c in _COUNTS}
    totals = after.where(F.col("archive").isNotNull()).select(
        F.col("archive.path").alias("path"), "state", "date",
        *(column for m in ("cases", "deaths") for column in (
            F.when(before["complete"] > 0, before[m]).alias(f"{m}_before"),
            F.when(F.col("complete_after") > 0, F.col(f"{m}_after")).alias(f"{m}_after"))),
    )
    same = [F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after")) for m in ("cases", "deaths")]
    return totals.where(~(same[0] & same[1]))
