"""Delivery jobs: unpack zipped CSV deliveries, validate their lines, merge them into the
observation table, and report what they change.

Deliveries arrive as ZIP archives holding one CSV member per region (header
``date,county,state,fips,cases,deaths``), possibly in sub-folders, next to text members.  The
ingest writes its outputs to a run folder under the session's shared folder:

* ``valid``       -- valid rows with their origin (archive path, member, line number);
* ``quarantine``  -- every invalid data line with a reason;
* ``unreadable``  -- archives that cannot be opened, by path (they add no rows).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.operators import deliveries as D
from regioncast.sources.archives import unpack_archives
from regioncast.sources.tables import observations, read_table, table_path
from regioncast.storage import commit_parts, new_run_dir, read_beside, read_parts, shared_dir, write_parts

log = logging.getLogger(__name__)

#: The stored form of the merged table: each key's winning candidate, by month.
MERGED_SCHEMA = (
    "date date, state string, county string, updated_at timestamp, from_delivery int, path string, "
    "area_code string, cases bigint, deaths bigint, month int"
)

#: Archives whose rows are in the merged table.
APPLIED_SCHEMA = "path string, modified_at timestamp"


def stage_archives(spark: SparkSession, archives: DataFrame, run_dir: str) -> DataFrame:
    """Unpack and check every archive once, writing the result to ``<run_dir>/staged``."""
    unpacked = unpack_archives(archives)
    unpacked.write.mode("overwrite").parquet(f"{run_dir}/staged")
    return spark.read.parquet(f"{run_dir}/staged")


def ingest(spark: SparkSession, archives: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Write the valid, quarantine and unreadable tables of ``archives`` under ``run_dir``."""
    staged = stage_archives(spark, archives, run_dir)
    checked = D.checked_lines(staged)
    outputs = {
        "valid": D.valid_rows(checked),
        "quarantine": D.quarantined_rows(checked),
        "unreadable": D.unreadable_archives(staged),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{run_dir}/{name}")
    written = {name: spark.read.parquet(f"{run_dir}/{name}") for name in outputs}
    for row in written["unreadable"].select("path", "member", "error").toLocalIterator():
        log.warning("cannot read delivery archive %s%s: %s", row.path,
                    f" (member {row.member})" if row.member else "", row.error)
    return written


def ingest_archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivery rows with their origin; invalid lines and unreadable archives are written
    apart in the same run folder."""
    run_dir = new_run_dir(spark, "ingest_archive_deliveries")
    return ingest(spark, read_table(spark, data_dir, "archives"), run_dir)["valid"]


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid delivery data line with its origin and a reason."""
    run_dir = new_run_dir(spark, "quarantine_bad_rows")
    return ingest(spark, read_table(spark, data_dir, "archives"), run_dir)["quarantine"]


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive and member with line counts; unreadable archives flagged."""
    run_dir = new_run_dir(spark, "archive_member_inventory")
    staged = stage_archives(spark, read_table(spark, data_dir, "archives"), run_dir)
    return D.member_inventory(staged)


def parse_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the delivery lines, parsed strictly, with its line count."""
    run_dir = new_run_dir(spark, "parse_delivery_dates")
    staged = stage_archives(spark, read_table(spark, data_dir, "archives"), run_dir)
    return D.delivery_dates(D.checked_lines(staged))


def merge_deliveries(obs: DataFrame, valid: DataFrame, table_root: str) -> DataFrame:
    """Merge ``valid`` delivery rows into the observation table at ``table_root``; returns the table.

    The first merge starts the table from ``obs``.  Later ones read and replace only the months
    that the deliveries touch, all in one commit: a run that fails before it leaves the old table.
    """
    spark = obs.sparkSession
    month = (F.year("date") * 100 + F.month("date")).alias("month")
    table = read_parts(spark, table_root, "month", MERGED_SCHEMA)
    if table is None:
        candidates = D.merge_candidates(obs, valid)
    else:
        touched = [r.month for r in valid.select(month).distinct().collect()]
        held = table.where(F.col("month").isin(touched)).drop("month")
        candidates = held.unionByName(D.merge_candidates(obs.limit(0), valid))
    winners = D.newest_candidates_by_month(candidates.select("*", month))
    commit_parts(write_parts(winners, table_root, "month", gathered=True), table_root, "month")
    return D.merged_rows(read_parts(spark, table_root, "month", MERGED_SCHEMA))


def default_table_root(spark: SparkSession, data_dir: str) -> str:
    """Where the merged table of the observations in ``data_dir`` lives.

    Its name follows from the observation files, so a new load of them starts a new table.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "observations"))
    load = files.agg(F.min("path"), F.count("*"), F.sum("length"), F.max("modificationTime")).first()
    return f"{shared_dir(spark)}/regioncast/merged/{hashlib.sha1(repr(load).encode()).hexdigest()[:16]}"


def upsert_delivery(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The observation table with the valid delivery rows merged in; newest value per key wins.

    The merged table stays under ``table_root`` and takes the next deliveries; merging the same ones
    again changes nothing.
    """
    run_dir = new_run_dir(spark, "upsert_delivery")
    valid = ingest(spark, read_table(spark, data_dir, "archives"), run_dir)["valid"]
    return merge_deliveries(observations(spark, data_dir), valid, table_root or default_table_root(spark, data_dir))


def refresh_reports(obs: DataFrame, archives: DataFrame, root: str, run_dir: str) -> DataFrame:
    """Apply the archives not applied yet to the merged table and its daily report under ``root``; returns what
    every archive so far changed in the report (see :func:`regioncast.operators.deliveries.report_changes`).

    The merged table, the report, the changes and the list of applied archives are committed together: a run that
    fails leaves all of them as they were, and the next one applies the same archives.  Invalid lines and archives
    that cannot be opened are kept in ``run_dir``; the latter are tried again with the next delivery.
    """
    spark = obs.sparkSession
    month = (F.year("date") * 100 + F.month("date")).alias("month")

    def commit(candidates: DataFrame, beside: dict[str, DataFrame]) -> None:
        winners = D.newest_candidates_by_month(candidates.select("*", month))
        written = write_parts(winners, root, "month", gathered=True)
        report = D.daily_report(written).select("*", month)
        commit_parts(written, root, "month", beside | {"report": report})

    log = {"applied": spark.createDataFrame([], APPLIED_SCHEMA), "changes": spark.createDataFrame([], D.CHANGES_SCHEMA)}
    if read_parts(spark, root, "month", MERGED_SCHEMA) is None:
        commit(D.observed_candidates(obs), log)
    applied = read_beside(spark, root, "applied", APPLIED_SCHEMA)
    valid = ingest(spark, archives.join(applied, ["path", "modified_at"], "left_anti"), run_dir)["valid"]
    touched = [r.month for r in valid.select(month).distinct().collect()]
    if touched:
        held = read_parts(spark, root, "month", MERGED_SCHEMA).where(F.col("month").isin(touched)).drop("month")
        candidates = held.unionByName(D.delivered_candidates(valid))
        commit(candidates, {"applied": valid.select("path", "modified_at").distinct(), "changes": D.report_changes(held, valid)})
    return read_beside(spark, root, "changes", D.CHANGES_SCHEMA)


def region_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report that :func:`refresh_reports` keeps: (state, date, cases, deaths)."""
    return read_beside(spark, root, "report", f"{D.REPORT_SCHEMA}, month int", "month").drop("month")


def refresh_reports_per_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(path, state, date, cases_before, cases_after, deaths_before, deaths_after): the daily totals that each
    delivery changed, the deliveries being applied one after another.

    The merged table and the report stay under ``root`` and take the next deliveries.
    """
    root = root or f"{default_table_root(spark, data_dir)}-reports"
    run_dir = new_run_dir(spark, "refresh_reports_per_delivery")
    return refresh_reports(observations(spark, data_dir), read_table(spark, data_dir, "archives"), root, run_dir)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the latest delivery changes counts held in the observation table."""
    run_dir = new_run_dir(spark, "delivery_revisions")
    valid = ingest(spark, read_table(spark, data_dir, "archives"), run_dir)["valid"]
    return D.revisions(observations(spark, data_dir), valid)


__all__ = [
    "archive_member_inventory", "default_table_root", "delivery_revisions", "ingest", "ingest_archive_deliveries",
    "merge_deliveries", "parse_delivery_dates", "quarantine_bad_rows", "refresh_reports",
    "refresh_reports_per_delivery", "region_report", "stage_archives", "upsert_delivery",
]
