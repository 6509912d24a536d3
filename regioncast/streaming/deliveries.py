"""Ingest delivery archives as they land, exactly once across restarts.

Archives are read as a ``binaryFile`` stream, or as rows of a table of archives that grows by Parquet
files, oldest file first.  Each micro-batch
is unpacked and checked by the same rules as the batch ingest and written as three per-batch
folders (valid rows, quarantined lines, unreadable archives).  The offset log fixes the files of
every batch, so a restart neither reprocesses a committed archive nor skips one, and an
unreadable archive is recorded without stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.operators import deliveries as D
from regioncast.sources.archives import unpack_archives
from regioncast.streaming.sinks import write_batch


# The fixed schema of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ARCHIVES_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"


def relative_path(path, root: str):
    """``path`` with everything up to and including the folder ``root`` removed.

    File sources report absolute URIs (``file:/...``, ``s3a://...``); the archive's name within
    the landing folder is what identifies a delivery."""
    root = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_replace(path, "^.*?\\Q" + root + "/\\E", "")


def archive_stream(
    spark: SparkSession, source_glob: str, max_files_per_trigger: int = 1, relative_to: str | None = None,
) -> DataFrame:
    """Archive files matching ``source_glob`` as a stream, oldest modification time first."""
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .load(source_glob)
    )
    path = relative_path(F.col("path"), relative_to) if relative_to else F.col("path")
    return files.select(path.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def archive_table_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rows of a table of archives as a stream: the Parquet files under ``source``, oldest files first."""
    return (
        spark.readStream.schema(ARCHIVES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def ingest_archives(archives: DataFrame, out_root: str, checkpoint: str) -> dict[str, str]:
    """Drain a stream of archives (path, modified_at, content); returns the folders of the three
    output tables."""
    tables = {name: f"{out_root}/{name}" for name in ("valid", "quarantine", "unreadable")}

    def land(batch: DataFrame, batch_id: int) -> None:
        unpacked = unpack_archives(batch).persist()
        try:
            checked = D.checked_lines(unpacked)
            write_batch(D.valid_rows(checked), tables["valid"], batch_id)
            write_batch(D.quarantined_rows(checked), tables["quarantine"], batch_id)
            write_batch(D.unreadable_archives(unpacked), tables["unreadable"], batch_id)
        finally:
            unpacked.unpersist()

    query = (
        archives.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return tables


def ingest_delivery_stream(
    spark: SparkSession, source_glob: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1,
    relative_to: str | None = None,
) -> dict[str, str]:
    """Drain the archives matching ``source_glob``; returns the folders of the three output
    tables.  With ``relative_to``, archive paths are recorded relative to that folder."""
    return ingest_archives(archive_stream(spark, source_glob, max_files_per_trigger, relative_to), out_root, checkpoint)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch folders of a per-batch table, without the batch number."""
    return spark.read.parquet(root).drop("batch")
