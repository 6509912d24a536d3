"""CSV exports of the observation table: loading with a fixed schema, or with inference.

The options follow RFC 4180 quoting (a quote inside a field is doubled), keep every byte of a
text field (no whitespace trimming), read an empty unquoted field as null and a quoted empty
field as an empty string.  Timestamps are written ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in the
session time zone unless a zone is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regioncast.operators.cleaning import drop_incomplete
from regioncast.settings import OBSERVATIONS_SCHEMA
from regioncast.sources.sql import register_view

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Rows of an exported file.  Quoted fields may hold line ends, so a file is read by one task.
ROWS_PER_FILE = 1_000_000


def csv_options(time_zone: str | None = None) -> dict[str, str]:
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": TIMESTAMP_FORMAT,
        "mode": "PERMISSIVE",
        "multiLine": "true",
    }
    if time_zone:
        opts["timeZone"] = time_zone
    return opts


def write_observations_csv(df: DataFrame, path: str, time_zone: str | None = None) -> None:
    """Export observations as CSV files with a header under ``path``."""
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).options(**csv_options(time_zone)).csv(path)


def read_observations_csv(spark: SparkSession, path: str, time_zone: str | None = None) -> DataFrame:
    """Observations from CSV with the fixed schema: no inference pass, ``area_code`` stays text."""
    return spark.read.schema(OBSERVATIONS_SCHEMA).options(**csv_options(time_zone)).csv(path)


def read_observations_inferred(spark: SparkSession, path: str, time_zone: str | None = None) -> DataFrame:
    """Observations from CSV with types inferred from the text and no null drop.

    Inference costs an extra pass over the files, and a code column of digits loses its leading
    zeros (it infers as a number); prefer :func:`read_observations_csv`.  Timestamps are read in
    ``time_zone`` (default: the session's).
    """
    return spark.read.option("inferSchema", "true").options(**csv_options(time_zone)).csv(path)


def load_observations_csv(
    spark: SparkSession, path: str, out_path: str, view_name: str = "observations",
    time_zone: str | None = None,
) -> DataFrame:
    """Read CSV exports with the fixed schema, drop every row with a null in any column, write
    the cleaned table as Parquet to ``out_path`` and expose it to SQL as ``view_name``."""
    cleaned = drop_incomplete(read_observations_csv(spark, path, time_zone))
    cleaned.write.mode("overwrite").parquet(out_path)
    return register_view(spark.read.parquet(out_path), view_name)
