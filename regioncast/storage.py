"""Where jobs write side tables, models and stream checkpoints, and versioned table commits.

Jobs never invent a machine-local folder on a cluster: the shared folder is the one the session
names in ``spark.checkpoint.dir``.  Only a ``local[...]`` session without that setting gets a fresh
temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the checkpoint directory the session names.

    ``spark.checkpoint.dir`` is used as configured (``SparkContext.setCheckpointDir`` adds a
    per-application sub-folder, which would hide tables such as a model store from the next
    session).  A ``local[...]`` session without any checkpoint directory gets a fresh temporary
    folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    folder = tempfile.mkdtemp(prefix="regioncast-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/regioncast/{job}/{uuid.uuid4().hex}"


def path_exists_error(exc: Exception) -> bool:
    """True when ``exc`` says that a path does not exist (and nothing worse)."""
    if isinstance(exc, AnalysisException):
        cond = getattr(exc, "getCondition", None)
        name = cond() if cond else None
        if name == "PATH_NOT_FOUND":
            return True
    return "PATH_NOT_FOUND" in str(exc)


def _committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except AnalysisException as exc:
        if path_exists_error(exc):
            return None
        raise


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version of the table at ``root``, or None."""
    commits = _committed_versions(spark, root)
    if commits is None:
        return None
    return commits.agg(F.max("version")).first()[0]


def commit_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    The data goes to ``root/version=<n>`` first; the one-row commit record under
    ``root/_commits`` is written only after that succeeded.  A run that fails part way therefore
    leaves the previous version as the latest one, and readers never see half a table.
    """
    spark = df.sparkSession
    previous = latest_version(spark, root)
    version = 0 if previous is None else previous + 1
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    (
        spark.range(1)
        .select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
        .write.mode("append")
        .parquet(f"{root}/_commits")
    )
    return version


def read_committed(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The newest committed version of the table at ``root`` (or the given one)."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/version={version}")


def write_parts(df: DataFrame, root: str, part: str, gathered: bool = False) -> DataFrame:
    """Write ``df`` as new parts of the table at ``root``; returns the written rows, for :func:`commit_parts`.

    A part holds the rows with one value of the column ``part`` (a whole number), of which there are few.
    With ``gathered``, each task already holds rows of few parts, and they are not shuffled again.
    """
    previous = latest_version(df.sparkSession, root)
    path = f"{root}/version={0 if previous is None else previous + 1}"
    (df if gathered else df.hint("rebalance", part)).write.mode("overwrite").partitionBy(part).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_parts(written: DataFrame, root: str, part: str, beside: Mapping[str, DataFrame] | None = None) -> int:
    """Replace those parts of the table at ``root`` that :func:`write_parts` has just ``written``, in one step.

    As in :func:`commit_version`, the new parts count only once their commit record is written.
    The rows of the tables ``beside`` it (see :func:`read_beside`) count from the same moment.
    """
    spark = written.sparkSession
    previous = latest_version(spark, root)
    version = 0 if previous is None else previous + 1
    for name, rows in (beside or {}).items():
        rows.write.mode("overwrite").parquet(f"{root}/_{name}/version={version}")
    parts = written.select(part).distinct()
    parts.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return version


def read_parts(spark: SparkSession, root: str, part: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``root`` with the newest version of each part; None before the first commit."""
    commits = _committed_versions(spark, root)
    if commits is None:
        return None
    newest = commits.groupBy(part).agg(F.max("version").alias("version")).collect()
    if not newest:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/version={r.version}/{part}={r[part]}" for r in newest]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("version")


def read_beside(spark: SparkSession, root: str, name: str, schema: str, part: str | None = None) -> DataFrame:
    """The rows that all commits left in the table ``name`` beside that at ``root``.

    With ``part``, only those that the newest commit of their own part left.
    """
    commits = _committed_versions(spark, root)
    versions = [r.version for r in commits.select("version").distinct().collect()] if commits is not None else []
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/_{name}/version={v}" for v in versions]
    rows = spark.read.schema(f"{schema}, version int").option("basePath", f"{root}/_{name}").parquet(*paths)
    if part is not None:
        rows = rows.join(commits.groupBy(part).agg(F.max("version").alias("version")), [part, "version"], "left_semi")
    return rows.select(*spark.createDataFrame([], schema).columns)


def add_version(updates: DataFrame, root: str, keys: list[str], measures: list[str], version: int) -> None:
    """Write version ``version`` of the table of sums at ``root``: the newest committed version
    before it with the sums of ``updates`` added.

    As in :func:`merge_version`, a replayed micro-batch writes the same table again.
    """
    spark = updates.sparkSession
    commits = _committed_versions(spark, root)
    previous = None
    if commits is not None:
        previous = commits.where(F.col("version") < version).agg(F.max("version")).first()[0]
    rows = updates.select(*keys, *measures)
    if previous is not None:
        rows = rows.unionByName(read_committed(spark, root, previous))
    sums = rows.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    sums.write.mode("overwrite").parquet(f"{root}/version={version}")
    (
        spark.range(1)
        .select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
        .write.mode("append")
        .parquet(f"{root}/_commits")
    )


def merge_version(updates: DataFrame, root: str, keys: list[str], version: int) -> None:
    """Write version ``version`` of the keyed table at ``root``: the newest committed version
    before it with the rows of ``updates`` replacing those with the same keys.

    Running it again for the same version with the same updates writes the same table, so a
    micro-batch that is replayed after a failure leaves no trace of the first attempt.
    """
    spark = updates.sparkSession
    commits = _committed_versions(spark, root)
    previous = None
    if commits is not None:
        previous = commits.where(F.col("version") < version).agg(F.max("version")).first()[0]
    merged = updates = updates.persist()  # they are read twice
    if previous is not None:
        old = read_committed(spark, root, previous)
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{root}/version={version}")
    updates.unpersist()
    (
        spark.range(1)
        .select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
        .write.mode("append")
        .parquet(f"{root}/_commits")
    )
