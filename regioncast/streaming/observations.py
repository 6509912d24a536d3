"""Streaming jobs over observation files landing in arrival order.

* :func:`ingest_observations` lands complete rows in a target table and incomplete rows in a
  reject table, exactly once across restarts.
* :func:`national_daily_totals` keeps the country's daily totals current, counting every
  complete row however late it arrives; the state holds one row per day.
* :func:`state_daily_late_cutoff` keeps per-region daily totals counting only rows that arrive
  before midnight UTC starting the day 15 days after their date; later rows go to a side table.
  Each (region, day) is kept in state only until its cutoff has passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.functions.dates import utc_midnight
from regioncast.operators.cleaning import drop_incomplete
from regioncast.settings import MEASURES, OBSERVATIONS_SCHEMA
from regioncast.storage import add_version, merge_version, read_committed
from regioncast.streaming.sinks import write_batch

LATE_CUTOFF_DAYS = 15

#: Partitions of sums per day: the calendar bounds them, so they stay small however many rows are summed.
SUM_PARTITIONS = 8


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Observation Parquet files under ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(OBSERVATIONS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


@contextmanager
def sum_partitions(spark: SparkSession, most: int = SUM_PARTITIONS) -> Iterator[None]:
    """Streams started inside shuffle to at most ``most`` partitions, in every batch.

    Each task of each batch reports to the driver, so the session's number, which is set for large tables, would send
    it far more than the sums themselves.  A stream copies the session's settings when it starts.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _complete(df: DataFrame):
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def ingest_observations(
    spark: SparkSession, source: str, target: str, rejects: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Append complete rows to ``target`` and incomplete ones to ``rejects``; drain and stop."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # The files are read twice, which costs less than to hold the batch.
        ok = _complete(batch)
        write_batch(batch.where(ok), target, batch_id)
        write_batch(batch.where(~ok), rejects, batch_id)

    query = (
        observation_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(land).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def national_daily_totals(
    spark: SparkSession, source: str, result_root: str, checkpoint: str, max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep (date, cases, deaths) of all complete rows current in a versioned result table.

    Each micro-batch emits the days it changed (update mode) and merges them into a new version
    of the result, numbered by the batch, so a replayed batch rewrites the same version.
    """
    totals = (
        drop_incomplete(observation_stream(spark, source, max_files_per_trigger))
        .groupBy("date")
        .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
    )
    with sum_partitions(spark):
        query = (
            totals.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: merge_version(df, result_root, ["date"], batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()
    return read_committed(spark, result_root)


def state_daily_late_cutoff(
    spark: SparkSession, source: str, result_root: str, too_late: str, checkpoint: str,
    max_files_per_trigger: int = 1, cutoff_days: int = LATE_CUTOFF_DAYS,
) -> DataFrame:
    """Per (state, date): sums of complete rows arriving before the day's cutoff.

    Whether a row counts depends on that row alone: it must arrive before ``date + cutoff_days``
    (midnight UTC).  Each micro-batch adds its counted rows to the last version of the sums, so no
    state is kept between batches, and a row with a wrong date in the future holds back no other.
    Complete rows arriving after the cutoff are appended to ``too_late`` by a second query over the
    same files.
    """
    rows = drop_incomplete(observation_stream(spark, source, max_files_per_trigger)).withColumn(
        "cutoff", utc_midnight("date", cutoff_days)
    )
    counted = rows.where(F.col("reported_at") < F.col("cutoff"))
    with sum_partitions(spark):
        main = (
            counted.select("state", "date", *MEASURES).writeStream
            .foreachBatch(lambda df, batch_id: add_version(df, result_root, ["state", "date"], MEASURES, batch_id))
            .option("checkpointLocation", f"{checkpoint}/totals")
            .trigger(availableNow=True).start()
        )
    late = (
        rows.where(F.col("reported_at") >= F.col("cutoff")).drop("cutoff").writeStream
        .foreachBatch(lambda df, batch_id: write_batch(df, too_late, batch_id))
        .option("checkpointLocation", f"{checkpoint}/too_late")
        .trigger(availableNow=True).start()
    )
    main.awaitTermination()
    late.awaitTermination()
    return read_committed(spark, result_root)
