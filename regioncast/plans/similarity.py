"""Jobs that compare the course of the epidemic between places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regioncast.ml.grouping import group_curves, weekly_curves
from regioncast.sources.tables import observations
from regioncast.storage import new_run_dir


def group_similar_counties(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """(state, county, group, distance): the counties of the country in ``k`` groups that were hit alike, and how far
    each lies from the mean course of its group.  The courses and the groups are written to the folder of the run."""
    run_dir = new_run_dir(spark, "group_similar_counties")
    weekly_curves(observations(spark, data_dir)).write.parquet(f"{run_dir}/curves")
    group_curves(spark.read.parquet(f"{run_dir}/curves"), k).write.parquet(f"{run_dir}/groups")
    return spark.read.parquet(f"{run_dir}/groups")
