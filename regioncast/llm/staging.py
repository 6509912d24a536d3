"""Intermediate tables in the shared folder, and joins that broadcast only a side of known size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.storage import new_run_dir

#: A side is broadcast only if its rows, at the width the caller states, stay below this.
BROADCAST_BYTES = 16 << 20


class Staging:
    """Written tables of one run.  They cut lineage, and a lost executor costs no recomputation."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._count = 0

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to the shared folder and read back."""
        self._count += 1
        path = f"{self.root}/{self._count:02d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def join_checked(
    large: DataFrame, small: DataFrame, on: str | Sequence[str], row_bytes: int, how: str = "inner"
) -> DataFrame:
    """``large`` joined with a written table: broadcast if the table's counted rows fit the bound,
    else a hash join of both sides shuffled, with ``small`` as the side that is built."""
    if small.count() * row_bytes <= BROADCAST_BYTES:
        return large.join(F.broadcast(small), on, how)
    return large.join(small.hint("shuffle_hash"), on, how)
