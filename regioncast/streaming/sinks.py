"""Idempotent micro-batch writes for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch=<id>``, replacing an earlier attempt of that batch.

    The source's offset log fixes which files make up batch ``batch_id``, so a replay after a
    failure writes exactly the same rows to the same folder: each input row lands once.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
