"""Exposing tables to SQL and running parameterised SQL against them."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df


def parameterized_sql(spark: SparkSession, text: str, **params: Any) -> DataFrame:
    """Run ``text`` with ``:name`` markers bound to ``params`` as typed literals.

    Values never become part of the SQL text, so a region name holding quotes cannot change the
    query, and date parameters compare as dates (the filter still reaches the scan).
    """
    return spark.sql(text, args=params)
