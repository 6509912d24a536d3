"""CSV round trips, SQL views and parameterised SQL, with awkward text values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from regioncast.settings import OBSERVATIONS_SCHEMA
from regioncast.sources import csv as C
from regioncast.sources.sql import parameterized_sql, register_view
from regioncast.storage import commit_version, latest_version, read_committed

T = dt.datetime(2021, 1, 2, 3, 4, 5, 123456)
ROWS = [
    (dt.date(2021, 1, 1), "Ash", "Aland", "01000001", 5, 0, T),
    (dt.date(2021, 1, 1), "Ash", "Aland", "01000001", 5, 0, T),                 # exact repeat
    (dt.date(2021, 1, 1), "Saint Ash, \"Old\" Town", "Aland ", "01000002", 5, 1, T),  # comma, quotes, trailing space
    (dt.date(2021, 1, 1), "Łódź-Ñandú " + "x" * 120, "ALAND", "01000003", 7, 2, T),  # unicode, long name
    (dt.date(2021, 1, 1), " lead", "Aland", None, 5, 0, T),                          # null code: dropped
    (dt.date(2021, 1, 1), "Elm", "Aland", "01000004", 5, None, T),                   # null deaths: dropped
]


def _frame(spark):
    return spark.createDataFrame(ROWS, OBSERVATIONS_SCHEMA)


def test_explicit_schema_round_trip(spark):
    folder = tempfile.mkdtemp()
    C.write_observations_csv(_frame(spark), f"{folder}/csv")
    back = C.read_observations_csv(spark, f"{folder}/csv")
    assert back.exceptAll(_frame(spark)).count() == 0 and _frame(spark).exceptAll(back).count() == 0
    loaded = C.load_observations_csv(spark, f"{folder}/csv", f"{folder}/clean", "obs_clean")
    assert loaded.count() == 4
    assert spark.sql("SELECT COUNT(*) FROM obs_clean").first()[0] == 4
    assert spark.read.parquet(f"{folder}/clean").where(F.col("area_code") == "01000001").count() == 2


def test_inferred_read_loses_leading_zeros(spark):
    folder = tempfile.mkdtemp()
    C.write_observations_csv(_frame(spark), f"{folder}/csv")
    df = C.read_observations_inferred(spark, f"{folder}/csv")
    types = dict(df.dtypes)
    assert types["date"] == "date" and types["area_code"] == "int" and types["cases"] == "int"
    assert types["reported_at"] == "timestamp"
    assert sorted(r.area_code for r in df.where("area_code IS NOT NULL").collect())[0] == 1000001
    assert df.count() == len(ROWS)


def test_parameterized_sql_binds_values(spark):
    register_view(_frame(spark), "obs_view")
    q = "SELECT county FROM obs_view WHERE state = :state AND date BETWEEN :start AND :end"
    got = parameterized_sql(spark, q, state="Aland ", start=dt.date(2021, 1, 1), end=dt.date(2021, 1, 1)).collect()
    assert [r.county for r in got] == ['Saint Ash, "Old" Town']
    none = parameterized_sql(spark, q, state="x' OR '1'='1", start=dt.date(2021, 1, 1), end=dt.date(2021, 1, 1))
    assert none.count() == 0


def test_versioned_commits(spark):
    root = os.path.join(tempfile.mkdtemp(), "table")
    assert latest_version(spark, root) is None
    commit_version(spark.range(3), root)
    commit_version(spark.range(5), root)
    assert latest_version(spark, root) == 1 and read_committed(spark, root).count() == 5
    spark.range(9).write.parquet(f"{root}/version=2")  # written but never committed
    assert read_committed(spark, root).count() == 5


def test_exported_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_FILE", 10)
    day = dt.date(2021, 3, 1)
    rows = [(day, f"Oak\n{i}", "Aland", "01", i, 1, dt.datetime(2021, 3, 2)) for i in range(35)]
    C.write_observations_csv(spark.createDataFrame(rows, OBSERVATIONS_SCHEMA).coalesce(1), f"{tmp_path}/csv")
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    assert C.read_observations_csv(spark, f"{tmp_path}/csv").count() == 35
