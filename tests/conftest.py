"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("observations", "archives", "aliases", "areas", "forecast_requests", "history_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regioncast-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("regioncast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else str(v))
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck, rel=1e-9):
    a = [tuple(r) for r in spark_rows]
    assert len(a) == len(duck), (len(a), len(duck))
    na, nb = normalised(a), normalised(duck)
    for x, y in zip(na, nb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f" and isinstance(u[1], float):
                assert math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
