"""Forecast building blocks: calendar, features, split, linear exactness and tree invariants."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regioncast.ml import pipelines as P
from regioncast.ml.series import scoring_calendar, select_measure
from regioncast.ml.split import train_test_split
from regioncast.plans import forecast as FC
from regioncast.functions.dates import calendar_feature_columns, parse_iso_date
from tests.conftest import assert_same_rows, duck_rows

FIRST, LAST = dt.date(2020, 1, 21), dt.date(2022, 5, 13)


@pytest.mark.parametrize("h,rows,last", [(0, 843, "2022-05-12"), (1, 844, "2022-05-13"),
                                         (30, 873, "2022-06-11"), (180, 1023, "2022-11-08"),
                                         (1000, 1843, "2025-02-05")])
def test_calendar_lengths(spark, h, rows, last):
    cal = scoring_calendar(spark, FIRST, LAST, h)
    got = cal.agg(F.count("*"), F.max("date"), F.sum(F.col("is_future").cast("int"))).first()
    assert got[0] == rows and str(got[1]) == last and got[2] == max(h - 1, 0)


def test_calendar_edges(spark):
    assert scoring_calendar(spark, FIRST, FIRST, 0).count() == 0
    with pytest.raises(ValueError):
        scoring_calendar(spark, FIRST, LAST, -1)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_features_ignore_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.date(2020, 1, 21),), (dt.date(2020, 2, 29),), (dt.date(2020, 3, 1),),
             (dt.date(2022, 5, 13),), (dt.date(2040, 1, 1),)], "date date")
        got = [tuple(r) for r in df.select("date", *calendar_feature_columns()).orderBy("date").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [g[1:] for g in got] == [
        (2020, 3, 1, 21, 1579564800), (2020, 7, 2, 29, 1582934400), (2020, 1, 3, 1, 1583020800),
        (2022, 6, 5, 13, 1652400000), (2040, 1, 1, 1, 2208988800)]


def test_strict_date_parsing(spark):
    texts = ["2020-02-29", "2021-02-30", "2021/03/01", "03/01/2021", " 2021-03-01", "yesterday", "", None, "2021-3-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2020, 2, 29)] + [None] * 8


def test_split_is_reproducible_and_layout_free(spark):
    days = spark.range(2499).select(F.date_add(F.lit(dt.date(1995, 1, 2)), F.col("id").cast("int")).alias("date"))
    a = {r.date: r.split for r in train_test_split(days, 0.8, 42).collect()}
    b = {r.date: r.split for r in train_test_split(days.repartition(7).orderBy(F.rand(1)), 0.8, 42).collect()}
    c = {r.date: r.split for r in train_test_split(days, 0.8, 43).collect()}
    assert a == b and len(a) == 2499
    assert a != c
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) < 0.05


def test_select_measure_rejects_unknown(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 1, 2)], "date date, cases long, deaths long")
    with pytest.raises(ValueError, match="death"):
        select_measure(df, "death")


def _daily(spark, label_of_i, n=844):
    rows = [(FIRST + dt.timedelta(days=i), float(label_of_i(i)), "train" if i % 5 else "test") for i in range(n)]
    return spark.createDataFrame(rows, "date date, label double, split string")


def _exact_predictions(pdf: pd.DataFrame) -> np.ndarray:
    d = pd.to_datetime(pdf.date)
    X = np.column_stack([d.dt.year, (d.dt.dayofweek + 1) % 7 + 1, d.dt.month, d.dt.day,
                         (d - pd.Timestamp("1970-01-01")).dt.days * 86400.0]).astype(float)
    tr = (pdf.split == "train").values
    mu, sd = X[tr].mean(0), X[tr].std(0)
    sd[sd == 0] = 1
    y = pdf.label.values.astype(float)
    b, *_ = np.linalg.lstsq((X[tr] - mu) / sd, y[tr] - y[tr].mean(), rcond=None)
    return ((X - mu) / sd) @ b + y[tr].mean()


def test_linear_equals_exact_least_squares(spark, sf_small):
    obs = spark.read.parquet(f"{sf_small}/observations.parquet")
    prepared = FC.prepare_series(spark, obs, "test", None, "cases", run_dir=tempfile.mkdtemp())
    model = P.fit(prepared.labelled, "linear")
    pdf = P.score(model, prepared.labelled, keep=["split", "label"]).toPandas()
    exact = _exact_predictions(pdf)
    scale = max(1.0, float(np.abs(pdf.label).max()))
    assert np.max(np.abs(exact - pdf.prediction.values)) / scale < 1e-8
    split = spark.read.parquet(f"{prepared.run_dir}/split")
    assert split.columns == ["date", "split"] and split.count() == len(pdf)


def test_linear_trend_is_recovered(spark):
    series = _daily(spark, lambda i: 100 + 3 * i)
    model = P.fit(series, "linear")
    scored = P.score(model, series, keep=["label"])
    assert scored.select(F.max(F.abs(F.col("label") - F.col("prediction")))).first()[0] < 1e-4
    future = P.score(model, scoring_calendar(spark, FIRST, LAST, 30, with_features=False))
    last = future.orderBy(F.col("date").desc()).first()
    assert abs(last.prediction - (100 + 3 * 872)) < 1e-3


def test_linear_decline_is_not_clipped(spark):
    series = _daily(spark, lambda i: 843 - i)
    model = P.fit(series, "linear")
    out = P.score(model, scoring_calendar(spark, FIRST, LAST, 180, with_features=False))
    assert out.agg(F.min("prediction")).first()[0] < 0


def test_forest_invariants(spark):
    series = _daily(spark, lambda i: 10 if (FIRST + dt.timedelta(days=i)).weekday() >= 5 else 50)
    m1 = P.fit(series, "random_forest", trees=20)
    m2 = P.fit(series.repartition(3), "random_forest", trees=20)
    imp = dict(P.feature_importances(m1))
    assert all(v >= 0 for v in imp.values()) and abs(sum(imp.values()) - 1) < 1e-9
    assert max(imp, key=imp.get) == "day_of_week"
    assert P.feature_importances(m1) == P.feature_importances(m2)
    preds = P.score(m1, scoring_calendar(spark, FIRST, LAST, 180, with_features=False))
    lo, hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert 10 <= lo and hi <= 50


def test_gbt_invariants(spark):
    series = _daily(spark, lambda i: 10 if (FIRST + dt.timedelta(days=i)).weekday() >= 5 else 50, n=200)
    m = P.fit(series, "gbt", rounds=5)
    imp = dict(P.feature_importances(m))
    assert all(v >= 0 for v in imp.values()) and abs(sum(imp.values()) - 1) < 1e-9
    assert max(imp, key=imp.get) == "day_of_week"
    assert len(m.stages[-1].trees) == 5


def test_empty_series_is_an_error(spark):
    empty = spark.createDataFrame([], "date date, label double, split string")
    with pytest.raises(ValueError):
        P.fit(empty, "linear")


def test_sql_statements(spark, sf_odd):
    assert_same_rows(FC.select_measure(spark, sf_odd).collect(), duck_rows(sf_odd, FC.SELECT_MEASURE_SQL))
    assert_same_rows(FC.calendar_features(spark, sf_odd).collect(), duck_rows(sf_odd, FC.CALENDAR_FEATURES_SQL))
    assert_same_rows(FC.scoring_calendar(spark, sf_odd).collect(), duck_rows(sf_odd, FC.SCORING_CALENDAR_SQL))


def test_increment_forecast_is_exact_least_squares(spark, sf_odd):
    out = FC.linear_forecast_increments(spark, sf_odd, region="Merdra", horizon=5).toPandas()
    seen = out.dropna(subset=["actual"])
    assert len(out) > len(seen) > 30
    obs = spark.read.parquet(f"{sf_odd}/observations.parquet")
    prepared = FC.prepare_series(spark, obs, "test", "Merdra", "cases", run_dir=tempfile.mkdtemp(), increments=True)
    pdf = prepared.labelled.toPandas().sort_values("date")
    pdf["prediction"] = 0.0
    exact = _exact_predictions(pdf)
    got = out.set_index("date").loc[pdf.date, "prediction"].to_numpy()
    scale = max(1.0, float(np.abs(pdf.label).max()))
    assert np.max(np.abs(got - exact)) / scale < 1e-8
