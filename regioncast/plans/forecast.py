"""Forecast jobs for one region and measure: series, features, split, fits and forecasts.

A forecast regresses a region's daily total of one measure on five calendar features (year,
day of week, month, day of month, epoch seconds) with a linear, random-forest or boosted model,
then scores every day of the history span plus a horizon of future days.

Every job that fits writes the split it used as a side table ``<run>/split`` (date, split) in
the session's shared folder, and fits on what it wrote, so the written split is by construction
the one behind the model.  The observation table is scanned once per job, to build the series;
everything after that works on one row per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.functions.dates import calendar_feature_columns
from regioncast.ml import pipelines as P
from regioncast.ml import store as S
from regioncast.ml.batch import fit_models
from regioncast.ml.series import history_bounds, increment_series, region_series, scoring_calendar as calendar
from regioncast.ml.split import train_test_split as add_split
from regioncast.ml.store import region_key
from regioncast.operators.aggregates import daily_totals
from regioncast.settings import ALGORITHMS, FEATURES, LEVEL_COUNTRY, LEVEL_STATE
from regioncast.sources.tables import observations
from regioncast.storage import new_run_dir

DEFAULT_HORIZON = 30
DEFAULT_FRACTION = 0.8
DEFAULT_SEED = 42


@dataclass
class PreparedSeries:
    """A region's labelled series as written for one run, and the table's date bounds."""

    run_dir: str
    labelled: DataFrame  # (date, label, split), read back from the run folder
    first: dt.date
    last: dt.date



def prepare_series(
    spark: SparkSession,
    obs: DataFrame,
    job: str,
    region: str | None,
    measure: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    run_dir: str | None = None,
    increments: bool = False,
) -> PreparedSeries:
    """Build, split and write the labelled series of one region and measure (its daily sums of
    running totals, or with ``increments`` its new counts per day)."""
    run_dir = run_dir or new_run_dir(spark, job)
    build = increment_series if increments else region_series
    series = add_split(build(obs, region, measure), fraction, seed)
    series.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/series")
    labelled = spark.read.parquet(f"{run_dir}/series")
    if labelled.isEmpty():
        where = "the whole country" if region is None else f"region {region!r}"
        raise ValueError(f"no complete observations for {where}; the series is empty")
    labelled.select("date", "split").write.mode("overwrite").parquet(f"{run_dir}/split")
    first, last = history_bounds(obs)
    return PreparedSeries(run_dir, labelled, first, last)


def forecast_dates(spark: SparkSession, prepared: PreparedSeries, horizon: int) -> DataFrame:
    return calendar(spark, prepared.first, prepared.last, horizon, with_features=False)


# --- series, features, calendar and split ------------------------------------------------------

def select_measure(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(date, label): the series a forecast trains on.  An unknown measure is an error."""
    return region_series(observations(spark, data_dir), region, measure).orderBy("date")


SELECT_MEASURE_SQL = """
SELECT date, CAST(SUM(cases) AS BIGINT) AS label FROM observations
WHERE date IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL AND area_code IS NOT NULL
  AND cases IS NOT NULL AND deaths IS NOT NULL AND reported_at IS NOT NULL
GROUP BY date ORDER BY date
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five calendar features of every date of the country's daily series."""
    dates = daily_totals(observations(spark, data_dir)).select("date")
    return dates.select("date", *calendar_feature_columns("date"))


CALENDAR_FEATURES_SQL = """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS timestamp
FROM (SELECT DISTINCT date FROM observations
      WHERE date IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL AND area_code IS NOT NULL
        AND cases IS NOT NULL AND deaths IS NOT NULL AND reported_at IS NOT NULL)
"""


def scoring_calendar(
    spark: SparkSession,
    data_dir: str,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """The days a forecast scores: history span plus ``horizon`` days, with their features."""
    if first is None or last is None:
        lo, hi = history_bounds(observations(spark, data_dir))
        first = lo if first is None else first
        last = hi if last is None else last
    return calendar(spark, first, last, horizon)


SCORING_CALENDAR_SQL = """
WITH b AS (SELECT MIN(date) AS first, MAX(date) AS last FROM observations),
d AS (SELECT CAST(first + i * INTERVAL 1 DAY AS DATE) AS date, last
      FROM b, range(0, CAST(last - first + 30 AS BIGINT)) r(i))
SELECT date, date > last AS is_future, CAST(year(date) AS INTEGER) AS year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS timestamp
FROM d
"""


def feature_table(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(date, label, features): the training table with the five features as one vector."""
    series = region_series(observations(spark, data_dir), region, measure)
    with_features = series.select("date", "label", *calendar_feature_columns("date"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="vec").transform(with_features)
    return assembled.select("date", "label", vector_to_array("vec").alias("features"))


def train_test_split(
    spark: SparkSession, data_dir: str, region: str | None = None,
    fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(date, split): about 80% train and 20% test days, from the date and seed only."""
    series = region_series(observations(spark, data_dir), region, "cases")
    return add_split(series, fraction, seed).select("date", "split")


# --- linear model -------------------------------------------------------------------------------

def _fitted(spark, data_dir, job, region, measure, algorithm, seed=DEFAULT_SEED):
    prepared = prepare_series(spark, observations(spark, data_dir), job, region, measure, seed=seed)
    return prepared, P.fit(prepared.labelled, algorithm)


def linear_coefficients(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(term, value): the five raw-feature coefficients and the intercept of the linear fit."""
    _, model = _fitted(spark, data_dir, "linear_coefficients", region, measure, "linear")
    return P.small_table(spark, P.linear_terms(model), "term string, value double")


def linear_holdout_scores(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(date, split, label, prediction) for every day of the series."""
    prepared, model = _fitted(spark, data_dir, "linear_holdout_scores", region, measure, "linear")
    scored = P.score(model, prepared.labelled, keep=["split", "label"])
    return scored.select("date", "split", F.col("label").cast("long").alias("label"), "prediction").orderBy("date")


def holdout_rmse_linear(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(train_rows, test_rows, rmse) of the linear fit over the written split."""
    prepared, model = _fitted(spark, data_dir, "holdout_rmse_linear", region, measure, "linear")
    return _holdout_row(prepared, model)


def _holdout_row(prepared: PreparedSeries, model) -> DataFrame:
    """(train_rows, test_rows, rmse): one aggregate over the scored series."""
    scored = P.score(model, prepared.labelled, keep=["split", "label"])
    is_test = F.col("split") == "test"
    err = F.col("label").cast("double") - F.col("prediction")
    return scored.agg(
        F.count(F.when(~is_test, 1)).cast("long").alias("train_rows"),
        F.count(F.when(is_test, 1)).cast("long").alias("test_rows"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("rmse"),
    )


def linear_forecast_horizon(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """(date, prediction): the linear forecast over the history span and ``horizon`` days."""
    prepared, model = _fitted(spark, data_dir, "linear_forecast_horizon", region, measure, "linear")
    return P.score(model, forecast_dates(spark, prepared, horizon)).orderBy("date")


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """(date, actual, prediction): observed values beside the linear forecast, joined by date.

    Days without observations get a null actual; a late start or a gap never shifts values.
    """
    prepared, model = _fitted(spark, data_dir, "actual_vs_predicted", region, measure, "linear")
    return beside_actuals(P.score(model, forecast_dates(spark, prepared, horizon)), prepared.labelled)


def beside_actuals(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    actual = labelled.select("date", F.col("label").cast("long").alias("actual"))
    return predictions.join(actual, "date", "left").select("date", "actual", "prediction").orderBy("date")


# --- tree models --------------------------------------------------------------------------------

def _importances(spark, data_dir, job, region, measure, algorithm) -> DataFrame:
    _, model = _fitted(spark, data_dir, job, region, measure, algorithm)
    return P.small_table(spark, P.feature_importances(model), "feature string, importance double")


def forest_feature_importances(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(feature, importance) of the 150-tree random forest."""
    return _importances(spark, data_dir, "forest_feature_importances", region, measure, "random_forest")


def gbt_feature_importances(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(feature, importance) of the 150-round boosted trees."""
    return _importances(spark, data_dir, "gbt_feature_importances", region, measure, "gbt")


def tree_holdout_rmse(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    algorithm: str = "random_forest",
) -> DataFrame:
    """(algorithm, train_rows, test_rows, rmse) of a forest or boosted fit."""
    if algorithm not in ("random_forest", "gbt"):
        raise ValueError(f"tree algorithm must be random_forest or gbt, got {algorithm!r}")
    prepared, model = _fitted(spark, data_dir, "tree_holdout_rmse", region, measure, algorithm)
    return _holdout_row(prepared, model).select(F.lit(algorithm).alias("algorithm"), "*")


def tree_forecast_horizon(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    algorithm: str = "random_forest", horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """(date, prediction): a forest or boosted forecast over the history span and horizon."""
    if algorithm not in ("random_forest", "gbt"):
        raise ValueError(f"tree algorithm must be random_forest or gbt, got {algorithm!r}")
    prepared, model = _fitted(spark, data_dir, "tree_forecast_horizon", region, measure, algorithm)
    return P.score(model, forecast_dates(spark, prepared, horizon)).orderBy("date")


# --- all three algorithms on one split ----------------------------------------------------------

def algorithm_comparison(spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases") -> DataFrame:
    """(algorithm, train_rows, test_rows, rmse) of linear, forest and boosted fits on one split.

    The models are those of the model store, fitted beside each other in one grouped pass.
    """
    prepared = prepare_series(spark, observations(spark, data_dir), "algorithm_comparison", region, measure)
    level, state = F.lit(LEVEL_COUNTRY if region is None else LEVEL_STATE), F.lit(region).cast("string")
    series = prepared.labelled.select(
        "date", "label", "split", level.alias("level"), state.alias("state"),
        region_key(level, state).alias("region"), F.lit(measure).alias("measure"))
    keys = series.select("region", "measure").distinct().withColumn("algorithm", F.explode(F.array(*map(F.lit, ALGORITHMS))))
    fit_models(series, keys).select("algorithm", "train_rows", "test_rows", "rmse").write.parquet(f"{prepared.run_dir}/errors")
    return spark.read.parquet(f"{prepared.run_dir}/errors")


def model_roundtrip(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """(algorithm, date, prediction_saved, prediction_loaded): each model scores the calendar
    before saving and after loading it back from a fresh folder; the two must be identical."""
    prepared = prepare_series(spark, observations(spark, data_dir), "model_roundtrip", region, measure)
    algorithms = ("linear", "random_forest", "gbt")
    models = P.fit_many([(prepared.labelled, a) for a in algorithms], P.fit)
    dates = forecast_dates(spark, prepared, horizon)
    parts = []
    for algorithm, model in zip(algorithms, models):
        path = S.save_model(model, f"{prepared.run_dir}/models/{algorithm}")
        loaded = S.load_model(path)
        if loaded is None:
            raise RuntimeError(f"model saved at {path} could not be found again")
        saved = P.score(model, dates).withColumnRenamed("prediction", "prediction_saved")
        back = P.score(loaded, dates).withColumnRenamed("prediction", "prediction_loaded")
        parts.append(saved.join(back, "date").select(F.lit(algorithm).alias("algorithm"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def linear_forecast_increments(
    spark: SparkSession, data_dir: str, region: str | None = None, measure: str = "cases",
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """(date, actual, prediction): the linear forecast of new cases (or deaths) per day.

    The series is the region's daily increments (each county's running total minus its previous
    report), which is what a chart of "new cases" means; the running totals themselves grow
    without bound and a calendar regression on them mostly fits the trend of the sum.
    """
    prepared = prepare_series(spark, observations(spark, data_dir), "linear_forecast_increments",
                              region, measure, increments=True)
    model = P.fit(prepared.labelled, "linear")
    return beside_actuals(P.score(model, forecast_dates(spark, prepared, horizon)), prepared.labelled)
