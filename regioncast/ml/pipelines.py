"""MLlib pipelines for the three forecast algorithms.

Every pipeline starts from a ``date`` column: a ``SQLTransformer`` derives the five calendar
features and a ``VectorAssembler`` packs them, so a saved model scores plain dates after loading.

* ``linear``: ordinary least squares with an intercept and no penalty.  The features are centred
  first (``StandardScaler(withMean=True, withStd=False)``): the epoch-seconds feature is nearly a
  combination of year, month and day and is nine orders of magnitude larger than the others, and
  centring keeps the normal equations well conditioned.  Centring does not change the slopes;
  the intercept on the raw features is recovered in :func:`linear_terms`.
* ``random_forest``: 150 regression trees of depth at most 5 (MLlib defaults otherwise).
* ``gbt``: 150 boosting rounds of depth-5 regression trees with squared error.

Tree estimators get a fixed seed, and the training rows are put in one partition in date order
before fitting, so the bootstrap samples (and so the model) depend only on the data and the seed.
The training set is one row per day, so a single partition holds it at any data scale.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.functions.dates import CALENDAR_FEATURES_SQL
from regioncast.settings import ALGORITHMS, FEATURES

# Version of the feature, split and estimator definitions below.  Stored models are kept apart
# per version, so a changed definition never reuses a model fitted under the old one.
PIPELINE_VERSION = 2

DEFAULT_TREES = 150
DEFAULT_ROUNDS = 150
DEFAULT_DEPTH = 5
DEFAULT_MODEL_SEED = 42


def check_algorithm(algorithm: str) -> str:
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {', '.join(ALGORITHMS)}")
    return algorithm


def build_pipeline(
    algorithm: str,
    seed: int = DEFAULT_MODEL_SEED,
    trees: int = DEFAULT_TREES,
    rounds: int = DEFAULT_ROUNDS,
    depth: int = DEFAULT_DEPTH,
) -> Pipeline:
    """The unfitted pipeline for ``algorithm``; the label column is ``label``."""
    check_algorithm(algorithm)
    features = SQLTransformer(statement=CALENDAR_FEATURES_SQL)
    if algorithm == "linear":
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
        centre = StandardScaler(
            inputCol="raw_features", outputCol="features", withMean=True, withStd=False
        )
        model = LinearRegression(
            featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
            fitIntercept=True, solver="normal",
        )
        return Pipeline(stages=[features, assemble, centre, model])
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if algorithm == "random_forest":
        model = RandomForestRegressor(
            featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed
        )
    else:
        model = GBTRegressor(
            featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth,
            lossType="squared", seed=seed,
        )
    return Pipeline(stages=[features, assemble, model])


def training_rows(labelled: DataFrame) -> DataFrame:
    """(date, label) of the train days, in one partition and date order (deterministic fits)."""
    return (
        labelled.where(F.col("split") == "train")
        .select("date", F.col("label").cast("double").alias("label"))
        .coalesce(1)
        .sortWithinPartitions("date")
    )


class EmptySeriesError(ValueError):
    """The series to fit has no training days."""


def fit(labelled: DataFrame, algorithm: str, **params) -> PipelineModel:
    """Fit ``algorithm`` on the rows of ``labelled`` (date, label, split) marked ``train``."""
    train = training_rows(labelled)
    if train.isEmpty():
        raise EmptySeriesError("the series has no training days; nothing to fit")
    return build_pipeline(algorithm, **params).fit(train)


MAX_CONCURRENT_FITS = 32


def fit_many(jobs: Iterable[tuple], fit_one: Callable, parallelism: int | None = None) -> list:
    """Run several independent fits concurrently, as MLlib's own model selection does.

    Fitting a model on a series of a few hundred days is bound by job scheduling, not by data,
    so fitting several at once from driver threads keeps the executors busy.  By default two fits
    run per task slot (one scheduling while the other computes), up to ``MAX_CONCURRENT_FITS``.
    """
    jobs = list(jobs)
    if parallelism is None:
        slots = SparkSession.getActiveSession().sparkContext.defaultParallelism if jobs else 1
        parallelism = max(1, min(MAX_CONCURRENT_FITS, 2 * slots))
    if parallelism <= 1 or len(jobs) <= 1:
        return [fit_one(*j) for j in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return list(pool.map(lambda j: fit_one(*j), jobs))


def score(model: PipelineModel, dates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(date, *keep, prediction) for every row of ``dates``; raw values, never clipped."""
    out = model.transform(dates)
    return out.select("date", *keep, F.col("prediction").cast("double").alias("prediction"))


def rmse(scored: DataFrame) -> DataFrame:
    """One row: sqrt(mean((label - prediction)^2)) over the rows given (null when none)."""
    err = F.col("label").cast("double") - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def linear_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """The five coefficients on the raw features and the raw-feature intercept."""
    scaler, lr = model.stages[-2], model.stages[-1]
    coef = [float(c) for c in lr.coefficients]
    means = [float(m) for m in scaler.mean]
    intercept = float(lr.intercept) - sum(c * m for c, m in zip(coef, means))
    return list(zip(FEATURES, coef)) + [("intercept", intercept)]


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance of each calendar feature in a fitted tree ensemble (sums to 1)."""
    values = model.stages[-1].featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(FEATURES, values)]


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a handful of rows describing a fitted model (its terms or importances)."""
    return spark.createDataFrame(rows, schema)
