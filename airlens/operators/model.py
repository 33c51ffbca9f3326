"""Delta models: one boosted-tree regressor per (pollutant, horizon), pooled over cities.

Each model predicts how much a city's level changes h days ahead from its
scaled features. MLlib's GBTRegressor does the boosting: it bins the features
once, fits every tree to a subsample, and stops when the latest tenth of the
training dates, held out, no longer improves. The driver only loops over the
(pollutant, horizon) models, which a small thread pool submits concurrently so
their Spark jobs share the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import HORIZONS, TrainingParams, pollutant_key

VECTOR = "features_vec"
HOLDOUT = "holdout"
CHECKPOINT_EVERY = 10


def assemble(rows: DataFrame, feature_list: Sequence[str]) -> DataFrame:
    """Pack the listed (scaled) features into MLlib's vector column."""
    return VectorAssembler(inputCols=list(feature_list), outputCol=VECTOR, handleInvalid="keep").transform(rows)


def holdout_flag(train: DataFrame, params: TrainingParams) -> Column:
    """The latest `holdout_fraction` of the training dates, held out for early stopping.

    Holding out whole late days, rather than random rows, keeps neighbouring
    days of the same city from leaking into the stopping signal, the same way
    the test dates lie after the training dates. `holdout="hashed_rows"`
    holds out a hashed share of rows instead.
    """
    if params.holdout == "hashed_rows":
        bucket = F.pmod(F.xxhash64("city", "date", F.lit(params.seed)), F.lit(1000))
        return bucket < F.lit(int(params.holdout_fraction * 1000))
    day = F.unix_date("date")
    cut = train.agg(F.percentile_approx(day, 1.0 - params.holdout_fraction, 10_000)).scalar()
    return day > cut


def fit_delta_model(train: DataFrame, feature_list: Sequence[str], horizon: int, params: TrainingParams) -> GBTRegressionModel:
    """Fit boosted trees to target_<horizon>, keeping the trees up to the best round on the held-out dates."""
    rows = assemble(train, feature_list).select(
        VECTOR, F.col(f"target_{horizon}").alias("label"), holdout_flag(train, params).alias(HOLDOUT)
    )
    # A leaf holds a share of the rows, so that the limit means the same for few and many cities.
    least_leaf = max(1, int(params.min_leaf_share * train.count())) if params.min_leaf_share else 1
    return GBTRegressor(
        featuresCol=VECTOR, labelCol="label", validationIndicatorCol=HOLDOUT, maxIter=params.max_trees,
        stepSize=params.learning_rate, subsamplingRate=params.subsample, maxDepth=params.max_depth,
        minInstancesPerNode=least_leaf, maxBins=params.max_bins, validationTol=params.validation_tol, checkpointInterval=CHECKPOINT_EVERY,
        seed=params.seed + horizon,
    ).fit(rows)


def predict_delta(model: GBTRegressionModel, rows: DataFrame, feature_list: Sequence[str]) -> DataFrame:
    """Rows with the model's predicted change in a `prediction` column."""
    return model.setPredictionCol("prediction").transform(assemble(rows, feature_list)).drop(VECTOR)


def fit_all(
    train_by_pollutant: Mapping[str, DataFrame],
    feature_lists: Mapping[str, Sequence[str]],
    params: TrainingParams,
    horizons: Sequence[int] = HORIZONS,
    on_fitted: Callable[[str, int, GBTRegressionModel], None] | None = None,
) -> dict[tuple[str, int], GBTRegressionModel]:
    """Fit every (pollutant, horizon) model, several at a time.

    on_fitted (for example a save) runs in the fitting thread as soon as a
    model is done, so it overlaps with the fits still running.
    """
    jobs = [(p, h) for p in sorted(train_by_pollutant) for h in horizons]

    def fit(ph: tuple[str, int]) -> GBTRegressionModel:
        p, h = ph
        m = fit_delta_model(train_by_pollutant[p], feature_lists[p], h, params)
        if on_fitted is not None:
            on_fitted(p, h, m)
        return m

    with ThreadPoolExecutor(max_workers=max(1, params.parallel_fits)) as pool:
        return dict(zip(jobs, pool.map(fit, jobs)))


def model_path(run_dir: str, pollutant: str, horizon: int) -> str:
    return f"{run_dir}/models/{pollutant_key(pollutant)}/h{horizon}"


def load_model(spark: SparkSession, run_dir: str, pollutant: str, horizon: int) -> GBTRegressionModel:
    return GBTRegressionModel.load(model_path(run_dir, pollutant, horizon))


def load_models(spark: SparkSession, run_dir: str, keys: Sequence[tuple[str, int]],
                threads: int = 4) -> dict[tuple[str, int], GBTRegressionModel]:
    """Load several stored models at once."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(zip(keys, pool.map(lambda ph: load_model(spark, run_dir, *ph), keys)))


def error_table(predictions: DataFrame) -> DataFrame:
    """Per (pollutant, horizon): test rows, model MAE and the no-change MAE."""
    return predictions.groupBy("pollutant_id", "horizon").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("label"))).alias("naive_mae"),
    )


def _labels_long(tagged: DataFrame, trained: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """One row per complete feature row and horizon of the trained pollutants: split and label."""
    rows = tagged.join(trained.select("pollutant_id"), "pollutant_id", "left_semi")
    return rows.select(
        "pollutant_id", "split",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"target_{h}").alias("label"))
                            for h in horizons])).alias("t"),
    ).select("pollutant_id", "split", "t.horizon", "t.label")


def mean_training_change(tagged: DataFrame, trained: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """The average change over each trained pollutant's training rows, per horizon: the simplest forecaster."""
    long = _labels_long(tagged, trained, horizons)
    return long.where(F.col("split") == "train").groupBy("pollutant_id", "horizon").agg(
        F.avg("label").alias("mean_delta")
    )


def naive_baseline_mae(tagged: DataFrame, trained: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Errors of two simple forecasts on the test dates: no change, and the mean training change."""
    long = _labels_long(tagged, trained, horizons)
    means = long.where(F.col("split") == "train").groupBy("pollutant_id", "horizon").agg(
        F.avg("label").alias("mean_delta")
    )
    test = long.where(F.col("split") == "test").join(means, ["pollutant_id", "horizon"], "left")
    return test.groupBy("pollutant_id", "horizon").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs("label")).alias("naive_mae"),
        F.first("mean_delta").alias("mean_delta"),
        F.avg(F.abs(F.col("label") - F.col("mean_delta"))).alias("mean_delta_mae"),
    )
