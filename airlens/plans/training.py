"""Training runs and forecast snapshots, stored together under one run id.

A run folder holds:
  gates/             per-pollutant gate decisions
  feature_lists/     ordered model inputs per trained pollutant
  scaling/           robust-scaling statistics from training rows
  cities/            ordered city index per trained pollutant
  models/<key>/h<h>  one MLlib GBT model per pollutant and horizon
  predictions/       predicted changes of validation and test rows, for error reports
  metrics/           model and no-change MAE per pollutant and horizon
  summary/           the training summary, as JSON
  snapshot/          scaled latest features, their predicted changes, city list and station map
Models and the snapshot they score share the run id, so new models never
score features scaled for old ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.config import FEATURES_ORDER, HORIZONS, TrainingParams
from airlens.operators import forecast, model, scaling
from airlens.plans.stages import FeatureSet, input_key
from airlens.session import shared_dir
from airlens.sources.tables import write_and_reload, write_table


def trained_pollutants(gates: DataFrame) -> DataFrame:
    return gates.where(F.col("skip_reason").isNull()).select("pollutant_id")


def feature_lists(selected: DataFrame) -> dict[str, list[str]]:
    """Ordered inputs per pollutant; at most pollutants x features rows reach the driver."""
    lists: dict[str, list[str]] = {}
    for r in selected.orderBy("pollutant_id", "position").collect():
        lists.setdefault(r["pollutant_id"], []).append(r["feature"])
    return lists


def fit_run(spark: SparkSession, fs: FeatureSet, run_dir: str, params: TrainingParams = TrainingParams(),
            save: bool = True) -> tuple[dict, dict[str, list[str]], DataFrame]:
    """Fit every (pollutant, horizon) model of one run.

    Returns the models by (pollutant, horizon), the ordered inputs by pollutant, and the scaled rows of every split.
    The models themselves are stored only if save is set; gates, inputs, scaling and rows always are.
    """
    gates = write_and_reload(spark, fs.gates, f"{run_dir}/gates")
    trained = trained_pollutants(gates)
    selected = write_and_reload(
        spark, fs.selected.join(trained, "pollutant_id", "left_semi"), f"{run_dir}/feature_lists"
    )
    lists = feature_lists(selected)

    rows = fs.tagged.join(trained, "pollutant_id", "left_semi")
    train = rows.where(F.col("split") == "train")
    stats = write_and_reload(
        spark, scaling.robust_scale(train, selected, FEATURES_ORDER, params.exact_quantiles), f"{run_dir}/scaling"
    )
    # Boosting runs many short jobs over a pollutant's rows, so these are stored in as few files as their size
    # allows, and each fit reads only its own pollutant's.
    scaled = write_and_reload(
        spark, scaling.apply_scaling(rows, stats, FEATURES_ORDER).hint("rebalance", "pollutant_id"),
        f"{run_dir}/scaled_rows", ("pollutant_id",)
    )
    train_by_pollutant = {p: scaled.where((F.col("pollutant_id") == p) & (F.col("split") == "train")) for p in lists}
    keep = lambda p, h, m: m.write().overwrite().save(model.model_path(run_dir, p, h))
    return model.fit_all(train_by_pollutant, lists, params, on_fitted=keep if save else None), lists, scaled


def train_run(spark: SparkSession, fs: FeatureSet, run_dir: str, trained_at: dt.datetime,
              params: TrainingParams = TrainingParams(), fitted_out: dict | None = None) -> DataFrame:
    """Fit, save and evaluate every (pollutant, horizon) model of one run; returns the metrics.

    fitted_out, when given, receives the fitted models keyed by (pollutant, horizon), so
    publishing right after training can score with them instead of reading them back.
    """
    fitted, lists, scaled = fit_run(spark, fs, run_dir, params)
    gates, selected = (spark.read.parquet(f"{run_dir}/{name}") for name in ("gates", "feature_lists"))
    write_table(fs.index.join(trained_pollutants(gates), "pollutant_id", "left_semi"), f"{run_dir}/cities")
    if fitted_out is not None:
        fitted_out.update(fitted)

    predictions = []
    for (p, h), m in fitted.items():
        later = scaled.where((F.col("pollutant_id") == p) & F.col("split").isin("validation", "test"))
        predictions.append(
            model.predict_delta(m, later, lists[p]).select(
                "pollutant_id", F.lit(h).alias("horizon"), "city", "date", "split", "prediction",
                F.col(f"target_{h}").alias("label"),
            )
        )
    n_train = scaled.where(F.col("split") == "train").groupBy("pollutant_id").agg(F.count("*").alias("n_train"))
    if predictions:
        preds = predictions[0]
        for p in predictions[1:]:
            preds = preds.unionByName(p)
    else:
        preds = spark.createDataFrame([], "pollutant_id string, horizon int, city string, date date, "
                                          "split string, prediction double, label double")
    preds = write_and_reload(spark, preds, f"{run_dir}/predictions")
    metrics = model.error_table(preds.where(F.col("split") == "test")).join(n_train, "pollutant_id", "left").select(
        "pollutant_id", F.col("horizon").cast("int").alias("horizon"), "n_train", "n_test", "model_mae", "naive_mae"
    )
    metrics = write_and_reload(spark, metrics, f"{run_dir}/metrics")
    summary = training_summary(gates, selected, metrics, trained_at)
    summary.write.mode("overwrite").json(f"{run_dir}/summary")
    return metrics


# How large trees may grow, beside the run's own setting.
TREE_SIZES = {"small_trees": {"max_depth": 2}, "wide_leaves": {"min_leaf_share": 0.02}}


def tune_run(spark: SparkSession, run_dir: str, out_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """(pollutant_id, horizon, setting, n_validation, validation_mae, naive_mae, chosen, test_mae) of a run's models.

    Every model is fitted again with other limits on its trees. The setting with the smallest error on the validation
    dates is chosen, and only then measured on the test dates. The chosen models are saved under out_dir, laid out as
    in a run, with the settings beside them.
    """
    lists = feature_lists(spark.read.parquet(f"{run_dir}/feature_lists"))
    scaled = spark.read.parquet(f"{run_dir}/scaled_rows")
    train = {p: scaled.where((F.col("pollutant_id") == p) & (F.col("split") == "train")) for p in lists}
    models = {"default": model.load_models(spark, run_dir, [(p, h) for p in sorted(lists) for h in HORIZONS])}
    for name, limits in TREE_SIZES.items():
        models[name] = model.fit_all(train, lists, replace(params, **limits))
    errors = spark.read.parquet(f"{run_dir}/predictions").withColumn("setting", F.lit("default"))
    for name in TREE_SIZES:
        for (p, h), fitted in models[name].items():
            later = scaled.where((F.col("pollutant_id") == p) & F.col("split").isin("validation", "test"))
            errors = errors.unionByName(model.predict_delta(fitted, later, lists[p]).select(
                "pollutant_id", F.lit(h).alias("horizon"), "city", "date", "split", "prediction", F.col(f"target_{h}").alias("label"),
                F.lit(name).alias("setting")))
    on = lambda split, value: F.avg(F.when(F.col("split") == split, F.abs(value)))
    change = F.col("prediction") - F.col("label")
    table = errors.groupBy("pollutant_id", "horizon", "setting").agg(
        F.count_if(F.col("split") == "validation").alias("n_validation"), on("validation", change).alias("validation_mae"),
        on("validation", F.col("label")).alias("naive_mae"), on("test", change).alias("test_mae"))
    rank = F.row_number().over(Window.partitionBy("pollutant_id", "horizon").orderBy(F.col("validation_mae").asc_nulls_last(), "setting"))
    table = table.withColumn("chosen", rank == 1).withColumn("test_mae", F.when(F.col("chosen"), F.col("test_mae")))
    table = write_and_reload(spark, table.select(
        "pollutant_id", F.col("horizon").cast("int").alias("horizon"), "setting", "n_validation", "validation_mae", "naive_mae", "chosen", "test_mae"),
        f"{out_dir}/settings")
    for r in table.where("chosen").collect():  # one row a model
        models[r["setting"]][r["pollutant_id"], r["horizon"]].write().overwrite().save(model.model_path(out_dir, r["pollutant_id"], r["horizon"]))
    return table


def training_summary(gates: DataFrame, selected: DataFrame, metrics: DataFrame, trained_at: dt.datetime) -> DataFrame:
    """Per trained pollutant and horizon: cities and days before dropping rows, features, test MAE."""
    n_features = selected.groupBy("pollutant_id").agg(F.count("*").cast("int").alias("features"))
    total = metrics.agg(F.count("*").cast("int")).scalar()
    return (
        metrics.join(gates, "pollutant_id").join(n_features, "pollutant_id", "left")
        .select(
            F.lit(trained_at).cast("timestamp").alias("trained_at"),
            F.col("pollutant_id").alias("pollutant"),
            "horizon",
            F.col("n_cities").alias("cities"),
            F.col("n_days").alias("days"),
            "features",
            F.col("model_mae").alias("test_mae"),
            total.alias("total_models"),
        )
    )


def score_latest(spark: SparkSession, fs: FeatureSet, run_dir: str, fitted: dict | None = None) -> DataFrame:
    """Store each city's latest features, scaled for the run's models, and the changes these predict; returns the features."""
    trained = trained_pollutants(spark.read.parquet(f"{run_dir}/gates"))
    latest = write_and_reload(
        spark, forecast.latest_features(fs.features, fs.flags, trained), f"{run_dir}/snapshot/latest"
    )
    stats = spark.read.parquet(f"{run_dir}/scaling")
    write_table(scaling.apply_scaling(latest, stats, FEATURES_ORDER), f"{run_dir}/snapshot/scaled")
    write_table(predict_snapshot(spark, run_dir, fitted), f"{run_dir}/snapshot/predictions")
    return latest


def publish_snapshot(spark: SparkSession, fs: FeatureSet, run_dir: str, fitted: dict | None = None) -> DataFrame:
    """Write what forecasting needs next to the run's models, and reload the city list."""
    latest = score_latest(spark, fs, run_dir, fitted)
    write_table(forecast.station_city_map(fs.merged), f"{run_dir}/snapshot/station_map")
    return write_and_reload(spark, forecast.city_list(latest, fs.locations), f"{run_dir}/snapshot/cities")


def predict_snapshot(spark: SparkSession, run_dir: str, fitted: dict | None = None) -> DataFrame:
    """Predicted changes of every snapshot city and horizon, from the run's own models.

    Written once at publish time to snapshot/predictions; serving reads that
    table instead of reloading every model. fitted, the models just trained,
    saves reading them back at publish time.
    """
    lists = feature_lists(spark.read.parquet(f"{run_dir}/feature_lists"))
    scaled = spark.read.parquet(f"{run_dir}/snapshot/scaled")
    keys = [(p, h) for p in sorted(lists) for h in HORIZONS]
    models = fitted if fitted and all(k in fitted for k in keys) else model.load_models(spark, run_dir, keys)
    parts = []
    for p, cols in sorted(lists.items()):
        rows = scaled.where(F.col("pollutant_id") == p)
        for h in HORIZONS:
            parts.append(model.predict_delta(models[(p, h)], rows, cols).select(
                "pollutant_id", "city", F.lit(h).alias("horizon"), "prediction"))
    if not parts:
        return spark.createDataFrame([], "pollutant_id string, city string, horizon int, prediction double")
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    return preds


def score_snapshot(spark: SparkSession, run_dir: str, bands: DataFrame, advice: DataFrame) -> DataFrame:
    """Forecast every snapshot city with the run's own models, one to three days ahead."""
    latest = spark.read.parquet(f"{run_dir}/snapshot/latest")
    try:
        preds = spark.read.parquet(f"{run_dir}/snapshot/predictions")
    except AnalysisException:
        preds = write_and_reload(spark, predict_snapshot(spark, run_dir), f"{run_dir}/snapshot/predictions")
    return forecast.forecast_rows(latest, preds, bands, advice)


def run_key(spark: SparkSession, merged_path: str, params: TrainingParams) -> str:
    """A stable id for 'these input files, these parameters'."""
    return input_key(spark, merged_path, params)


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    try:
        spark.read.parquet(f"{run_dir}/snapshot/cities").schema
        spark.read.json(f"{run_dir}/summary").schema
        return True
    except AnalysisException:
        return False


def current_run(spark: SparkSession, fs: FeatureSet, merged_path: str, params: TrainingParams = TrainingParams()) -> str:
    """The published run for these inputs, training and publishing one if there is none yet.

    Serving queries read a finished run instead of refitting the models.
    """
    run_dir = f"{shared_dir(spark)}/airlens/model_runs/{run_key(spark, merged_path, params)}"
    if not is_complete(spark, run_dir):
        fitted: dict = {}
        train_run(spark, fs, run_dir, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0), params,
                  fitted)
        publish_snapshot(spark, fs, run_dir, fitted)
    return run_dir


def reload_check(spark: SparkSession, run_dir: str) -> DataFrame:
    """Reload every stored model and re-score its test rows.

    One row per (pollutant, horizon): the reloaded model's tree count, its
    feature and city counts, and the largest difference between the stored
    test predictions and the reloaded model's (0 when the round trip is exact).
    """
    lists = feature_lists(spark.read.parquet(f"{run_dir}/feature_lists"))
    cities = spark.read.parquet(f"{run_dir}/cities").groupBy("pollutant_id").agg(F.count("*").alias("n_cities"))
    scaled = spark.read.parquet(f"{run_dir}/scaled_rows")
    stored = spark.read.parquet(f"{run_dir}/predictions").where(F.col("split") == "test")
    models = model.load_models(spark, run_dir, [(p, h) for p in sorted(lists) for h in HORIZONS])
    parts = []
    for p, cols in sorted(lists.items()):
        for h in HORIZONS:
            m = models[(p, h)]
            test = scaled.where((F.col("pollutant_id") == p) & (F.col("split") == "test"))
            again = model.predict_delta(m, test, cols).select(
                "pollutant_id", F.lit(h).alias("horizon"), "city", "date", F.col("prediction").alias("again")
            )
            parts.append(again.withColumns({"n_trees": F.lit(m.getNumTrees), "n_features": F.lit(len(cols))}))
    if not parts:
        return spark.createDataFrame([], "pollutant_id string, horizon int, n_trees int, n_features int, "
                                         "n_cities bigint, max_abs_diff double")
    rescored = parts[0]
    for p in parts[1:]:
        rescored = rescored.unionByName(p)
    return (
        rescored.join(stored, ["pollutant_id", "horizon", "city", "date"])
        .groupBy("pollutant_id", "horizon", "n_trees", "n_features")
        .agg(F.max(F.abs(F.col("again") - F.col("prediction"))).alias("max_abs_diff"))
        .join(cities, "pollutant_id", "left")
        .select("pollutant_id", F.col("horizon").cast("int").alias("horizon"), F.col("n_trees").cast("int").alias("n_trees"),
                F.col("n_features").cast("int").alias("n_features"), "n_cities", "max_abs_diff")
    )
