"""Query entry points: each takes a session and a data folder and returns a DataFrame.

The data folder holds the stored tables (aq_readings, merged_days, ...), one
Parquet file or folder per table. Jobs that must persist results write them
under a fresh folder in the shared space named by spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import AUX_COLUMNS, FEATURES_ORDER, TrainingParams
from airlens.operators import clean, explore, features, forecast, health, levels, model, nearby, profile, scaling, weather
from airlens.sources import csv_io, feed
from airlens.sources import weather as weather_src
from airlens.streaming import alerts as stream_alerts
from airlens.streaming import feed as stream_feed
from airlens.streaming import readings as stream_readings
from airlens.plans import backtest, daily_store, training
from airlens.plans.stages import FeatureSet, build_daily_table, build_feature_set, build_merged_table, input_key
from airlens.session import new_run_dir, shared_dir, use_utc
from airlens.sources.tables import read_marked, read_table, stream_source, table_path, write_and_reload


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """A table that a job uses several times, computed once; Spark plans its joins by the stored size."""
    return write_and_reload(spark, df, new_run_dir(spark, name))


# ---- cleaning the raw history ------------------------------------------------

def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_timestamps(_table(spark, data_dir, "aq_readings"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.coerce_numeric(_table(spark, data_dir, "aq_readings"))


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_bad_timestamps(_table(spark, data_dir, "aq_readings"))


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_first_arrival(drop_bad_timestamps(spark, data_dir))


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.latest_per_day(drop_bad_timestamps(spark, data_dir))


def station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.station_dim(latest_per_day(spark, data_dir))


def _kept_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of each day, stored, so that steps which use it several times read the raw history once."""
    return _stored(spark, latest_per_day(spark, data_dir), "latest_per_day")


def build_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _kept_readings(spark, data_dir)
    return clean.build_grid(daily, clean.station_dim(daily))


def attach_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _kept_readings(spark, data_dir)
    return clean.attach_observations(clean.build_grid(daily, clean.station_dim(daily)), daily)


def fill_neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    from airlens.operators.series import fill_neighbour_mean as fill

    observed = attach_observations(spark, data_dir)
    return fill(observed, clean.VALUE_COLUMNS, clean.SERIES_KEYS).select(
        "date", "station", "pollutant_id", *clean.VALUE_COLUMNS, "is_imputed"
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_station_gaps(attach_observations(spark, data_dir)).select(
        "date", "station", "pollutant_id", *clean.VALUE_COLUMNS, "is_imputed"
    )


def clean_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _table(spark, data_dir, "aq_readings")
    return build_daily_table(spark, raw, new_run_dir(spark, "daily"))


def _stored_daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily table and the kept readings it was made from, built once per state of the raw history's files."""
    use_utc(spark)
    key = input_key(spark, table_path(data_dir, "aq_readings"), TrainingParams())
    path = f"{shared_dir(spark)}/airlens/daily/{key}"
    daily = read_marked(spark, f"{path}/daily", clean.DAILY_COLUMNS)
    if daily is None:
        daily = build_daily_table(spark, _table(spark, data_dir, "aq_readings"), path)
    return daily, spark.read.parquet(f"{path}/latest_per_day")


def estimate_unmeasured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily estimates of the pollutants that a station never measures, from stations within 50 km."""
    daily, kept = _stored_daily(spark, data_dir)
    near = _stored(spark, nearby.near_stations(clean.station_dim(kept), 50.0), "near_stations")
    return nearby.estimate_unmeasured(daily, near)


# ---- health ------------------------------------------------------------------

def latest_city_health(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, _ = _stored_daily(spark, data_dir)
    return health.latest_city_health(daily, _table(spark, data_dir, "health_bands"))


def classify_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.classify_health(_table(spark, data_dir, "merged_days"), _table(spark, data_dir, "health_bands"))


def attach_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.attach_advice(classify_health(spark, data_dir), _table(spark, data_dir, "health_advice"))


def _city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.city_levels(_table(spark, data_dir, "merged_days"), _table(spark, data_dir, "health_bands"))


def city_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, pollutant and month, the days and the share of days at each health level."""
    return levels.band_share(_city_levels(spark, data_dir), _table(spark, data_dir, "health_bands"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's unbroken runs of days at Poor or worse, with length and peak."""
    return levels.pollution_episodes(_city_levels(spark, data_dir))


# ---- browsing the merged table ---------------------------------------------------

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.normalize_rows(_table(spark, data_dir, "merged_days"))


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir)


def filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_readings(_rows(spark, data_dir), state="Varanta", station="", date="2026-03-15")


def search_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.search_stations(_rows(spark, data_dir), "road")


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_states(_rows(spark, data_dir))


def list_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_stations(_rows(spark, data_dir))


def list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_dates(_rows(spark, data_dir))


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.station_snapshot(_rows(spark, data_dir))


def pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pollutant_summary(station_snapshot(spark, data_dir))


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.station_trend(_rows(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.map_markers(_rows(spark, data_dir), pollutant="PM2.5", date="", pick="earliest")


def station_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.station_conditions(station_snapshot(spark, data_dir))


def marker_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.marker_colours(_table(spark, data_dir, "merged_days"))


def select_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.select_pollutants(_table(spark, data_dir, "merged_days"), ["PM2.5", "NO2"], require_value=True)


def imputation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.imputation_share(_table(spark, data_dir, "merged_days"))


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.date_keys(_table(spark, data_dir, "merged_days"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.calendar_features(_table(spark, data_dir, "merged_days"))


# ---- city series and model features ------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """The feature stage of a data folder's merged table.

    The feature table is stored once per input version and parameters under
    the shared folder, so every query of the model family reads the same copy.
    """
    merged = _table(spark, data_dir, "merged_days")
    params = TrainingParams()
    key = input_key(spark, table_path(data_dir, "merged_days"), params)
    return build_feature_set(spark, merged, params, f"{shared_dir(spark)}/airlens/features/{key}", reuse=True)


def city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).daily


def eligible_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).eligible


def keep_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).kept


def city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).panel


def align_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).aligned


def attach_aux(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _features(spark, data_dir)
    return fs.with_aux.select("pollutant_id", "city", "date", *AUX_COLUMNS)


def city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).locations


def index_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).index


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.target_lags(_features(spark, data_dir).aligned)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_means(_features(spark, data_dir).aligned)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_std(_features(spark, data_dir).aligned)


def weather_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weather_lag_features(_features(spark, data_dir).aligned)


def delta_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.delta_targets(_features(spark, data_dir).aligned)


def build_city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).features


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).selected


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).complete.select("pollutant_id", "city", "date")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).split


def training_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).gates


# ---- scaling, models and forecasts ---------------------------------------------------

def _trained(fs: FeatureSet) -> DataFrame:
    return training.trained_pollutants(fs.gates)


def _train_rows(fs: FeatureSet) -> tuple[DataFrame, DataFrame]:
    trained = _trained(fs)
    selected = fs.selected.join(trained, "pollutant_id", "left_semi")
    rows = fs.tagged.join(trained, "pollutant_id", "left_semi").where(F.col("split") == "train")
    return rows, selected


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, selected = _train_rows(_features(spark, data_dir))
    return scaling.robust_scale(rows, selected, FEATURES_ORDER, exact=True)


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, selected = _train_rows(_features(spark, data_dir))
    return scaling.robust_scale(rows, selected, FEATURES_ORDER, exact=False)


def naive_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _features(spark, data_dir)
    return model.naive_baseline_mae(fs.tagged, _trained(fs))


def _run(spark: SparkSession, data_dir: str) -> str:
    fs = _features(spark, data_dir)
    return training.current_run(spark, fs, table_path(data_dir, "merged_days"))


def train_delta_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_run(spark, data_dir)}/metrics")


def tune_delta_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the models with smaller and larger trees on the validation dates, and of the best on the test dates."""
    return training.tune_run(spark, _run(spark, data_dir), new_run_dir(spark, "tuned"))


def evaluate_delta_models(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = train_delta_models(spark, data_dir)
    return metrics.select("pollutant_id", "horizon", "n_test", F.col("model_mae").alias("mae"))


SUMMARY_SCHEMA = (
    "trained_at timestamp, pollutant string, horizon int, cities bigint, days bigint, "
    "features int, test_mae double, total_models int"
)


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{_run(spark, data_dir)}/summary")


def save_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.reload_check(spark, _run(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _features(spark, data_dir)
    latest = forecast.latest_features(fs.features, fs.flags, _trained(fs))
    return latest.select("pollutant_id", "city", "date", F.col("target_t").alias("today_value"), "node_id")


def _latest(fs: FeatureSet) -> DataFrame:
    return forecast.latest_features(fs.features, fs.flags, _trained(fs))


def publish_forecast_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_run(spark, data_dir)}/snapshot/cities")


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return training.score_snapshot(
        spark, run, _table(spark, data_dir, "health_bands"), _table(spark, data_dir, "health_advice")
    )


def forecast_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir)


def forecast_mean_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecastable city forecast by its pollutant's mean training change, banded and advised.

    The simplest forecaster run through the same serving path as the models
    (snapshot, rounding, bands, advice), as a baseline beside their forecasts.
    """
    fs = _features(spark, data_dir)
    latest = _latest(fs)
    means = model.mean_training_change(fs.tagged, _trained(fs)).select(
        "pollutant_id", F.col("horizon").cast("int").alias("horizon"), F.col("mean_delta").alias("prediction")
    )
    preds = latest.select("pollutant_id", "city").join(means, "pollutant_id")
    return forecast.forecast_rows(
        latest, preds, _table(spark, data_dir, "health_bands"), _table(spark, data_dir, "health_advice")
    )


def forecast_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """On the test dates, which level was forecast where each level came true, beside assuming no change."""
    predictions = spark.read.parquet(f"{_run(spark, data_dir)}/predictions").where(F.col("split") == "test")
    return levels.level_confusion(
        _features(spark, data_dir).features, predictions.drop("split"), _table(spark, data_dir, "health_bands"))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with the range that held nine times in ten on the city's validation days."""
    errors = spark.read.parquet(f"{_run(spark, data_dir)}/predictions")
    errors = errors.withColumn("error", F.abs(F.col("prediction") - F.col("label")))
    return levels.forecast_ranges(_forecasts(spark, data_dir), errors)


def city_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's overall level today and for the next three days, the pollutants responsible and the advice."""
    return levels.city_bulletin(
        _forecasts(spark, data_dir), _table(spark, data_dir, "health_bands"), _table(spark, data_dir, "health_advice"))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the forecasts that past month ends would have given, against what was measured later."""
    raw, payloads = _table(spark, data_dir, "aq_readings"), _table(spark, data_dir, "weather_payloads")
    return backtest.backtest(spark, raw, payloads, _stored_daily(spark, data_dir)[0], new_run_dir(spark, "backtest"))


def known_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.known_cities(_latest(_features(spark, data_dir)))


def station_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.station_city_map(_table(spark, data_dir, "merged_days"))


def normalize_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.normalize_request_keys(_table(spark, data_dir, "forecast_requests"))


def resolve_city(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _features(spark, data_dir)
    stations = _stored(spark, forecast.station_city_map(fs.merged), "station_map")
    cities = _stored(spark, forecast.known_cities(_latest(fs)), "known_cities")
    return forecast.resolve_city(normalize_request_keys(spark, data_dir), stations, cities)


def suggest_similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request that names no known place, the forecastable cities with the most similar names."""
    cities = _stored(spark, _latest(_features(spark, data_dir)).select("pollutant_id", "city"), "latest_cities")
    return forecast.suggest_similar_cities(normalize_request_keys(spark, data_dir), resolve_city(spark, data_dir), cities)


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.answer_requests(
        normalize_request_keys(spark, data_dir), resolve_city(spark, data_dir),
        _stored(spark, _forecasts(spark, data_dir), "forecasts"),
    )


def answer_requests_mean_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast request answered from the mean-change forecasts, or the reason it fails."""
    return forecast.answer_requests(
        normalize_request_keys(spark, data_dir), resolve_city(spark, data_dir),
        _stored(spark, forecast_mean_delta(spark, data_dir), "forecasts"),
    )


def compare_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.compare_naive_baseline(answer_forecast_requests(spark, data_dir))


def pollutant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.pollutant_coverage(_latest(_features(spark, data_dir)))


def _city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _features(spark, data_dir)
    return forecast.city_list(_latest(fs), fs.locations)


def list_forecast_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.list_forecast_cities(_city_list(spark, data_dir))


def suggest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.suggest_cities(list_forecast_cities(spark, data_dir), k=20)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.report_columns(_forecasts(spark, data_dir))


# ---- landing feed pages ---------------------------------------------------------------

def flatten_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.flatten_feed_pages(_table(spark, data_dir, "feed_pages"))


def skip_if_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.skip_if_collected(_table(spark, data_dir, "feed_pages"), _table(spark, data_dir, "aq_readings"))


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.union_history(_table(spark, data_dir, "aq_readings"), flatten_feed_pages(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.distinct_rows(_table(spark, data_dir, "aq_readings"))


def ingest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    appended = f"{new_run_dir(spark, 'history')}/appended"
    history = [table_path(data_dir, "aq_readings"), appended]
    return feed.ingest_feed_pages(spark, _table(spark, data_dir, "feed_pages"), history, appended)


def daily_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed pages, bring a stored daily table up to date, and list the rows it gained or restated."""
    daily, kept = _stored_daily(spark, data_dir)
    raw, root = _table(spark, data_dir, "aq_readings"), new_run_dir(spark, "daily_store")
    daily_store.create_store(daily, kept, raw.agg(F.coalesce(F.max("ingest_seq"), F.lit(0))).first()[0], root)
    history = [table_path(data_dir, "aq_readings"), f"{root}/history"]
    feed.ingest_feed_pages(spark, _table(spark, data_dir, "feed_pages"), history, history[1])
    return daily_store.update_store(spark, feed.read_history(spark, history), root)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "stream_ingest")
    landing, pattern = stream_source(spark, data_dir, "feed_pages")
    stream_feed.stream_ingest(spark, landing, f"{run}/history", f"{run}/checkpoint", files_per_batch=100, pattern=pattern)
    return stream_feed.read_ingested(spark, f"{run}/history")


def stream_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "stream_latest")
    source, pattern = stream_source(spark, data_dir, "aq_readings")
    stream_readings.stream_latest_per_day(spark, source, f"{run}/days", f"{run}/checkpoint", pattern=pattern)
    return stream_readings.read_closed_days(spark, f"{run}/days")


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading history and list the readings by which a station's air became Poor or worse, or worsened further."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_alerts")
    source, pattern = stream_source(spark, data_dir, "aq_readings")
    stream_alerts.stream_health_alerts(
        spark, source, _table(spark, data_dir, "health_bands"), run, f"{run}/checkpoint", pattern=pattern)
    return stream_alerts.read_alerts(spark, run)


# ---- weather and the merged table -----------------------------------------------------

def load_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_src.load_weather_payloads(_table(spark, data_dir, "weather_payloads"))


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_requests(_stored_daily(spark, data_dir)[0])


def fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept_readings(spark, data_dir)
    return weather.fill_weather(clean.station_dim(kept).select("station"), kept, load_weather_payloads(spark, data_dir))


def merge_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, kept = _stored_daily(spark, data_dir)
    return build_merged_table(spark, daily, kept, _table(spark, data_dir, "weather_payloads"), new_run_dir(spark, "merged"))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.interpolate_avg(_table(spark, data_dir, "merged_days"))


def export_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'export')}/merged_csv"
    csv_io.export_merged_csv(_table(spark, data_dir, "merged_days"), path)
    return spark.read.schema(EXPORT_SCHEMA).options(**csv_io.READ_BACK_OPTIONS).csv(path)


EXPORT_SCHEMA = (
    "last_update string, station string, city string, state string, country string, latitude double, "
    "longitude double, pollutant_id string, min_value double, max_value double, avg_value double, "
    "temperature double, humidity double, wind_speed double, wind_direction double"
)


def reload_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'export')}/merged_csv"
    csv_io.export_merged_csv(_table(spark, data_dir, "merged_days"), path)
    return csv_io.reload_merged_csv(spark, path)


def profile_data_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every stage starts from stored copies, so the raw history is read once.
    run = new_run_dir(spark, "profile")
    days = write_and_reload(spark, profile.profiled_days(_table(spark, data_dir, "aq_readings")), f"{run}/days")
    latest = days.groupBy("station", "pollutant_id", "date").agg(clean.latest_reading(F.col("r")))
    kept = write_and_reload(spark, clean.latest_of_days(latest), f"{run}/latest_per_day")
    grid = write_and_reload(
        spark, clean.attach_observations(clean.build_grid(kept, clean.station_dim(kept)), kept), f"{run}/grid"
    )
    filled = clean.fill_station_gaps(grid)
    return profile.profile_data_stages(days, kept, grid, filled)


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and pollutant: raw readings, rejects, repeats and day coverage."""
    return profile.station_quality(_table(spark, data_dir, "aq_readings"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days without a measured average, per station and pollutant of the daily table."""
    return profile.station_outages(_stored_daily(spark, data_dir)[0])


# ---- the scheduled run ------------------------------------------------------------------

def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from airlens.plans.refresh import daily_refresh as run_refresh

    use_utc(spark)
    # The store belongs to the history's files as they are, so running again the same day appends nothing.
    root = f"{shared_dir(spark)}/airlens/refresh/{input_key(spark, table_path(data_dir, 'aq_readings'), TrainingParams())}"
    return run_refresh(
        spark,
        pages=_table(spark, data_dir, "feed_pages"),
        base_history=table_path(data_dir, "aq_readings"),
        payloads=_table(spark, data_dir, "weather_payloads"),
        root=root,
    )
