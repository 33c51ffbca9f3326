"""Model features, labels, feature lists, train/test split and training gates.

All window features share one window, partitioned by (pollutant, city) and
ordered by date, so Spark computes them in a single sort of the panel. Every
offset counts rows on the pollutant's axis, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.config import (
    AUX_COLUMNS, HORIZONS, LABEL_COLUMNS, POLLUTANTS, TARGET_LAGS, WEATHER_VARS, TrainingParams,
    feature_columns,
)
from airlens.functions.columns import calendar_columns, pollutant_key_col



def city_window():
    """The one window every series feature uses: a city's rows on its pollutant's axis."""
    return Window.partitionBy("pollutant_id", "city").orderBy("date")

KEY = ("pollutant_id", "city", "date")
FEATURES = tuple(feature_columns())
# Columns of the model table, in order: key, today's target, inputs, labels.
FEATURE_TABLE_COLUMNS = (*KEY, "target_t", *FEATURES, *LABEL_COLUMNS)
BASE_FEATURES = tuple(f for f in FEATURES if f not in AUX_COLUMNS)


def _full_frame_stat(stat, c: str, n: int) -> Column:
    """A statistic over the n rows before the current one, null unless all n are present."""
    frame = city_window().rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, stat(c).over(frame))


def lag_columns() -> list[Column]:
    return [F.lag("target_t", k).over(city_window()).alias(f"target_lag_{k}") for k in range(1, TARGET_LAGS + 1)]


def rolling_columns() -> list[Column]:
    return [
        _full_frame_stat(F.avg, "target_t", 3).alias("target_roll_mean_3"),
        _full_frame_stat(F.stddev_samp, "target_t", 3).alias("target_roll_std_3"),
        _full_frame_stat(F.avg, "target_t", 7).alias("target_roll_mean_7"),
    ]


def weather_columns() -> list[Column]:
    cols = [F.col(v).alias(f"w_{v}") for v in WEATHER_VARS]
    for v in WEATHER_VARS:
        cols += [F.lag(v, k).over(city_window()).alias(f"w_{v}_lag_{k}") for k in (1, 2)]
    return cols


def delta_columns() -> list[Column]:
    return [(F.lead("target_t", h).over(city_window()) - F.col("target_t")).alias(f"target_{h}") for h in HORIZONS]


def target_lags(aligned: DataFrame) -> DataFrame:
    """The target one to seven rows back."""
    return aligned.select(*KEY, *lag_columns())


def rolling_means(aligned: DataFrame) -> DataFrame:
    """Means of the previous 3 and 7 targets, excluding today; full frames only."""
    cols = rolling_columns()
    return aligned.select(*KEY, cols[0], cols[2])


def rolling_std(aligned: DataFrame) -> DataFrame:
    """Sample deviation of the previous 3 targets; full frames only."""
    return aligned.select(*KEY, rolling_columns()[1])


def weather_lag_features(aligned: DataFrame) -> DataFrame:
    """Each weather variable today and one and two rows back."""
    return aligned.select(*KEY, *weather_columns())


def delta_targets(aligned: DataFrame) -> DataFrame:
    """Labels: the target 1, 2 and 3 rows ahead minus today's."""
    return aligned.select(*KEY, *delta_columns())


def build_city_features(with_aux: DataFrame, city_attrs: DataFrame) -> DataFrame:
    """The model table: one row per aligned city day with all 35 inputs and 3 labels.

    city_attrs holds node_id, lat and lon per (pollutant, city), one row a
    modelled city; it is broadcast, so the panel, already dealt out by city, is
    not shuffled again. Edge rows keep their nulls.
    """
    return (
        with_aux.join(F.broadcast(city_attrs), ["pollutant_id", "city"], "left")
        .select(
            *KEY, "target_t",
            *lag_columns(), *rolling_columns(), *weather_columns(),
            *AUX_COLUMNS, *calendar_columns("date"), "node_id", "lat", "lon",
            *delta_columns(),
        )
        .select(*FEATURE_TABLE_COLUMNS)
    )


def feature_flags(features: DataFrame) -> DataFrame:
    """Per pollutant, which aux_ columns are model inputs (not its own, not all-null)."""
    own = F.concat(F.lit("aux_"), pollutant_key_col("pollutant_id"))
    counts = features.groupBy("pollutant_id").agg(*[F.count(a).alias(f"n_{a}") for a in AUX_COLUMNS])
    return counts.select(
        "pollutant_id", *[((F.col(f"n_{a}") > 0) & (own != F.lit(a))).alias(f"use_{a}") for a in AUX_COLUMNS]
    )


def select_features(features: DataFrame) -> DataFrame:
    """The ordered model inputs of each pollutant, one row per position."""
    flags = feature_flags(features)
    names = [
        F.when(F.col(f"use_{f}"), F.lit(f)) if f in AUX_COLUMNS else F.lit(f)
        for f in FEATURES
    ]
    return flags.select(
        "pollutant_id", F.posexplode(F.array_compact(F.array(*names))).alias("position", "feature")
    ).select("pollutant_id", (F.col("position") + 1).cast("int").alias("position"), "feature")


def complete_rows(features: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Feature rows with every listed input and all three labels present."""
    if flags is None:
        flags = feature_flags(features)
    cond = F.lit(True)
    for f in BASE_FEATURES:
        cond = cond & F.col(f).isNotNull()
    for a in AUX_COLUMNS:
        cond = cond & (~F.col(f"use_{a}") | F.col(a).isNotNull())
    for t in LABEL_COLUMNS:
        cond = cond & F.col(t).isNotNull()
    return features.join(F.broadcast(flags), "pollutant_id").where(cond).select(*features.columns)


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Keys of the rows complete enough to train on."""
    return complete_rows(features).select(*KEY)


def time_split(complete: DataFrame, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Train, validation and test dates per pollutant, oldest first.

    Sizes truncate floating-point products: 90 dates give 62 / 13 / 15.
    """
    dates = complete.select("pollutant_id", "date").distinct()
    w = Window.partitionBy("pollutant_id")
    n = F.count("*").over(w)
    rn = F.row_number().over(w.orderBy("date"))
    n_train = F.floor(n * F.lit(float(params.train_fraction)))
    n_val = F.floor(n * F.lit(float(params.validation_fraction)))
    split = F.when(rn <= n_train, "train").when(rn <= n_train + n_val, "validation").otherwise("test")
    return dates.select("pollutant_id", "date", split.alias("split"))


def with_split(complete: DataFrame, split: DataFrame) -> DataFrame:
    """Complete rows tagged with their split; the split table is one row per pollutant day."""
    return complete.join(F.broadcast(split), ["pollutant_id", "date"])


def pollutant_list(spark: SparkSession, pollutants=POLLUTANTS) -> DataFrame:
    """The configured pollutant ids as a one-column table."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in pollutants])).alias("pollutant_id"))


def training_gates(
    spark: SparkSession,
    eligible: DataFrame,
    aligned: DataFrame,
    tagged: DataFrame,
    params: TrainingParams = TrainingParams(),
) -> DataFrame:
    """Whether each pollutant has enough data to train, and the first gate it fails."""
    counts = [
        eligible.groupBy("pollutant_id").agg(F.count("*").alias("n_cities")),
        aligned.groupBy("pollutant_id").agg(F.count_distinct("date").alias("n_days")),
        tagged.groupBy("pollutant_id").agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        ),
    ]
    out = pollutant_list(spark, params.pollutants)
    for c in counts:
        out = out.join(c, "pollutant_id", "left")
    out = out.fillna(0, ["n_cities", "n_days", "n_train", "n_test"])
    reason = (
        F.when(F.col("n_cities") == 0, "no_eligible_city")
        .when(F.col("n_days") < params.min_panel_days, "few_panel_days")
        .when(F.col("n_train") < params.min_train_rows, "few_train_rows")
        .when(F.col("n_test") < params.min_test_rows, "few_test_rows")
    )
    return out.select("pollutant_id", "n_cities", "n_days", "n_train", "n_test", reason.alias("skip_reason"))
