"""Domain constants and tunable parameters.

Every value here is a default; operators take the relevant ones as arguments
so a deployment can change them without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven pollutant ids of the national feed, in model-feature order.
POLLUTANTS: tuple[str, ...] = ("PM2.5", "PM10", "NO2", "SO2", "OZONE", "NH3", "CO")

# The same pollutants in the order the dashboard lists them.
DISPLAY_ORDER: tuple[str, ...] = ("PM2.5", "PM10", "NO2", "NH3", "SO2", "CO", "OZONE")

# Daily weather variables joined onto every station day.
WEATHER_VARS: tuple[str, ...] = ("temperature", "humidity", "wind_speed", "wind_direction")

# Reading-time text forms the feed uses, tried in this order (day first).
TIMESTAMP_FORMATS: tuple[str, ...] = (
    "d-M-yyyy H:mm:ss",
    "d-M-yyyy H:mm",
    "d-M-yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)

# The eleven text fields of one feed record, in feed order.
RECORD_FIELDS: tuple[str, ...] = (
    "country", "state", "city", "station", "last_update", "latitude", "longitude",
    "pollutant_id", "min_value", "max_value", "avg_value",
)

# Reading columns that hold numbers as text in the feed.
NUMERIC_FIELDS: tuple[str, ...] = ("latitude", "longitude", "min_value", "max_value", "avg_value")

# Health levels from best to worst.
LEVELS: tuple[str, ...] = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")

UNKNOWN_LEVEL = "Unknown"
UNKNOWN_COLOR = "#ccc"
TOP_LEVEL = "Severe"


def pollutant_key(pollutant_id: str) -> str:
    """Column-safe key of a pollutant id: lower case, dots removed (PM2.5 -> pm25)."""
    return pollutant_id.lower().replace(".", "")


AUX_COLUMNS: tuple[str, ...] = tuple(f"aux_{pollutant_key(p)}" for p in POLLUTANTS)

TARGET_LAGS = 7
HORIZONS: tuple[int, ...] = (1, 2, 3)


def feature_columns() -> list[str]:
    """All 35 model inputs in their fixed order, before per-pollutant exclusions."""
    cols = [f"target_lag_{k}" for k in range(1, TARGET_LAGS + 1)]
    cols += ["target_roll_mean_3", "target_roll_std_3", "target_roll_mean_7"]
    cols += [f"w_{v}" for v in WEATHER_VARS]
    for v in WEATHER_VARS:
        cols += [f"w_{v}_lag_1", f"w_{v}_lag_2"]
    cols += list(AUX_COLUMNS)
    cols += ["month", "dayofweek", "dayofyear", "is_weekend", "node_id", "lat", "lon"]
    return cols


LABEL_COLUMNS: tuple[str, ...] = tuple(f"target_{h}" for h in HORIZONS)


@dataclass(frozen=True)
class TrainingParams:
    """Gates, split fractions and boosting settings for the delta models."""

    min_days: int = 35
    min_panel_days: int = 20
    min_train_rows: int = 100
    min_test_rows: int = 50
    train_fraction: float = 0.70
    validation_fraction: float = 0.15
    max_trees: int = 200
    max_depth: int = 4
    min_leaf_share: float = 0.0
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    max_bins: int = 64
    holdout_fraction: float = 0.10
    holdout: str = "latest_dates"
    validation_tol: float = 1e-4
    exact_quantiles: bool = True
    parallel_fits: int = 21
    pollutants: tuple[str, ...] = field(default=POLLUTANTS)


FEATURES_ORDER: tuple[str, ...] = tuple(feature_columns())
