"""City levels over time, on rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlens.config import LEVELS
from airlens.operators import levels


@pytest.fixture(scope="module")
def bands(spark):
    rows = [("CO", level, 10.0 * k, 10.0 * k + 10, f"#{k}") for k, level in enumerate(LEVELS)]
    rows += [("NO2", level, 1.0 * k, k + 1.0, f"#{k}") for k, level in enumerate(LEVELS)]
    return spark.createDataFrame(rows, "pollutant_id string, level string, lo double, hi double, color string")


@pytest.fixture(scope="module")
def merged(spark):
    """Daily rows made up for the test: a bad spell over a month's end, a gap, and a city in two states."""
    def row(day, city, state, value, imputed=False, pollutant="CO", station="S"):
        return (dt.date(2026, *day), station, city, state, "India", 1.0, 2.0, pollutant, None, None, value, imputed, None, None, None, None)

    rows = [
        row((1, 30), "Ada", "X", 35.0), row((1, 31), " Ada ", "X", 55.0, True), row((2, 1), "Ada", "X\t", 55.0),
        row((2, 3), "Ada", "X", 31.0, True), row((2, 4), "Ada", "X", 5.0), row((2, 5), "Ada", "X", None),
        row((2, 1), "Two", "X", 10.0), row((2, 1), "Two", "X", 20.0, station="T"), row((2, 1), "Two", "Y", 45.0, True),
        row((2, 1), "", "X", 45.0), row((2, 1), "Lost", None, 45.0), row((2, 1), "Ada", "X", 3.0, pollutant="XYZ"),
    ]
    return spark.createDataFrame(rows, (
        "date date, station string, city string, state string, country string, latitude double, longitude double, pollutant_id string, "
        "min_value double, max_value double, avg_value double, is_imputed boolean, temperature double, humidity double, wind_speed double, wind_direction double"))


def test_band_shares_cover_each_month(merged, bands):
    rows = levels.band_share(levels.city_levels(merged, bands), bands).collect()
    got = {(r.pollutant_id, r.city, r.month.month, r.level): (r.n_days, r.share) for r in rows}
    assert len(got) == len(rows) == 6 * 3 + 1
    assert got["CO", "Ada", 1, "Poor"] == got["CO", "Ada", 1, "Severe"] == (1, 0.5)
    assert got["CO", "Ada", 2, "Poor"][0] == got["CO", "Ada", 2, "Severe"][0] == got["CO", "Ada", 2, "Good"][0] == 1
    assert got["CO", "Ada", 2, "Moderate"] == (0, 0.0)
    assert got["CO", "Two", 2, "Poor"] == (1, 1.0)  # the states' means are 15 and 45
    assert got["XYZ", "Ada", 2, "Unknown"] == (1, 1.0)


def test_episodes_cross_a_months_end_and_stop_at_a_gap(merged, bands):
    rows = levels.pollution_episodes(levels.city_levels(merged, bands)).collect()
    got = sorted((r.city, r.first_date, r.last_date, r.n_days, r.measured_days, r.peak_value, r.peak_date) for r in rows)
    day = lambda m, d: dt.date(2026, m, d)
    assert got == [
        ("Ada", day(1, 30), day(2, 1), 3, 2, 55.0, day(1, 31)),
        ("Ada", day(2, 3), day(2, 3), 1, 0, 31.0, day(2, 3)),
        ("Two", day(2, 1), day(2, 1), 1, 1, 30.0, day(2, 1)),
    ]


def test_confusion_counts_every_pair_of_levels(spark, bands):
    start = dt.date(2026, 1, 1)
    series = spark.createDataFrame([("CO", "Ada", start + dt.timedelta(k), v) for k, v in enumerate([5.0, 15.0, 25.0, 95.0])],
                                   "pollutant_id string, city string, date date, target_t double")
    predictions = spark.createDataFrame([("CO", 1, "Ada", start, 10.0), ("CO", 1, "Ada", start + dt.timedelta(2), -0.0), ("CO", 3, "Ada", start, -9.0)],
                                        "pollutant_id string, horizon int, city string, date date, prediction double")
    rows = levels.level_confusion(series, predictions, bands).collect()
    assert len(rows) == 2 * 36
    got = {(r.horizon, r.actual_level, r.forecast_level): (r.n_model, r.n_naive) for r in rows if r.n_model or r.n_naive}
    assert got == {
        (1, "Satisfactory", "Satisfactory"): (1, 0), (1, "Satisfactory", "Good"): (0, 1), (1, "Severe", "Moderate"): (1, 1),
        (3, "Severe", "Severe"): (1, 0), (3, "Severe", "Good"): (0, 1),
    }


def test_bulletin_names_the_worst_pollutants(spark, bands):
    advice = spark.createDataFrame([(level, f"{level} {{pollutant}}") for level in (*LEVELS, "Unknown")], "level string, template string")
    today, old = dt.date(2026, 3, 1), dt.date(2026, 2, 1)
    rows = [("NO2", "Ada", today, 1, 2.5, 3.5), ("CO", "Ada", today, 1, 25.0, 31.0), ("CO", "Ada", today, 2, 25.0, 1.0),
            ("XYZ", "Ada", today, 1, 1.0, 9.0), ("CO", "Old", old, 1, 99.0, 99.0)]
    rows = spark.createDataFrame(rows, "pollutant_id string, city string, date date, horizon int, today_value double, prediction double")
    got = levels.city_bulletin(levels.classify(rows, bands, "prediction"), bands, advice).orderBy("horizon").collect()
    assert [tuple(r) for r in got] == [
        ("Ada", 0, today, "Moderate", "#2", 2, "CO, NO2", "Moderate CO"),
        ("Ada", 1, dt.date(2026, 3, 2), "Poor", "#3", 2, "CO, NO2", "Poor CO"),
        ("Ada", 2, dt.date(2026, 3, 3), "Good", "#0", 1, "CO", "Good CO"),
    ]


def test_ranges_hold_for_nine_validation_days_in_ten(spark):
    day = dt.date(2026, 3, 1)
    forecasts = spark.createDataFrame([("CO", c, 1, day, 50.0) for c in ("Ada", "New", "Val")],
                                      "pollutant_id string, city string, horizon int, date date, prediction double")
    errors = [("CO", "Ada", 1, "validation", float(k)) for k in range(1, 11)] + [("CO", "Ada", 1, "test", e) for e in (8.0, 9.0, 9.5, 12.0)]
    errors += [("CO", "Val", 1, "validation", 2.0)]
    errors = spark.createDataFrame(errors, "pollutant_id string, city string, horizon int, split string, error double")
    got = {r.city: tuple(r)[5:] for r in levels.forecast_ranges(forecasts, errors).collect()}
    assert got == {"Ada": (9.0, 41.0, 59.0, 10, 4, 0.5), "New": (None, None, None, 0, 0, None), "Val": (2.0, 48.0, 52.0, 1, 0, None)}
