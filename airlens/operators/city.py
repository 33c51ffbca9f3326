"""From station days to per-city daily series on each pollutant's date axis.

Data stays long: (pollutant_id, city, date) rows, never a column per city.
A city is its name: same-named cities in different states are averaged per
state first, then across states, and placed in the alphabetically first state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.config import AUX_COLUMNS, POLLUTANTS, WEATHER_VARS, pollutant_key
from airlens.functions.columns import pollutant_key_col
from airlens.operators.series import attach_by_date, interpolate_linear, spread_by

CITY_MEASURES = ("avg_value", "min_value", "max_value", "latitude", "longitude", *WEATHER_VARS)
PANEL_VALUES = ("target_t", *WEATHER_VARS)
CITY_KEYS = ("pollutant_id", "city")


def city_daily(merged: DataFrame) -> DataFrame:
    """Plain, null-skipping means per (pollutant, city, state, date); min and max are averaged too."""
    return (
        merged.where(
            F.col("avg_value").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()
            & F.col("date").isNotNull() & F.col("pollutant_id").isNotNull()
        )
        .groupBy("pollutant_id", "city", "state", "date")
        .agg(*[F.avg(c).alias(c) for c in CITY_MEASURES])
    )


def eligible_cities(daily: DataFrame, min_days: int = 35) -> DataFrame:
    """Cities with at least min_days distinct dates for a pollutant; filled days count."""
    return (
        daily.groupBy("pollutant_id", "city")
        .agg(F.count_distinct("date").alias("n_dates"))
        .where(F.col("n_dates") >= min_days)
    )


def keep_cities(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """City days of the eligible (pollutant, city) pairs only."""
    return daily.join(cities.select(*CITY_KEYS), list(CITY_KEYS), "left_semi")


def city_panel(kept: DataFrame) -> DataFrame:
    """One value per (pollutant, city name, date): the mean of the state means."""
    return spread_by(kept, "city").groupBy("pollutant_id", "city", "date").agg(
        F.avg("avg_value").alias("target_t"), *[F.avg(v).alias(v) for v in WEATHER_VARS]
    )


def pollutant_axes(panel: DataFrame) -> DataFrame:
    """Each pollutant's date axis: the sorted dates on which any of its cities has a row."""
    return panel.groupBy("pollutant_id").agg(F.array_sort(F.collect_set("date")).alias("axis"))


def align_panel(panel: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Every city on its pollutant's shared date axis, gaps interpolated along the axis.

    The axis is one row per pollutant, broadcast to the city list and exploded
    where the city's rows are, so only the panel itself is shuffled. Interpolation
    counts axis rows, not calendar days; a city without weather keeps nulls.
    """
    if cities is None:
        cities = panel.select(*CITY_KEYS).distinct()
    frame = spread_by(cities.join(F.broadcast(pollutant_axes(panel)), "pollutant_id"), "city").select(
        *cities.columns, F.explode("axis").alias("date")
    )
    placed = attach_by_date(frame, panel, PANEL_VALUES, CITY_KEYS)
    filled = interpolate_linear(placed, PANEL_VALUES, CITY_KEYS)
    return filled.select(*cities.columns, "date", *PANEL_VALUES)


def _aux_key(c) -> F.Column:
    return F.concat(F.lit("aux_"), pollutant_key_col(c))


def attach_aux(aligned: DataFrame, merged: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Add each other pollutant's same-day city level as aux_<key> columns.

    The level is the mean over station rows of that city name and date (not a
    mean of state means), placed on the row pollutant's axis, interpolated per
    city and then 0 where still missing. A row's own pollutant column is null,
    and so is a pollutant's column when none of its cities ever measured it.
    cities, the panel's (pollutant, city) pairs, saves finding them in the panel.
    """
    measured = merged.where(
        F.col("avg_value").isNotNull() & F.col("city").isNotNull()
        & F.col("date").isNotNull() & F.col("pollutant_id").isin(list(POLLUTANTS))
    ).withColumn("aux", _aux_key("pollutant_id"))
    levels = measured.groupBy("city", "date").agg(
        *[F.avg(F.when(F.col("aux") == a, F.col("avg_value"))).alias(a) for a in AUX_COLUMNS])

    city_list = aligned.select(*CITY_KEYS).distinct() if cities is None else cities.select(*CITY_KEYS)
    ever = (
        city_list.join(measured.select("city", "aux").distinct(), "city")
        .groupBy("pollutant_id")
        .agg(*[F.max(F.col("aux") == a).alias(f"has_{a}") for a in AUX_COLUMNS])
    )

    placed = attach_by_date(aligned, spread_by(levels, "city"), AUX_COLUMNS, ["city"])
    filled = interpolate_linear(placed, AUX_COLUMNS, CITY_KEYS).join(F.broadcast(ever), "pollutant_id", "left")
    own = _aux_key("pollutant_id")
    aux = {
        a: F.when((own != F.lit(a)) & F.coalesce(F.col(f"has_{a}"), F.lit(False)), F.coalesce(F.col(a), F.lit(0.0)))
        for a in AUX_COLUMNS
    }
    return filled.select(*aligned.columns, *[aux[a].alias(a) for a in AUX_COLUMNS])


def city_locations(kept: DataFrame) -> DataFrame:
    """State and first non-null coordinates of each city, in (state, date) order."""
    order = F.struct("state", "date")
    return kept.groupBy("pollutant_id", "city").agg(
        F.min("state").alias("state"),
        F.min_by("latitude", F.when(F.col("latitude").isNotNull(), order)).alias("lat"),
        F.min_by("longitude", F.when(F.col("longitude").isNotNull(), order)).alias("lon"),
    )


def index_cities(cities: DataFrame) -> DataFrame:
    """Zero-based index of each eligible city by name within its pollutant."""
    from pyspark.sql import Window

    w = Window.partitionBy("pollutant_id").orderBy("city")
    return cities.select("pollutant_id", "city", (F.row_number().over(w) - 1).cast("int").alias("node_id"))


__all__ = [
    "city_daily", "eligible_cities", "keep_cities", "city_panel", "align_panel", "attach_aux",
    "city_locations", "index_cities", "pollutant_key",
]
