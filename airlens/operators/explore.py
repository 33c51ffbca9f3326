"""Browsing queries over the merged daily table: filters, pickers, snapshots and maps.

They answer, for every station at once, what a dashboard asks for one
station at a time. "Latest" and "earliest" picks are grouped aggregates
(`min_by` / `max_by` or an aggregate joined back), so a station with many
rows never sits whole in one window buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import DISPLAY_ORDER, WEATHER_VARS
from airlens.functions.columns import calendar_columns, day_first_text, iso_text, marker_colour, trim_space
from airlens.session import new_run_dir
from airlens.sources.tables import write_and_reload

PLACE_TEXT = ("station", "city", "state", "country")

ROW_COLUMNS = (
    "date", "station", "city", "state", "country", "latitude", "longitude", "pollutant_id",
    "min_value", "max_value", "avg_value", "is_imputed", *WEATHER_VARS,
)
BROWSE_COLUMNS = ("date", "iso_date", *ROW_COLUMNS[1:])


def _null_first(c: str):
    """Ordering key that puts nulls before every text value."""
    return [F.col(c).isNotNull(), F.col(c)]


def normalize_rows(merged: DataFrame) -> DataFrame:
    """Drop blank stations, trim the four place names, add the ISO date text."""
    trimmed = merged.withColumns({c: trim_space(c) for c in PLACE_TEXT})
    return trimmed.where(F.col("station").isNotNull() & (F.col("station") != "")).select(
        *ROW_COLUMNS, iso_text("date").alias("iso_date")
    )


def filter_readings(rows: DataFrame, state: str = "", station: str = "", date: str = "") -> DataFrame:
    """AND of optional exact matches; an empty argument matches everything."""
    cond = F.lit(True)
    if state:
        cond = cond & (F.col("state") == state)
    if station:
        cond = cond & (F.col("station") == station)
    if date:
        cond = cond & (F.col("date") == F.to_date(F.lit(date)))
    return rows.where(cond).select(*BROWSE_COLUMNS)


def search_stations(rows: DataFrame, text: str) -> DataFrame:
    """Distinct stations whose name contains the text, ignoring case; % and _ are literal."""
    return (
        rows.where(F.lower("station").contains(F.lower(F.lit(text))))
        .select("station")
        .distinct()
    )


def list_states(rows: DataFrame) -> DataFrame:
    """Distinct non-empty states with their rank in code-point order."""
    states = rows.where(F.col("state").isNotNull() & (F.col("state") != "")).select("state").distinct()
    return states.withColumn("position", F.row_number().over(Window.orderBy("state")))


def rank_stations(rows: DataFrame) -> DataFrame:
    """(station, all_position) of every distinct name: its rank in its range of names, after all earlier ranges."""
    spark = rows.sparkSession
    names = rows.select("station").distinct().repartitionByRange("station").withColumn("part", F.spark_partition_id())
    # Stored, so that the ranges stay the same for the ranks and for the counts.
    names = write_and_reload(spark, names, f"{new_run_dir(spark, 'stations')}/names")
    counts = names.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = names.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy("station")))
    return ranked.join(F.broadcast(before), "part").select("station", (F.col("before") + F.col("rank")).cast("int").alias("all_position"))


def list_stations(rows: DataFrame) -> DataFrame:
    """Distinct (state, station) pairs ranked within the state and among all stations."""
    pairs = rows.select("state", "station").distinct().withColumn(
        "position", F.row_number().over(Window.partitionBy("state").orderBy("station"))
    )
    ranks = rank_stations(rows).withColumnRenamed("station", "name")
    return pairs.join(ranks, F.col("station").eqNullSafe(F.col("name"))).select("state", "station", "position", "all_position")


def list_dates(rows: DataFrame) -> DataFrame:
    """Distinct dates of each (state, station), ranked oldest first."""
    dates = rows.select("state", "station", "date").distinct()
    return dates.withColumn(
        "position", F.row_number().over(Window.partitionBy("state", "station").orderBy("date"))
    )


def station_snapshot(rows: DataFrame) -> DataFrame:
    """Every row of each station on that station's latest date."""
    latest = rows.groupBy("station").agg(F.max("date").alias("date"))
    return rows.join(latest, ["station", "date"], "left_semi").select(*BROWSE_COLUMNS)


def pollutant_summary(snapshot: DataFrame, order: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Latest-day min, max and avg per station and listed pollutant, in display order."""
    rank = F.array_position(F.array(*[F.lit(p) for p in order]), F.col("pollutant_id")).cast("int")
    vals = ["date", "min_value", "max_value", "avg_value"]
    picked = (
        snapshot.withColumn("display_rank", rank)
        .where(F.col("display_rank") > 0)
        .groupBy("station", "pollutant_id", "display_rank")
        .agg(F.min_by(F.struct(*vals), F.struct(*_null_first("state"), *vals)).alias("r"))
    )
    return picked.select("station", "pollutant_id", "display_rank", *[F.col("r")[c].alias(c) for c in vals])


def station_trend(rows: DataFrame) -> DataFrame:
    """Each (station, pollutant) series oldest first; equal dates share a rank."""
    w = Window.partitionBy("station", "pollutant_id").orderBy("date")
    return rows.select("station", "pollutant_id", "date", "avg_value", F.rank().over(w).alias("position"))


def map_markers(rows: DataFrame, pollutant: str = "PM2.5", date: str = "", pick: str = "earliest") -> DataFrame:
    """One marker per station for a pollutant: its earliest (or latest) day's row and colour."""
    sel = rows.where(F.col("pollutant_id") == pollutant)
    if date:
        sel = sel.where(F.col("date") == F.to_date(F.lit(date)))
    vals = ["state", "date", "latitude", "longitude", "avg_value"]
    day = F.col("date") if pick == "earliest" else -F.unix_date("date")
    order = F.struct(day.alias("d"), *_null_first("state"), "latitude", "longitude", "avg_value")
    picked = sel.groupBy("station").agg(F.min_by(F.struct(*vals), order).alias("r"))
    return picked.select(
        "station", *[F.col("r")[c].alias(c) for c in vals], marker_colour(F.col("r.avg_value")).alias("color")
    )


def station_conditions(snapshot: DataFrame) -> DataFrame:
    """Place, date, coordinates and weather from each station's first snapshot row."""
    vals = ["city", "state", "country", "date", "latitude", "longitude", *WEATHER_VARS]
    order = F.struct("pollutant_id", *_null_first("state"), *vals)
    picked = snapshot.groupBy("station").agg(F.min_by(F.struct(*vals), order).alias("r"))
    return picked.select("station", *[F.col("r")[c].alias(c) for c in vals])


def marker_colours(merged: DataFrame) -> DataFrame:
    """Colour of every distinct average value, null included."""
    return merged.select("avg_value").distinct().select("avg_value", marker_colour("avg_value").alias("color"))


def select_pollutants(merged: DataFrame, ids: Sequence[str], require_value: bool) -> DataFrame:
    """Rows of the chosen pollutants, optionally only those with an average."""
    cond = F.col("pollutant_id").isin(list(ids))
    if require_value:
        cond = cond & F.col("avg_value").isNotNull()
    return merged.where(cond)


def imputation_share(merged: DataFrame) -> DataFrame:
    """Per pollutant and city, how many rows are filled rather than measured."""
    return (
        merged.where(F.col("city").isNotNull() & F.col("pollutant_id").isNotNull())
        .groupBy("pollutant_id", "city")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("is_imputed")).alias("n_imputed"),
            F.count_if(F.col("avg_value").isNull()).alias("n_null_avg"),
        )
        .withColumn("imputed_share", F.col("n_imputed") / F.col("n_rows"))
    )


def date_keys(merged: DataFrame) -> DataFrame:
    """Each distinct date as day-first and ISO text."""
    return merged.select("date").distinct().select(
        "date", day_first_text("date").alias("day_first"), iso_text("date").alias("iso")
    )


def calendar_features(merged: DataFrame) -> DataFrame:
    """Calendar inputs for each distinct date."""
    return merged.select("date").distinct().select("date", *calendar_columns("date"))
