"""From the raw reading history to a dense, gap-filled daily station table.

The raw history is the largest table and one reference monitor can hold a
large share of its rows, so every reduction here is a grouped aggregate
(`min_by` / `max_by`) rather than a ranking window: Spark combines each hot
key map-side before the shuffle, and no task ever holds a whole station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.config import NUMERIC_FIELDS, RECORD_FIELDS
from airlens.functions.columns import coerce_number, parse_timestamp
from airlens.operators.series import attach_by_date, fill_forward_backward, fill_neighbour_mean, spread_by

VALUE_COLUMNS = ("min_value", "max_value", "avg_value")
PLACE_COLUMNS = ("city", "state", "country", "latitude", "longitude")


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Each reading with its typed reading time (null where the text does not parse)."""
    return raw.select("ingest_seq", "last_update", parse_timestamp("last_update").alias("reading_ts"))


def drop_bad_timestamps(raw: DataFrame) -> DataFrame:
    """Drop the collection time and every reading whose time text does not parse."""
    return (
        raw.select("ingest_seq", *RECORD_FIELDS, parse_timestamp("last_update").alias("reading_ts"))
        .where(F.col("reading_ts").isNotNull())
    )


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Readings and coordinates typed as doubles; junk text becomes null."""
    return raw.select("ingest_seq", *[coerce_number(c).alias(c) for c in NUMERIC_FIELDS])


def dedup_first_arrival(parsed: DataFrame) -> DataFrame:
    """Keep the first-arrived row per (station, pollutant, exact reading time).

    A later correction with the same time loses, and stale repeats from later
    runs disappear. Null keys group together.
    """
    cols = ["ingest_seq", *RECORD_FIELDS, "reading_ts"]
    return (
        parsed.groupBy("station", "pollutant_id", "reading_ts")
        .agg(F.min_by(F.struct(*cols), "ingest_seq").alias("r"))
        .select(*[F.col("r")[c].alias(c) for c in cols])
    )


def latest_reading(keep: Column) -> Column:
    """The row that a day keeps: the latest reading, and of equal times the first to arrive."""
    return F.max_by(keep, F.struct(keep["reading_ts"], -keep["ingest_seq"])).alias("r")


def reading_days(parsed: DataFrame, *by: str) -> DataFrame:
    """Per (station, pollutant, UTC day): the day's latest reading as text, and the number of readings.

    Further columns in `by` split the groups.

    Ties on time go to the earliest arrival. Readings whose time did not
    parse form groups with a null date, so one pass over the history gives
    both the kept readings and the count of rejected ones.
    """
    keep = ["ingest_seq", "reading_ts", "country", "state", "city", *NUMERIC_FIELDS]
    return (
        parsed.withColumn("date", F.to_date("reading_ts"))
        .groupBy("station", "pollutant_id", "date", *by)
        .agg(latest_reading(F.struct(*keep)), F.count("*").alias("n_readings"))
    )


def latest_of_days(days: DataFrame) -> DataFrame:
    """The kept reading of every day group with a station, a pollutant and a date, values typed."""
    return days.where(
        F.col("station").isNotNull() & F.col("pollutant_id").isNotNull() & F.col("date").isNotNull()
    ).select(
        F.col("r.ingest_seq").alias("ingest_seq"),
        "station",
        "pollutant_id",
        "date",
        F.col("r.reading_ts").alias("reading_ts"),
        *[F.col("r")[c].alias(c) for c in ("country", "state", "city")],
        *[coerce_number(F.col("r")[c]).alias(c) for c in NUMERIC_FIELDS],
    )


def latest_per_day(parsed: DataFrame) -> DataFrame:
    """The latest reading of each station, pollutant and UTC day (not a daily mean).

    Ties on time go to the earliest arrival. Values are chosen as text before
    typing, so a late `NA` beats an earlier valid value.
    """
    return latest_of_days(
        reading_days(parsed.where(F.col("station").isNotNull() & F.col("pollutant_id").isNotNull()))
    )


def station_dim(daily_readings: DataFrame) -> DataFrame:
    """One row per station with the place and coordinates of its most recent reading.

    All place columns come from the same row, so a station whose state was
    spelled two ways gets only its latest spelling.
    """
    rank = F.struct(F.col("reading_ts"), -F.col("ingest_seq"))
    return (
        daily_readings.groupBy("station")
        .agg(F.max_by(F.struct(*PLACE_COLUMNS), rank).alias("p"))
        .select("station", *[F.col("p")[c].alias(c) for c in PLACE_COLUMNS])
    )


def build_grid(daily_readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every day of the global range x every station x every pollutant seen anywhere.

    The range and pollutant list are one-row scalar subqueries. Series are dealt
    out before their days are listed, so the grid itself is never shuffled.
    """
    first = daily_readings.agg(F.min("date")).scalar()
    last = daily_readings.agg(F.max("date")).scalar()
    pollutants = daily_readings.agg(F.sort_array(F.collect_set("pollutant_id"))).scalar()
    series = stations.select("station", F.explode(pollutants).alias("pollutant_id"), *PLACE_COLUMNS)
    return list_days(series, first, last)


def list_days(series: DataFrame, first: Column, last: Column) -> DataFrame:
    """Each series, with its station's place and its other columns, on every day from first to last."""
    days = F.explode(F.sequence(first, last)).alias("date")
    return spread_by(series, *SERIES_KEYS).select(days, *series.columns)


def attach_observations(grid: DataFrame, daily_readings: DataFrame) -> DataFrame:
    """Put the day's kept reading on every grid cell; flag cells without an average.

    Readings are dealt out like the grid's series, and the gap filling that
    comes next windows over the same series, so the grid (the largest table of
    the cleaning stage) is sorted once. Kept readings are unique per cell.
    """
    readings = spread_by(daily_readings.select("date", *SERIES_KEYS, *VALUE_COLUMNS), *SERIES_KEYS)
    return attach_by_date(grid, readings, VALUE_COLUMNS, SERIES_KEYS).select(
        "date", "station", "pollutant_id", *PLACE_COLUMNS, *VALUE_COLUMNS,
        F.col("avg_value").isNull().alias("is_imputed"),
    )


SERIES_KEYS = ("station", "pollutant_id")


def fill_station_gaps(observed: DataFrame) -> DataFrame:
    """One-day gaps take the neighbours' mean, then values carry forward and back."""
    step = fill_neighbour_mean(observed, VALUE_COLUMNS, SERIES_KEYS)
    return fill_forward_backward(step, VALUE_COLUMNS, SERIES_KEYS)


DAILY_COLUMNS = (
    "date", "station", "city", "state", "country", "latitude", "longitude", "pollutant_id",
    *VALUE_COLUMNS, "is_imputed",
)


def clean_daily_readings(raw: DataFrame) -> DataFrame:
    """The dense daily table: one filled reading per station, pollutant and grid day."""
    daily = latest_per_day(drop_bad_timestamps(raw))
    grid = build_grid(daily, station_dim(daily))
    return fill_station_gaps(attach_observations(grid, daily)).select(*DAILY_COLUMNS)
