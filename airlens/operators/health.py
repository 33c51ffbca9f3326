"""Health bands and advice.

The band and advice tables are small fixed lookups, which Spark broadcasts by
their size, so classifying a fact table does not shuffle it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.config import TOP_LEVEL, UNKNOWN_COLOR, UNKNOWN_LEVEL


def _band_tables(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The band rows, and per pollutant the colour of its top level."""
    rows = bands.select(
        F.col("pollutant_id").alias("b_pollutant"),
        F.col("level").alias("b_level"),
        F.col("lo").alias("b_lo"),
        F.col("hi").alias("b_hi"),
        F.col("color").alias("b_color"),
    )
    tops = bands.groupBy("pollutant_id").agg(
        F.max(F.when(F.col("level") == TOP_LEVEL, F.col("color"))).alias("t_color")
    ).withColumnRenamed("pollutant_id", "t_pollutant")
    return rows, tops


def classify(df: DataFrame, bands: DataFrame, value: str, pollutant: str = "pollutant_id") -> DataFrame:
    """Add level, color and out_of_range for the value column of each row.

    A value v is in a band when lo <= v < hi for the row's pollutant. A number
    matching no band (negative, or at or above the top bound) is the top level
    with its colour and out_of_range true. A null value, or a pollutant without
    bands, is Unknown.
    """
    rows, tops = _band_tables(bands)
    v = F.col(value)
    matched = df.join(
        rows,
        (F.col(pollutant) == F.col("b_pollutant")) & (v >= F.col("b_lo")) & (v < F.col("b_hi")),
        "left",
    ).join(tops, F.col(pollutant) == F.col("t_pollutant"), "left")
    known = v.isNotNull() & F.col("t_pollutant").isNotNull()
    miss = known & F.col("b_level").isNull()
    return matched.select(
        *df.columns,
        F.when(~known, F.lit(UNKNOWN_LEVEL))
        .when(miss, F.lit(TOP_LEVEL))
        .otherwise(F.col("b_level"))
        .alias("level"),
        F.when(~known, F.lit(UNKNOWN_COLOR))
        .when(miss, F.col("t_color"))
        .otherwise(F.col("b_color"))
        .alias("color"),
        miss.alias("out_of_range"),
    )


def classify_health(merged: DataFrame, bands: DataFrame) -> DataFrame:
    """Every daily reading with its health level and colour."""
    base = merged.select("date", "station", "state", "pollutant_id", "avg_value")
    return classify(base, bands, "avg_value")


def advice_text(template: Column, pollutant: Column) -> Column:
    """Fill the {pollutant} placeholder of an advice template."""
    return F.replace(template, F.lit("{pollutant}"), pollutant)


def with_advice(df: DataFrame, advice: DataFrame, level: str = "level", pollutant: str = "pollutant_id") -> DataFrame:
    """Add the advice text for each row's level; an unknown level uses the Unknown text."""
    lookup = advice.select(F.col("level").alias("a_level"), F.col("template").alias("a_template"))
    fallback = advice.where(F.col("level") == UNKNOWN_LEVEL).agg(F.max("template")).scalar()
    joined = df.join(lookup, F.col(level) == F.col("a_level"), "left")
    return joined.select(
        *df.columns,
        advice_text(F.coalesce(F.col("a_template"), fallback), F.col(pollutant)).alias("advice"),
    )


def attach_advice(classified: DataFrame, advice: DataFrame) -> DataFrame:
    """Advice text for each pollutant and level that occurs."""
    pairs = classified.select("pollutant_id", "level").distinct()
    return with_advice(pairs, advice)


def city_days(daily: DataFrame) -> DataFrame:
    """(pollutant_id, city, date, value) of every city day with a value.

    Station days are averaged per state first and the state means averaged
    per city name, so a city name shared by two states counts each state once.
    """
    state_means = (
        daily.where(
            F.col("avg_value").isNotNull() & F.col("city").isNotNull()
            & F.col("state").isNotNull() & F.col("date").isNotNull()
        )
        .groupBy("pollutant_id", "city", "state", "date")
        .agg(F.avg("avg_value").alias("state_value"))
    )
    return state_means.groupBy("pollutant_id", "city", "date").agg(F.avg("state_value").alias("value"))


def latest_city_health(daily: DataFrame, bands: DataFrame) -> DataFrame:
    """Each city's latest level of each pollutant, and its health band."""
    latest = (
        city_days(daily).groupBy("pollutant_id", "city")
        .agg(F.max_by(F.struct("date", "value"), "date").alias("l"))
        .select("pollutant_id", "city", F.col("l.date").alias("date"), F.col("l.value").alias("value"))
    )
    return classify(latest, bands, "value").drop("out_of_range")
