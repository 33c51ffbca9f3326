"""Health levels of cities over time: shares per month, episodes, how well levels are forecast, and the bulletin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import HORIZONS, LEVELS, UNKNOWN_LEVEL
from airlens.operators.explore import normalize_rows
from airlens.operators.health import classify, with_advice

CITY_DAY = ("pollutant_id", "city", "date")
BAD_LEVELS = LEVELS[3:]


def city_levels(merged: DataFrame, bands: DataFrame) -> DataFrame:
    """(pollutant_id, city, date, value, measured, level) of every city day with a value.

    Stations are averaged per state and the states per city name, as in the latest city levels. Place names count
    after trimming; rows without a city or state are left out. measured tells whether any reading behind the value
    was measured rather than filled.
    """
    rows = normalize_rows(merged).where("avg_value IS NOT NULL AND city <> '' AND state <> ''")
    measured = F.max(~F.col("is_imputed")).alias("measured")
    states = rows.groupBy(*CITY_DAY, "state").agg(F.avg("avg_value").alias("value"), measured)
    days = states.groupBy(*CITY_DAY).agg(F.avg("value").alias("value"), F.max("measured").alias("measured"))
    return classify(days, bands, "value").select(*CITY_DAY, "value", "measured", "level")


def band_share(days: DataFrame, bands: DataFrame) -> DataFrame:
    """Days and share of days at each level, per city, pollutant and calendar month.

    Every level that the bands list for the pollutant has a row, also without days; other levels only if they occur.
    """
    month = ["pollutant_id", "city", "month"]
    counts = days.withColumn("month", F.trunc("date", "month")).groupBy(*month, "level").agg(F.count("*").alias("n"))
    months = counts.groupBy(*month).agg(
        F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("found"), F.sum("n").alias("total"))
    listed = bands.groupBy("pollutant_id").agg(F.collect_set("level").alias("listed"))
    levels = F.array_union(F.coalesce("listed", F.array().cast("array<string>")), F.map_keys("found"))
    rows = months.join(listed, "pollutant_id", "left").select(*month, "found", "total", F.explode(levels).alias("level"))
    n_days = F.coalesce(F.col("found")[F.col("level")], F.lit(0)).cast("long")
    return rows.select(*month, "level", n_days.alias("n_days"), (n_days / F.col("total")).alias("share"))


def pollution_episodes(days: DataFrame, levels: Sequence[str] = BAD_LEVELS) -> DataFrame:
    """Unbroken runs of calendar days at one of the levels, per pollutant and city.

    Days minus their rank among the bad days stay constant within a run. A series holds one row a day at most, so
    its window is bounded by the length of the calendar.
    """
    bad = days.where(F.col("level").isin(*levels))
    rank = F.row_number().over(Window.partitionBy("pollutant_id", "city").orderBy("date"))
    peak = F.max_by("date", F.struct(F.col("value"), -F.unix_date("date")))
    return bad.withColumn("run", F.date_sub("date", rank)).groupBy("pollutant_id", "city", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_days"),
        F.count_if("measured").alias("measured_days"), F.max("value").alias("peak_value"), peak.alias("peak_date"),
    ).drop("run")


def level_confusion(features: DataFrame, predictions: DataFrame, bands: DataFrame) -> DataFrame:
    """How often each level was forecast where each level came true, by the models and by assuming no change.

    predictions are predicted changes of test rows. What came true is the city's level `horizon` rows later in
    features, which holds every row of each series. All pairs of the six levels have a row.
    """
    later = Window.partitionBy("pollutant_id", "city").orderBy("date")
    actual = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("target_t", h).over(later).alias("actual")) for h in HORIZONS])
    series = features.select("pollutant_id", "city", "date", "target_t", actual.alias("later")).select(
        "pollutant_id", "city", "date", "target_t", F.inline("later")).where("actual IS NOT NULL")
    keys = ["pollutant_id", "horizon"]
    rows = predictions.join(series, [*keys, "city", "date"])
    values = {"model": F.col("target_t") + F.col("prediction"), "naive": F.col("target_t"), "actual": F.col("actual")}
    # One row per value, so that the bands are joined once.
    long = rows.select(*keys, "city", "date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("what"), F.bround(value, 2).alias("value")) for name, value in values.items()])))
    levels = classify(long, bands, "value").groupBy(*keys, "city", "date").pivot("what", list(values)).agg(F.first("level"))
    pairs = levels.select(*keys, F.col("actual").alias("actual_level"), F.inline(F.array(
        F.struct(F.col("model").alias("forecast_level"), F.lit(1).alias("m"), F.lit(0).alias("n")),
        F.struct(F.col("naive").alias("forecast_level"), F.lit(0).alias("m"), F.lit(1).alias("n")))))
    names = F.array(*map(F.lit, LEVELS))
    every = predictions.select(*keys).distinct().select(*keys, F.explode(names).alias("actual_level")).select(
        "*", F.explode(names).alias("forecast_level"), F.lit(0).alias("m"), F.lit(0).alias("n"))
    return pairs.unionByName(every).groupBy(*keys, "actual_level", "forecast_level").agg(
        F.sum("m").alias("n_model"), F.sum("n").alias("n_naive"))


def city_bulletin(forecasts: DataFrame, bands: DataFrame, advice: DataFrame) -> DataFrame:
    """Each city's worst level today (horizon 0) and on the days forecast, with the pollutants behind it and advice.

    Only forecasts made for the latest date count, so a pollutant whose data ended earlier is left out, as is one
    without bands. Pollutants at the worst level are listed in name order; colour and advice are those of the first.
    """
    latest = forecasts.agg(F.max("date")).scalar()
    now = forecasts.where(F.col("date") == latest)
    today = now.groupBy("pollutant_id", "city", "date").agg(F.first("today_value").alias("value"))
    today = classify(today, bands, "value").select("pollutant_id", "city", "date", F.lit(0).alias("horizon"), "level", "color")
    rows = today.unionByName(now.select("pollutant_id", "city", "date", "horizon", "level", "color"))
    rank = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level"))
    # At most one entry per pollutant; the worst level comes first, then the pollutant's name.
    entry = F.struct((-rank).alias("rank"), "pollutant_id", "level", "color")
    listed = rows.where(F.col("level") != UNKNOWN_LEVEL).groupBy("city", "date", "horizon").agg(F.sort_array(F.collect_list(entry)).alias("all"))
    worst = F.col("all")[0]
    at_worst = F.transform(F.filter("all", lambda p: p["rank"] == worst["rank"]), lambda p: p["pollutant_id"])
    shaped = listed.select(
        "city", "horizon", F.date_add("date", F.col("horizon")).alias("day"), worst["level"].alias("level"), worst["color"].alias("color"),
        F.size("all").cast("long").alias("n_pollutants"), F.array_join(at_worst, ", ").alias("responsible"), worst["pollutant_id"].alias("first"))
    return with_advice(shaped, advice, pollutant="first").drop("first")


def forecast_ranges(forecasts: DataFrame, errors: DataFrame, share: int = 90) -> DataFrame:
    """A range around each forecast that held for `share` percent of the city's validation days.

    errors are the models' absolute errors (pollutant_id, city, horizon, split, error) on validation and test rows.
    The margin is the smallest validation error that at least that share does not exceed; test_coverage tells how
    often it would have held on the test days. Both are null without such days.
    """
    keys = ["pollutant_id", "city", "horizon"]
    # A city has one row a day, so its errors are a short list.
    split = lambda name: F.sort_array(F.collect_list(F.when(F.col("split") == name, F.col("error"))))
    lists = errors.groupBy(*keys).agg(split("validation").alias("v"), split("test").alias("t"))
    known = forecasts.select(*keys, "date", "prediction").join(lists, keys, "left")
    n = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    none = F.array().cast("array<double>")
    known = known.withColumns({"v": F.coalesce("v", none), "t": F.coalesce("t", none)})
    known = known.withColumn("margin", F.get("v", F.ceil(F.size("v") * F.lit(share) / 100).cast("int") - 1))
    held = F.size(F.filter("t", lambda e: e <= F.col("margin")))
    return known.select(
        *keys, "date", "prediction", "margin", (F.col("prediction") - F.col("margin")).alias("low"),
        (F.col("prediction") + F.col("margin")).alias("high"), n("v").alias("n_validation"), n("t").alias("n_test"),
        F.when(F.col("margin").isNotNull() & (F.size("t") > 0), held / F.size("t")).alias("test_coverage"))
