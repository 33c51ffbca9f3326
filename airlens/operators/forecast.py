"""Forecast snapshot, name resolution and request answering.

Forecasts are computed once for every forecastable city; requests are a
table joined to that result, so answering a million requests is a join, not
a million model calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import AUX_COLUMNS, HORIZONS
from airlens.functions.columns import pollutant_key_col, request_pollutant, trim_space, two_decimals
from airlens.operators.features import BASE_FEATURES
from airlens.operators.health import classify, with_advice
from airlens.operators.series import spread_by



def latest_features(features: DataFrame, flags: DataFrame, trained: DataFrame) -> DataFrame:
    """Each trained city's feature row on its pollutant's last axis date, if complete.

    A city whose last row lacks a listed input is left out; an older row is
    never used instead. Labels are not checked.
    """
    rows = features.join(trained.select("pollutant_id"), "pollutant_id", "left_semi")
    last = rows.groupBy("pollutant_id").agg(F.max("date").alias("date"))
    on_last = rows.join(F.broadcast(last), ["pollutant_id", "date"], "left_semi")
    cond = F.lit(True)
    for f in BASE_FEATURES:
        cond = cond & F.col(f).isNotNull()
    for a in AUX_COLUMNS:
        cond = cond & (~F.col(f"use_{a}") | F.col(a).isNotNull())
    return on_last.join(F.broadcast(flags), "pollutant_id").where(cond).select(*features.columns)


def station_city_map(merged: DataFrame) -> DataFrame:
    """Trimmed (station, state) to the city of its latest row; ties go to the greatest city.

    The station days are first reduced to the last date of each place as it is written, so only these few are
    trimmed and compared.
    """
    places = merged.groupBy("station", "state", "city").agg(F.max("date").alias("date"))
    rows = places.select(
        trim_space("station").alias("station"),
        F.coalesce(trim_space("state"), F.lit("")).alias("state"),
        trim_space("city").alias("city"),
        "date",
    ).where(
        F.col("station").isNotNull() & (F.col("station") != "") & F.col("city").isNotNull() & (F.col("city") != "")
    )
    return rows.groupBy("station", "state").agg(F.max_by("city", F.struct("date", "city")).alias("city"))


def known_cities(latest: DataFrame) -> DataFrame:
    """City names forecastable for at least one pollutant."""
    return latest.select("city").distinct()


def normalize_request_keys(requests: DataFrame) -> DataFrame:
    """Trimmed name and state (null becomes empty), upper-case pollutant, column-safe key."""
    pollutant = request_pollutant("pollutant")
    return requests.select(
        "request_id",
        F.coalesce(trim_space("station_name"), F.lit("")).alias("name"),
        F.coalesce(trim_space("state"), F.lit("")).alias("state"),
        pollutant.alias("pollutant"),
        pollutant_key_col(pollutant).alias("poll_key"),
    )


def _after_comma_before_hyphen(name: Column) -> Column:
    """The first text that stands between a comma and a hyphen and holds neither.

    Every stretch that a hyphen ends is looked at: what follows its last comma qualifies.
    """
    ended = F.slice(F.split(name, "-"), 1, F.greatest(F.size(F.split(name, "-")) - 1, F.lit(0)))
    runs = F.transform(F.filter(ended, lambda p: F.contains(p, F.lit(","))), lambda p: F.substring_index(p, ",", -1))
    return F.get(F.filter(runs, lambda r: r != ""), F.lit(0))


def _name_pieces(name: Column) -> Column:
    """The name cut at commas, and then at hyphens that stand alone between white space."""
    return F.flatten(F.transform(F.split(name, ","), lambda p: F.split(p, r"\s-\s")))


def resolve_city(requests: DataFrame, station_map: DataFrame, known: DataFrame) -> DataFrame:
    """The city of each request by the first of six prioritised rules.

    1: (name, state) is a mapped (station, state); 2: the same ignoring case;
    3: name is a mapped station ignoring case, any state; ties in 2 and 3 go to
    the smallest (station, state). 4: the run between a comma and a hyphen is a
    known city; 5: the leftmost comma/hyphen part that is a known city; 6: the
    whole name is a known city. Each rule is an equi-join; candidates are
    reduced per request by (tier, tiebreak).
    """
    req = requests.where(F.col("name") != "").select("request_id", "name", "state")
    # The map and the city list grow with stations, not requests. Given as stored
    # tables, Spark knows their sizes: it broadcasts small ones, and splits the
    # tasks of names asked very often when it has to shuffle.
    smap = station_map.select(
        F.col("station").alias("m_station"), F.col("state").alias("m_state"), F.col("city").alias("m_city"),
        F.lower("station").alias("m_lstation"), F.lower("state").alias("m_lstate"),
    )
    cities = known.select(F.col("city").alias("k_city")).distinct()

    def candidates(tier: int, joined: DataFrame, city: str, tie: list) -> DataFrame:
        return joined.select(
            "request_id",
            F.col(city).alias("city"),
            F.lit(tier).alias("tier"),
            F.struct(F.lit(tier).alias("t"), *[c.alias(f"k{i}") for i, c in enumerate(tie)]).alias("rank"),
        )

    no_tie = [F.lit(0), F.lit(""), F.lit("")]
    by_map = [F.lit(0), F.col("m_station"), F.col("m_state")]
    lname, lstate = F.lower(F.col("name")), F.lower(F.col("state"))
    t1 = candidates(1, req.join(smap, (F.col("name") == F.col("m_station")) & (F.col("state") == F.col("m_state"))),
                    "m_city", by_map)
    t2 = candidates(2, req.join(smap, (lname == F.col("m_lstation")) & (lstate == F.col("m_lstate"))), "m_city", by_map)
    t3 = candidates(3, req.join(smap, lname == F.col("m_lstation")), "m_city", by_map)
    between = req.withColumn("piece", trim_space(_after_comma_before_hyphen(F.col("name"))))
    t4 = candidates(4, between.join(cities, F.col("piece") == F.col("k_city")), "k_city", no_tie)
    parts = req.select("request_id", F.posexplode(_name_pieces(F.col("name"))).alias("pos", "piece"))
    parts = parts.withColumn("piece", trim_space("piece"))
    t5 = candidates(5, parts.join(cities, F.col("piece") == F.col("k_city")), "k_city",
                    [F.col("pos"), F.lit(""), F.lit("")])
    t6 = candidates(6, req.join(cities, F.col("name") == F.col("k_city")), "k_city", no_tie)
    best = (
        t1.unionByName(t2).unionByName(t3).unionByName(t4).unionByName(t5).unionByName(t6)
        .groupBy("request_id")
        .agg(F.min_by(F.struct("city", "tier"), "rank").alias("b"))
    )
    return requests.select("request_id").join(best, "request_id", "left").select(
        "request_id", F.col("b.city").alias("city"), F.col("b.tier").cast("int").alias("tier")
    )


def level_forecasts(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """Level forecasts from predicted changes, rounded half-even to 2 places.

    The forecast is today's unrounded value plus the predicted change; nothing clamps it.
    """
    base = snapshot.select("pollutant_id", "city", "date", "target_t").join(
        predictions.select("pollutant_id", "city", "horizon", "prediction"), ["pollutant_id", "city"]
    )
    return base.select(
        "pollutant_id", "city", "date", F.col("horizon").cast("int").alias("horizon"),
        F.bround("target_t", 2).alias("today_value"),
        F.bround("prediction", 2).alias("delta"),
        F.bround(F.col("target_t") + F.col("prediction"), 2).alias("prediction"),
    )


def forecast_rows(snapshot: DataFrame, predictions: DataFrame, bands: DataFrame, advice: DataFrame) -> DataFrame:
    """Level forecasts with the health band of the rounded forecast, and advice."""
    banded = with_advice(classify(level_forecasts(snapshot, predictions), bands, "prediction"), advice)
    return banded.select(
        "pollutant_id", "city", "date", "horizon", "today_value", "delta", "prediction",
        "level", "color", "advice", "out_of_range",
    )


ANSWER_COLUMNS = (
    "request_id", "horizon", "status", "city", "state", "pollutant", "date", "today_value",
    "prediction", "delta", "level", "color", "advice",
)


def answer_requests(normalized: DataFrame, resolved: DataFrame, forecasts: DataFrame) -> DataFrame:
    """A three-day forecast per request, or one row naming why it fails.

    Failures, in order: blank_name, pollutant_unavailable, unresolved,
    city_lacks_pollutant. Repeated requests are answered separately.
    """
    available = F.broadcast(forecasts.select(F.col("pollutant_id").alias("a_pollutant")).distinct())
    covered = forecasts.select(F.col("pollutant_id").alias("c_pollutant"), F.col("city").alias("c_city")).distinct()
    req = (
        normalized.join(resolved, "request_id", "left")
        .join(available, F.col("pollutant") == F.col("a_pollutant"), "left")
        .join(covered, (F.col("pollutant") == F.col("c_pollutant")) & (F.col("city") == F.col("c_city")), "left")
    )
    status = (
        F.when(F.col("name") == "", "blank_name")
        .when(F.col("a_pollutant").isNull(), "pollutant_unavailable")
        .when(F.col("city").isNull(), "unresolved")
        .when(F.col("c_city").isNull(), "city_lacks_pollutant")
        .otherwise("ok")
    )
    req = req.select("request_id", "city", "state", "pollutant", status.alias("status"))
    fc = forecasts.select(
        F.col("pollutant_id").alias("f_pollutant"), F.col("city").alias("f_city"), "horizon", "date",
        "today_value", "prediction", "delta", "level", "color", "advice",
    )
    joined = req.join(
        fc,
        (F.col("status") == "ok") & (F.col("pollutant") == F.col("f_pollutant")) & (F.col("city") == F.col("f_city")),
        "left",
    )
    return joined.select(*ANSWER_COLUMNS)


def suggest_similar_cities(normalized: DataFrame, resolved: DataFrame, cities: DataFrame, k: int = 20) -> DataFrame:
    """The k cities with the most similar names for each request whose name matched none.

    distance counts the characters to insert, delete or replace, ignoring case; equal distances are ranked by name.
    Only cities that can be forecast for the request's pollutant are suggested. A name that many requests share is
    compared once. Names are dealt out over all tasks and the city list goes to each of them, so a name's cities are
    compared and ranked in one place.
    """
    missed = normalized.where("name <> ''").join(resolved.where("city IS NOT NULL"), "request_id", "left_anti")
    asked = spread_by(missed.select("name", "pollutant").distinct(), "name", "pollutant")
    offered = cities.select(F.col("pollutant_id").alias("pollutant"), "city")
    distance = F.levenshtein(F.lower("name"), F.lower("city"))
    order = Window.partitionBy("name", "pollutant").orderBy("distance", "city")
    ranked = asked.join(F.broadcast(offered), "pollutant").withColumn("distance", distance).withColumn("position", F.row_number().over(order))
    return missed.join(ranked.where(F.col("position") <= k), ["name", "pollutant"]).select("request_id", "position", "city", "distance")


def compare_naive_baseline(answers: DataFrame) -> DataFrame:
    """Each answered forecast beside the no-change forecast."""
    ok = answers.where(F.col("status") == "ok")
    return ok.select(
        "request_id", "horizon", "city", "pollutant", "prediction",
        F.col("today_value").alias("naive"),
        F.bround(F.col("prediction") - F.col("today_value"), 2).alias("difference"),
    )


def city_list(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Forecastable cities with their as-of date, rounded latest value and place."""
    keys = latest.select("pollutant_id", "city", "node_id", "date", "target_t")
    return keys.join(locations, ["pollutant_id", "city"], "left").select(
        "pollutant_id", "city", "node_id", F.col("date").alias("as_of"),
        F.bround("target_t", 2).alias("today_value"), "state", "lat", "lon",
    )


def pollutant_coverage(latest: DataFrame) -> DataFrame:
    """Forecastable pollutants, their number, and the cities of each."""
    per = latest.groupBy("pollutant_id").agg(F.count("*").alias("n_cities"))
    n = per.agg(F.count("*")).scalar()
    return per.select("pollutant_id", "n_cities", n.alias("n_pollutants"))


def list_forecast_cities(cities: DataFrame) -> DataFrame:
    """Each pollutant's forecastable cities in index order."""
    from pyspark.sql import Window

    w = Window.partitionBy("pollutant_id").orderBy("node_id")
    return cities.select(
        "pollutant_id", "city", F.row_number().over(w).alias("position"),
        F.bround("today_value", 2).alias("today_value"), "state", "lat", "lon",
    )


def suggest_cities(listed: DataFrame, k: int = 20) -> DataFrame:
    """The first k forecastable cities of each pollutant and the total."""
    from pyspark.sql import Window

    total = F.count("*").over(Window.partitionBy("pollutant_id"))
    return listed.select("pollutant_id", "city", "position", total.alias("n_total")).where(F.col("position") <= k)


def report_columns(forecasts: DataFrame) -> DataFrame:
    """Display text: two-decimal value, unit, signed change and direction."""
    d = F.col("delta")
    return forecasts.select(
        "pollutant_id", "city", "horizon", "prediction", "delta",
        F.when(F.col("prediction").isNull(), F.lit("N/A")).otherwise(two_decimals("prediction")).alias("value_text"),
        F.when(F.col("pollutant_id") == "CO", F.lit("mg/m³")).otherwise(F.lit("µg/m³")).alias("unit"),
        F.when(d > 0, F.concat(F.lit("+"), two_decimals(d))).otherwise(two_decimals(d)).alias("change_text"),
        F.when(d > 0, "up").when(d < 0, "down").when(d == 0, "flat").alias("direction"),
    )


def horizons_table(spark, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
