import datetime as dt

from pyspark.sql import Row

from airlens.operators import forecast, health

BANDS = [("PM2.5", "Good", 0.0, 30.0, "#00e400"), ("PM2.5", "Satisfactory", 30.0, 60.0, "#ffff00"),
         ("PM2.5", "Moderate", 60.0, 90.0, "#ff7e00"), ("PM2.5", "Poor", 90.0, 120.0, "#ff0000"),
         ("PM2.5", "Very Poor", 120.0, 250.0, "#8f3f97"), ("PM2.5", "Severe", 250.0, 9999.0, "#7e0023")]
ADVICE = [("Good", "Fine."), ("Satisfactory", "Mostly fine."), ("Moderate", "{pollutant} is raised."),
          ("Severe", "{pollutant} is hazardous."), ("Unknown", "No advice.")]


def bands(spark):
    return spark.createDataFrame(BANDS, "pollutant_id string, level string, lo double, hi double, color string")


def advice(spark):
    return spark.createDataFrame(ADVICE, "level string, template string")


def test_band_edges_and_out_of_range(spark):
    values = [0.0, 29.99, 30.0, 250.0, 9999.0, -1.0, None]
    df = spark.createDataFrame([("PM2.5", v) for v in values] + [("XYZ", 10.0)], "pollutant_id string, v double")
    got = [(r.level, r.out_of_range) for r in health.classify(df, bands(spark), "v").collect()]
    assert got == [("Good", False), ("Good", False), ("Satisfactory", False), ("Severe", False),
                   ("Severe", True), ("Severe", True), ("Unknown", False), ("Unknown", False)]


def test_advice_fills_pollutant_and_falls_back(spark):
    pairs = spark.createDataFrame([("NO2", "Moderate"), ("PM2.5", "Poor")], "pollutant_id string, level string")
    got = {r.level: r.advice for r in health.with_advice(pairs, advice(spark)).collect()}
    assert got == {"Moderate": "NO2 is raised.", "Poor": "No advice."}


def test_forecast_bands_the_rounded_value(spark):
    snap = spark.createDataFrame([Row(pollutant_id="PM2.5", city="A", date=dt.date(2026, 6, 1), target_t=29.0)])
    preds = spark.createDataFrame([Row(pollutant_id="PM2.5", city="A", horizon=1, prediction=0.996)])
    r = forecast.forecast_rows(snap, preds, bands(spark), advice(spark)).first()
    assert (r.prediction, r.delta, r.today_value, r.level) == (30.0, 1.0, 29.0, "Satisfactory")


def _requests(spark):
    # Made-up request names for the test.
    rows = [(1, "Park Road, Alpha - PCB", "North", "PM2.5"), (2, "park road, alpha - pcb", "NORTH", "pm2.5"),
            (3, "Park Road, Alpha - PCB", "", "PM2.5"), (4, "New Site, Alpha - PCB", "", "PM2.5"),
            (5, "West, Beta-Gamma - PCB", "", "PM2.5"), (6, "Port, Old", "", "PM2.5"), (7, "  ", "", "PM2.5"),
            (8, "Alpha", "", "XYZ"), (9, "alpha", "", "PM2.5"), (10, "Delta", "", "PM2.5"), (11, "Alpha", None, None)]
    return spark.createDataFrame(rows, "request_id bigint, station_name string, state string, pollutant string")


def test_resolution_tiers_and_failures(spark):
    reqs = forecast.normalize_request_keys(_requests(spark))
    smap = spark.createDataFrame([("Park Road, Alpha - PCB", "North", "Alpha")], "station string, state string, city string")
    latest = spark.createDataFrame(
        [("PM2.5", c) for c in ["Alpha", "Beta-Gamma", "Port, Old"]] + [("NO2", "Delta")], "pollutant_id string, city string"
    )
    resolved = {r.request_id: (r.city, r.tier) for r in forecast.resolve_city(reqs, smap, forecast.known_cities(latest)).collect()}
    assert resolved[1] == ("Alpha", 1) and resolved[2] == ("Alpha", 2) and resolved[3] == ("Alpha", 3)
    assert resolved[4] == ("Alpha", 4) and resolved[5] == ("Beta-Gamma", 5) and resolved[6] == ("Port, Old", 6)
    assert resolved[7] == (None, None) and resolved[9] == (None, None)

    fc = spark.createDataFrame(
        [Row(pollutant_id=p, city=c, date=dt.date(2026, 6, 1), horizon=h, today_value=1.0, delta=0.0, prediction=1.0,
             level="Good", color="#00e400", advice="Fine.", out_of_range=False)
         for p, c in [("PM2.5", "Alpha"), ("PM2.5", "Beta-Gamma"), ("PM2.5", "Port, Old"), ("NO2", "Delta")]
         for h in (1, 2, 3)]
    )
    answers = forecast.answer_requests(reqs, forecast.resolve_city(reqs, smap, forecast.known_cities(latest)), fc)
    status = {}
    for r in answers.collect():
        status.setdefault(r.request_id, []).append(r.status)
    assert status[1] == ["ok"] * 3 and status[7] == ["blank_name"] and status[8] == ["pollutant_unavailable"]
    assert status[9] == ["unresolved"] and status[10] == ["city_lacks_pollutant"] and status[11] == ["ok"] * 3
