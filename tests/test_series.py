import datetime as dt

from airlens.operators import clean
from airlens.operators.series import attach_by_date, fill_forward_backward, fill_neighbour_mean, interpolate_linear

GAPPY = [None, 10.0, None, 30.0, None, None, 60.0, None]


def _series(spark, values, key="s1"):
    rows = [(key, dt.date(2026, 4, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, date date, v double")


def _values(df, key="s1"):
    return [r.v for r in df.where(f"k = '{key}'").orderBy("date").collect()]


def test_neighbour_mean_fills_one_day_gaps_only(spark):
    out = fill_neighbour_mean(_series(spark, GAPPY), ["v"], ["k"])
    assert _values(out) == [None, 10.0, 20.0, 30.0, None, None, 60.0, None]


def test_forward_backward_after_neighbour_mean(spark):
    step = fill_neighbour_mean(_series(spark, GAPPY), ["v"], ["k"])
    out = fill_forward_backward(step, ["v"], ["k"])
    assert _values(out) == [10.0, 10.0, 20.0, 30.0, 30.0, 30.0, 60.0, 60.0]
    again = fill_forward_backward(out, ["v"], ["k"])
    assert _values(again) == _values(out)


def test_all_null_series_stays_null(spark):
    df = _series(spark, [None, None, None]).union(_series(spark, [1.0, None, 3.0], key="s2"))
    out = fill_forward_backward(fill_neighbour_mean(df, ["v"], ["k"]), ["v"], ["k"])
    assert _values(out) == [None, None, None]
    assert _values(out, "s2") == [1.0, 2.0, 3.0]


def test_interpolate_linear_ramps_and_edges(spark):
    out = interpolate_linear(_series(spark, GAPPY), ["v"], ["k"])
    assert _values(out) == [10.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 60.0]


def test_wind_direction_is_a_plain_number(spark):
    out = interpolate_linear(_series(spark, [350.0, None, 10.0]), ["v"], ["k"])
    assert _values(out) == [350.0, 180.0, 10.0]


def test_fill_does_not_depend_on_partitioning(spark):
    df = _series(spark, GAPPY)
    a = sorted(map(tuple, interpolate_linear(df.repartition(1), ["v"], ["k"]).collect()))
    b = sorted(map(tuple, interpolate_linear(df.repartition(7), ["v"], ["k"]).collect()))
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_series_is_sorted_once(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0)], "k string, date int, v double")
    for filled in (interpolate_linear(df, ["v"], ["k"]), fill_forward_backward(fill_neighbour_mean(df, ["v"], ["k"]), ["v"], ["k"])):
        assert _plan(filled).count("Sort [") == 1


def test_attached_rows_match_on_series_and_date(spark):
    cells = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, "x")], "k string, date int, n string")
    rows = spark.createDataFrame([("a", 1, 5.0), ("a", 3, 7.0), ("b", 1, None)], "k string, date int, v double")
    out = attach_by_date(cells, rows, ["v"], ["k"])
    assert sorted((r.k, r.date, r.n, r.v) for r in out.collect()) == [("a", 1, "x", 5.0), ("a", 1, "y", 5.0), ("a", 2, "x", None), ("b", 1, "x", None)]


def test_days_are_listed_after_series_are_dealt_out(spark):
    readings = spark.createDataFrame(
        [("s", "CO", f"2026-01-{d:02d}", 1.0, 2.0, 3.0) for d in (1, 4)],
        "station string, pollutant_id string, date string, min_value double, max_value double, avg_value double",
    ).selectExpr("station", "pollutant_id", "to_date(date) date", "min_value", "max_value", "avg_value")
    places = spark.sql("SELECT 's' station, 'c' city, 't' state, 'x' country, 1.0D latitude, 2.0D longitude")
    daily = clean.fill_station_gaps(clean.attach_observations(clean.build_grid(readings, places), readings))
    plan = _plan(daily).split("Subquery")[0]
    assert plan.count("Sort [") == 1 and "ENSURE_REQUIREMENTS" not in plan.split("Sort [")[0]
    assert [r.is_imputed for r in daily.orderBy("date").collect()] == [False, True, True, False]
