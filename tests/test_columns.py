import datetime as dt

from pyspark.sql import functions as F

from airlens.functions.columns import calendar_columns, coerce_number, marker_colour, parse_timestamp, pollutant_key_col, two_decimals


def test_parse_timestamp_forms(spark):
    rows = [("01-04-2026",), ("2026-04-01",), ("31-02-2026",), ("bad",), ("04-13-2026",), (" 1-4-2026 6:05 ",),
            ("16-01-2026 02:00:00",), ("2026-04-09 02:15:00",), ("",), (None,), ("2026/04/09 02:15",)]
    df = spark.createDataFrame(rows, "t string").select(parse_timestamp("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got == [
        dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 1), None, None, None, dt.datetime(2026, 4, 1, 6, 5),
        dt.datetime(2026, 1, 16, 2), dt.datetime(2026, 4, 9, 2, 15), None, None, None,
    ]


def test_coerce_number_rejects_junk(spark):
    rows = [("42",), ("NA",), ("",), ("NaN",), ("12d",), (" 7.5 ",), ("1,024",), ("-1",), ("9999",), ("-",),
            ("n/a",), ("inf",), ("1e3",), (".5",), (None,)]
    df = spark.createDataFrame(rows, "x string").select(coerce_number("x").alias("v"))
    assert [r.v for r in df.collect()] == [42.0, None, None, None, None, 7.5, None, -1.0, 9999.0, None, None, None,
                                           1000.0, 0.5, None]


def test_calendar_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 5),), (dt.date(2026, 4, 6),)], "date date")
    got = [tuple(r) for r in df.select(*calendar_columns("date")).collect()]
    assert got == [(4, 6, 95, 1), (4, 0, 96, 0)]


def test_marker_colour_bounds_inclusive(spark):
    df = spark.createDataFrame([(None,), (50.0,), (50.01,), (100.0,), (100.01,), (-3.0,)], "v double")
    assert [r.c for r in df.select(marker_colour("v").alias("c")).collect()] == [
        "gray", "green", "yellow", "yellow", "red", "green"]


def test_two_decimals_has_no_negative_zero(spark):
    df = spark.createDataFrame([(-0.0,), (1.5,), (-2.345,)], "v double")
    assert [r.t for r in df.select(two_decimals(F.col("v")).alias("t")).collect()] == ["0.00", "1.50", "-2.35"]


def test_usual_pollutant_keys_need_no_case_table(spark):
    ids = spark.createDataFrame([("PM2.5",), ("NH3",), ("a.B c",), ("NO.É",), ("",), (None,)], "p string")
    keys = ids.select(pollutant_key_col("p").alias("k"))
    assert [r.k for r in keys.collect()] == ["pm25", "nh3", "ab c", "noé", "", None]
    # lower() stands only behind the test for other letters.
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("CASE WHEN") < plan.find("lower(")
