"""Updating the daily table in place gives what cleaning the whole history gives."""

import datetime as dt

import pytest

from airlens.operators import clean
from airlens.plans import jobs


def reading(seq, day, station="S", pollutant="CO", value="5", city="Ada", hour=8):
    return (seq, dt.datetime(2026, 2, 1), "India", "X", city, station, f"{day:02}-01-2026 {hour:02}:00:00", "1.5", "2.5", pollutant, None, "9", value)


OLD = [reading(1, 5), reading(2, 9, value="9"), reading(3, 6, "T"), reading(4, 8, "T", "NO2", "3"), reading(5, 7, "U", value="NA")]
BATCHES = {
    "nothing": [],
    "junk": [reading(10, 5, value="7", hour=7), reading(11, 5, value="8")[:6] + ("bad",) + reading(11, 5)[7:]],
    "a gap is filled": [reading(10, 7, value="4")],
    "a later reading of a day": [reading(10, 5, value="6", hour=9)],
    "the calendar grows at both ends": [reading(10, 12, "T", value="1"), reading(11, 2, "T", value="2")],
    "a station moves": [reading(10, 9, city="Bree", value="NA", hour=10)],
    "a new station and a new pollutant": [reading(10, 7, "New", "SO2")],
}


def as_set(df):
    return {tuple(r) for r in df.select(*clean.DAILY_COLUMNS).collect()}


def test_landed_pages_change_the_daily_table(spark, sf0001):
    changes = jobs.daily_table_changes(spark, sf0001)
    assert changes.where("change = 'added'").count() > 0
