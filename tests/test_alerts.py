"""Alerts are raised once, when a series' newest reading is Poor or worse than before."""

import datetime as dt

import pytest

from airlens.streaming import alerts
from airlens.streaming.readings import READING_SCHEMA

COLLECTED = dt.datetime(2026, 3, 31)


@pytest.fixture(scope="module")
def bands(spark):
    levels = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")
    rows = [("CO", level, 10.0 * i, 10.0 * (i + 1), "#000") for i, level in enumerate(levels)]
    return spark.createDataFrame(rows, "pollutant_id string, level string, lo double, hi double, color string")


def reading(seq, day, value, station="A", pollutant="CO", collected=COLLECTED):
    """A made-up reading at noon of a day in March."""
    when = day if isinstance(day, str) or day is None else f"{day:02d}-03-2026 12:00:00"
    return (seq, collected, "India", "S", " c ", station, when, "1", "2", pollutant, None, None, value)


def frame(spark, rows):
    columns = ["ingest_seq", "collection_time", "country", "state", "city", "station", "last_update", "latitude",
               "longitude", "pollutant_id", "min_value", "max_value", "avg_value"]
    made = spark.createDataFrame(rows, "ingest_seq bigint, collection_time timestamp, " + ", ".join(f"{c} string" for c in columns[2:]))
    return made.select(*(field.split()[0] for field in READING_SCHEMA.split(", ")))


ROWS = [
    reading(1, 1, "5"), reading(2, 2, "35"),        # Good, then Poor: an alert
    reading(3, 3, "36"),                            # still Poor
    reading(4, 2, "59"), reading(5, 3, "59"),       # late, and a repeat of a time: neither counts
    reading(6, 4, "45"), reading(7, 5, "35"),       # Very Poor: an alert; better, though still Poor: none
    reading(8, 6, "NA"), reading(9, None, "59"), reading(10, "31-02-2026", "59"),
    reading(11, 30, "59", collected=dt.datetime(2026, 3, 7)),  # dated after its collection
    reading(12, 7, "60"),                           # above the top band: Severe, an alert
    reading(13, 1, "-1", "B"),                      # the first of its series, below all bands
    reading(14, 1, "31", "C", collected=None),      # without a collection time
    reading(15, 1, "99", "C", "X"), reading(16, 1, "59", None), reading(17, 1, "59", "D", None),
]
WANT = [
    (2, "A", 35.0, "Poor", "Good", False), (6, "A", 45.0, "Very Poor", "Poor", False), (12, "A", 60.0, "Severe", "Poor", True),
    (13, "B", -1.0, "Severe", None, True), (14, "C", 31.0, "Poor", None, False),
]


def raised(spark, out):
    rows = alerts.read_alerts(spark, out).orderBy("ingest_seq").collect()
    assert all(r.city == " c " and r.state == "S" for r in rows)
    return [(r.ingest_seq, r.station, r.value, r.level, r.previous_level, r.out_of_range) for r in rows]


def test_one_batch(spark, bands, tmp_path):
    alerts.add_alerts(frame(spark, ROWS), 0, bands, str(tmp_path))
    assert raised(spark, str(tmp_path)) == WANT


def test_batches_that_run_again_change_nothing(spark, bands, tmp_path):
    for batch, part in ((0, ROWS[:2]), (1, ROWS[2:6]), (1, ROWS[2:6]), (2, []), (3, ROWS[6:]), (3, ROWS[6:])):
        alerts.add_alerts(frame(spark, part), batch, bands, str(tmp_path))
    assert raised(spark, str(tmp_path)) == WANT


def test_stopped_and_restarted_stream(spark, bands, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for lo, hi in ((0, 4), (4, 7), (7, len(ROWS))):
        frame(spark, ROWS[lo:hi]).coalesce(1).write.mode("append").parquet(landing)
        alerts.stream_health_alerts(spark, landing, bands, out, checkpoint, files_per_batch=1, pattern="*.parquet")
    alerts.stream_health_alerts(spark, landing, bands, out, checkpoint, pattern="*.parquet")
    assert raised(spark, out) == WANT


def test_no_readings(spark, bands, tmp_path):
    alerts.add_alerts(frame(spark, []), 0, bands, str(tmp_path))
    assert raised(spark, str(tmp_path)) == []
