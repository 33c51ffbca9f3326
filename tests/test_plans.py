"""Plan shape of the cleaning stage: built-in expressions only, and one exchange for the fill chain."""

import contextlib
import datetime as dt
import io

import pytest

from airlens.operators import clean, explore, forecast
from airlens.plans import jobs
from airlens.plans.stages import build_feature_set


def _plan(df):
    """The physical plan as explain() prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _kept(spark):
    rows = [
        (i, f"S{i % 3}", "PM2.5" if i % 2 else "NO2", dt.date(2026, 3, 1 + i % 5),
         dt.datetime(2026, 3, 1 + i % 5, 10), "Land", "North", "Alpha", 23.5, 77.1, 1.0, 2.0, float(i))
        for i in range(30)
    ]
    schema = ("ingest_seq bigint, station string, pollutant_id string, date date, reading_ts timestamp, "
              "country string, state string, city string, latitude double, longitude double, "
              "min_value double, max_value double, avg_value double")
    return spark.createDataFrame(rows, schema)


def test_fill_chain_shuffles_the_grid_once_and_runs_no_python(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = _kept(spark)
        grid = clean.build_grid(kept, clean.station_dim(kept))
        plan = _plan(clean.fill_station_gaps(clean.attach_observations(grid, kept)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    series_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(station" in line and "pollutant_id" in line]
    # The series and the readings are dealt out; days are listed after that, so the grid itself is never shuffled.
    assert len(series_exchanges) == 2
    assert plan.count("Generate explode(sequence(") == 1
    assert plan.index("Generate explode(sequence(") < plan.index(series_exchanges[0])
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [
    jobs.latest_per_day, jobs.build_grid, jobs.attach_observations, jobs.fill_forward_backward, jobs.fill_weather,
    jobs.station_data_quality, jobs.station_outages, jobs.profile_data_stages,
])
def test_jobs_scan_the_raw_history_at_most_once(spark, sf0001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # whole paths in the plan
    scans = _plan(job(spark, sf0001)).count("aq_readings.parquet")
    assert scans == 1 if job is jobs.latest_per_day else scans <= 1


def test_stations_are_ranked_in_ranges_not_in_one_task(spark):
    names = [None, *(f"S{k * 37 % 101:03d}" for k in range(101))]
    rows = spark.createDataFrame([(state, name) for name in names for state in ("North", "South", None)], "state string, station string")
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        listed = explore.list_stations(rows)
        assert "windowspecdefinition(station#" not in _plan(listed)
        order = {name: n + 1 for n, name in enumerate([None, *sorted(names[1:])])}
        got = sorted((r.state or "", r.position, r.all_position, r.station or "") for r in listed.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted((state, n, n, name or "") for state in ("", "North", "South") for name, n in order.items())


def test_station_map_hashes_station_days_and_trims_only_places(spark):
    days = spark.createDataFrame(
        [(" Park", "North", "Alpha", dt.date(2026, 3, 1)), ("Park", "North ", "Beta ", dt.date(2026, 3, 2)),
         ("Park", "North", "Alpha", dt.date(2026, 3, 2)), ("Mill", None, "Gamma", dt.date(2026, 3, 1)), (" ", "North", "Alpha", dt.date(2026, 3, 3))],
        "station string, state string, city string, date date")
    mapped = forecast.station_city_map(days)
    first = [line for line in _plan(mapped).splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(keys=[station" in first and "city" in first
    assert sorted(map(tuple, mapped.collect())) == [("Mill", "", "Gamma"), ("Park", "North", "Beta")]


def test_feature_stage_does_not_fuse_plans_too_large_to_compile(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    build_feature_set(spark, spark.range(1))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
