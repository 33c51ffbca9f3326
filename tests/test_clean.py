import datetime as dt

from airlens.operators import clean

FIELDS = ("country", "state", "city", "station", "last_update", "latitude", "longitude",
          "pollutant_id", "min_value", "max_value", "avg_value")
SCHEMA = "ingest_seq bigint, collection_time timestamp, " + ", ".join(f"{c} string" for c in FIELDS)


def raw(spark, rows):
    """Readings as (ingest_seq, station, state, last_update, pollutant, avg); other fields fixed."""
    full = [
        (seq, None, "India", state, "Alpha", station, ts, "23.5", "77.1", pol, "1", "2", avg)
        for seq, station, state, ts, pol, avg in rows
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_latest_reading_wins_and_first_arrival_breaks_ties(spark):
    df = raw(spark, [
        (1, "S", "A", "01-04-2026 06:00:00", "PM2.5", "10"),
        (2, "S", "A", "01-04-2026 18:00:00", "PM2.5", "20"),
        (3, "S", "A", "01-04-2026 18:00:00", "PM2.5", "99"),
    ])
    out = clean.latest_per_day(clean.drop_bad_timestamps(df)).collect()
    assert [(r.ingest_seq, r.avg_value) for r in out] == [(2, 20.0)]


def test_late_na_beats_earlier_value(spark):
    df = raw(spark, [(1, "S", "A", "01-04-2026 06:00:00", "PM2.5", "10"),
                     (2, "S", "A", "01-04-2026 18:00:00", "PM2.5", "NA")])
    out = clean.latest_per_day(clean.drop_bad_timestamps(df)).collect()
    assert [r.avg_value for r in out] == [None]


def test_station_keeps_latest_spelling(spark):
    df = raw(spark, [(1, "S", "AB", "01-04-2026 06:00:00", "PM2.5", "10"),
                     (2, "S", "A B", "02-04-2026 06:00:00", "PM2.5", "12")])
    dim = clean.station_dim(clean.latest_per_day(clean.drop_bad_timestamps(df))).collect()
    assert [(r.station, r.state) for r in dim] == [("S", "A B")]


def test_grid_is_days_times_stations_times_pollutants(spark):
    df = raw(spark, [
        (1, "S1", "A", "01-04-2026", "PM2.5", "10"),
        (2, "S2", "A", "04-04-2026", "NO2", "5"),
        (3, "S2", "A", "bad", "NO2", "5"),
        (4, None, "A", "02-04-2026", "NO2", "5"),
    ])
    daily = clean.latest_per_day(clean.drop_bad_timestamps(df))
    grid = clean.build_grid(daily, clean.station_dim(daily))
    assert grid.count() == 4 * 2 * 2
    out = clean.clean_daily_readings(df)
    assert out.count() == 16
    s1 = out.where("station = 'S1' AND pollutant_id = 'PM2.5'").orderBy("date").collect()
    assert [r.avg_value for r in s1] == [10.0] * 4
    assert [r.is_imputed for r in s1] == [False, True, True, True]
    s1_no2 = out.where("station = 'S1' AND pollutant_id = 'NO2'").collect()
    assert all(r.avg_value is None and r.is_imputed for r in s1_no2)


def test_dedup_first_arrival_is_idempotent(spark):
    df = raw(spark, [(1, "S", "A", "01-04-2026 06:00:00", "PM2.5", "10"),
                     (5, "S", "A", "01-04-2026 06:00:00", "PM2.5", "11"),
                     (7, None, "A", "01-04-2026 06:00:00", "PM2.5", "3"),
                     (8, None, "A", "01-04-2026 06:00:00", "PM2.5", "4")])
    once = clean.dedup_first_arrival(clean.drop_bad_timestamps(df))
    twice = clean.dedup_first_arrival(once)
    assert sorted(r.ingest_seq for r in once.collect()) == [1, 7]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_reading_day_is_utc(spark):
    df = raw(spark, [(1, "S", "A", "01-04-2026 23:30:00", "PM2.5", "10")])
    out = clean.latest_per_day(clean.drop_bad_timestamps(df)).select("date").collect()
    assert out[0].date == dt.date(2026, 4, 1)


def test_daily_table_counts_rejected_times_in_the_same_pass(spark):
    from pyspark.sql import functions as F

    from airlens.plans.stages import build_daily_table
    from airlens.session import new_run_dir

    df = raw(spark, [
        (1, "S1", "North", "01-03-2026 10:00:00", "PM2.5", "10"),
        (2, "S1", "North", "bad", "PM2.5", "11"),
        (3, None, "North", "31-02-2026", "PM2.5", "12"),
        (4, "S1", "North", None, None, "13"),
        (5, "S1", "North", "03-03-2026", "PM2.5", "NA"),
    ])
    out = new_run_dir(spark, "daily-test")
    daily = build_daily_table(spark, df, out)
    assert spark.read.parquet(f"{out}/rejects").first()["n_bad_timestamps"] == 3
    assert daily.count() == 3
    got = {r["date"]: (r["avg_value"], r["is_imputed"]) for r in daily.orderBy("date").collect()}
    assert got == {dt.date(2026, 3, 1): (10.0, False), dt.date(2026, 3, 2): (10.0, True),
                   dt.date(2026, 3, 3): (10.0, True)}
    kept = spark.read.parquet(f"{out}/latest_per_day")
    assert kept.where(F.col("date").isNull()).count() == 0 and kept.count() == 2
