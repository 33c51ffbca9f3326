import datetime as dt

from pyspark.sql import Row

from airlens.config import TrainingParams
from airlens.operators import city, features
from airlens.operators.scaling import apply_scaling, robust_scale

MERGED = (
    "date date, station string, city string, state string, country string, latitude double, longitude double, "
    "pollutant_id string, min_value double, max_value double, avg_value double, is_imputed boolean, "
    "temperature double, humidity double, wind_speed double, wind_direction double"
)
D0 = dt.date(2026, 4, 1)


def merged_row(day, station, city_name, state, pollutant, avg, temp=20.0):
    return (D0 + dt.timedelta(days=day), station, city_name, state, "India", 10.0, 70.0, pollutant,
            avg, avg, avg, False, temp, 50.0, 5.0, 90.0)


def test_same_named_cities_average_state_means(spark):
    rows = [merged_row(0, "s1", "Alpha", "A", "PM2.5", 10.0), merged_row(0, "s2", "Alpha", "A", "PM2.5", 20.0),
            merged_row(0, "s3", "Alpha", "B", "PM2.5", 60.0), merged_row(0, "s4", "Alpha", "A", "NO2", 10.0),
            merged_row(0, "s5", "Alpha", "A", "NO2", 20.0), merged_row(0, "s6", "Alpha", "B", "NO2", 60.0)]
    merged = spark.createDataFrame(rows, MERGED)
    daily = city.city_daily(merged)
    panel = city.city_panel(daily).where("pollutant_id = 'PM2.5'").collect()
    assert panel[0].target_t == 37.5
    aligned = city.align_panel(city.city_panel(daily))
    aux = city.attach_aux(aligned, merged).where("pollutant_id = 'PM2.5'").collect()[0]
    assert aux.aux_no2 == 30.0 and aux.aux_pm25 is None and aux.aux_co is None
    loc = city.city_locations(daily).where("pollutant_id = 'PM2.5'").collect()[0]
    assert loc.state == "A"


def test_eligibility_counts_imputed_days(spark):
    rows = [merged_row(d, "s1", "Short", "A", "PM2.5", 1.0) for d in range(34)]
    rows += [merged_row(d, "s2", "Long", "A", "PM2.5", 1.0 if d == 0 else None) for d in range(35)]
    merged = spark.createDataFrame(rows, MERGED)
    filled = merged.fillna({"avg_value": 5.0})
    names = [r.city for r in city.eligible_cities(city.city_daily(filled), 35).collect()]
    assert names == ["Long"]


def test_city_that_never_measures_a_pollutant_gets_zero(spark):
    rows = []
    for d in range(3):
        rows += [merged_row(d, "a1", "A", "S", "PM2.5", 10.0 + d), merged_row(d, "b1", "B", "S", "PM2.5", 20.0),
                 merged_row(d, "b2", "B", "S", "NH3", 4.0)]
    merged = spark.createDataFrame(rows, MERGED)
    aligned = city.align_panel(city.city_panel(city.city_daily(merged)))
    aux = {(r.city, r.date): r for r in city.attach_aux(aligned, merged).where("pollutant_id = 'PM2.5'").collect()}
    assert all(r.aux_nh3 == 0.0 for (c, _), r in aux.items() if c == "A")
    assert all(r.aux_nh3 == 4.0 for (c, _), r in aux.items() if c == "B")


def _panel(spark, values):
    rows = [Row(pollutant_id="PM2.5", city="X", date=D0 + dt.timedelta(days=i), target_t=v,
                temperature=1.0, humidity=1.0, wind_speed=1.0, wind_direction=1.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows)


def test_rolling_frames_exclude_today_and_need_full_frames(spark):
    out = features.rolling_means(_panel(spark, [10.0, 20.0, 30.0, 40.0])).orderBy("date").collect()
    assert [r.target_roll_mean_3 for r in out] == [None, None, None, 20.0]
    std = features.rolling_std(_panel(spark, [10.0, 20.0, 30.0, 40.0])).orderBy("date").collect()
    assert [r.target_roll_std_3 for r in std] == [None, None, None, 10.0]


def test_delta_targets_look_ahead(spark):
    first = features.delta_targets(_panel(spark, [10.0, 20.0, 15.0, 40.0])).orderBy("date").first()
    assert (first.target_1, first.target_2, first.target_3) == (10.0, 5.0, 30.0)


def test_time_split_truncates_double_products(spark):
    for n, want in [(20, (14, 3, 3)), (90, (62, 13, 15)), (106, (74, 15, 17))]:
        rows = [Row(pollutant_id="P", date=D0 + dt.timedelta(days=i)) for i in range(n)]
        split = features.time_split(spark.createDataFrame(rows), TrainingParams())
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        assert (counts.get("train"), counts.get("validation"), counts.get("test")) == want
        order = split.orderBy("date").collect()
        kinds = [r.split for r in order]
        assert kinds == sorted(kinds, key=["train", "validation", "test"].index)


def test_robust_scale_interpolates_quantiles(spark):
    rows = [Row(pollutant_id="P", f=v, g=w) for v, w in zip([1.0, 2.0, 3.0, 4.0, 5.0, 100.0], [0.0] * 5 + [1.0])]
    train = spark.createDataFrame(rows)
    selected = spark.createDataFrame([Row(pollutant_id="P", feature="f"), Row(pollutant_id="P", feature="g")])
    stats = {r.feature: r for r in robust_scale(train, selected, ["f", "g"]).collect()}
    assert stats["f"].median == 3.5 and stats["f"].iqr == 2.5
    assert stats["g"].iqr == 1.0
    scaled = apply_scaling(train, robust_scale(train, selected, ["f", "g"]), ["f", "g"]).collect()
    assert round(max(r.f for r in scaled), 6) == 38.6
