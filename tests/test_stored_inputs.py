"""Results follow the stored tables: replaced files, folders of part files, page and text edge cases."""

import datetime as dt
import shutil

from airlens.config import TrainingParams
from airlens.functions.columns import parse_timestamp
from airlens.plans import jobs
from airlens.plans.stages import input_key


def test_a_table_replaced_in_place_gets_a_new_key_and_new_features(spark, sf0001, sf001, tmp_path):
    path = tmp_path / "merged_days.parquet"
    shutil.copyfile(f"{sf0001}/merged_days.parquet", path)
    first, key = jobs.known_cities(spark, str(tmp_path)).count(), input_key(spark, str(path), TrainingParams())
    assert input_key(spark, str(path), TrainingParams()) == key
    shutil.copyfile(f"{sf001}/merged_days.parquet", path)
    assert input_key(spark, str(path), TrainingParams()) != key
    assert first < jobs.known_cities(spark, str(tmp_path)).count() == jobs.known_cities(spark, sf001).count()


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("feed_pages", "aq_readings"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_ingest_feed, jobs.stream_latest_per_day):
        assert job(spark, str(tmp_path)).exceptAll(job(spark, sf0001)).count() == 0
        assert job(spark, str(tmp_path)).count() == job(spark, sf0001).count() > 0


def test_days_months_and_hours_have_at_most_two_digits(spark):
    texts = ["005-03-2026", "5-003-2026", "5-3-2026 006:05", "5-3-2026 6:05", "05-03-2026", "2026-03-05 06:05:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, False, False, True, True, True]
