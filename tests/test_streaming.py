import os

from pyspark.sql import functions as F

from airlens.operators import clean
from airlens.sources.tables import table_path
from airlens.streaming import readings as stream_readings


def _land(df, folder, parts):
    df.repartition(parts, "collection_time", "offset").write.mode("overwrite").parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def test_many_batches_give_the_days_of_one(spark, data_root, tmp_path):
    readings = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "aq_readings"))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "days", "cp"))
    for half in (0, 1):
        # In order of arrival, so that late readings come in later batches than their day's.
        part = readings.where(f"ingest_seq % 2 = {half}").repartitionByRange(5, "ingest_seq")
        part.write.mode("append").parquet(landing)
        stream_readings.stream_latest_per_day(spark, landing, out, checkpoint, files_per_batch=1, pattern="*.parquet")
    got = stream_readings.read_closed_days(spark, out)
    batch = clean.latest_per_day(clean.drop_bad_timestamps(readings)).select(*stream_readings.OUT_COLUMNS)
    top = batch.agg(F.max("reading_ts")).first()[0]
    want = batch.where(F.date_add("date", 2) <= F.lit(top))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert os.path.isdir(f"{out}/batch=9")


def test_closed_days_equal_the_batch_result(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    out, checkpoint = str(tmp_path / "days"), str(tmp_path / "cp")
    stream_readings.stream_latest_per_day(spark, data, out, checkpoint, pattern="aq_readings.parquet")
    got = stream_readings.read_closed_days(spark, out)
    batch = clean.latest_per_day(clean.drop_bad_timestamps(spark.read.parquet(table_path(data, "aq_readings"))))
    top = batch.agg(F.max("reading_ts")).first()[0]
    want = batch.where(F.date_add("date", 2) <= F.lit(top)).select(*stream_readings.OUT_COLUMNS)
    assert got.count() > 0
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    stream_readings.stream_latest_per_day(spark, data, out, checkpoint, pattern="aq_readings.parquet")
    assert stream_readings.read_closed_days(spark, out).count() == got.count()
