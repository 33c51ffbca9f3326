"""Latest reading per station, pollutant and UTC day from a reading stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import RECORD_FIELDS
from airlens.operators.clean import drop_bad_timestamps, latest_per_day, latest_reading

READING_SCHEMA = "ingest_seq bigint, collection_time timestamp, " + ", ".join(f"{c} string" for c in RECORD_FIELDS)
OUT_COLUMNS = ("station", "pollutant_id", "date", "ingest_seq", "reading_ts", "min_value", "max_value", "avg_value")
DAYS_SCHEMA = (
    "station string, pollutant_id string, date date, ingest_seq bigint, reading_ts timestamp, "
    "min_value double, max_value double, avg_value double, batch bigint"
)


def keep_latest(readings: DataFrame, batch: int, out: str) -> None:
    """Store the latest reading of each series and day among a batch's readings.

    A batch that runs again after a stop overwrites its own partition.
    """
    days = latest_per_day(drop_bad_timestamps(readings)).select(*OUT_COLUMNS, F.lit(batch).alias("batch"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out)


def stream_latest_per_day(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 100,
                          pattern: str = "*") -> None:
    """Reduce all readings landed so far, some files at a time, then stop.

    source is a folder of reading files; pattern selects the file names. Files are taken in the order in which they
    landed. Each batch is reduced on its own, so a reading that arrives days late counts as any other, and no state
    is kept between batches.
    """
    (
        spark.readStream.schema(READING_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .writeStream.foreachBatch(lambda df, n: keep_latest(df, n, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_closed_days(spark: SparkSession, out: str, delay_days: int = 1) -> DataFrame:
    """The latest reading of each series on each closed day: one that ended delay_days before the latest reading."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(out)
    latest = days.agg(F.max("reading_ts")).scalar()
    closed = days.where(F.date_add("date", 1 + delay_days) <= latest)
    return closed.groupBy("station", "pollutant_id", "date").agg(
        latest_reading(F.struct(*OUT_COLUMNS[3:]))).select(*OUT_COLUMNS[:3], "r.*")
