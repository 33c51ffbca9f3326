"""Alerts from a reading stream: a station's air has become Poor or worse, or has worsened further."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.config import LEVELS
from airlens.functions.columns import coerce_number, parse_timestamp
from airlens.operators.health import classify
from airlens.operators.levels import BAD_LEVELS
from airlens.streaming.readings import READING_SCHEMA

SERIES = ("station", "pollutant_id")
COUNTED_SCHEMA = (
    "ingest_seq bigint, station string, city string, state string, pollutant_id string, reading_ts timestamp, "
    "value double, level string, out_of_range boolean"
)
ALERT_COLUMNS = ("ingest_seq", "station", "city", "state", "pollutant_id", "reading_ts", "value", "level",
                 "previous_level", "out_of_range")
ALERT_SCHEMA = COUNTED_SCHEMA.replace("out_of_range", "previous_level string, out_of_range") + ", batch bigint"


def usable_readings(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings of a known series with a time, a number and its level.

    A reading dated after its own collection is a clock fault and left out, since it would hide all later ones.
    """
    typed = readings.where("station IS NOT NULL AND pollutant_id IS NOT NULL").select(
        "ingest_seq", "station", "city", "state", "pollutant_id", parse_timestamp("last_update").alias("reading_ts"),
        coerce_number("avg_value").alias("value"), "collection_time")
    sound = typed.where("reading_ts IS NOT NULL AND value IS NOT NULL AND coalesce(reading_ts <= collection_time, true)")
    return classify(sound.drop("collection_time"), bands, "value").drop("color")


def advancing_readings(usable: DataFrame, last: DataFrame) -> DataFrame:
    """The readings that are later than all before them in their series, each with the level before it.

    last holds each series' last such reading of earlier batches. These rows come back too, with is_new false, so
    that the result tells every series' last reading.
    """
    rows = usable.withColumn("is_new", F.lit(True)).unionByName(last.withColumn("is_new", F.lit(False)))
    arrival = Window.partitionBy(*SERIES).orderBy("is_new", "ingest_seq", "reading_ts", "value")
    earlier = F.max("reading_ts").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    ahead = rows.withColumn("earlier", earlier).where("earlier IS NULL OR reading_ts > earlier").drop("earlier")
    return ahead.withColumn("previous_level", F.lag("level").over(arrival))


def alerts(advancing: DataFrame) -> DataFrame:
    """The new readings at Poor or worse whose level is worse than the one before it, or that have none before."""
    rank = lambda level: F.array_position(F.array(*map(F.lit, LEVELS)), F.col(level))
    worse = F.col("previous_level").isNull() | (rank("level") > rank("previous_level"))
    return advancing.where(F.col("is_new") & F.col("level").isin(*BAD_LEVELS) & worse).select(*ALERT_COLUMNS)


def add_alerts(readings: DataFrame, batch: int, bands: DataFrame, out: str) -> None:
    """Store a batch's alerts, and the last counted reading of every series for the next batch.

    A batch reads only what the batch before it stored and replaces only its own folders, so it can run again after a
    stop. The last readings are one row per series, however long the history; copies older than the newest two are
    never read again.
    """
    spark = readings.sparkSession
    last = (spark.read.schema(COUNTED_SCHEMA).parquet(f"{out}/last/batch={batch - 1}") if batch
            else spark.createDataFrame([], COUNTED_SCHEMA))
    advancing = advancing_readings(usable_readings(readings, bands), last).persist()
    alerts(advancing).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch}")
    columns = [name.split()[0] for name in COUNTED_SCHEMA.split(", ")]
    newest = advancing.groupBy(*SERIES).agg(F.max_by(F.struct(*(c for c in columns if c not in SERIES)), "reading_ts").alias("r"))
    newest.select(*SERIES, "r.*").select(*columns).write.mode("overwrite").parquet(f"{out}/last/batch={batch}")
    advancing.unpersist()


def stream_health_alerts(spark: SparkSession, source: str, bands: DataFrame, out: str, checkpoint: str,
                         files_per_batch: int | None = None, pattern: str = "*") -> None:
    """Raise alerts for all readings landed since the last call, then stop.

    source is a folder of reading files; pattern selects the file names. Within a batch readings are taken by
    ingest_seq, whatever file they are in. By default everything that has landed is one batch. files_per_batch makes
    smaller ones; set it only where files land in the order of ingest_seq. How the stream is cut into batches then
    changes no alert.
    """
    files = spark.readStream.schema(READING_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    (
        files.parquet(source)
        .writeStream.foreachBatch(lambda df, n: add_alerts(df, n, bands, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(*ALERT_COLUMNS)
