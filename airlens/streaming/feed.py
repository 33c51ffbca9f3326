"""Feed pages as a file stream appended to the reading history exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import RECORD_FIELDS
from airlens.sources.feed import FLAT_COLUMNS, distinct_pages, flatten_pages

PAGE_SCHEMA = (
    "offset bigint, collection_time timestamp, records array<struct<country: string, state: string, "
    "city: string, station: string, last_update: string, latitude: string, longitude: string, "
    "pollutant_id: string, min_value: string, max_value: string, avg_value: string>>"
)


HISTORY_SCHEMA = (
    "collection_time timestamp, page_offset bigint, position int, "
    + ", ".join(f"{c} string" for c in RECORD_FIELDS) + ", collected date, batch bigint"
)


def add_pages(pages: DataFrame, batch: int, history: str) -> None:
    """Append the records of a batch's pages that the history doesn't hold yet.

    The history is partitioned by collection day and batch. A page that landed before is recognised by looking at the
    stored rows of its day, however long ago that was, so the stream keeps no page names. A batch that runs again
    after a stop overwrites its own partitions.
    """
    spark, page = pages.sparkSession, ["collection_time", "page_offset"]
    rows = flatten_pages(distinct_pages(pages)).withColumn("collected", F.to_date("collection_time"))
    days = [r[0] for r in pages.select(F.to_date("collection_time")).distinct().collect()]
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(history) if batch else spark.createDataFrame([], HISTORY_SCHEMA)
    seen = stored.where(F.col("collected").isin(days) & (F.col("batch") < batch)).select(*page).distinct()
    new = rows.join(seen, page, "left_anti").select(*FLAT_COLUMNS, "collected", F.lit(batch).alias("batch"))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("collected", "batch").parquet(history)


def stream_ingest(spark: SparkSession, landing: str, history: str, checkpoint: str, files_per_batch: int = 1,
                  max_batches: int | None = None, pattern: str = "*") -> None:
    """Run the ingest stream over everything landed so far, then stop.

    landing is a folder of page files; pattern selects which file names in it
    are pages. The checkpoint tells which files a batch holds, so a stop
    at any point and a restart neither duplicates nor loses a record.
    max_batches stops early after that many micro-batches (used to exercise
    restarts).
    """
    pages = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(landing)
    )
    writer = pages.writeStream.foreachBatch(lambda df, n: add_pages(df, n, history)).option("checkpointLocation", checkpoint)
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] < max_batches - 1:
            if not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


def read_ingested(spark: SparkSession, history: str) -> DataFrame:
    """The rows of the stream's history table."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select(*FLAT_COLUMNS)
