"""Loading the stored tables by name, and writing tables back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "aq_readings",
    "feed_pages",
    "weather_payloads",
    "merged_days",
    "forecast_requests",
    "health_bands",
    "health_advice",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modificationTime) of a table's files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder and the file name pattern by which a stream reads a stored table.

    A table is one file in the data folder, or a folder of part files.
    """
    file = files_of(spark, table_path(root, name)).first()
    single = file is not None and file["path"].rstrip("/").endswith(f"/{name}.parquet")
    return (root, f"{name}.parquet") if single else (table_path(root, name), "*.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a table as Parquet, optionally partitioned so readers can prune by key."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise a table in shared storage and continue from the stored copy.

    This cuts the lineage, so a lost executor recomputes from the file rather
    than from the whole upstream plan. Partition columns come back last;
    the original column order is restored. A partitioned table without rows has
    no files to tell its schema, so the frame's own is used.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*(F.col(f"`{c}`") for c in df.columns))


def write_marked(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """write_and_reload, and then mark the table as complete for read_marked."""
    stored = write_and_reload(spark, df, path, partition_by)
    write_table(spark.range(1), f"{path}_complete")
    return stored


def read_marked(spark: SparkSession, path: str, columns: Sequence[str] = ("*",)) -> DataFrame | None:
    """A table stored by write_marked, or None if it is missing or its write did not end."""
    try:
        spark.read.parquet(f"{path}_complete")
        return spark.read.parquet(path).select(*columns)
    except AnalysisException:
        return None
