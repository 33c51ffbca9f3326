"""Sharding by extendible hashing.

A directory is indexed by the first bits of a hash of the key. It starts as one bucket; only a bucket
with more bytes than a shard may hold splits on the next bit, until every shard fits. A row that is
larger than the limit ends in a shard of its own key.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

BITS = 62


def _hash(key: str) -> Column:
    """A hash of BITS bits, so that it and the ends of its ranges stay positive."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(7), F.col(f"`{key}`")), 64 - BITS)


def build_directory(sizes: DataFrame, limit: int, out_dir: str) -> DataFrame:
    """(low, depth, n_rows, n_bytes) of every shard from (h, n_bytes) rows.

    A shard takes the hashes from low on that share its first depth bits. Sums are taken once over cells
    finer than any shard is likely to be; buckets are sums of cells. Where a cell alone is too large, all
    cells are made finer. The sums are written under out_dir.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    fine = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 6)
    while True:
        cells = sizes.groupBy(F.shiftright("h", BITS - fine).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"), F.min("h").alias("lo"), F.max("h").alias("hi"))
        cells = write_and_reload(sizes.sparkSession, cells, f"{out_dir}/cells{fine}")
        if fine == BITS or cells.where((F.col("n_bytes") > limit) & (F.col("lo") < F.col("hi"))).isEmpty():
            break
        fine = min(BITS, fine + 6)
    buckets = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(fine))).alias("depth")).groupBy(
        "depth", F.expr(f"shiftright(cell, {fine} - depth)").alias("prefix")
    ).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    fits = (F.col("n_bytes") <= limit) | (F.col("lo") == F.col("hi"))
    buckets = buckets.withColumn("fits", fits)
    # A bucket is a shard if it fits and the bucket that it was split from does not.
    parent = buckets.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
    split = buckets.withColumn("above", F.shiftright("prefix", 1)).join(parent, ["depth", "above"], "left_semi")
    root = buckets.where("depth = 0")
    shards = split.select(*root.columns).unionByName(root).where("fits")
    return shards.select(F.expr(f"shiftleft(prefix, {BITS} - depth)").alias("low"), "depth", "n_rows", "n_bytes")


def write_shards(docs: DataFrame, folder: str, limit: int, key: str = "doc_id", text: str = "text", shard: str = "shard") -> DataFrame:
    """Write the rows to folder, one subfolder per shard of at most limit bytes of text, and read them back.

    The shard column names a shard by its bits, after a `b`; a column of the input with that name is an
    error, so choose another. A null text has no bytes; null keys share a shard; repeated rows stay. The
    directory that tasks look shards up in holds eight bytes per shard. An empty table is written as such.
    """
    if shard in docs.columns:
        raise ValueError(f"the table already has a column {shard}")
    spark = docs.sparkSession
    sizes = docs.select(_hash(key).alias("h"), F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("n_bytes"))
    found = build_directory(sizes, limit, new_run_dir(spark, "directory")).orderBy("low").toPandas()
    low = spark.sparkContext.broadcast(found["low"].to_numpy(np.int64))
    names = spark.sparkContext.broadcast(np.array(
        ["b" + format(a >> (BITS - d), f"0{d}b") if d else "b" for a, d in zip(found["low"].tolist(), found["depth"].tolist())], dtype=object))

    @F.pandas_udf("number int, name string")
    def shard_of(h: pd.Series) -> pd.DataFrame:
        number = np.searchsorted(low.value, h.to_numpy(), side="right") - 1
        return pd.DataFrame({"number": number, "name": names.value[number]})

    # Every shard is written by a task of its own, which bounds the task by the limit.
    placed = docs.withColumn(shard, shard_of(_hash(key)))
    placed = placed.repartitionById(max(1, len(found)), F.col(f"`{shard}`.number")).withColumn(shard, F.col(f"`{shard}`.name"))
    placed.write.partitionBy(shard).parquet(folder)
    schema = StructType([*docs.schema.fields, StructField(shard, StringType())])
    return spark.read.schema(schema).parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 32 MB of text; the shard of each, as read back."""
    docs = write_shards(read_table(spark, data_dir, "documents"), new_run_dir(spark, "shards"), 32 << 20)
    return docs.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
