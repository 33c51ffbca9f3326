"""Session settings and the shared folder for stored tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "airlens",
                  shared: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC wall clock, AQE on).

    shared names the folder for stored tables, which every executor must reach. Spark takes this setting only
    when the session is built.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shared:
        builder = builder.config("spark.checkpoint.dir", shared)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Feed times are wall-clock values stored as UTC; day boundaries must be UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_wide_rows_compiled(spark: SparkSession) -> None:
    """Let Spark split up the code that it generates for tables of many columns.

    Java never compiles a method of more than 8000 bytes, so a plan that Spark fuses into a larger one is interpreted,
    row by row. With this limit such a plan runs operator by operator, each compiled.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Written tables and checkpoints go here so every executor can read them
    back after a node is lost. A session that runs in one process and has no
    such setting gets a folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        path = tempfile.mkdtemp(prefix="airlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/airlens/{job}/{uuid.uuid4().hex}"
