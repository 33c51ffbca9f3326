"""The scheduled daily run: land pages, rebuild the tables, retrain, publish.

Every step writes under the run's own folder. The run is published (added to
the `published` table next to the run folders) only after its models and
snapshot are complete, so a failure at any step leaves the previous run in
service. Landing is idempotent: a rerun, or a restart after a stop, finds the
day already collected and appends nothing.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import TrainingParams
from airlens.operators import forecast
from airlens.operators.features import pollutant_list
from airlens.plans.stages import build_daily_table, build_feature_set, build_merged_table
from airlens.plans.training import publish_snapshot, train_run
from airlens.sources import feed
from airlens.sources.tables import write_table


def daily_refresh(spark: SparkSession, pages: DataFrame, base_history: str, payloads: DataFrame, root: str,
                  params: TrainingParams = TrainingParams(), now: dt.datetime | None = None) -> DataFrame:
    """Run every stage once and report per pollutant what was trained and published.

    root holds the appendable history (root/history), the rebuilt tables
    (root/tables), each run (root/runs/<id>) and the published-run table.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    run_id = now.strftime("%Y%m%dT%H%M%S")
    appended = f"{root}/history"
    history_paths = [base_history, appended]
    feed.ingest_feed_pages(spark, pages, history_paths, appended)

    raw = feed.read_history(spark, history_paths)
    tables = f"{root}/tables"
    daily = build_daily_table(spark, raw, tables)
    kept = spark.read.parquet(f"{tables}/latest_per_day")
    merged = build_merged_table(spark, daily, kept, payloads, tables)

    run_dir = f"{root}/runs/{run_id}"
    fs = build_feature_set(spark, merged, params, run_dir)
    fitted: dict = {}
    train_run(spark, fs, run_dir, now, params, fitted)
    publish_snapshot(spark, fs, run_dir, fitted)
    write_table(spark.createDataFrame([(run_id, run_dir, now)], "run_id string, run_dir string, published_at timestamp"),
                f"{root}/published", mode="append")

    gates = spark.read.parquet(f"{run_dir}/gates")
    latest = spark.read.parquet(f"{run_dir}/snapshot/latest").groupBy("pollutant_id").agg(
        F.count("*").alias("n_snapshot_cities")
    )
    models = Counter(pollutant for pollutant, _ in fitted)
    trained = spark.createDataFrame(list(models.items()), "pollutant_id string, n_models int")
    return (
        pollutant_list(spark, params.pollutants)
        .join(gates.select("pollutant_id", "skip_reason"), "pollutant_id", "left")
        .join(trained, "pollutant_id", "left")
        .join(latest, "pollutant_id", "left")
        .select(
            "pollutant_id", "skip_reason",
            F.coalesce("n_models", F.lit(0)).cast("int").alias("n_models"),
            F.coalesce("n_snapshot_cities", F.lit(0)).cast("long").alias("n_snapshot_cities"),
        )
    )


def published_run(spark: SparkSession, root: str) -> str:
    """The folder of the most recently published run."""
    return spark.read.parquet(f"{root}/published").orderBy(F.col("published_at").desc()).first()["run_dir"]


__all__ = ["daily_refresh", "published_run", "forecast"]
