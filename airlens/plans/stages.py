"""Multi-stage jobs that write their tables to shared storage.

Each stage writes its result as Parquet and continues from the stored copy,
so lineage stays short and a lost executor only recomputes from the last
written table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import TrainingParams
from airlens.operators import city, clean, features, weather
from airlens.session import run_wide_rows_compiled
from airlens.sources.weather import load_weather_payloads
from airlens.sources.tables import files_of, read_marked, write_and_reload, write_marked, write_table


def build_daily_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the raw history into the dense daily table at out_dir/daily.

    Also writes out_dir/rejects: the number of readings whose time text did
    not parse, so a change in the feed's time format is visible.
    """
    parsed = raw.select("ingest_seq", *clean.RECORD_FIELDS,
                        clean.parse_timestamp("last_update").alias("reading_ts"))
    # One pass over the history: day groups (small) are stored, and both the
    # reject count and the kept readings come from the stored copy.
    days = write_and_reload(spark, clean.reading_days(parsed), f"{out_dir}/reading_days")
    rejects = days.where(F.col("date").isNull()).agg(
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_bad_timestamps")
    )
    write_table(rejects, f"{out_dir}/rejects")
    return fill_daily_table(spark, days, out_dir)


def fill_daily_table(spark: SparkSession, days: DataFrame, out_dir: str) -> DataFrame:
    """The dense daily table of stored day groups, at out_dir/daily, beside their kept readings."""
    kept = write_and_reload(spark, clean.latest_of_days(days), f"{out_dir}/latest_per_day")
    grid = clean.build_grid(kept, clean.station_dim(kept))
    daily = clean.fill_station_gaps(clean.attach_observations(grid, kept)).select(*clean.DAILY_COLUMNS)
    return write_marked(spark, daily, f"{out_dir}/daily", partition_by=("pollutant_id",))


# Raise this when the cleaning, feature or model code changes what it returns, so that stored results are made anew.
FEATURE_VERSION = 4


class FeatureSet:
    """Every table of the feature stage, planned (and stored, if out_dir is given) on first use."""

    def __init__(self, spark: SparkSession, merged: DataFrame, params: TrainingParams, out_dir: str | None,
                 reuse: bool = False):
        self.spark, self.merged, self.params, self.out_dir, self.reuse = spark, merged, params, out_dir, reuse

    @cached_property
    def daily(self) -> DataFrame:
        return self._stored("city_daily", lambda: city.city_daily(self.merged))

    @cached_property
    def eligible(self) -> DataFrame:
        return self._stored("eligible", lambda: city.eligible_cities(self.daily, self.params.min_days))

    @cached_property
    def kept(self) -> DataFrame:
        return city.keep_cities(self.daily, self.eligible)

    @cached_property
    def panel(self) -> DataFrame:
        return city.city_panel(self.kept)

    @cached_property
    def index(self) -> DataFrame:
        return city.index_cities(self.eligible)

    @cached_property
    def locations(self) -> DataFrame:
        return city.city_locations(self.kept)

    @cached_property
    def aligned(self) -> DataFrame:
        return city.align_panel(self.panel, self.eligible.select("pollutant_id", "city"))

    @cached_property
    def with_aux(self) -> DataFrame:
        return city.attach_aux(self.aligned, self.merged, self.eligible)

    def _stored(self, name: str, make: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """A table of this stage kept at out_dir; with reuse, a complete earlier copy is read instead of made."""
        if self.out_dir is None:
            return make()
        path = f"{self.out_dir}/{name}"
        stored = read_marked(self.spark, path) if self.reuse else None
        return write_marked(self.spark, make(), path, partition_by) if stored is None else stored

    def _build_features(self) -> DataFrame:
        attrs = self.index.join(self.locations, ["pollutant_id", "city"], "left").select(
            "pollutant_id", "city", "node_id", "lat", "lon"
        )
        return features.build_city_features(self.with_aux, attrs)

    @cached_property
    def features(self) -> DataFrame:
        table = self._stored("features", self._build_features, ("pollutant_id",))
        return table.select(*features.FEATURE_TABLE_COLUMNS)

    @cached_property
    def flags(self) -> DataFrame:
        return self._stored("flags", lambda: features.feature_flags(self.features))

    @cached_property
    def selected(self) -> DataFrame:
        return features.select_features(self.features)

    @cached_property
    def complete(self) -> DataFrame:
        return features.complete_rows(self.features, self.flags)

    @cached_property
    def split(self) -> DataFrame:
        return self._stored("split", lambda: features.time_split(self.complete, self.params))

    @cached_property
    def tagged(self) -> DataFrame:
        return features.with_split(self.complete, self.split)

    @cached_property
    def gates(self) -> DataFrame:
        return self._stored("gate_decisions", lambda: features.training_gates(
            self.spark, self.eligible, self.features, self.tagged, self.params))


def build_feature_set(
    spark: SparkSession, merged: DataFrame, params: TrainingParams = TrainingParams(), out_dir: str | None = None,
    reuse: bool = False,
) -> FeatureSet:
    """Plan the feature stage from the merged table.

    With out_dir, the feature table is written there partitioned by pollutant
    and every later step reads the stored copy. With reuse, a feature table
    already stored at out_dir is read instead of rebuilt; callers then name
    out_dir after the input version (see `input_key`).
    """
    run_wide_rows_compiled(spark)
    return FeatureSet(spark, merged, params, out_dir, reuse)


def input_key(spark: SparkSession, path: str, params: TrainingParams) -> str:
    """An id for 'these input files as they are now, these parameters, this code'.

    A file that is replaced under its old name has another length or time, so
    nothing stored for the old table is taken for the new one.
    """
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files_of(spark, path).agg(F.count("*"), F.sum(file)).first()
    return hashlib.sha1(repr((tuple(state), params, FEATURE_VERSION)).encode()).hexdigest()[:16]


def build_merged_table(spark: SparkSession, daily: DataFrame, kept: DataFrame, payloads: DataFrame,
                       out_dir: str) -> DataFrame:
    """Join filled per-station weather onto the daily table and replace out_dir/merged whole."""
    stations = daily.select("station").distinct()
    filled = weather.fill_weather(stations, kept, load_weather_payloads(payloads))
    merged = weather.merge_daily_weather(daily, filled)
    return write_and_reload(spark, merged, f"{out_dir}/merged", partition_by=("pollutant_id",))
