"""Robust feature scaling: (x - median) / IQR per pollutant and feature.

Statistics come from training rows only. Exact quantiles interpolate linearly
between order statistics. They are found by counting: a first pass counts the
values in fixed ranges, and a second one sorts only the values of the ranges
that hold a wanted rank, so no task holds all values of a feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75)
STATS_KEY = ("pollutant_id", "feature")
SKETCH_ACCURACY = 10_000
# The sign, exponent and first seven binary digits of a double name its range, so a range is under 1 % of its values wide.
RANGE_SHIFT = 45


def wide_values(rows: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return rows.select("pollutant_id", *[F.col(f).cast("double").alias(f) for f in feature_names])


def long_values(rows: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """One row per (pollutant, feature, value) of the given wide rows."""
    return wide_values(rows, feature_names).unpivot(["pollutant_id"], list(feature_names), "feature", "value")


def value_ranges(values: np.ndarray) -> np.ndarray:
    """The number of each double's range. Ranges are numbered in the order of their values, with NaN last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.int64)
    return (bits ^ ((bits >> 63) & np.int64(2**63 - 1))) >> RANGE_SHIFT


def count_values(rows: DataFrame, feature_names: Sequence[str], within: Mapping[tuple[str, str], list[int]] | None = None) -> DataFrame:
    """How many values of each pollutant and feature each range has, without nulls; one pass over the wide rows.

    With within, the ranges of interest per (pollutant, feature), every distinct value in these is counted instead.
    """
    names = list(feature_names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pollutant in batch["pollutant_id"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["pollutant_id"], pollutant))
                for name in names:
                    values = own[name].drop_null().to_numpy(zero_copy_only=False)
                    ranges, value = value_ranges(values), None
                    if within is None:
                        ranges, n = np.unique(ranges, return_counts=True)
                    else:
                        value, n = np.unique(values[np.isin(ranges, within.get((pollutant, name), []))] + 0.0, return_counts=True)
                        ranges = value_ranges(value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pollutant, len(n)), pa.repeat(name, len(n)), pa.array(ranges, pa.int64()),
                         pa.nulls(len(n), pa.float64()) if value is None else pa.array(value), pa.array(n, pa.int64())],
                        ["pollutant_id", "feature", "range", "value", "n"])

    counts = wide_values(rows, names).where("pollutant_id IS NOT NULL").mapInArrow(
        count, "pollutant_id string, feature string, range long, value double, n long")
    return counts.groupBy(*STATS_KEY, "range", "value").agg(F.sum("n").alias("n"))


def exact_quantiles(rows: DataFrame, selected: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """The exact QUANTILES of each selected (pollutant, feature), as an array q; nulls do not count.

    Ranks are counted, so the result is exact however the values spread over the ranges, and ties share a range.
    """
    series = Window.partitionBy(*STATS_KEY)
    listed = F.broadcast(selected.select(*STATS_KEY))
    ranges = count_values(rows, feature_names).join(listed, list(STATS_KEY), "left_semi").select(
        *STATS_KEY, "range", F.col("n").alias("size"),
        (F.sum("n").over(series.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(series).alias("total"),
    )
    at = {q: (F.col("total") - 1) * F.lit(q) for q in QUANTILES}
    ranks = F.array(*[
        F.struct(F.lit(q).alias("quantile"), pos.alias("pos"), rank(pos).alias("rank"))
        for q, pos in at.items() for rank in (F.floor, F.ceil)
    ])
    wanted = ranges.select(*STATS_KEY, "range", "size", "before", F.explode(ranks).alias("r")).select(
        *STATS_KEY, "range", "size", "r.quantile", "r.pos", (F.col("r.rank") - F.col("before")).alias("rank")
    ).where((F.col("rank") >= 0) & (F.col("rank") < F.col("size")))

    # Two ranks per quantile, feature and pollutant.
    places = wanted.collect()
    within: dict[tuple[str, str], list[int]] = {}
    for r in places:
        within.setdefault((r["pollutant_id"], r["feature"]), []).append(r["range"])
    in_range = [*STATS_KEY, "range"]
    placed = count_values(rows, feature_names, within).withColumn(
        "upto", F.sum("n").over(Window.partitionBy(*in_range).orderBy("value")))
    found = placed.join(F.broadcast(rows.sparkSession.createDataFrame(places, wanted.schema)), in_range).where(
        (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
    ends = found.groupBy(*STATS_KEY, "quantile", "pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    between = (F.ceil("pos") - F.col("pos")) * F.col("lo") + (F.col("pos") - F.floor("pos")) * F.col("hi")
    value = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(between)
    return ends.groupBy(*STATS_KEY).agg(
        F.array(*[F.max(F.when(F.col("quantile") == q, value)) for q in QUANTILES]).alias("q"))


def robust_scale(
    train_rows: DataFrame,
    selected: DataFrame,
    feature_names: Sequence[str],
    exact: bool = True,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """q25, median, q75 and IQR of each listed feature over the training rows.

    A zero IQR becomes 1, so constant features (a weekend flag in a short
    window, an unused auxiliary pollutant) pass through centred, not erased.
    """
    if exact:
        stats = exact_quantiles(train_rows, selected, feature_names)
    else:
        listed = F.broadcast(selected.select(*STATS_KEY))
        values = long_values(train_rows, feature_names).join(listed, list(STATS_KEY), "left_semi")
        qs = F.array(*[F.lit(q) for q in QUANTILES])
        stats = values.groupBy(*STATS_KEY).agg(F.percentile_approx("value", qs, accuracy).alias("q"))
    spread = F.col("q")[2] - F.col("q")[0]
    return stats.select(
        "pollutant_id",
        "feature",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
        F.when(spread == 0, F.lit(1.0)).otherwise(spread).alias("iqr"),
    )


def apply_scaling(rows: DataFrame, stats: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Scale each feature of each row with its pollutant's statistics.

    The statistics become one row per pollutant, broadcast to the rows; a
    feature without statistics for that pollutant becomes null. Labels and
    keys are left untouched.
    """
    own = lambda f, stat: F.max(F.when(F.col("feature") == f, F.col(stat))).alias(stat)
    per_pollutant = stats.groupBy("pollutant_id").agg(*[
        F.struct(own(f, "median"), own(f, "iqr")).alias(f"__{f}") for f in feature_names
    ])
    joined = rows.join(F.broadcast(per_pollutant), "pollutant_id", "left")
    scaled = {
        f: (F.col(f).cast("double") - F.col(f"__{f}")["median"]) / F.col(f"__{f}")["iqr"]
        for f in feature_names
    }
    return joined.withColumns(scaled).drop(*[f"__{f}" for f in feature_names])
