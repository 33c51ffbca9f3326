"""Gap filling along keyed daily series.

Every operator takes the series key, the order column and the value columns,
so it works on any long table of daily series. Offsets count rows, not days:
callers run them on dense tables (one row per series and day). Each series is
one window partition, bounded by the length of the date range, never by the
number of raw readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by key over all of the session's shuffle partitions.

    Daily series compress so well that Spark would merge these partitions by their shuffled size, and a task would
    then sort many times what it read.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def attach_by_date(cells: DataFrame, rows: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Cells with the columns of the row of the same key and date, null where there is none; such rows are unique.

    A left join, written as a union: where cells and rows are already dealt out by (some of) the keys, nothing is
    shuffled again, and windows over the same keys and dates reuse the order.
    """
    found, at = "__row", F.struct("date", *cols)
    upto = _window(keys, ["date", F.col(found).isNull()]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = cells.unionByName(rows.select(*keys, "date", at.alias(found)), allowMissingColumns=True)
    last = F.last(found, ignorenulls=True).over(upto)
    placed = both.withColumn("__last", last).where(F.col(found).isNull())
    own = F.col("__last.date") == F.col("date")
    return placed.select(*cells.columns, *[F.when(own, F.col("__last")[c]).alias(c) for c in cols])


def fill_neighbour_mean(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str | Column] = ("date",)
) -> DataFrame:
    """A null becomes the mean of the previous and next row when both are present.

    Only one-row gaps are filled; neighbours are the input values, so longer
    gaps and series ends stay null. Each column is filled on its own.
    """
    w = _window(keys, order)
    return df.withColumns(
        {c: F.coalesce(F.col(c), (F.lag(c).over(w) + F.lead(c).over(w)) / 2) for c in cols}
    )


def fill_forward_backward(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str = "date"
) -> DataFrame:
    """Carry the last value forward, then the first value backward, without limit.

    Only the rows before a series' first value are left for the backward pass,
    and all of them take that value, so one sort of the series serves both. An
    all-null series stays null.
    """
    series = _window(keys, [order])
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(whole)) for c in cols}
    )


def interpolate_linear(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str] = ("date",)
) -> DataFrame:
    """Linear interpolation in row position; edges take the nearest value.

    With i the row position and (a, v_a), (b, v_b) the nearest non-null rows
    before and after, a gap becomes v_a + (v_b - v_a) * (i - a) / (b - a).
    Values are treated as plain numbers (wind direction included). Both
    neighbours are found in one ascending pass, so each series is sorted once.
    """
    pos = "__pos"
    series = _window(keys, order)
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = lambda names: ", ".join(f"`{n}`" for n in names)
    over = f"OVER (PARTITION BY {listed(keys)} ORDER BY {listed(order)})"
    points = {f"__{c}": F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("i"), F.col(c).alias("v"))) for c in cols}
    filled = {}
    for c in cols:
        prev = F.last(f"__{c}", ignorenulls=True).over(upto)
        nxt = F.expr(f"lead(`__{c}`) IGNORE NULLS {over}")
        ramp = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos) - prev["i"]) / (nxt["i"] - prev["i"])
        filled[c] = F.coalesce(F.col(c), ramp, prev["v"], nxt["v"])
    return df.withColumn(pos, F.row_number().over(series)).withColumns(points).withColumns(filled).drop(pos, *points)
