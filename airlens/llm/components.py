"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.tables import write_and_reload


def _star(edges: DataFrame, large: bool, out_dir: str) -> DataFrame:
    """One step over (u, v) edges with u > v.

    Large-star: every node links its larger neighbours to the least of its neighbours and itself.
    Small-star: every node links its smaller neighbours and itself to the least of them.

    The minima are stored before they are joined: Spark splits the rows of a node with very many
    neighbours over several tasks only where neither side of the join is aggregated in the same stage.
    """
    store = lambda df, name: write_and_reload(edges.sparkSession, df, f"{out_dir}/{name}")
    if large:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = store(near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "large_least")
        moved = near.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = store(edges.groupBy("u").agg(F.min("v").alias("m")), "small_least")
        moved = edges.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return store(moved.where("u > v").distinct(), "large" if large else "small")


def connected_components(edges: DataFrame, out_dir: str) -> DataFrame:
    """(node, component) of every node with an edge; component is the least node reachable.

    edges are (a, b) rows of one orderable type, in any direction; repeated edges and loops are
    harmless. Steps alternate until every node points straight at its component's least node. Each
    step is written under out_dir, so a lost executor costs one step. A node with very many
    neighbours is spread by the joins' skew handling, and its minimum is combined before the shuffle.
    """
    spark = edges.sparkSession
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    now = write_and_reload(spark, now, f"{out_dir}/edges")
    size = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    before, step = size(now), 0
    while before[0]:
        step += 1
        folder = f"{out_dir}/step{step}"
        now = _star(_star(now, True, folder), False, folder)
        after = size(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
