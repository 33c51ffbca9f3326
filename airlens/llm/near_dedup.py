"""Near-duplicate detection with MinHash.

Every distinct set of word shingles gets the minima of many universal hash functions. Bands of eight
minima put similar sets into the same bucket; each set is compared with the first of its bucket by a
sketch of its signature, and what remains similar forms candidate clusters. Inside a cluster, the true
similarity of all its sets decides the links, and connected components over the links are the groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices, texts_of
from airlens.llm.components import connected_components
from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SKETCH = 128


@dataclass(frozen=True)
class NearDuplicateRules:
    """words: shingle length. similarity: least Jaccard similarity of a link, in percent. bands, rows: a
    pair at 85 % shares one of 40 bands of 8 minima in all but 3 of a million cases. sketch: least share
    of equal minima (of 128, one byte each) between a set and the first of its bucket. block, sets: about how
    many shingles and how many sets a block of a cluster holds; larger clusters are compared block by block."""

    words: int = 5
    similarity: int = 80
    bands: int = 40
    rows: int = 8
    sketch: float = 0.5
    block: int = 2_000_000
    sets: int = 3_000


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles: its runs of that many words, with A-Z in
    lower case. A shorter text is one shingle; one without words has none."""
    found = _WORD.findall(text.translate(_LOWER))
    if not found:
        return np.zeros(0, np.uint64)
    h = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    n = min(words, len(found))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = (out ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


class MinHasher:
    """Minima of universal hash functions (a x + b) mod 2^64, upper half, with odd a."""

    def __init__(self, n: int):
        draw = np.random.default_rng(20_000 + n)
        self.a = draw.integers(0, 1 << 32, n, np.uint32)[:, None] | np.uint32(1)
        self.b = draw.integers(0, 1 << 32, n, np.uint32)[:, None]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
        low = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(x), 1024):
            np.minimum(low, (x[None, at:at + 1024] * self.a + self.b).min(1), out=low)
        return low


def signatures(docs: DataFrame, rules: NearDuplicateRules, key: str, text: str) -> DataFrame:
    """(id, n_shingles, same, bands, sketch): same is a hash of the whole set, bands one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(rules.bands * rules.rows)
        salt = np.arange(rules.bands, dtype=np.uint64)
        for batch in text_slices(batches, "text", 4 << 20):
            sizes, same, bands, sketch = [], [], [], []
            for t in texts_of(batch, "text"):
                s = shingle_set(t, rules.words)
                sizes.append(len(s))
                mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                same.append(int((mixed ^ (mixed >> np.uint64(27))).sum()) & 0x7FFFFFFFFFFFFFFF)
                low = hasher.minima(s)
                keys = salt
                for row in low.reshape(rules.bands, rules.rows).T.astype(np.uint64):
                    keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
                    keys = keys ^ (keys >> np.uint64(32))
                bands.append(keys.view(np.int64))
                sketch.append((low[:SKETCH] >> np.uint32(8)).astype(np.uint8).tobytes())
            offsets = pa.array(np.arange(len(bands) + 1) * rules.bands, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands))), pa.array(sketch, pa.binary())],
                names=["id", "n_shingles", "same", "bands", "sketch"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sign, "id long, n_shingles long, same long, bands array<long>, sketch binary")



def candidate_pairs(sets: DataFrame, rules: NearDuplicateRules, out_dir: str) -> DataFrame:
    """(a, b): each set with the first of each of its buckets, if their sketches agree enough."""
    spark = sets.sparkSession
    rows = sets.select("id", F.explode("bands").alias("band"))
    first = rows.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z").select("band", "a")
    # Stored, so that the join can split the rows of a bucket that holds much of the input.
    first = write_and_reload(spark, first, f"{out_dir}/first")
    pairs = rows.join(first.hint("merge"), "band").where("a < id").select("a", F.col("id").alias("b")).distinct()
    pairs = write_and_reload(spark, pairs, f"{out_dir}/pairs")
    known = sets.select("id", "sketch")
    both = (pairs.join(known.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(known.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b").select("a", "b", "x", "y"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("x", "y"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= rules.sketch))

    return both.mapInArrow(verify, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A square matrix: whether two sets' Jaccard similarity reaches percent."""
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen[column] > 1  # a shingle of one set adds nothing to any intersection
    order = np.argsort(column[shared], kind="stable")
    column, owner = column[shared][order], owner[shared][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    width = max(256, (16 << 20) // max(1, len(sets)) // 4)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            has = np.zeros((len(sets), min(width, column[hi - 1] - column[lo] + 1)), np.float32)
            has[owner[lo:hi], column[lo:hi] - column[lo]] = 1
            for at in range(0, len(sets), 512):
                common[at:at + 512] += has[at:at + 512] @ has.T
    linked = np.empty(common.shape, bool)
    for k, row in enumerate(common):  # row by row: wider numbers for the whole matrix would take several times its memory
        both = row.astype(np.int64)
        linked[k] = 100 * both >= percent * (sizes[k] + sizes - both)
    return linked


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the matrix connects."""
    free, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if free[root]:
            free[root] = False
            front = [root]
            while front:
                node = front.pop()
                near = np.flatnonzero(linked[node] & free)
                free[near] = False
                edges.extend((node, k) for k in near.tolist())
                front.extend(near.tolist())
    return edges


def count_blocks(clusters: DataFrame, sets: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """(component, n_blocks): so many blocks that neither the shingles of a block nor its sets, whose square
    is the size of a comparison, grow with the cluster."""
    sized = clusters.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    needed = F.greatest(F.ceil(F.sum("n_shingles") / rules.block), F.ceil(F.count("*") / rules.sets))
    return sized.groupBy("component").agg(needed.cast("long").alias("n_blocks"))


def confirmed_links(docs: DataFrame, clusters: DataFrame, rules: NearDuplicateRules, key: str, text: str) -> DataFrame:
    """(a, b) links that connect all sets of a cluster whose true similarity is high enough.

    clusters has id, cluster, n_blocks. A cluster of n blocks is compared as n (n + 1) / 2 pairs of
    blocks, so no task holds more than two blocks and only links leave a task. The clusters grow with the
    input, so they are never broadcast to the texts.
    """
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    placed = clusters.select("id", "cluster", "n_blocks", block.alias("mine"))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(placed.hint("merge"), "id")
    dealt = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "id", "text", "cluster", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            edges = _forest(linked_sets(sets, rules.similarity)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in edges], pa.int64()), pa.array([ids[b] for _, b in edges], pa.int64())], names=["a", "b"])

        for batch in text_slices(batches, "text"):
            for i, t, *group in zip(batch.column("id").to_pylist(), texts_of(batch, "text"), *(batch.column(c).to_pylist() for c in ("cluster", "p", "q"))):
                if group != at:
                    yield links()
                    at, ids, sets = group, [], []
                ids.append(i)
                sets.append(shingle_set(t, rules.words))
        yield links()

    return dealt.repartition("cluster", "p", "q").sortWithinPartitions("cluster", "p", "q", "id").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row; component_id is the least key reachable over links.

    Keys are whole numbers and unique. Equal sets are linked, and only the first row of each set is
    compared further, so copies cost nothing more. Texts that are null, empty or without a word have an
    empty set and are linked with nothing. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    out_dir = new_run_dir(spark, "near_dedup")
    signed = write_and_reload(spark, signatures(docs, rules, key, text), f"{out_dir}/signatures")
    owners = signed.where("n_shingles > 0").groupBy("same", "n_shingles").agg(F.min("id").alias("owner"))
    owners = write_and_reload(spark, owners, f"{out_dir}/owners")
    sets = signed.join(owners.select(F.col("owner").alias("id")), "id", "left_semi")
    sets = write_and_reload(spark, sets, f"{out_dir}/sets")

    clusters = connected_components(candidate_pairs(sets, rules, out_dir), f"{out_dir}/clusters")
    blocks = write_and_reload(spark, count_blocks(clusters, sets, rules), f"{out_dir}/blocks")
    clusters = write_and_reload(spark, clusters.join(blocks.hint("merge"), "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "n_blocks"), f"{out_dir}/placed")
    links = confirmed_links(docs, clusters, rules, key, text)

    groups = connected_components(links, f"{out_dir}/groups")
    named = owners.join(groups.withColumnRenamed("node", "owner"), "owner", "left").select(
        "same", "n_shingles", F.coalesce("component", "owner").alias("component"))
    return signed.select("id", "n_shingles", "same").join(named, ["same", "n_shingles"], "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, unchanged, that have the least key of their group."""
    groups = group_near_duplicates(docs, rules, key, text)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(dropped, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its group of near-duplicates: shingles of three words, similarity 85 % or more."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"), NearDuplicateRules(words=3, similarity=85))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
