"""Exact deduplication over an index of live text digests.

The index is split into buckets by digest. Each bucket keeps its digests (the content) and a cuckoo
filter over them. A digest that the filter does not know is new; a hit is verified against the
content, because the filter may take another digest for it. Cuckoo filters allow deletion, so texts
can be withdrawn. A filter that overflows is rebuilt twice as large from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

SLOTS = 4
MAX_KICKS = 200
ENTRY = "digest binary, keep_id long, group_size long"


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four slots; each key has two buckets to go to."""

    def __init__(self, n_buckets: int = 64, table: bytes | None = None):
        """n_buckets is a power of two; table restores a stored filter."""
        self.table = np.zeros(n_buckets * SLOTS, np.uint16) if table is None else np.frombuffer(table, np.uint16).copy()
        self.mask = len(self.table) // SLOTS - 1

    @classmethod
    def for_keys(cls, keys: list[bytes], at_least: int = 64) -> CuckooFilter:
        """A filter that holds all keys, doubled until they fit."""
        n = max(64, at_least)
        while n * SLOTS * 0.9 < len(keys):
            n *= 2
        while True:
            made = cls(n)
            if all(made.insert(k) for k in keys):
                return made
            n *= 2

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[-2:], "little") or 1
        first = int.from_bytes(key[-10:-2], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, bucket: int, mark: int) -> int:
        """The bucket's first slot that holds mark (0: a free slot), or -1."""
        at = bucket * SLOTS
        for k in range(at, at + SLOTS):
            if self.table[k] == mark:
                return k
        return -1

    def __contains__(self, key: bytes) -> bool:
        mark, a, b = self._places(key)
        return self._slot(a, mark) >= 0 or self._slot(b, mark) >= 0

    def insert(self, key: bytes) -> bool:
        """Add a key; False if the filter overflows, and then it must be rebuilt from the keys."""
        mark, a, b = self._places(key)
        for bucket in (a, b):
            if (k := self._slot(bucket, 0)) >= 0:
                self.table[k] = mark
                return True
        bucket = b
        for kick in range(MAX_KICKS):
            k = bucket * SLOTS + (kick + mark) % SLOTS
            mark, self.table[k] = int(self.table[k]), mark
            bucket = self._other(bucket, mark)
            if (k := self._slot(bucket, 0)) >= 0:
                self.table[k] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Remove one copy of a key that was inserted."""
        mark, a, b = self._places(key)
        k = self._slot(a, mark)
        self.table[k if k >= 0 else self._slot(b, mark)] = 0


class IndexBucket:
    """One bucket of the index: its live digests with the kept row and number of rows, and their filter."""

    def __init__(self, entries: dict[bytes, tuple[int, int]] | None = None, table: bytes | None = None):
        self.entries = dict(entries or {})
        self.filter = CuckooFilter(table=table) if table else CuckooFilter.for_keys(list(self.entries))

    def add(self, digest: bytes, keep_id: int, rows: int) -> None:
        if digest in self.filter:
            if (old := self.entries.get(digest)) is not None:
                self.entries[digest] = min(old[0], keep_id), old[1] + rows
                return
        self.entries[digest] = keep_id, rows
        if not self.filter.insert(digest):
            self.filter = CuckooFilter.for_keys(list(self.entries), 2 * (self.filter.mask + 1))

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and digest in self.entries:
            del self.entries[digest]
            self.filter.delete(digest)


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """An index of live digests in a folder that all executors reach.

    Every change writes a new version of the index and keeps the old one, so a run that stops half way
    leaves the last version whole. A bucket holds about per_bucket digests; `grown` deals the stored
    digests to more buckets when they hold more than twice that.
    """

    def __init__(self, spark: SparkSession, folder: str, per_bucket: int = 50_000, bits: int = 4):
        self.spark, self.folder, self.per_bucket, self.bits = spark, folder, per_bucket, bits
        self.version = 0

    def _path(self, name: str) -> str:
        return f"{self.folder}/v{self.version}/{name}"

    def _bucket(self) -> Column:
        """The first bits of the digest."""
        return F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - self.bits)

    def entries(self) -> DataFrame:
        """(digest, keep_id, group_size) of every live digest."""
        if not self.version:
            return self.spark.createDataFrame([], ENTRY)
        stored = self.spark.read.parquet(self._path("buckets"))
        return stored.where("digest is not null").select("digest", "keep_id", "group_size")

    def _change(self, changes: DataFrame) -> None:
        """Apply (digest, keep_id, group_size) rows to their buckets; group_size 0 removes a digest."""
        old = self.spark.read.parquet(self._path("buckets")) if self.version else None
        moved = old is not None and self.stored_bits != self.bits
        parts = [changes.select(F.lit(1).alias("turn"), "digest", "keep_id", "group_size", F.lit(None).cast("binary").alias("filter"),
                                self._bucket().cast("int").alias("bucket"))]
        if old is not None:
            kept = old.where("digest is not null") if moved else old
            bucket = self._bucket().cast("int") if moved else F.col("bucket")
            parts.append(kept.select(F.lit(0).alias("turn"), "digest", "keep_id", "group_size", "filter", bucket.alias("bucket")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, stored, table, bucket = None, {}, None, None

            def done():
                live = bucket if bucket is not None else IndexBucket(stored, table)
                keys = list(live.entries)
                values = list(live.entries.values())
                n = len(keys)
                return pa.RecordBatch.from_arrays([
                    pa.array([at] * (n + 1), pa.int32()), pa.array([*keys, None], pa.binary()),
                    pa.array([*(v[0] for v in values), None], pa.int64()), pa.array([*(v[1] for v in values), None], pa.int64()),
                    pa.array([None] * n + [live.filter.table.tobytes()], pa.binary()),
                ], names=["bucket", "digest", "keep_id", "group_size", "filter"])

            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("bucket", "turn", "digest", "keep_id", "group_size", "filter"))
                for b, turn, digest, keep_id, size, saved in zip(*columns):
                    if b != at:
                        if at is not None:
                            yield done()
                        at, stored, table, bucket = b, {}, None, None
                    if turn == 0:
                        if digest is None:
                            table = saved
                        else:
                            stored[digest] = keep_id, size
                        continue
                    if bucket is None:
                        bucket = IndexBucket(stored, table)
                    bucket.add(digest, keep_id, size) if size else bucket.remove(digest)
            if at is not None:
                yield done()

        self.version += 1
        self.stored_bits = self.bits
        (rows.repartition(F.col("bucket")).sortWithinPartitions("bucket", "turn")
         .mapInArrow(apply, "bucket int, digest binary, keep_id long, group_size long, filter binary")
         .write.parquet(self._path("buckets")))

    def grown(self, more: int) -> None:
        """Use enough buckets for the live digests and more new ones."""
        live = self.entries().count() + more if self.version else more
        while live > 2 * self.per_bucket << self.bits and self.bits < 30:
            self.bits += 1

    def insert(self, rows: DataFrame) -> None:
        """Add (digest, id) rows. Rows of one digest are combined in 16 shares first, so that a digest
        which a third of all rows carry reaches its bucket as 16 rows."""
        share = F.pmod(F.xxhash64("id"), F.lit(16))
        shares = rows.groupBy("digest", share.alias("share")).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        self.grown(rows.count())
        self._change(shares.select("digest", "keep_id", "group_size"))

    def delete(self, digests: DataFrame) -> None:
        """Forget these digests; unknown ones are ignored."""
        self._change(digests.select("digest").distinct().select("digest", F.lit(0).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size")))


def group_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """(key, digest, keep_id, group_size) of every row; keep_id is the smallest key with an equal text.

    Texts are equal when they are identical after each run of white space becomes one space. Null counts
    as an empty text, and empty texts equal each other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "exact_dedup")
    digests = write_and_reload(spark, docs.select(F.col(key).alias("id"), F.unhex(text_digest(F.col(text))).alias("digest")), f"{folder}/digests")
    index = DigestIndex(spark, f"{folder}/index")
    index.insert(digests)
    return digests.join(index.entries(), "digest").select(F.col("id").alias(key), "digest", "keep_id", "group_size")


def drop_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, unchanged, without those whose text equals that of a row with a smaller key."""
    groups = group_equal_texts(docs, key, text)
    dropped = groups.where(F.col(key) != F.col("keep_id")).select(F.col(key))
    return docs.join(dropped, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def find_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    groups = group_equal_texts(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
