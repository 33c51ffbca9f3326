"""Passages that occur more than once in a corpus, found with enhanced suffix arrays, and their removal.

Every string of `least` bytes has an anchor: the phrase in it with the least hash. Strings that are equal have equal
anchors, so the stretch of text around an anchor is compared only with the stretches of equal anchors. A task takes
the stretches of many anchors, sorts their suffixes, and scans the common prefixes of neighbours with a stack: each
interval of suffixes that share `least` bytes or more and differ in the byte before them is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from secrets import randbits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices
from airlens.llm.rolling import anchored_stretches, window_hashes
from airlens.llm.storage import locate
from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload


@dataclass(frozen=True)
class RepeatRules:
    """least: bytes that a repeat has at least. group: different stretches of one anchor that a task sorts at once;
    the strings of larger groups are counted by digest instead, which spreads a passage that very many texts share."""

    least: int = 200
    group: int = 20_000

    @property
    def phrase(self) -> int:
        return max(1, self.least // 2)


# ---- maximal repeats of a few pieces of text ---------------------------------------------------

def _common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the next one in order; room is what each has left in its piece."""
    out = np.zeros(max(0, len(order) - 1), np.int64)
    for lo in range(0, len(out), 4096):
        a, b = order[lo:lo + 4096], order[lo + 1:lo + 4097]
        a = a[:len(b)]
        most = np.minimum(room[lo:lo + len(b)], room[lo + 1:lo + 1 + len(b)])
        steps = np.arange(int(most.max()) + 1)
        last = len(text) - 1
        differ = text[np.minimum(a[:, None] + steps, last)] != text[np.minimum(b[:, None] + steps, last)]
        differ |= steps >= most[:, None]
        out[lo:lo + len(b)] = differ.argmax(1)
    return out


def prefix_intervals(shared: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each interval of a suffix array whose suffixes share length >= least bytes and
    follow different bytes.

    shared holds the common prefixes of neighbours, before the byte in front of each suffix, or a value of its own
    where a piece begins. One scan with a stack builds the tree of intervals and passes on to each parent whether
    its children follow different bytes.
    """
    stack: list[list[int]] = []  # [length, first, common byte before, differs]
    for at, length in enumerate([*shared, 0] if before else []):
        first, byte, differs = at, before[at], 0
        while stack and stack[-1][0] > length:
            depth, first, inner, mixed = stack.pop()
            mixed |= differs | (inner != byte)
            if mixed:
                yield depth, first, at
            byte, differs = inner, mixed
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][3] |= differs | (stack[-1][2] != byte)
            else:
                stack.append([length, first, byte, differs])


def maximal_repeats(pieces: list[bytes], least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """(positions, groups): the maximal repeats of at least `least` bytes within and between pieces.

    positions are places in the joined pieces, in suffix order. Each group (length, first, last) says that
    positions[first..last] are all the places of one string of that length. No repeat crosses from piece to piece.
    Only suffixes that share `least` bytes with another one, not all following the same byte, are sorted.
    """
    joined = b"".join(pieces)
    text = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes)
    end_of = np.repeat(ends, sizes)
    hashes = window_hashes(text, least)
    at = np.flatnonzero(end_of[:len(hashes)] - np.arange(len(hashes)) >= least)
    at = at[np.argsort(hashes[at], kind="stable")]
    h = hashes[at]
    edge = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
    before = np.r_[np.int64(-1), text[:-1].astype(np.int64)] if len(text) else np.zeros(0, np.int64)
    starts = (ends - sizes)[sizes > 0]
    before[starts] = -1 - np.arange(len(starts))
    if not len(edge):
        return at, []
    low, high = (f.reduceat(before[at], edge) for f in (np.minimum, np.maximum))
    at = at[np.repeat(low != high, np.diff(np.r_[edge, len(h)]))]
    order = np.array(sorted(at.tolist(), key=lambda p: joined[p:end_of[p]]), np.int64)
    if not len(order):
        return order, []
    shared = _common_prefixes(text, order, end_of[order] - order)
    return order, list(prefix_intervals(shared.tolist(), before[order].tolist(), least))


def covered(pieces: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """Per piece the (start, end) stretches that maximal repeats cover."""
    positions, groups = maximal_repeats(pieces, least)
    reach = np.zeros(len(positions), np.int64)
    for length, first, last in sorted(groups):
        reach[first:last + 1] = length
    change = np.zeros(sum(map(len, pieces)) + 1, np.int64)
    np.add.at(change, positions, 1)
    np.add.at(change, positions + reach, -1)
    inside, out, at = np.cumsum(change) > 0, [], 0
    for piece in pieces:
        out.append(runs_of_true(inside[at:at + len(piece)]))
        at += len(piece)
    return out


def runs_of_true(inside: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs of True."""
    turns = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


# ---- texts kept where every task can read them ----------------------------------------------------

def _file(folder: str, number: int) -> str:
    return f"{folder}/texts/{number:016x}.arrow"


def _store_and_mark(batches: Iterator[pa.RecordBatch], folder: str, rules: RepeatRules) -> Iterator[pa.RecordBatch]:
    """Write a partition's texts to a file of this attempt and emit their stretches, after one row without any."""
    number, writer, row = randbits(62), None, 0
    schema = pa.schema([("phrase", pa.int64()), ("digest", pa.int64()), ("file", pa.int64()), ("row", pa.int32()), ("start", pa.int32()), ("size", pa.int32())])
    for batch in text_slices(batches, "text", 4 << 20):
        batch = batch.set_column(1, "text", batch.column("text").cast(pa.binary()))
        if writer is None:
            files, path = locate(_file(folder, number))
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            sink = files.open_output_stream(path, compression=None)
            writer = pa.ipc.new_file(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            yield pa.RecordBatch.from_pylist([{"file": number, "row": -1}], schema)
        writer.write_batch(batch)
        found = []
        for text in batch.column("text").to_pylist():
            if text and len(text) >= rules.least:
                phrase, start, end = anchored_stretches(np.frombuffer(text, np.uint8), rules.phrase, rules.least)
                digest = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
                # In a text that repeats one letter every place starts a stretch; one per phrase length tells as much.
                same = (phrase[1:] == phrase[:-1]) & (digest[1:] == digest[:-1])
                near = start[1:] // rules.phrase == start[:-1] // rules.phrase
                keep = ~(np.r_[False, same & near] & np.r_[same, False])
                found.append([c[keep] for c in (phrase.view(np.int64), digest.view(np.int64), np.full(len(start), number), np.full(len(start), row), start, end - start)])
            row += 1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)).cast(t) for c, t in zip(zip(*found), schema.types)], schema=schema)
    if writer is not None:
        writer.close()
        sink.close()


def _with_texts(batches: Iterator[pa.RecordBatch], folder: str, every: bool) -> Iterator[tuple[int, bytes, list]]:
    """(key, text, marks) of the stored texts that the rows (file, row, marks) name, rows being sorted.

    With every, also of the texts of these files that no row names, with empty marks.
    """
    def wanted():
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                yield from zip(part.column("file").to_pylist(), part.column("row").to_pylist(), part.column("marks").to_pylist())

    rows = wanted()
    ask = next(rows, None)
    while ask is not None:
        number, at = ask[0], 0
        files, path = locate(_file(folder, number))
        with files.open_input_file(path) as source:
            stored = pa.ipc.open_file(source)
            for n in range(stored.num_record_batches):
                batch = stored.get_batch(n)
                keys, texts = batch.column("id").to_pylist(), batch.column("text")
                for k, key in enumerate(keys):
                    marks = []
                    while ask is not None and ask[0] == number and ask[1] <= at + k:
                        marks = ask[2] if ask[1] == at + k else marks
                        ask = next(rows, None)
                    if marks or every:
                        yield key, texts[k].as_py() or b"", marks
                at += len(keys)
        while ask is not None and ask[0] == number:
            ask = next(rows, None)


def _cut_stretches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("phrase", pa.int64()), ("digest", pa.int64()), ("large", pa.bool_()), ("piece", pa.binary())])
    rows = []
    for _, text, marks in _with_texts(batches, folder, every=False):
        rows += [{"phrase": m["phrase"], "digest": m["digest"], "large": m["large"], "piece": text[m["start"]:m["start"] + m["size"]]} for m in marks]
        if len(rows) > 8192:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


_SPANS = pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))


def _compare_stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The parts of each stretch that repeats cover; rows are sorted by phrase."""
    def judge(rows):
        spans = covered([piece for _, _, piece in rows], least)
        hit = [k for k, found in enumerate(spans) if found]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[k][0] for k in hit], pa.int64()), pa.array([rows[k][1] for k in hit], pa.int64()),
             pa.array([[{"lo": a, "hi": b} for a, b in spans[k]] for k in hit], _SPANS)], names=["phrase", "digest", "spans"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("phrase", "digest", "piece"))):
            if size > 4 << 20 and row[0] != rows[-1][0]:
                yield judge(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield judge(rows)


def _digest_strings(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """(phrase, digest, at, string) of every string of `least` bytes in the stretches of large groups."""
    names = ["phrase", "digest", "at", "string"]
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            pieces = part.column("piece").to_pylist()
            counts = [len(p) - least + 1 for p in pieces]
            of = pa.array(np.repeat(np.arange(len(pieces)), counts))
            at = np.concatenate([np.arange(n, dtype=np.int32) for n in counts]) if counts else np.zeros(0, np.int32)
            strings = np.fromiter((xxhash.xxh3_64_intdigest(p[a:a + least]) for p, n in zip(pieces, counts) for a in range(n)), np.uint64, len(at))
            yield pa.RecordBatch.from_arrays([part.column("phrase").take(of), part.column("digest").take(of), pa.array(at), pa.array(strings.view(np.int64))], names=names)


def _cut_repeats(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    def out():
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "removed", "kept"])

    keys, sizes, removed, kept, held = [], [], [], [], 0
    for key, text, marks in _with_texts(batches, folder, every=True):
        spans: list[list[int]] = []
        for lo, hi in sorted((m["lo"], m["hi"]) for m in marks):
            if spans and lo <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], hi)
            else:
                spans.append([lo, hi])
        cuts = [0, *(x for span in spans for x in span), len(text)]
        keys.append(key)
        sizes.append(len(text))
        removed.append([{"lo": lo, "hi": hi} for lo, hi in spans])
        kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        held += len(text)
        if held > 4 << 20:
            yield out()
            keys, sizes, removed, kept, held = [], [], [], [], 0
    yield out()


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules(), key: str = "doc_id", text: str = "text",
                   folder: str | None = None) -> DataFrame:
    """(key, n_bytes, removed, kept) of every row: its text in UTF-8 without the bytes of repeats.

    A byte goes if a string of `least` bytes covers it that also starts anywhere else, in the same text or another;
    all places of a repeat go, the first included. removed lists the (lo, hi) byte ranges that went, kept holds the
    remaining bytes. Null and empty texts have no bytes, texts shorter than `least` stay whole, and repeated rows
    remove each other's texts. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, folder or new_run_dir(docs.sparkSession, "repeats")
    store = lambda df, name: write_and_reload(spark, df, f"{folder}/{name}")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marks = store(rows.mapInArrow(partial(_store_and_mark, folder=folder, rules=rules),
                                  "phrase long, digest long, file long, row int, start int, size int"), "stretches")
    # Most anchors occur once in the corpus; only the others go on.
    twice = store(marks.groupBy("phrase").agg(F.count("*").alias("n")).where("phrase IS NOT NULL AND n > 1").select("phrase"), "twice")
    shared = store(marks.join(twice, "phrase"), "shared")
    place = F.struct("file", "row", "start", "size")
    different = store(shared.groupBy("phrase", "digest").agg(F.count("*").alias("n"), F.min(place).alias("place")), "different")
    # Stretches that occur twice are repeats as a whole. Where an anchor has different stretches, all are compared.
    groups = store(different.groupBy("phrase").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    asked = different.join(groups, "phrase").groupBy("place.file", "place.row").agg(F.collect_list(F.struct(
        "phrase", "digest", "place.start", "place.size", (F.col("members") > rules.group).alias("large"))).alias("marks"))
    pieces = store(asked.repartition("file").sortWithinPartitions("file", "row").mapInArrow(
        partial(_cut_stretches, folder=folder), "phrase long, digest long, large boolean, piece binary"), "pieces")
    small = pieces.where("NOT large").repartition("phrase").sortWithinPartitions("phrase").mapInArrow(
        partial(_compare_stretches, least=rules.least), "phrase long, digest long, spans array<struct<lo: int, hi: int>>")
    strings = store(pieces.where("large").mapInArrow(
        partial(_digest_strings, least=rules.least), "phrase long, digest long, at int, string long"), "strings")
    again = store(strings.groupBy("phrase", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "again")
    span = F.struct(F.col("at").alias("lo"), (F.col("at") + rules.least).alias("hi"))
    large = strings.join(again, ["phrase", "string"]).groupBy("phrase", "digest").agg(F.collect_list(span).alias("spans"))
    once = different.where("n = 1").select("phrase", "digest")
    whole = different.where("n > 1").select("phrase", "digest", F.array(F.struct(F.lit(0).alias("lo"), F.col("place.size").alias("hi"))).alias("spans"))
    found = store(small.unionByName(large).join(once, ["phrase", "digest"], "left_semi").unionByName(whole), "found")
    moved = F.transform("spans", lambda s: F.struct((s["lo"] + F.col("start")).alias("lo"), (s["hi"] + F.col("start")).alias("hi")))
    cuts = shared.join(found, ["phrase", "digest"]).select("file", "row", moved.alias("spans"))
    cuts = cuts.groupBy("file", "row").agg(F.flatten(F.collect_list("spans")).alias("marks"))
    listed = marks.where("phrase IS NULL").select("file", "row", F.array().cast("array<struct<lo: int, hi: int>>").alias("marks"))
    return cuts.unionByName(listed).repartition("file").sortWithinPartitions("file", "row").mapInArrow(
        partial(_cut_repeats, folder=folder), "id long, n_bytes long, removed array<struct<lo: int, hi: int>>, kept binary"
    ).withColumnRenamed("id", key)


def cut_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that occur elsewhere."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["hi"] - s["lo"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
