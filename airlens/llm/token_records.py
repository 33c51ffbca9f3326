"""Token ids in length-delimited binary records with checksums.

A record is framed as: length of the data (8 bytes), masked CRC-32 of these 8 bytes (4), the data,
masked CRC-32 of the data (4), all little-endian. The data are the document's key (8 bytes, signed),
the width of an id in bytes (1) and the ids. Beside each file lies an index of (key, offset) pairs of
8 bytes each, for reading records in any order. A table lists the files with their first key and
number of ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.llm.batches import text_slices, texts_of
from airlens.llm.bpe import encoder, read_vocabulary, tokenizer_file
from airlens.llm.storage import locate, new_file
from airlens.session import new_run_dir
from airlens.sources.tables import read_table

HEAD = struct.Struct("<QI")
KEY = struct.Struct("<qB")
INDEX = np.dtype([("key", "<i8"), ("offset", "<i8")])


def masked_crc(data: bytes) -> int:
    """A CRC-32, rotated and shifted so that checksums of data which hold checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: bytes, width: int) -> bytes:
    data = KEY.pack(key, width) + ids
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked_crc(size)), data, struct.pack("<I", masked_crc(data))))


def read_frame(source) -> tuple[int, np.ndarray] | None:
    """The next record's key and ids from an open file; None at its end. Damage raises ValueError."""
    head = source.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = HEAD.unpack(head)[0]
    data, check = source.read(size), source.read(4)
    if len(data) < size or len(check) < 4 or masked_crc(data) != struct.unpack("<I", check)[0]:
        raise ValueError("damaged record data")
    key, width = KEY.unpack_from(data)
    return key, np.frombuffer(data, f"<u{width}", offset=KEY.size)


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize texts and write them to folder in ascending key order; the table of files is returned.

    Every document ends with end_id; a null or empty text is that id alone. Keys are whole numbers, and
    repeated rows are written each. An empty table gives an empty table of files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, index, out, at, first, n = encoder(shared.value), [], None, 0, None, 0
        width = encode.dtype.itemsize
        end = end_id.to_bytes(width, "little")
        for batch in text_slices(batches, "text", 4 << 20):
            if out is None:
                uri = new_file(f"{folder}/data", ".rec")
                files, path = locate(uri)
                out = files.open_output_stream(path, compression=None)
                first = batch.column("key")[0].as_py()
            for k, ids in zip(batch.column("key").to_pylist(), encode.encode(texts_of(batch, "text"))):
                record = frame(k, ids + end, width)
                out.write(record)
                index.append((k, at))
                at += len(record)
                n += len(ids) // width + 1
        if out is not None:
            out.close()
            with files.open_output_stream(f"{path}.idx", compression=None) as f:
                f.write(np.array(index, INDEX).tobytes())
            yield pa.RecordBatch.from_pydict({"uri": [uri], "first_key": [first], "n_records": [len(index)], "n_ids": [n]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(write, "uri string, first_key long, n_records long, n_ids long").write.parquet(f"{folder}/files"))
    return docs.sparkSession.read.parquet(f"{folder}/files")


def _ids_batch(keys: list[int], ids: list[np.ndarray], start: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(start, pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
        names=["key", "start", "ids"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, ids) of every record; start counts the ids of all records before it, ids are unsigned
    32-bit little-endian numbers."""
    files = spark.read.parquet(f"{folder}/files")
    # One row per file, so this single window stays small.
    before = F.sum("n_ids").over(Window.orderBy("first_key", "uri").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("uri", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                store, path = locate(uri)
                keys, starts, ids, held = [], [], [], 0
                with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as f:
                    while (record := read_frame(f)) is not None:
                        keys.append(record[0])
                        ids.append(record[1])
                        starts.append(start)
                        start += len(record[1])
                        held += len(record[1])
                        if held > 1 << 20:
                            yield _ids_batch(keys, ids, starts)
                            keys, starts, ids, held = [], [], [], 0
                yield _ids_batch(keys, ids, starts)

    return listed.repartition(max(1, files.count()), "uri").mapInArrow(read, "key long, start long, ids binary")


def shuffled_records(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """(position, key, ids) of every record in an order drawn by seed, read through the offset indexes.

    position is ascending within and between partitions; the same seed gives the same order.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                store, path = locate(f"{uri}.idx")
                with store.open_input_file(path) as f:
                    found = np.frombuffer(f.read(), INDEX)
                yield pa.RecordBatch.from_pydict({"uri": [uri] * len(found), "offset": found["offset"].copy()})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handles: dict = {}
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, records = batch.slice(lo, 256), []
                for uri, offset in zip(part.column("uri").to_pylist(), part.column("offset").to_pylist()):
                    if uri not in handles:
                        store, path = locate(uri)
                        handles[uri] = store.open_input_file(path)
                    handles[uri].seek(offset)
                    records.append(read_frame(handles[uri]))
                out = _ids_batch([k for k, _ in records], [i for _, i in records], part.column("position").to_pylist())
                yield out.rename_columns(["key", "position", "ids"]).select(["position", "key", "ids"])

    listed = spark.read.parquet(f"{folder}/files").mapInArrow(entries, "uri string, offset long")
    order = listed.withColumn("position", F.xxhash64(F.lit(seed), "uri", "offset"))
    return order.repartitionByRange("position").sortWithinPartitions("position").mapInArrow(fetch, "position long, key long, ids binary")


def write_and_read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as records, read the files back and describe what they hold."""
    folder = new_run_dir(spark, "token_records")
    write_records(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_file()), folder)
    return read_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
