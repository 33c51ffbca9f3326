"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed WARC records. Pages with equal payloads are stored once: one is a
response, the others are revisits that refer to it. The capture index sorts captures by URL with the host
reversed, in compressed blocks; a sparse directory holds the first key and the place of every block. A
lookup binary-searches the directory, reads the blocks that can hold the key, and then the records by
byte range.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices, texts_of
from airlens.llm.storage import locate, new_file
from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1000
CAPTURE = "surt string, page_id long, uri string, offset long, length long"


def reversed_host_key(url: str | None) -> str:
    """`https://www.a.org/x?y#z` as `org,a,www)/x?y`: captures of a site and of its parts sort together.
    Case, port, scheme and fragment don't count; a URL without a host is its own key."""
    url = url or ""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def page_of(record: str) -> int:
    value = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return value - (1 << 64) if value >> 63 else value


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed record; a revisit (refers_to given) leaves the payload out but keeps its HTTP header."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", DATE)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to))]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return b"".join((head.encode(), block, b"\r\n\r\n"))


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of an uncompressed record."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archive(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write a record for every (page_id, url, html) row and index the captures.

    Of pages with equal payloads of at least `least` bytes, the one with the largest page_id is the
    response. Null html is an empty payload; other columns are ignored. page_id is unique.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digests = write_and_reload(spark, pages.select("page_id", F.octet_length(html).alias("size"), F.sha1(html).alias("digest")), f"{folder}/digests")
    copied = digests.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.where(F.col("size") >= least).join(copied, "digest").where("page_id <> refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in text_slices(batches, "html", 4 << 20):
            if out is None:
                uri = new_file(f"{folder}/warc", ".warc.gz")
                store, path = locate(uri)
                out = store.open_output_stream(path, compression=None)
            rows = {"surt": [], "page_id": batch.column("page_id"), "uri": [uri] * batch.num_rows, "offset": [], "length": []}
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to"))
            for page_id, url, digest, refers_to, text in zip(*columns, texts_of(batch, "html")):
                record = warc_record(page_id, url, text.encode(), base64.b32encode(bytes.fromhex(digest)).decode(), refers_to)
                packer = zlib.compressobj(6, wbits=31)
                packed = packer.compress(record) + packer.flush()
                out.write(packed)
                rows["surt"].append(reversed_host_key(url))
                rows["offset"].append(at)
                rows["length"].append(len(packed))
                at += len(packed)
            yield pa.RecordBatch.from_pydict(rows)
        if out is not None:
            out.close()

    # Revisits grow with the pages, so they are never broadcast.
    told = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest")).join(revisits.hint("merge"), "page_id", "left")
    captures = write_and_reload(spark, told.mapInArrow(write, CAPTURE), f"{folder}/captures")
    index_captures(captures, folder)


def index_captures(captures: DataFrame, folder: str) -> None:
    """Write sorted, compressed blocks of captures, a directory beside each file of blocks, and a table of
    these files with their first keys."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, directory, lines = None, 0, [], []

        def flush() -> int:
            packed = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            out.write(packed)
            directory.append((lines[0][0], at, len(packed)))
            return at + len(packed)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    uri, first = new_file(f"{folder}/index", ".cdx"), row[0]
                    store, path = locate(uri)
                    out = store.open_output_stream(path, compression=None)
                lines.append(row)
                if len(lines) == BLOCK:
                    at, lines = flush(), []
        if out is not None:
            if lines:
                flush()
            out.close()
            with store.open_output_stream(f"{path}.dir", compression=None) as f:
                f.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"first": [first], "uri": [uri]})

    (captures.select("surt", "page_id", "uri", "offset", "length").repartitionByRange("surt", "page_id").sortWithinPartitions("surt", "page_id")
     .mapInArrow(write, "first string, uri string").write.parquet(f"{folder}/parts"))


def find_captures(urls: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """(surt, page_id, uri, offset, length) of every capture of the URLs, each capture once.

    Only the table of index files reaches the driver, one row per file. Each file is searched by a task of its own
    for the keys that it may hold, so the captures of a URL that fills many files are found by many tasks.
    """
    spark = urls.sparkSession
    parts = sorted((r["first"], r["uri"]) for r in spark.read.parquet(f"{folder}/parts").collect())
    firsts = [first for first, _ in parts]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = sorted({reversed_host_key(u) for u in batch.column("url").to_pylist()})
            # A key may begin in the last file that starts before it, and goes on while files start with it.
            pairs = [(key, p) for key in wanted for p in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_pydict({"surt": pa.array([k for k, _ in pairs], pa.string()), "part": pa.array([p for _, p in pairs], pa.int32())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, source, directory, heads, block, lines = None, None, [], [], None, []
        for batch in batches:
            found = []
            for key, p in zip(batch.column("surt").to_pylist(), batch.column("part").to_pylist()):
                if p != part:
                    store, path = locate(parts[p][1])
                    source = store.open_input_file(path)
                    with store.open_input_file(f"{path}.dir") as f:
                        directory = json.loads(f.read())
                    part, heads, block = p, [d[0] for d in directory], None
                for b in range(max(0, bisect_left(heads, key) - 1), bisect_right(heads, key)):
                    if b != block:
                        _, offset, length = directory[b]
                        source.seek(offset)
                        lines = [json.loads(x) for x in zlib.decompress(source.read(length)).split(b"\n")]
                        block = b
                    found.extend(x for x in lines if x[0] == key)
                    if len(found) >= 10_000:
                        yield captures(found)
                        found = []
            yield captures(found)

    def captures(found: list) -> pa.RecordBatch:
        columns = zip(*found) if found else ([],) * 5
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["surt", "page_id", "uri", "offset", "length"])

    wanted = urls.select(F.col(url).alias("url")).mapInArrow(keys, "surt string, part int").distinct()
    return wanted.repartitionById(max(1, len(parts)), "part").sortWithinPartitions("surt").mapInArrow(search, CAPTURE)


def read_captures(captures: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of captures.

    payload_bytes and payload_digest describe the whole payload, for revisits too, whose payload is null.
    Records are read by byte range, in file order within a task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, source = None, None
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                rows = []
                for uri, offset, length in zip(*(batch.slice(lo, 200).column(c).to_pylist() for c in ("uri", "offset", "length"))):
                    if uri != at:
                        store, path = locate(uri)
                        at, source = uri, store.open_input_file(path)
                    source.seek(offset)
                    warc, http, payload = parse_record(zlib.decompress(source.read(length), wbits=31))
                    other = warc.get("WARC-Refers-To")
                    rows.append((page_of(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"], page_of(other) if other else None,
                                 int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None if other else payload))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return captures.repartitionByRange("uri", "offset").sortWithinPartitions("uri", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then look all their URLs up in the capture index and read the records."""
    pages, folder = read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc")
    write_archive(pages, folder)
    records = read_captures(find_captures(pages, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
