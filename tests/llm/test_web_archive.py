"""Web archives: a round trip through files and index."""

import base64
import hashlib

from airlens.llm import warc
from airlens.session import new_run_dir


def test_archive_round_trip(spark):
    """Made-up pages: copies, nulls, an empty page, one URL captured more often than a block holds."""
    rows = [(1, "https://www.Example.org:80/a?b#c", "<p>x</p>"), (2, "https://www.example.org/b", "<p>x</p>"), (3, None, None),
            (4, "not a url", ""), (5, "http://[bad", "<p>ü</p>\r\n\r\n"), (6, "https://example.org/with space", "y" * 100_000)]
    rows += [(n, "https://hot.example.org/", f"page {n}") for n in range(100, 2600)]
    pages = spark.createDataFrame([(*r, "c", "c") for r in rows], "page_id long, url string, html string, digest string, size string").repartition(3)
    folder = new_run_dir(spark, "test")
    warc.write_archive(pages, folder)
    found = {r.page_id: r for r in warc.read_captures(warc.find_captures(pages, folder)).collect()}
    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(page_id, last.get(html or "", 0))
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        keeper = last[html or ""]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == page_id else ("revisit", keeper))
        assert r.payload == (payload if keeper == page_id else None)
    wanted = spark.createDataFrame([("HTTP://www.example.org/a?b",), ("https://nowhere.example/",)], "url string")
    assert [r.page_id for r in warc.find_captures(wanted, folder).collect()] == [1]
    none = new_run_dir(spark, "test")
    warc.write_archive(pages.limit(0), none)
    assert warc.read_captures(warc.find_captures(pages, none)).count() == 0
