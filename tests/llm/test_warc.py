import base64
import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from loadwright.llm.warc import (assemble, capture_digests, find_revisits, parse_records,
                                 read_archives, write_archives)


def expected(pages):
    newest = {}
    for page, html in pages:
        newest[html or ""] = max(newest.get(html or "", page), page)
    for page, html in pages:
        raw, first = (html or "").encode(), newest[html or ""]
        yield (page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
               "response" if page == first else "revisit", None if page == first else first)


def test_pages_of_the_table_come_back(spark, sf001, scratch_dir):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    folder = os.path.join(scratch_dir, "archives")
    write_archives(find_revisits(pages), folder)
    got = [tuple(r) for r in capture_digests(spark, folder).collect()]
    assert sorted(got) == sorted(expected([(r["page_id"], r["html"]) for r in pages.collect()]))


def test_nested_captures_with_odd_payloads(spark, scratch_dir):
    # made-up payloads that imitate record borders
    html = {1: None, 2: "", 3: "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 4: "é😀\n", 5: "é😀\n",
            6: "x" * 6_000_000, 7: "HTTP/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 7 else f"http://a/{i}\r\nx: y", h)
                                   for i, h in html.items()], "page_id long, url string, html string")
    folder = os.path.join(scratch_dir, "archives")
    write_archives(find_revisits(pages), folder)
    rows = assemble(read_archives(spark, folder)).collect()
    got = {int(r["metadata"]["page-id"]): r for r in rows}
    assert {i: r["response"]["payload"].decode() for i, r in got.items()} == {
        i: h or "" for i, h in html.items()}
    assert got[4]["response"]["record_type"] == "revisit" and got[4]["original"] == {"page-id": "5"}
    assert got[4]["request"].startswith("GET http://a/4%0D%0Ax: y HTTP/1.1")
    assert got[7]["target_uri"] is None


def test_missing_and_small_payloads(spark, scratch_dir):
    pages = spark.createDataFrame([(None, None, "a"), (None, None, "a"), (1, None, "b"), (2, None, "b")],
                                  "page_id long, url string, html string")
    assert {r["refers_to"] for r in find_revisits(pages, 2).collect()} == {None}
    folder = os.path.join(scratch_dir, "archives")
    write_archives(find_revisits(pages), folder)
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"])
                  for r in capture_digests(spark, folder).collect()) == [
        (0, "response", None), (0, "response", None), (1, "revisit", 2), (2, "response", None)]
    empty = os.path.join(scratch_dir, "empty")
    write_archives(find_revisits(pages.where("false")), empty)
    assert spark.read.format("binaryFile").load(empty).agg(F.count("*")).first()[0] <= 1


def test_plain_archives_and_broken_records():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [c for _, c in parse_records(io.BytesIO(record * 2))] == [b"abcd"] * 2
    packed = gzip.compress(record) + gzip.compress(record)
    assert len(list(parse_records(gzip.GzipFile(fileobj=io.BytesIO(packed))))) == 2
    for broken in (record[:-6], b"junk\r\n"):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(broken)))
