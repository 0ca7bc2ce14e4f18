"""Write web captures to WARC archives and assemble them again from their records.

A capture is a request, a response and a metadata record; the first and the
last name the response they are concurrent to. A page whose payload equals that
of another is written as a revisit, which refers to the response that holds the
payload. Spark's own writer and reader move the files, so archives can lie in
any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of fewer bytes are written again each time.
REVISIT_BYTES = 0
#: Record fields that get a column, with the header each comes from.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type",
          "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to",
          "target_uri": "warc-target-uri", "date": "warc-date",
          "payload_digest": "warc-payload-digest"}


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits are four of base 32."""
    digest = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record_id(kind: str, capture: Column) -> Column:
    groups = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"
    name = F.regexp_replace(F.md5(F.concat(F.lit(f"{kind} "), capture)), groups, "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), name, F.lit(">"))


def _record(kind: Column, content: Column, **headers: Column) -> Column:
    """Text of a record without its closing blank lines; NULL headers are left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                                *lines, length), F.lit(BREAK), content)


def find_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to`` to ``pages``: the largest page_id with an equal payload, if another.

    Payloads of fewer than ``least_bytes`` bytes refer to none.
    """
    keyed = pages.withColumn("_digest", F.sha1(F.coalesce("html", F.lit(""))))
    newest = keyed.groupBy("_digest").agg(F.max("page_id").alias("_newest"))
    long = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    return (keyed.join(newest, "_digest")
            .withColumn("refers_to", F.when(long & (F.col("page_id") != F.col("_newest")),
                                            F.col("_newest")))
            .select(*pages.columns, "refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a capture for each row of ``pages`` (page_id, url, html, refers_to) to ``folder``.

    A NULL html is an empty payload and a NULL url leaves out the target. Rows
    that repeat a page_id are the same capture. Characters that end a header
    line are escaped in URLs.
    """
    capture = F.coalesce(F.col("page_id").cast("string"), F.uuid())
    rows = pages.select("page_id", "url", "html", "refers_to", capture.alias("capture"))
    payload = F.coalesce("html", F.lit(""))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    response = _record_id("response", F.col("capture"))
    common = {"WARC_Target_URI": uri, "WARC_Date": F.lit(date)}
    revisit = F.col("refers_to").isNotNull()
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK)
    records = [
        _record(F.lit("request"), F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")),
                                           F.lit(" HTTP/1.1" + BREAK)),
                WARC_Record_ID=_record_id("request", F.col("capture")),
                WARC_Concurrent_To=response, **common),
        _record(F.when(revisit, "revisit").otherwise("response"),
                F.when(revisit, head).otherwise(F.concat(head, payload)),
                WARC_Record_ID=response, WARC_Payload_Digest=F.concat(
                    F.lit("sha1:"), sha1_base32(payload)),
                WARC_Refers_To=F.when(revisit, _record_id("response", F.col("refers_to")
                                                          .cast("string"))),
                WARC_Profile=F.when(revisit, SAME_PAYLOAD), **common),
        _record(F.lit("metadata"), F.concat_ws("", F.lit("page-id: "), "page_id", F.lit("\r\n")),
                WARC_Record_ID=_record_id("metadata", F.col("capture")),
                WARC_Concurrent_To=response, **common),
    ]
    # the writer ends each row with the blank lines that end a record
    (rows.select(F.concat_ws(BREAK, *records).alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(folder))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of an archive."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        content = archive.read(length)
        if len(content) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, content


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string()) for name in FIELDS]
                       + [("head", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for raw in batch.column("content"):
            stream = io.BytesIO(memoryview(raw.as_buffer()))
            packed = stream.getbuffer()[:2] == b"\x1f\x8b"
            rows, size = [], 0
            for headers, content in parse_records(
                    io.BufferedReader(gzip.GzipFile(fileobj=stream)) if packed else stream):
                http = "http" in headers.get("content-type", "http") and content[:5] == b"HTTP/"
                head, _, payload = content.partition(BREAK.encode()) if http else (content, b"", None)
                rows.append({**{name: headers.get(key) for name, key in FIELDS.items()},
                             "head": head.decode("utf-8", "replace"), "payload": payload})
                size += len(content)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archives in ``folder``, packed by gzip or plain.

    ``head`` is the HTTP head, or the whole content of a record without payload.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read, ", ".join(f"{name} string" for name in FIELDS)
                            + ", head string, payload binary")


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, target_uri, date, response, request, metadata.

    Records meet through the identifier that they are concurrent to, and a
    revisit takes its content from the response that it refers to. ``response``
    holds record_type, refers_to and every column of ``records`` that is not
    an identifier, so that callers choose what moves (the payload, or only its
    size). A missing record is NULL; a repeated one counts once.
    """
    kept = [c for c in records.columns if c not in {*FIELDS, "head"}]
    kind = F.col("record_type")
    captures = (records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
                .groupBy("capture_id").agg(
        F.first(F.when(kind.isin("response", "revisit"), F.struct(
            "record_type", "refers_to", "target_uri", "date", "head", *kept)), True).alias("own"),
        F.first(F.when(kind == "request", F.col("head")), True).alias("request"),
        F.first(F.when(kind == "metadata", F.str_to_map(
            F.replace(F.rtrim("head", F.lit("\r\n")), F.lit("\r\n"), F.lit("\n")), F.lit("\n"),
            F.lit(": "))),
            True).alias("metadata")))
    held = captures.where("own.record_type = 'response'").select(
        F.col("capture_id").alias("_id"), F.struct("metadata", *(f"own.{c}" for c in kept)).alias("_held"))
    revisit = F.col("own.record_type") == "revisit"
    response = F.struct("own.record_type", F.col("own.refers_to"), "own.head", *(
        F.when(revisit, F.col("_held")[c]).otherwise(F.col("own")[c]).alias(c) for c in kept))
    return (captures.join(held, F.when(revisit, F.col("own.refers_to")) == F.col("_id"), "left")
            .select("capture_id", "own.target_uri", "own.date", response.alias("response"), "request",
                    "metadata", F.when(revisit, F.col("_held.metadata")).alias("original")))


def capture_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and kind of the payload of every page archived in ``folder``."""
    records = read_archives(spark, folder)
    # only sizes and digests move; payloads stay where they are read
    measured = records.withColumn("bytes", F.octet_length("payload").cast("long")).withColumn(
        "sha1", sha1_base32(F.col("payload"))).drop("payload")
    page = F.lit("page-id")
    return assemble(measured).select(
        F.col("metadata")[page].try_cast("long").alias("page_id"),
        F.col("response.bytes").alias("payload_bytes"), F.col("response.sha1").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("original")[page].try_cast("long").alias("refers_to"))
