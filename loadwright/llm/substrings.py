"""Remove long word sequences that an earlier document holds already.

Runs of ``size`` words are the edges of a De Bruijn graph whose nodes are the
runs one word shorter. Tasks deal the edges of their texts to buckets, together
with their places as source coordinates. The bucket follows from the smallest
hash of the shorter runs within an edge, which neighbouring edges mostly share,
so edges that continue each other stay together. A bucket finds the edges that
an earlier document has as well and compacts those that follow each other into
paths. A join brings the paths back to their documents, where they are checked
against the text and grow together into spans of words.

An edge is sent once for each chunk of texts, not once for each copy, so a
passage that a third of all documents share stays small in its bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.words import (hash_texts, mix, pack_planes, slices, spans, unpack_planes,
                                  windows)

SIZE = 13
#: Texts whose edges are dealt out together take about so many bytes.
CHUNK_BYTES = 6 << 20
#: A document without id counts as later than all others.
NO_ID = np.iinfo(np.int64).max

#: Neighbouring edges stay together by runs of so many words within them.
CORE = 5
#: Bytes of an edge's hash that are sent; the bucket tells more of it.
HASH_BYTES = 7

#: ``n`` edges that follow each other in ``doc`` from word ``at``.
PATH = np.dtype([("doc", "<i8"), ("at", "<u4"), ("n", "<u4")])
#: The same with the sum of their hashes, to check them against a text.
FOUND = np.dtype([*PATH.descr, ("check", "<u4")])


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which edges a document with a smaller id has as well."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    new = np.append(True, np.diff(hashes[order]) != 0)
    first = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    later = np.empty(len(hashes), bool)
    later[order] = docs[order] > first[np.cumsum(new) - 1]
    return later


def _paths(docs: np.ndarray, at: np.ndarray, bucket: np.ndarray | None = None
           ) -> tuple[np.ndarray, np.ndarray]:
    """Edges in the order of their texts, compacted; and where each path begins."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)
    if bucket is not None:
        new[1:] |= bucket[1:] != bucket[:-1]
    starts = np.flatnonzero(new)
    paths = np.empty(len(starts), PATH)
    paths["doc"], paths["at"] = docs[starts], at[starts]
    paths["n"] = np.diff(np.append(starts, len(docs)))
    return paths, starts


def _found(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    paths, starts = _paths(docs, at)
    found = np.empty(len(paths), FOUND)
    for name in PATH.names:
        found[name] = paths[name]
    if len(starts):
        found["check"] = np.add.reduceat(hashes & np.uint64(0xFFFFFFFF), starts).astype(np.uint32)
    return found


def _deal(size: int, buckets: int):
    """Cut texts into edges and deal them to ``buckets``."""
    core = min(CORE, size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CHUNK_BYTES):
            ends, words = hash_texts(batch.column("text"))
            counts = np.maximum(np.diff(ends) - size + 1, 0)
            starts = spans(ends[:-1], counts)
            hashes = windows(words, size)[starts] if len(starts) else words[:0]
            docs = np.repeat(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(), counts)
            at = starts - np.repeat(ends[:-1], counts)
            # what an earlier document of this chunk settles only passes through
            later = _later(hashes, docs)
            settled = _found(hashes[later], docs[later], at[later])
            cores = windows(words, core)
            least = cores[starts]
            for step in range(1, size - core + 1):
                np.minimum(least, cores[starts + step], out=least)
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)[~later]
            order = np.argsort(bucket, kind="stable")
            bucket, hashes = bucket[order], hashes[~later][order]
            paths, first = _paths(docs[~later][order], at[~later][order], bucket)
            borders = np.arange(1, buckets)
            sent = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            yield pa.record_batch([
                pa.array(np.arange(buckets, dtype=np.int32)),
                pa.array([x.tobytes() for x in np.split(sent, np.searchsorted(bucket, borders))],
                         pa.binary()),
                pa.array([pack_planes(x) for x in np.split(
                    paths, np.searchsorted(bucket[first], borders))], pa.binary()),
                pa.array([pack_planes(x) for x in np.array_split(settled, buckets)], pa.binary())],
                ["bucket", "hashes", "paths", "settled"])
    return run


def _settle(table: pa.Table) -> pa.Table:
    """Paths of one bucket's edges that an earlier document has as well."""
    raw = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8)
    hashes = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = raw.reshape(-1, HASH_BYTES)
    hashes = hashes.view(np.uint64)[:, 0]
    paths = np.concatenate([unpack_planes(x, PATH) for x in table.column("paths").to_pylist()])
    n = paths["n"].astype(np.int64)
    docs, at = np.repeat(paths["doc"], n), spans(paths["at"].astype(np.int64), n)
    later = _later(hashes, docs)
    found = np.concatenate([_found(hashes[later], docs[later], at[later]),
                            *(unpack_planes(x, FOUND) for x in table.column("settled").to_pylist())])
    return pa.table([pa.array(found[name].astype(np.int64)) for name in FOUND.names],
                    list(FOUND.names))


def _covered(hashes: np.ndarray, paths: pa.Array, size: int) -> np.ndarray:
    """Which words of a text lie in its repeated paths."""
    at, n, check = (paths.field(name).to_numpy() for name in ("at", "n", "check"))
    own = np.cumsum(np.append(np.uint64(0), windows(hashes, size) & np.uint64(0xFFFFFFFF)),
                    dtype=np.uint64)
    inside = at + n < len(own)
    at, n, check = at[inside], n[inside], check[inside]
    right = (own[at + n] - own[at]).astype(np.uint32) == check
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at[right], 1)
    np.add.at(change, (at + n + size - 1)[right], -1)
    return np.cumsum(change)[:-1] > 0


def _cut(size: int):
    """Drop the words of each text that its repeated paths cover."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CHUNK_BYTES):
            n_words, n_removed, starts, lengths, texts = [], [], [], [], []
            ends = hashes = None
            for i, (text, paths) in enumerate(zip(batch.column("text"), batch.column("paths"))):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                if paths.is_valid:
                    if ends is None:
                        ends, hashes = hash_texts(batch.column("text"))
                    gone = _covered(hashes[ends[i]:ends[i + 1]], paths.values, size)
                borders = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                begin, end = borders[::2], borders[1::2]
                kept, at = [], 0
                for a, b in zip(begin.tolist(), end.tolist()):
                    kept += words[at:a]
                    at = b
                texts.append(b" ".join(kept + words[at:]))
                n_words.append(len(words))
                n_removed.append(int((end - begin).sum()))
                starts.append(begin)
                lengths.append(end - begin)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(starts, pa.list_(pa.int64())), pa.array(lengths, pa.list_(pa.int64())),
                pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "starts", "lengths", "text"])
    return run


def remove_repeated(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Cut words out of ``docs`` that lie in a run of ``size`` words seen earlier.

    A run is seen earlier if it also starts in a document with a smaller doc_id;
    it is looked up in the texts as given. Returns doc_id, n_words, n_removed,
    the removed spans as ``starts`` and ``lengths`` in words, and the text of
    the kept words with one space between them. NULL and empty texts have no
    words. Rows that share a doc_id don't remove each other's words; rows
    without doc_id come after all others. Other columns are left out.
    """
    texts = docs.select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (texts.mapInArrow(_deal(size, buckets), "bucket int, hashes binary, paths binary, "
                                                       "settled binary")
                .groupBy("bucket").applyInArrow(_settle, "doc bigint, at bigint, n bigint, check bigint")
                .groupBy("doc").agg(F.collect_list(F.struct("at", "n", "check")).alias("paths")))
    return (texts.join(repeated, F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("doc"), "left")
            .select("doc_id", "text", "paths")
            .mapInArrow(_cut(size), "doc_id bigint, n_words bigint, n_removed bigint, "
                                    "starts array<bigint>, lengths array<bigint>, text string"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of what is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
