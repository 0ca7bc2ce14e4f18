"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its runs of five words. Documents with equal sets form
one class, whose signature takes part in several sorted orders, each led by
other parts of the signature. Neighbours in an order share a prefix; where many
do, the region is cut at longer prefixes until it is small enough. Within a
region, documents of similar signatures are joined into clouds. The full sets
of each cloud are then compared exactly, and components follow from the links
that hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.components import components
from loadwright.llm.words import BASE, hash_texts, mix, slices, windows
from loadwright.session import saved

SHINGLE = 5
#: Documents are linked from 100 * shared >= PERCENT * all runs of both.
PERCENT = 75
#: Parts of a signature, sorted orders, and parts that lead each order.
PARTS, ORDERS, LEAD = 96, 16, 4
PART_BITS = 15
#: Neighbours share so many leading parts at least; larger regions are cut deeper.
DEPTH, REGION = 2, 4096
#: Equal parts from which two signatures belong to one cloud: 3.8 standard
#: deviations below what a pair at the threshold has on average.
SIMILAR = 56
#: Documents of a cloud that are compared in one task; larger clouds go in blocks.
BLOCK = 2048
#: Runs and sets that are looked up at once when sets are compared.
COLUMNS, ROWS = 2048, 256

SEEDS = mix(np.arange(1, 2 * PARTS + 1, dtype=np.uint64) * BASE)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text's set, and the hashes of its distinct runs of words.

    A text of fewer than ``size`` words has one run, all of it; one without words has none.
    """
    ends, words = hash_texts(texts, lower=True)
    runs = windows(words, size)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        sets.append(np.unique(runs[a:b - size + 1]) if b - a >= size
                    else windows(words[a:b], b - a) if b > a else words[:0])
    return np.cumsum([0, *map(len, sets)]), np.concatenate([words[:0], *sets])


def signatures(ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """PARTS minimum hashes of each set that has a run."""
    starts = ends[:-1][np.diff(ends) > 0]
    out = np.empty((len(starts), PARTS), np.uint64)
    for part in range(PARTS if len(starts) else 0):
        hashed = (runs ^ SEEDS[part]) * (SEEDS[PARTS + part] | np.uint64(1))
        out[:, part] = np.minimum.reduceat(hashed, starts)
    return mix(out)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, class and signature of each document; the leads of all orders come first."""
    for batch in slices(batches):
        ends, runs = shingles(batch.column("text"))
        sizes = np.diff(ends)
        full = sizes > 0
        parts = signatures(ends, runs)
        classes = np.zeros(len(sizes), np.int64)
        if len(parts):
            classes[full] = mix(np.add.reduceat(mix(runs), ends[:-1][full])).astype(np.int64)
        leads = np.zeros((len(parts), ORDERS), np.int64)
        for step in range(LEAD):
            own = parts[:, (np.arange(ORDERS) * (PARTS // ORDERS) + step) % PARTS]
            leads = leads << PART_BITS | (own & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)
        bodies = iter([a.tobytes() + b.tobytes() for a, b in
                       zip(leads, (parts >> np.uint64(40)).astype(np.uint8))])
        yield pa.record_batch([
            batch.column("doc_id"), batch.column("text_key"), pa.array(sizes.astype(np.int64)),
            pa.array(classes, mask=~full),
            pa.array([next(bodies) if x else None for x in full], pa.binary())],
            ["doc_id", "text_key", "n_shingles", "node", "signature"])


def _orders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and order: order, leading parts, class, signature."""
    for batch in batches:
        if batch.num_rows:
            raw = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            raw = raw.reshape(batch.num_rows, 8 * ORDERS + PARTS)
            leads = np.ascontiguousarray(raw[:, :8 * ORDERS]).view(np.int64)
            body = pa.array([row.tobytes() for row in raw[:, 8 * ORDERS:]], pa.binary())
            for order in range(ORDERS):
                yield pa.record_batch([
                    pa.array(np.full(batch.num_rows, order, np.int32)),
                    pa.array(np.ascontiguousarray(leads[:, order])), batch.column("node"), body],
                    ["order", "lead", "node", "parts"])


def _regions(leads: np.ndarray, start: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Runs of sorted ``leads`` that share ``depth`` parts, cut deeper where they are large."""
    own = leads[start:end] >> (PART_BITS * (LEAD - depth))
    cuts = start + np.flatnonzero(own[1:] != own[:-1]) + 1
    edges = np.concatenate([[start], cuts, [end]])
    several = np.flatnonzero(np.diff(edges) > 1)
    for a, b in zip(edges[several].tolist(), edges[several + 1].tolist()):
        if b - a <= REGION:
            yield a, b
        elif depth < LEAD:
            yield from _regions(leads, a, b, depth + 1)
        else:  # neighbours alike in all leading parts: overlapping stretches
            yield from ((k, min(k + REGION, b)) for k in range(a, b - 1, REGION // 2))


def _clouds(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs that connect all rows of similar parts: a row, and those joined through it."""
    left = np.arange(len(parts))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            row = queue.pop()
            near = (parts[left] == parts[row]).sum(axis=1) >= SIMILAR
            if near.any():
                yield row, left[near]
                queue += left[near].tolist()
                left = left[~near]


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes with similar signatures in the regions of one sorted stretch."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    order, lead, node = (table.column(c).to_numpy() for c in ("order", "lead", "node"))
    parts = np.frombuffer(b"".join(table.column("parts").to_pylist()), np.uint8)
    parts = parts.reshape(len(node), PARTS)
    pairs = [np.empty((0, 2), np.int64)]
    borders = np.concatenate([[0], np.flatnonzero(np.diff(order)) + 1, [len(order)]]).tolist()
    for start, end in zip(borders, borders[1:]):
        for a, b in _regions(lead, start, end, DEPTH):
            for row, near in _clouds(parts[a:b]):
                pairs.append(np.stack([np.full(len(near), node[a + row]), node[a + near]], axis=1))
    found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
    yield pa.record_batch([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])


def similar_sets(ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether each two sets share at least PERCENT of all runs of both.

    Only the table of shared runs is whole; all else is made for some ROWS at a time.
    """
    count, sizes = len(ends) - 1, np.diff(ends)
    known, column = np.unique(runs, return_inverse=True)
    several = np.bincount(column, minlength=len(known)) > 1
    column = np.where(several, np.cumsum(several) - 1, -1)[column]
    row = np.repeat(np.arange(count), sizes)[column >= 0]
    column = column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    shared = np.zeros((count, count), np.float32)
    for first in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((count, min(COLUMNS, int(several.sum()) - first)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        for top in range(0, count, ROWS):
            shared[top:top + ROWS, top:] += has[top:top + ROWS] @ has[top:].T
    similar = np.empty((count, count), bool)
    for top in range(0, count, ROWS):
        both = shared[top:top + ROWS, top:].astype(np.int64)
        found = 100 * both >= PERCENT * (sizes[top:top + ROWS, None] + sizes[top:] - both)
        similar[top:top + ROWS, top:], similar[top:, top:top + ROWS] = found, found.T
    return similar


def _verify(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Links that connect the documents of one block exactly as all links would."""
    ends, runs = shingles(table.column("text").combine_chunks())
    node, linked = table.column("node").to_numpy(), similar_sets(ends, runs)
    left = np.arange(len(node))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            row = queue.pop()
            near = linked[row, left]
            yield from ((int(node[row]), int(other)) for other in node[left[near]])
            queue += left[near].tolist()
            left = left[~near]


def _verify_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``_verify`` to each run of equal ``block``; rows come sorted by it."""
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = np.array(list(_verify(pa.Table.from_batches(parts))), np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())],
                               ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for start, end in zip(edges, edges[1:]):
            if held and end > start and held[-1].column("block")[0].as_py() != block[start]:
                yield links(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield links(held)


def _exact_links(docs: DataFrame, signed: DataFrame, clouds: DataFrame) -> DataFrame:
    """Links within ``clouds``, confirmed on the full sets of one document per class."""
    sizes = clouds.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    chosen = (signed.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("own"))
              .join(clouds, "node").join(sizes, "component")
              .select("node", "component", "blocks", F.col("own.doc_id").alias("id"),
                      F.col("own.text_key").alias("key")))
    # every two blocks of a cloud meet once
    part = F.pmod(F.xxhash64("node"), "blocks")
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id"))
                      & (F.col("text_key") == F.col("key")))
            .dropDuplicates(["node"]).select("component", "node", "text", part.alias("part"), meets)
            .select("node", "text", F.xxhash64("component", F.least("part", "other"),
                                               F.greatest("part", "other")).alias("block"))
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_verify_sorted, "a bigint, b bigint"))


def group_documents(docs: DataFrame) -> DataFrame:
    """Component of near-duplicates of each row of ``docs``.

    Returns doc_id, n_shingles, component_id (the least doc_id in the
    component) and kept (whether the row has that id). Texts without words are
    linked with nothing. Repeated rows fall into one component and share their
    verdict. Rows without doc_id are linked as well, but never give a component
    its id; if no row does, all are kept. Other columns are left out.
    """
    return _grouped(docs).drop("text_key")


def _grouped(docs: DataFrame) -> DataFrame:
    """``group_documents`` with text_key, which tells rows of one doc_id apart."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = saved(texts.mapInArrow(_sign, "doc_id bigint, text_key bigint, n_shingles bigint, "
                                           "node bigint, signature binary"))
    classes = (signed.where("node IS NOT NULL").groupBy("node")
               .agg(F.first("signature").alias("signature")))
    pairs = (classes.mapInArrow(_orders, "order int, lead bigint, node bigint, parts binary")
             .repartitionByRange("order", "lead").sortWithinPartitions("order", "lead")
             .mapInArrow(_neighbours, "a bigint, b bigint"))
    clouds = saved(components(pairs))
    named = components(_exact_links(texts, signed, clouds))
    placed = signed.drop("signature").join(named, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(
        F.min("doc_id").alias("least"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (placed.join(least, "component", "left")
            .select("doc_id", "text_key", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.col("component_id").isNull()
                        | F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``group_documents`` keeps, columns unchanged."""
    dropped = _grouped(docs).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return group_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
