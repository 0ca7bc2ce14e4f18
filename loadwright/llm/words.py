"""Words of whole texts as flat numpy arrays, for the operators that hash them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts stay in Arrow memory, so cost and memory
follow the bytes of a batch and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts worked on at once take about so many bytes; a longer text comes alone.
BATCH_BYTES = 4 << 20

#: Texts are hashed in blocks of about so many bytes, which stay in the processor's cache.
HASHED_BYTES = 1 << 19

#: Odd multiplier of the rolling hash over word sequences.
BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each take about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if last or held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets of each text's words, and all words in order. NULL has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return before[ends], words.filter(pa.array(filled))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    powers = np.full((2, size), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = BASE, inverse
    return tuple(np.multiply.accumulate(row) for row in powers)


def hash_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text's words, and a 64-bit hash of each word in order.

    The same in every process. ``lower`` makes A-Z small first. A word's hash is
    a polynomial of its bytes, read off running sums over a block of texts.
    """
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    block = (offsets[:-1].astype(np.int64) - offsets[0]) // HASHED_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    counts, hashes = [np.zeros(1, np.int64)], []
    for start, end in zip(edges, edges[1:]):
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8, int(offsets[end] - offsets[start]),
                            int(offsets[start]))
        borders = offsets[start:end + 1].astype(np.int64) - offsets[start]
        before, found = _hash_block(_LOWER[raw] if lower else raw, borders)
        counts.append(np.diff(before))
        hashes.append(found)
    return np.cumsum(np.concatenate(counts)), np.concatenate(hashes)


def _hash_block(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    # a word begins or ends where white space meets another character, or at a text's border
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joined = borders[1:-1][inside[borders[1:-1]] & inside[borders[1:-1] + 1]]
    begins[joined] = ends[joined] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    powers, inverses = _powers(1 << max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)], out=sums[1:])
    return np.searchsorted(begin, borders), mix((sums[end] - sums[begin]) * inverses[begin])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, across text borders too.

    Entry i covers words i to i + size - 1; callers drop those that cross a
    border.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for step in range(1, size):
        total *= BASE
        total += hashes[step:step + count]
    return mix(total)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``, one after another."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)


def pack_planes(rows: np.ndarray) -> bytes:
    """Bytes of structured ``rows`` by significance, which a shuffle compresses well."""
    kinds = rows.dtype
    return b"".join(np.ascontiguousarray(rows[name]).view(np.uint8)
                    .reshape(len(rows), kinds[name].itemsize).T.tobytes() for name in kinds.names)


def unpack_planes(packed: bytes, kinds: np.dtype) -> np.ndarray:
    """The rows that ``pack_planes`` was given."""
    rows, at = np.empty(len(packed) // kinds.itemsize, kinds), 0
    for name in kinds.names:
        width = kinds[name].itemsize
        planes = np.frombuffer(packed, np.uint8, len(rows) * width, at).reshape(width, -1)
        rows[name] = np.ascontiguousarray(planes.T).view(kinds[name])[:, 0]
        at += len(rows) * width
    return rows
