"""Tokenise documents and pack them into full training sequences.

``tokenize_pieces`` turns each text into token ids, ends it with an end token
and cuts only what is longer than a sequence. ``pack`` then gives every piece a
place. How pieces combine depends on their lengths alone, of which there are at
most ``capacity`` different ones, so the plan is made on that small histogram:
per bin, a bitset records every total that the available lengths can reach, the
fullest one is taken and its lengths leave the histogram (minimum bin slack).
One plan row stands for all bins filled alike; pieces find their bin by their
number within their length, so no piece passes through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.words import slices, split_words, spans
from loadwright.operators.numbering import number_within_groups
from loadwright.session import unique_suffix, work_path

CAPACITY = 4096
END_ID = 1
#: Token ids of so many different words are remembered by each Python worker.
CACHED_WORDS = 600_000
#: Texts whose words are looked up together take about so many bytes.
LOOKUP_BYTES = 8 << 20

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``split_words`` of texts written so that fewer words differ.

    The vocabulary splits letters from punctuation and ignores case, so a space
    before the punctuation that ends a word, and small A-Z, change no id.
    """
    # the one letter whose small form ends in a mark, which joins punctuation, stays as it is
    apart = pc.replace_substring_regex(texts, r"([^\PL\x{130}])([.,;:!?]+)([ \t-\r]|$)", r"\1 \2\3")
    return split_words(pc.ascii_lower(apart))


#: The vocabulary writes each byte as a character: printable ones of Latin-1 as
#: themselves, the others in order from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + at for at, byte in enumerate(
    byte for byte in range(256) if byte not in _PRINTABLE)}


def is_plain(word: str) -> bool:
    """Whether a word has small letters only, each written as one character."""
    return word.isalpha() and (word.isascii() or word == word.lower() and is_normalized("NFC", word))


def as_bytes(word: str) -> str:
    """A word as the vocabulary writes its bytes."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)


class WordTokenizer:
    """Token ids of words; frequent words are tokenised once.

    The vocabulary's rules never join characters across ASCII white space, so
    the ids of a text are those of its words in order. Words of small letters
    go straight to the vocabulary, as the rules before it leave them whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(CACHED_WORDS + 1, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self.model.tokenize
        found = [[token.id for token in tokenize(as_bytes(word))] if is_plain(word) else None
                 for word in words]
        other = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(other, self.tokenizer.encode_batch_fast(
                [words[i] for i in other], add_special_tokens=False)):
            found[i] = encoded.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        return flat, counts

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in order, and how many each word has."""
        coded = words.dictionary_encode()
        names = coded.dictionary.to_pylist()
        rows = np.fromiter((self.rows.get(w, -1) for w in names), np.int64, len(names))
        new = np.flatnonzero(rows < 0)
        flat, counts = self._encode([names[i] for i in new.tolist()])
        known = int(self.ends[len(self.rows)])
        starts, lengths = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        old = rows >= 0
        starts[old] = self.ends[rows[old]]
        lengths[old] = self.ends[rows[old] + 1] - starts[old]
        starts[new] = known + np.cumsum(counts) - counts
        lengths[new] = counts
        pool = np.concatenate([self.ids[:known], flat])
        at = coded.indices.to_numpy()
        out = pool[spans(starts[at], lengths[at])], lengths[at]
        self._remember([names[i] for i in new.tolist()], flat, counts)
        return out

    def _remember(self, words: list[str], flat: np.ndarray, counts: np.ndarray) -> None:
        room = CACHED_WORDS - len(self.rows)
        words, counts = words[:room], counts[:room]
        if not words:
            return
        first, known = len(self.rows), int(self.ends[len(self.rows)])
        ends = known + np.cumsum(counts)
        if ends[-1] > len(self.ids):
            self.ids = np.resize(self.ids, max(2 * len(self.ids), int(ends[-1])))
        self.ids[known:ends[-1]] = flat[:ends[-1] - known]
        self.ends[first + 1:first + 1 + len(words)] = ends
        self.rows.update(zip(words, range(first, first + len(words))))


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer definition; the driver reads it and
    ships it with the tasks. Returns doc_id, piece (from 0), start (ids of the
    document before it), length and ids (little-endian unsigned 32-bit). A NULL
    or empty text is its end token alone. Rows with equal or NULL doc_id are
    pieces of their own documents; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = None
        for batch in slices(batches, size=LOOKUP_BYTES):
            encode = encode or WordTokenizer(shipped.value)
            ends, words = plain_words(batch.column("text"))
            ids, per_word = encode(words)
            bounds = np.concatenate([[0], np.cumsum(per_word)])[ends]
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(),
                                 bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rows.extend((doc, k, at, min(capacity, len(own) - at),
                             own[at:at + capacity].tobytes())
                            for k, at in enumerate(range(0, len(own), capacity)))
            doc_ids, pieces, starts, lengths, blobs = zip(*rows)
            yield pa.record_batch([
                pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(blobs, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with how often each, that fill ``room`` as far as they can.

    Bit t of ``reach`` says whether some choice has the total t. A length with
    many pieces enters in doubling bundles, and the search stops at a full bin.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            bundle = min(bundle, left)
            steps.append((length, bundle, reach))
            reach |= reach << (length * bundle) & mask
            left -= bundle
            bundle *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            total -= length * bundle
            chosen[length] = chosen.get(length, 0) + bundle
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Bins as (how often each length, number of bins alike), largest length first.

    Each step uses one length up to less than one bin needs of it, so there are
    far fewer steps than pieces: at most about capacity * ln(capacity).
    """
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        largest = max(counts)
        counts[largest] -= 1
        chosen = fullest({k: n for k, n in counts.items() if n}, capacity - largest)
        counts[largest] += 1
        chosen[largest] = chosen.get(largest, 0) + 1
        alike = min(counts[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            counts[length] -= n * alike
            if not counts[length]:
                del counts[length]
        yield chosen, alike


def _slots(spark: SparkSession, counts: dict[int, int], capacity: int) -> DataFrame:
    """Where the pieces numbered ``_first`` to ``_last`` of a length go."""
    taken, rows, sequence = dict.fromkeys(counts, 0), [], 0
    for chosen, alike in plan_bins(counts, capacity):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            first = taken[length]
            taken[length] += n * alike
            rows.append((length, first + 1, taken[length], n, sequence, offset))
            offset += length * n
        sequence += alike
    return spark.createDataFrame(rows, "_length bigint, _first bigint, _last bigint, _times bigint, "
                                       "_sequence bigint, _place bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` each.

    Every sequence holds at most ``capacity`` tokens, without gaps from offset
    0; sequence ids count from 0. Lengths must lie between 1 and ``capacity``.
    Other columns are kept. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    # the numbering must meet the same rows again, also after an executor is lost
    folder = work_path(spark, f"pieces-{unique_suffix()}")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    fixed = spark.read.parquet(folder)
    counts = {r["length"]: r["count"] for r in fixed.groupBy("length").count().collect()}
    slots = _slots(spark, counts, capacity)
    # only row numbers and lengths are sorted; the ids move once, to meet their places
    numbered = number_within_groups(fixed.select("_row", "length"), "length", "_row", "_number",
                                    bucket_width=1 << 33)
    nth = F.col("_number") - F.col("_first")
    # the plan is bounded by the capacity, not by the data
    places = (numbered.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                            & F.col("_number").between(F.col("_first"), F.col("_last")))
              .select("_row", (F.col("_sequence") + F.floor(nth / F.col("_times"))).alias("sequence_id"),
                      (F.col("_place") + nth % F.col("_times") * F.col("length")).alias("offset")))
    return fixed.join(places, "_row").select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens.

    Returns doc_id, piece, start, length, ids_crc32 (checksum of the piece's
    ids), sequence_id and offset. The tokenizer comes from ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``docs``, with a checksum in place of the ids."""
    pieces = tokenize_pieces(docs, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def pack_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``docs``; sequences are the ids of their pieces by offset."""
    return pack(tokenize_pieces(docs, tokenizer))
