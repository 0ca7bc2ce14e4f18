"""Align the tokens that two tokenizers make of the same texts.

Token ends that both tokenizers share cut a text into groups; two tokens are
linked if their byte ranges overlap. Links are counted over the corpus, which
shows how well the vocabularies map onto each other and which texts they cut
differently.

Equal texts meet in one shuffle and are tokenised once; their links count as
often as the text occurs. A text is cut before single spaces between other
characters, where a token of either kind ends, so each distinct cut of a chunk
is tokenised and aligned once too. Every chunk of texts keeps its own list of
id pairs: the corpus-wide counts return to the chunks that hold a pair, and no
task needs the table of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.words import pack_planes, slices, spans, unpack_planes
from loadwright.session import unique_suffix, work_path

#: Texts aligned together take about so many bytes.
CHUNK_BYTES = 6 << 20
#: Texts of about so many units take their links at once.
BLOCK_UNITS = 200_000

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Places of a text's links: the step to the next pair of its chunk, and how often it occurs.
LINKS = np.dtype([("step", "<u4"), ("times", "<u4")])

ALIGNED = ("chunk bigint, digest binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, links binary, pairs array<bigint>, counts array<bigint>")


def read_byte_pairs(path: str) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary's tokens, without special ones."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["id"] for token in model["added_tokens"]}
    # the vocabulary writes each byte as a character: printable ones of Latin-1 as
    # themselves, the others in order from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token)): i
            for token, i in model["model"]["vocab"].items() if i not in special}


class BytePairs:
    """A byte-level vocabulary: ids of texts, and the bytes of each id."""

    def __init__(self, vocabulary: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary,
                                          special_tokens={})
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token

    def encode(self, units: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, units))


class Pieces:
    """A vocabulary of pieces, whose tokenizer puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        names = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("pieces that reach into the next word can't be aligned by words")
        self.tokens = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i)
                       else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, units: list[str]) -> list[list[int]]:
        return self.processor.encode([unit[1:] for unit in units], num_threads=1)


class Ragged:
    """Token ids of many units one after another, with the bytes they stand for."""

    def __init__(self, vocabulary: BytePairs | Pieces, units: pa.Array):
        found = vocabulary.encode(units.to_pylist())
        self.counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter((i for ids in found for i in ids), np.int64, int(self.counts.sum()))
        tokens = pa.array(vocabulary.tokens, pa.binary()).take(pa.array(self.ids))
        self.sizes = pc.binary_length(tokens).to_numpy()
        self.ends = np.cumsum(self.sizes)
        last = np.concatenate([[0], self.ends])[np.cumsum(self.counts)]
        offsets = pa.py_buffer(np.concatenate([[0], last]).astype(np.int32))
        self.joined = pa.Array.from_buffers(pa.binary(), len(found), [None, offsets,
                                                                      tokens.buffers()[2]])

    def keep(self, units: np.ndarray) -> None:
        """Forget the ids of the other units."""
        ids = np.repeat(units, self.counts)
        self.ids, self.ends = self.ids[ids], np.cumsum(self.sizes[ids])
        self.counts = np.where(units, self.counts, 0)


def merge_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different values of two ascending arrays, in order."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return both[np.flatnonzero(np.diff(both, prepend=-1))]


def cut_units(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Texts with a space before them, cut into units that tokenise alone as in the text.

    Returns the number of units before each text, and the units. A unit begins at a
    space that has neither white space nor a control character beside it.
    """
    texts = pc.binary_join_element_wise(" ", texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)
    at = np.flatnonzero(raw == 32)
    at = at[(at > 2) & (at < len(raw) - 1)]
    before, after = raw[at - 1], raw[at + 1]
    # white space beyond ASCII is written with these first bytes
    wide = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
    odd = (before < 33) | (after < 33) | wide[after] | (before > 127) & (wide[raw[at - 2]]
                                                                         | wide[raw[at - 3]])
    edges = merge_ends(at[~odd], ends).astype(np.int32)
    units = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges),
                                                                texts.buffers()[2]])
    return np.searchsorted(edges, ends), units


def write_groups(a: Ragged, b: Ragged, common: np.ndarray, width: int) -> pa.Array:
    """Each token as text with the sign after it, group by group: ``a1,a2|b1;``."""
    names = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(width)], pa.binary())
    upto_a, upto_b = (np.searchsorted(side.ends, common, "right") for side in (a, b))
    group_a, group_b = (np.searchsorted(common, side.ends) for side in (a, b))
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    codes[np.arange(len(a.ids)) + np.concatenate([[0], upto_b])[group_a]] = (
        a.ids + width * (a.ends == common[group_a]))
    codes[np.arange(len(b.ids)) + upto_a[group_b]] = b.ids + 2 * width * (b.ends == common[group_b])
    return names.take(pa.array(codes))


def align_chunk(texts: pa.Array, times: np.ndarray, first: BytePairs, second: Pieces) -> dict:
    """Measures and links of different ``texts``, which occur ``times`` each."""
    ends, units = cut_units(texts)
    coded = units.dictionary_encode()
    units, at = coded.dictionary, coded.indices.to_numpy()
    a, b = Ragged(first, units), Ragged(second, units)
    plain = units.cast(pa.binary())
    same = pc.and_(pc.equal(a.joined, plain), pc.equal(b.joined, plain)).to_numpy(
        zero_copy_only=False)
    a.keep(same), b.keep(same)
    # between two neighbouring ends lie bytes of one token on each side: a link
    links = merge_ends(a.ends, b.ends)
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    borders = np.cumsum(np.where(same, pc.binary_length(plain).to_numpy(), 0))
    before = np.concatenate([[0], np.searchsorted(links, borders, "right")])
    width = len(second.tokens)
    coded = pa.array(a.ids[np.searchsorted(a.ends, links)] * width
                     + b.ids[np.searchsorted(b.ends, links)]).dictionary_encode()
    pairs, pair = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    per_unit = {"n_a": a.counts, "n_b": b.counts, "n_links": np.diff(before),
                "n_groups": np.diff(np.searchsorted(common, borders, "right"), prepend=0)}
    whole = np.diff(np.concatenate([[0], np.cumsum(~same[at])])[ends]) == 0
    out = {name: np.diff(np.concatenate([[0], np.cumsum(n[at])])[ends])
           for name, n in per_unit.items()}

    written = write_groups(a, b, common, max(len(first.tokens), width))
    items = np.concatenate([[0], np.cumsum(a.counts + b.counts)])
    offsets = np.frombuffer(written.buffers()[1], np.int32, len(written) + 1)[items]
    groups = pa.Array.from_buffers(pa.binary(), len(units), [None, pa.py_buffer(offsets),
                                                             written.buffers()[2]])
    # texts take the groups and links of their units, some of the chunk's texts at a time
    digests, held, counts = [], [], np.zeros(len(pairs), np.int64)
    block = np.flatnonzero(np.diff(ends[:-1] // BLOCK_UNITS, prepend=-1, append=-1))
    for start, end in zip(block, [*block[1:], len(texts)]):
        own, edge = at[ends[start]:ends[end]], ends[start:end + 1] - ends[start]
        taken = groups.take(pa.array(own))
        place = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)[edge].tolist()
        raw = memoryview(taken.buffers()[2] or b"")
        digests += [hashlib.sha256(raw[x:y - 1]).hexdigest() for x, y in zip(place, place[1:])]
        row = np.repeat(np.arange(end - start), np.diff(edge))
        row, linked, often = count_links(row, own, whole[start:end], before, pair, len(pairs))
        counts += np.bincount(linked, times[start + row], len(pairs)).astype(np.int64)
        steps = np.empty(len(row), LINKS)
        steps["times"], steps["step"] = often, linked
        same_text = np.flatnonzero(row[1:] == row[:-1]) + 1
        steps["step"][same_text] -= linked[same_text - 1].astype(np.uint32)
        edge = np.searchsorted(row, np.arange(end - start + 1))
        held += [pack_planes(steps[x:y]) for x, y in zip(edge, edge[1:])]
    return out | {"whole": whole, "groups_sha256": digests, "links": held, "pairs": pairs,
                  "counts": counts}


def count_links(row: np.ndarray, unit: np.ndarray, whole: np.ndarray, before: np.ndarray,
                pair: np.ndarray, n_pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different pairs in order, with how often it has them.

    ``unit`` is the unit at each place and ``row`` its text; unit u has the pairs
    from ``before[u]`` on. Texts that are not ``whole`` have none.
    """
    width = len(before)
    unit, often = np.unique((row * width + unit)[whole[row]], return_counts=True)
    row, unit = np.divmod(unit, width)
    n = before[unit + 1] - before[unit]
    key = np.repeat(row, n) * n_pairs + pair[spans(before[unit], n)]
    order = np.argsort(key, kind="stable")
    key, often = key[order], np.repeat(often, n)[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    return *np.divmod(key[new], max(n_pairs, 1)), np.add.reduceat(often, new) if len(new) else new


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches until their texts take about CHUNK_BYTES."""
    held, size = [], 0
    for batch in slices(batches, size=CHUNK_BYTES):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def align_texts(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Align different ``texts`` (digest, text, times) chunk by chunk.

    Returns a row per text that both tokenizers can give back, and per chunk one
    without digest that lists the chunk's pairs with the documents that hold them.
    """
    context = texts.sparkSession.sparkContext
    with open(second, "rb") as model:
        shipped = context.broadcast((read_byte_pairs(first), model.read()))
    schema = pa.schema([("chunk", pa.int64()), ("digest", pa.binary()),
                        *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("links", pa.binary()),
                        ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        chunk = TaskContext.get().partitionId() << 32
        for table in chunks(batches):
            tokenizers = tokenizers or (BytePairs(shipped.value[0]), Pieces(shipped.value[1]))
            found = align_chunk(table["text"].chunk(0), table["times"].to_numpy(), *tokenizers)
            rows = {name: pa.array(found.get(name, table[name].chunk(0) if name == "digest" else None)
                                   if name != "chunk" else np.full(len(table), chunk), kind)
                    for name, kind in zip(schema.names[:8], schema.types)}
            nothing = pa.nulls(len(table), schema.types[-1])
            yield pa.record_batch([*rows.values(), nothing, nothing], schema=schema).filter(
                pa.array(found["whole"]))
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "pairs": found["pairs"],
                                               "counts": found["counts"]}], schema)
            chunk += 1

    return texts.mapInArrow(run, ALIGNED)


def score_chunk(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the counts of each text's links, and count those that are their first id's best."""
    order = np.argsort(pairs["place"].to_numpy())
    count, best = (pairs[name].to_numpy()[order].astype(np.int64) for name in ("count", "best"))
    sums = []
    for packed in texts["links"].to_pylist():
        held = unpack_planes(packed, LINKS)
        at, times = np.cumsum(held["step"], dtype=np.int64), held["times"].astype(np.int64)
        sums.append((int(times @ best[at]), int(times @ count[at])))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    return texts.drop(["chunk", "links"]).append_column(
        "n_best", pa.array(n_best, pa.int64())).append_column(
        "count_sum", pa.array(count_sum, pa.int64()))


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How two tokenizers cut each document, and how common its token links are.

    ``first`` is the path of a byte-level vocabulary, ``second`` that of a piece
    model; both see a space before the text. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair is held by as many documents as any
    pair of its first id), count_sum (documents that hold the pair, summed over the
    links) and groups_sha256 (of the ids written as ``a1,a2|b1;a3|b2``). A NULL or
    empty text, or one that a tokenizer can't give back, has zeros and ''. Every row
    of ``docs`` has its own result, repeated rows and NULL ids included.
    """
    digest = F.unhex(F.sha2("text", 256))
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, f"aligned-{unique_suffix()}")
    texts = (docs.where("text != ''").groupBy("text").agg(F.count("*").alias("times"))
             .select(digest.alias("digest"), "text", "times"))
    align_texts(texts, first, second).write.parquet(folder)
    aligned = spark.read.schema(ALIGNED).parquet(folder)
    listed = aligned.where("digest IS NULL").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "of")).select(
        "chunk", "place", F.col("of.pairs").alias("pair"), F.col("of.counts").alias("n"))
    with open(second, "rb") as model:
        width = len(Pieces(model.read()).tokens)
    # an id has at most as many pairs as the other vocabulary has ids
    same_id = Window.partitionBy(F.expr(f"pair div {width}"))
    counts = (listed.groupBy("pair").agg(F.sum("n").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(same_id)))
    scores = listed.join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count",
                                                "best")
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    scored = (aligned.where("digest IS NOT NULL").drop("pairs", "counts").groupBy("chunk")
              .cogroup(scores.groupBy("of_chunk"))
              .applyInArrow(score_chunk, "digest binary, n_a bigint, n_b bigint, n_groups bigint, "
                            "n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"))
    return (docs.select("doc_id", digest.alias("digest")).join(scored, "digest", "left")
            .select("doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in measures),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents.

    The tokenizers come from the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
