import os
import random
import zlib
from collections import defaultdict

import pytest

from loadwright.llm.packing import (fullest, pack, pack_digests, packed_documents, plan_bins,
                                    tokenize_pieces)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_pieces(texts, capacity=4096):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            raw = b"".join(i.to_bytes(4, "little") for i in part)
            yield doc_id, k, at, len(part), zlib.crc32(raw)


def check_places(rows, capacity=4096):
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_pieces_match_the_tokenizer_on_whole_texts(spark):
    # made-up texts with odd spacing, combining marks and control strings
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, "Don't STOP\x0bnow ÉCOLE é ΟΔΟΣ"),
             (5, "<|endoftext|> a<|startoftext|>b"), (5, "same id, other text"),
             (None, "no id"), (7, "word salad 12345 " * 4000), (8, "x" * 9000),
             (10, "a,b, c., (d), e', f'll. g!\" É. ë, İ, ǅ. Ⅷ, ㋀ e\u0301, \u0301 x.\u0301 9. end."),
             (11, "한국어, 中文. ﬁne; ½, ª. ß! ſ. K. Å, don't, l'eau. it's. 3rd, x_y."), (12, "a,\u00a0b.\u2003c")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, ids int")
    rows = pack_digests(docs, VOCABULARY).collect()
    got = sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
                  for r in rows), key=str)
    assert got == sorted(expected_pieces(texts), key=str)
    check_places(rows)


def test_table_is_packed_nearly_full(spark, sf001):
    rows = packed_documents(spark, sf001).collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = sorted(expected_pieces(texts))
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
                  for r in rows) == want
    total = sum(w[3] for w in want)
    assert check_places(rows) <= -(-total // 4096) + 1


def test_fullest_is_the_best_subset():
    rng = random.Random(5)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        room = rng.randint(0, 90)
        counts = {x: lengths.count(x) for x in lengths}
        totals = {0}
        for x in lengths:
            totals |= {t + x for t in totals if t + x <= room}
        chosen = fullest(counts, room)
        assert sum(x * n for x, n in chosen.items()) == max(totals)
        assert all(n <= counts[x] for x, n in chosen.items())


def test_plan_uses_every_piece_once():
    counts = {100: 7, 60: 11, 41: 3, 40: 9, 1: 2}
    used = defaultdict(int)
    for chosen, alike in plan_bins(counts, 100):
        assert sum(x * n for x, n in chosen.items()) <= 100
        for x, n in chosen.items():
            used[x] += n * alike
    assert used == counts


@pytest.mark.parametrize("rows", [[], [("a", 10)] * 5000])
def test_empty_input_and_one_common_length(spark, rows):
    pieces = spark.createDataFrame(rows, "name string, length long")
    out = pack(pieces, capacity=40).collect()
    assert len(out) == len(rows)
    assert check_places(out, 40) == len(rows) // 4


def test_other_columns_keep_their_names(spark):
    names = ["first", "last", "times", "sequence", "place"]
    pieces = spark.createDataFrame([(*range(5), 10), (*range(5, 10), 30)],
                                   ", ".join(f"{name} int" for name in names) + ", length long")
    rows = pack(pieces, capacity=40).collect()
    assert sorted(tuple(r[name] for name in names) for r in rows) == [(0, 1, 2, 3, 4), (5, 6, 7, 8, 9)]
    assert check_places(rows, 40) == 1


def test_empty_documents_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenize_pieces(docs, VOCABULARY).count() == 0
