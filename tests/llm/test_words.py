import re

import numpy as np
import pyarrow as pa

from loadwright.llm.words import hash_texts, slices, split_words, whole_groups, windows

TEXTS = ["one two", "two", None, "", " \t", "\x0bthree one\r\n", "é\x1cx y two", "two", "a" * 3000]


def test_words_and_hashes_agree_with_a_plain_split():
    array = pa.array(["skipped text", *TEXTS]).slice(1)
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    ends, words = split_words(array)
    assert [words.to_pylist()[a:b] for a, b in zip(ends, ends[1:])] == want
    ends, hashes = hash_texts(array)
    assert np.diff(ends).tolist() == [len(w) for w in want]
    flat = [w for words in want for w in words]
    assert len(hashes) == len(flat)
    assert {(a == b) == (x == y) for a, x in zip(flat, hashes) for b, y in zip(flat, hashes)} == {True}


def test_lower_case_is_ascii_only():
    _, hashes = hash_texts(pa.array(["Ab aB É é"]), lower=True)
    assert hashes[0] == hashes[1] and hashes[2] != hashes[3]


def test_windows_depend_on_order():
    _, hashes = hash_texts(pa.array(["a b c a b b a"]))
    runs = windows(hashes, 2)
    assert runs[0] == runs[3] and len(set(runs.tolist())) == 5
    assert len(windows(hashes[:1], 2)) == 0


def test_slices_keep_all_rows():
    batch = pa.record_batch([pa.array(TEXTS)], ["text"])
    parts = list(slices([batch], size=10))
    assert len(parts) > 2 and [t for p in parts for t in p.column(0).to_pylist()] == TEXTS


def test_groups_stay_whole():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    for size in (1, 2, 3, 4, 11):
        batches = [pa.record_batch([pa.array(keys[i:i + size])], ["k"]) for i in range(0, len(keys), size)]
        parts = [t.column("k").to_pylist() for t in whole_groups(batches, "k")]
        assert sum(parts, []) == keys
        assert all(not set(a) & set(b) for a, b in zip(parts, parts[1:]))
