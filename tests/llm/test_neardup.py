import random
import re
import tracemalloc

import numpy as np

from loadwright.llm.components import components
from loadwright.llm.neardup import (group_documents, keep_one_of_each, near_duplicates,
                                    similar_sets)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(docs):
    """doc_id, size and component by comparing all pairs that share a run."""
    sets = {d: shingle_set(t) for d, t in docs}
    holders, root = {}, {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(sets):
        for other in {o for s in sets[d] for o in holders.get(s, ())}:
            shared = len(sets[d] & sets[other])
            if 100 * shared >= 75 * len(sets[d] | sets[other]):
                a, b = find(d), find(other)
                root[max(a, b)] = min(a, b)
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    return sorted((d, len(sets[d]), find(d), find(d) == d) for d in sets)


def test_table_matches_brute_force(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in near_duplicates(spark, sf001).collect()) == expected(docs)


def varied(rng, words, rate):
    return " ".join(w if rng.random() > rate else f"n{rng.randrange(10**6)}" for w in words)


def test_cloud_of_variants_around_one_text(spark, monkeypatch):
    """Each copy changes other words, so many reach the rest through few texts only."""
    monkeypatch.setattr("loadwright.llm.neardup.BLOCK", 40)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    docs = [(i, varied(rng, base, rng.choice([0, .01, .02, .03, .05, .2]))) for i in range(300)]
    frame = spark.createDataFrame([(*d, 1, "n") for d in docs],
                                  "doc_id long, text string, component long, node string")
    assert sorted(tuple(r) for r in group_documents(frame).collect()) == expected(docs)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  B"), (6, "b a"), (7, "a b c d e"),
            (8, "a b c d e"), (8, "a b c d e"), (9, "x " * 30_000), (10, "x " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in group_documents(docs).collect())
    want = expected(rows)
    assert got == sorted(want + [w for w in want if w[0] == 8])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 9]
    assert group_documents(docs.where("false")).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "q"), (None, "q"), (None, "")],
                                 "doc_id long, text string")
    got = {(r["n_shingles"], r["component_id"], r["kept"]) for r in group_documents(docs).collect()}
    assert got == {(1, 4, False), (1, 4, True), (1, None, True), (0, None, True)}


def test_rows_of_one_id_are_dropped_by_their_texts(spark):
    rows = [(None, "a b c"), (4, "a b c"), (None, "q"), (5, "only here"), (5, "a b c"), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(4, "a b c"), (None, "q"), (5, "only here"), (None, None)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (300, 300)]
    got = {r["node"]: r["component"] for r in
           components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(40)}, 300: 300}


def test_large_groups_are_compared_in_little_memory():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.choice(60, rng.integers(1, 60), replace=False)) for _ in range(1500)]
    ends = np.cumsum([0, *map(len, sets)])
    tracemalloc.start()
    similar = similar_sets(ends, np.concatenate(sets).astype(np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(sets) ** 2
    own = [set(x.tolist()) for x in sets]
    for i in range(0, len(own), 50):
        assert similar[i].tolist() == [100 * len(own[i] & x) >= 75 * len(own[i] | x) for x in own]
