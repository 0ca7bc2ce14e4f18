import re

from loadwright.llm.decontamination import (MASKS, SPAN, find_passages, leaked_passages,
                                           remove_contaminated)


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def best_overlap(text, item):
    """Largest share of the item's words that stand in the text in place."""
    text, item = words(text), words(item)
    if not item:
        return 0
    return max((sum(0 <= at + k < len(text) and text[at + k] == w for k, w in enumerate(item))
                for at in range(-len(item), len(text) + 1)), default=0) / len(item)


def test_leaks_of_the_table_match_brute_force(spark, sf0001):
    docs = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/documents.parquet")
            .select("doc_id", "text").collect()}
    items = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    vocabulary = {d: set(words(t)) for d, t in docs.items()}
    want = {(d, i) for d in docs for i in items
            if len(set(words(items[i])) & vocabulary[d]) >= 0.5 * len(set(words(items[i])))
            and best_overlap(docs[d], items[i]) >= 0.6}
    got = {(r["doc_id"], r["item_id"]) for r in leaked_passages(spark, sf0001).collect()}
    assert got == want and want


def test_changed_words_and_odd_texts(spark):
    # made-up passages
    passage = "what is the name of the river that runs through the old town of many bridges".split()
    changed = [w if k % 5 else "other" for k, w in enumerate(passage)]
    rows = [(1, "intro " * 40 + " ".join(passage) + ", end"), (2, " ".join(changed)),
            (3, " ".join(passage[:6]) + " something else entirely follows here"), (4, None),
            (5, ""), (None, "x " + "\n".join(passage).upper()), (7, "yes, no maybe"), (7, "a b c"),
            (8, " ".join(reversed(passage))), (9, "w " * 50_000 + " ".join(passage))]
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows],
                                 "doc_id long, text string, item string, start int")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "No, maybe!"), (3, None), (4, "--")],
                                  "item_id long, text string")
    found = find_passages(docs, items)
    got = {(r["doc_id"], p["item_id"]) for r in found.collect() for p in r["passages"]}
    assert got == {(1, 1), (2, 1), (None, 1), (7, 2), (9, 1)}
    clean = remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted(
        t or "" for d, t in rows if d in (3, 4, 5, 8) or t == "a b c")


def test_shuffled_benchmark_gives_the_same(spark, sf0001, monkeypatch):
    want = leaked_passages(spark, sf0001).collect()
    monkeypatch.setattr("loadwright.llm.decontamination.BROADCAST_HASHES", 0)
    assert sorted(leaked_passages(spark, sf0001).collect()) == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(docs, items).count() == 1
    assert remove_contaminated(docs.where("false"), items).count() == 0


def test_parts_and_missing_words(spark):
    """Items are found without a word or line in the middle, and by a long part alone."""
    # made-up passages
    item = [f"w{i}" for i in range(50)]
    texts = {1: item[:24] + item[25:], 2: item[:18] + item[30:], 3: item[:14], 4: item[:6] + ["x"] + item[7:13],
             5: item[:9], 6: item[:9] + ["x"] * 500 + item[20:29], 7: item[:10] + item[14:24] + item[28:38] + item[42:]}
    docs = spark.createDataFrame([(d, " ".join(["a", "b", *t, "c"])) for d, t in texts.items()],
                                 "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect() if r["passages"]} == {1, 2, 3, 4, 7}


def fewest_changes(length):
    """The least number of changed words that leaves no masked window of an item whole."""
    least = {(): 0}
    for _ in range(length):
        longer = {}
        for last, changes in least.items():
            for changed in (0, 1):
                window = (*last, changed)
                if len(window) < SPAN or all(any(window[k] for k in mask) for mask in MASKS):
                    key = window[-(SPAN - 1):]
                    longer[key] = min(longer.get(key, length), changes + changed)
        least = longer
    return min(least.values())


def test_stated_share_is_always_found():
    for length in range(SPAN, 120):
        share = 1 if length == SPAN else .92 if length < 20 else .82
        assert length - fewest_changes(length) < share * length


def test_single_words_repeated_items_and_taken_column_names(spark):
    # made-up texts; the last two items share an id
    docs = spark.createDataFrame(
        [(1, "Yes!", 5), (2, "yes, that is what it was", 6), (3, "we saw red fish swim past", 7), (4, "blue birds fly far", 8)],
        "doc_id long, text string, passages int")
    items = spark.createDataFrame([(1, "yes"), (2, "red fish swim"), (2, "blue birds fly")],
                                  "item_id long, text string")
    found = {r["doc_id"]: [p["item_id"] for p in r["passages"]] for r in find_passages(docs, items).collect()}
    assert found == {1: [1], 2: [], 3: [2], 4: [2]}
    clean = remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [(2, "yes, that is what it was", 6)]
