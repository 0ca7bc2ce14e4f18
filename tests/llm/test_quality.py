import re
from collections import Counter

from loadwright.llm.quality import (BASE_RULES, MORE_RULES, document_quality, filter_documents,
                                    measure_documents, order_rules)

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    """Plain reading of the measures."""
    words = re.findall(WORD, text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_reading(spark, sf001):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet")
             .select("doc_id", "text").collect()}
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measured(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_odd_texts(spark):
    # made-up texts: missing, blank, repeated and one very long line
    texts = [None, "", " \n\t", "a b c a b c", "a a a a a", "x\x0by\x0cz\r\nx\x0by", "é 😀 é",
             "one two three four\n" * 3000, "w" * 200_000, "same\nsame\n same"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 7)],
                                 "doc_id long, text string, n_words int")
    got = {r["doc_id"]: tuple(r)[1:6] for r in measure_documents(docs).collect()}
    assert got == {**{i: measured(t) for i, t in enumerate(texts)}, None: measured("a b")}


def test_poor_texts_are_rejected_and_clean_ones_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = measure_documents(docs).join(labels, "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    poor = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(poor) <= 0.2 * len(poor)


def test_filter_keeps_columns_and_does_not_depend_on_rule_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = filter_documents(docs)
    assert kept.columns == docs.columns
    want = {r["doc_id"] for r in measure_documents(docs).where("kept").collect()}
    assert {r["doc_id"] for r in kept.collect()} == want
    assert {r["doc_id"] for r in filter_documents(docs, MORE_RULES[::-1] + BASE_RULES)
            .collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert filter_documents(docs).count() == measure_documents(docs).count() == 0
    assert set(order_rules(docs, MORE_RULES)) == set(MORE_RULES)
