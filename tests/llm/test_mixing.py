import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadwright.llm.mixing import draw, mix, mixed_documents, share_out

TEXTS = "doc_id long, text string, source string"


def expected_targets(sizes, weights=(1, 2, 3), top=3):
    """Share by weight, fix those above their limit, share again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    order += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > top * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: top * sizes[s] for s in full}
        left -= sum(top * sizes[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_reach_their_targets(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = mixed_documents(spark, path).collect()
    docs = spark.read.parquet(f"{path}/documents.parquet").collect()
    ascii_space = "\t\n\x0b\f\r"
    size = {d.doc_id: len((d.text or "").translate(dict.fromkeys(map(ord, ascii_space), " "))
                          .replace(" ", "\0 ").split(" ")) for d in docs}
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3 and r.size <= size[r.doc_id]
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.01 * sizes[source] + 1
    again = mixed_documents(spark, path).repartition(3).collect()
    assert Counter(again) == Counter(rows)


def test_shares_with_many_full_sources(spark):
    rng = random.Random(3)
    sizes = {f"s{i:02}": rng.choice([0, 1, 10, 500, 20_000]) for i in range(40)} | {None: 7}
    from loadwright.llm.mixing import weigh_sources
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in share_out(weigh_sources(table)).collect()}
    assert got == pytest.approx(expected_targets(sizes))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_inclusion_follows_the_expected_copies(spark):
    # 400 draws of one source: favoured documents come twice as often, the sum is fixed
    docs = spark.range(400 * 300).select(
        (F.col("id") % 400).cast("string").alias("source"), F.lit(10).cast("long").alias("size"),
        F.when(F.col("id") / 400 < 100, 2.0).otherwise(1.0).alias("favour"),
        ((F.shiftrightunsigned(F.xxhash64("id"), 12) + 0.5) / (1 << 52)).alias("chance"))
    targets = docs.select("source").distinct().withColumn("target", F.lit(1000.0))
    rows = draw(docs, targets).groupBy("source", "favour").agg(F.sum("copies").alias("n")).collect()
    sums, means = defaultdict(int), defaultdict(float)
    for r in rows:
        sums[r.source] += r.n
        means[r.favour] += r.n / 400
    assert set(sums.values()) == {100}
    assert means[2.0] / 100 == pytest.approx(0.5, abs=0.02)
    assert means[1.0] / 200 == pytest.approx(0.25, abs=0.01)


def test_one_long_document_does_not_spoil_the_mix(spark):
    # made-up sources: the long text is over the target of a, and needed by b
    docs = ([(0, "w " * 6000, "a")] + [(i, "w " * 10, "a") for i in range(1, 401)]
            + [(1000, "w " * 6000, "b")] + [(1000 + i, "w " * 10, "b") for i in range(1, 401)])
    rows = mix(spark.createDataFrame(docs, TEXTS), weights=(1, 3)).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    # nearer to 5000 and 15000 than this no choice of whole documents comes
    assert taken == {"a": 4000, "b": 14000}


def test_null_repeated_and_odd_rows(spark):
    docs = [(None, None, None), (None, "a b", None), (1, "", "x"), (2, "c", "x"), (2, "c", "x"),
            (3, "d e f", ""), (4, " \t", "x")]
    table = spark.createDataFrame(docs, TEXTS).selectExpr("*", "1 AS size", "2 AS target",
                                                           "3 AS _rank")
    rows = mix(table).collect()
    assert len(rows) == len(docs)
    assert all(r.copies == 0 for r in rows if not r.size)
    assert sum(r.size for r in rows) == 7
    assert mix(spark.createDataFrame([], TEXTS)).count() == 0
