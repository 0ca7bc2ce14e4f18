import os
import time
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import shuffled_bytes


def test_stages_keep_columns_and_only_drop(spark, sf001):
    documents = docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in
              spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    left = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == documents.columns
        now = {r["doc_id"] for r in docs.collect()}
        assert now <= left and len(now) > 0.5 * len(left), name
        left = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r["doc_id"] for r in packed.collect()} == left
    assert sum(labels.get(d) == 0 for d in left) < 0.2 * sum(q == 0 for q in labels.values())


def test_sequences_hold_the_ids_of_whole_documents(spark, sf0001):
    """Put every document together again from the packed sequences."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, places = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, sf0001).collect():
        sequences[r.sequence_id].append((r.offset, bytes(r.ids)))
        places[r.doc_id].append((r.start, r.sequence_id, r.offset, r.length))
    joined = {key: np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4")
              for key, parts in sequences.items()}
    assert max(map(len, joined.values())) <= 4096 and len(places) > 50
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) == set(places)
    for doc_id, parts in places.items():
        found = [i for _, key, at, n in sorted(parts) for i in joined[key][at:at + n].tolist()]
        assert found == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]


def test_finished_stages_are_removed(spark, sf0001, monkeypatch):
    removed = []
    real = corpus_pipeline.remove_folder
    monkeypatch.setattr(corpus_pipeline, "remove_folder",
                        lambda spark, path: (removed.append(path), real(spark, path)))
    monkeypatch.setattr(corpus_pipeline, "STAGES",
                        [(name, lambda spark, docs, sf_dir: docs) for name in "abc"])
    left = corpus_pipeline.run(spark, sf0001)
    folder = left.inputFiles()[0].removeprefix("file:").removeprefix("//").rsplit("/", 2)[0]
    assert [path[-1] for path in removed] == ["a", "b"]
    assert os.listdir(folder) == ["c"] and left.count() > 0


def test_finished_stages_leave_no_shuffled_texts(spark, sf0001, monkeypatch):
    def shuffled(spark, docs, sf_dir):
        return docs.repartition(4, "doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", shuffled), ("two", shuffled)])
    before = shuffled_bytes(spark)
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    for _ in range(50):  # files are removed in the background
        if shuffled_bytes(spark) - before < 20_000:
            break
        time.sleep(0.1)
    assert shuffled_bytes(spark) - before < 20_000
