"""Loads that are stopped half-way, and what a table declares about its columns."""

import pytest
from pyspark.sql import functions as F

from loadwright.operators import loads as L
from loadwright.operators import publish as PUB
from loadwright.operators.publish import Workspace
from loadwright.operators.summary import SummarySpec, maintain_summary
from tests.test_publish_failures import Killed

NEW = [(2, 20), (3, 30)]


def upsert(spark, target):
    L.upsert_by_key(spark, spark.createDataFrame(NEW, "k int, v int"), target, ["k"])


def merge(spark, target):
    L.merge_latest(spark, spark.createDataFrame(NEW, "k int, v int"), target, ["k"],
                   [F.col("v").desc()])


def summary(spark, target):
    maintain_summary(spark, SummarySpec(target, ["k"], "SELECT * FROM VALUES (2, 20), (3, 30)"))


@pytest.mark.parametrize("load", [upsert, merge, summary])
@pytest.mark.parametrize("survived", range(4))
def test_a_load_runs_again_after_a_kill(spark, monkeypatch, load, survived):
    target = Workspace(spark).create("t", spark.createDataFrame([(1, 10), (2, 11)], "k int, v int"))
    done = []

    def until_killed(real):
        def step(*args):
            if len(done) >= survived:
                raise Killed
            done.append(args)
            return real(*args)
        return step

    with monkeypatch.context() as patch:
        for name in ("rename_table", "drop_table"):
            patch.setattr(PUB, name, until_killed(getattr(PUB, name)))
        try:
            load(spark, target)
        except Killed:
            pass
    load(spark, target)
    assert sorted(map(tuple, spark.table(target).collect())) == [(1, 10), (2, 20), (3, 30)]


@pytest.mark.parametrize("lost", ["1", "2", "1, 2"])
def test_cut_off_partitions_are_completed(spark, monkeypatch, lost):
    """The kill comes when Spark has emptied partitions but not filled them again."""
    ws = Workspace(spark)
    target = ws.table("t")
    old = [(1, 10, 1), (2, 11, 1), (3, 12, 2), (4, 13, 3)]
    spark.createDataFrame(old, "k int, v int, p int").write.partitionBy("p").saveAsTable(target)

    def killed(session, source, into):
        for part in lost.split(", "):
            session.sql(f"ALTER TABLE {into} DROP PARTITION (p = {part})")
        raise Killed

    def merged(rows):
        L.merge_latest_into_partitions(spark, spark.createDataFrame(rows, "k int, v int, p int"),
                                       target, ["k"], [F.col("v").desc()], "p")

    with monkeypatch.context() as patch:
        patch.setattr(L, "overwrite_partitions", killed)
        with pytest.raises(Killed):
            merged([(2, 20, 1), (5, 50, 2)])
    assert spark.table(target).count() < len(old)
    merged([(4, 40, 3)])
    want = [(1, 10, 1), (2, 20, 1), (3, 12, 2), (4, 40, 3), (5, 50, 2)]
    assert sorted(map(tuple, spark.table(target).collect())) == want
    assert not [t for t in spark.catalog.listTables(ws.name) if "redo" in t.name or "stage" in t.name]


DECLARED = "k INT COMMENT 'the key', v INT DEFAULT 7, at TIMESTAMP_NTZ DEFAULT localtimestamp()"


def declared(spark, table):
    return {f.name: (f.metadata.get("comment"), f.metadata.get("CURRENT_DEFAULT"))
            for f in spark.table(table).schema}


def test_loads_use_and_keep_declared_defaults(spark):
    target = Workspace(spark).create_empty("t", DECLARED)
    before = declared(spark, target)
    L.full_refresh(spark, spark.createDataFrame([(1,)], "other int"), target)
    assert [(r.k, r.v, r.at is None) for r in spark.table(target).collect()] == [(1, 7, False)]
    L.upsert_by_key(spark, spark.createDataFrame([(2,)], "k int"), target, ["k"])
    L.merge_latest(spark, spark.createDataFrame([(3,)], "k int"), target, ["k"], [F.col("v").desc()])
    assert sorted((r.k, r.v) for r in spark.table(target).collect()) == [(1, 7), (2, 7), (3, 7)]
    assert declared(spark, target) == before == {
        "k": ("the key", None), "v": (None, "7"), "at": (None, "localtimestamp()")}


def test_refresh_by_name_fills_any_missing_column(spark):
    ws = Workspace(spark)
    target = ws.table("t")
    spark.sql(f"CREATE TABLE {target} ({DECLARED}, p INT) USING parquet PARTITIONED BY (p)")
    before = declared(spark, target)
    done = L.refresh_by_name(spark, spark.createDataFrame([(5, 1), (6, 2)], "p int, k int"), target)
    rows = spark.table(target).orderBy("k").collect()
    assert done.rows == 2 and [(r.k, r.v, r.p) for r in rows] == [(1, 7, 5), (2, 7, 6)]
    assert len({r["at"] for r in rows}) == 1 and declared(spark, target) == before
    with pytest.raises(Exception):
        L.refresh_by_name(spark, spark.createDataFrame([(5,)], "unknown int"), target)
    assert spark.table(target).count() == 2
    assert [t.name for t in spark.catalog.listTables(ws.name) if not t.isTemporary] == ["t"]
