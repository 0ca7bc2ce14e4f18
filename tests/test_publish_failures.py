"""Failures during a publish leave the target as it was and no stage behind."""

import pytest

from loadwright.operators import publish as PUB
from loadwright.operators.publish import Workspace


def _tables(spark, ws):
    return sorted(t.name for t in spark.catalog.listTables(ws.name) if not t.isTemporary)


def test_failed_swap_restores_the_target(spark, monkeypatch):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([(1,), (2,)], "x int"))
    real = PUB.rename_table
    calls = []

    def flaky(session, source, dest):
        calls.append((source, dest))
        if len(calls) == 2:  # the stage-to-target rename
            raise RuntimeError("rename failed")
        real(session, source, dest)

    monkeypatch.setattr(PUB, "rename_table", flaky)
    with pytest.raises(RuntimeError):
        PUB.publish(spark, spark.createDataFrame([(9,)], "x int"), target)
    monkeypatch.setattr(PUB, "rename_table", real)
    assert sorted(r.x for r in spark.table(target).collect()) == [1, 2]
    assert _tables(spark, ws) == ["t"]
    PUB.publish(spark, spark.createDataFrame([(9,)], "x int"), target)
    assert [r.x for r in spark.table(target).collect()] == [9]


def test_failed_write_leaves_target_and_no_stage(spark):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([("not a number",)], "x string").selectExpr("cast(x as int) as x")
    with pytest.raises(Exception):
        PUB.publish(spark, bad, target)
    assert [r.x for r in spark.table(target).collect()] == [1]
    assert _tables(spark, ws) == ["t"]


def test_catalog_names_are_safe_and_distinct():
    a, b = PUB.catalog_name("sheet_übersicht_1"), PUB.catalog_name("sheet_ubersicht_1")
    assert a != b and all(c.isalnum() or c == "_" for c in a)
    assert PUB.catalog_name("plain_name_2") == "plain_name_2"


class Killed(BaseException):
    """Stands for the end of the process: nothing after it runs."""


@pytest.mark.parametrize("survived", range(4))
def test_a_killed_publish_loses_nothing(spark, monkeypatch, survived):
    """Stop after so many catalog changes; a later run finds the old or new rows."""
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([(1,), (2,)], "x int"))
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
            PUB.publish(spark, spark.createDataFrame([(9,)], "x int"), target)
        except Killed:
            pass
    assert PUB.table_exists(spark, target)
    assert sorted(r.x for r in spark.table(target).collect()) in ([1, 2], [9])
    PUB.publish(spark, spark.createDataFrame([(7,)], "x int"), target)
    assert [r.x for r in spark.table(target).collect()] == [7]
