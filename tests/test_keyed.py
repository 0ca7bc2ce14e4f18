from pathlib import Path

from pyspark.sql import functions as F

from loadwright.functions.ordering import greatest_first
from loadwright.operators.keyed import bucket_column, merge_latest_by_bucket, table_rows
from loadwright.operators.loads import merge_latest, overwrite_partitions, replace_partitions
from loadwright.operators.publish import Workspace
from loadwright.operators import loads

SCHEMA = "id bigint, version int, value string"


def order():
    return [greatest_first("version"), F.col("_incoming").desc(), greatest_first("value")]


def _bag(df):
    return sorted(map(tuple, table_rows(df).collect()), key=repr)


def _files(spark, table):
    """Data files of a table by bucket, with the time each was written."""
    found = {}
    for path in {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}:
        file = Path(path.removeprefix("file:"))
        found.setdefault(file.parent.name, set()).add((file.name, file.stat().st_mtime_ns))
    return found


def test_equals_the_whole_table_merge_over_several_batches(spark):
    ws = Workspace(spark)
    # made-up versions with repeated keys, NULL keys and NULL versions
    start = [(i % 40 if i % 13 else None, i % 7 or None, f"old{i}") for i in range(200)]
    batches = [[(i, 3, f"new{i}") for i in range(30, 60)], [],
               [(5, None, "x"), (5, None, "y"), (None, 9, "z"), (77, 1, None)]]
    a = ws.create("whole", spark.createDataFrame(start, SCHEMA))
    b = ws.create("keyed", spark.createDataFrame(start, SCHEMA))
    for batch in batches:
        rows = spark.createDataFrame(batch, SCHEMA)
        merge_latest(spark, rows, a, ["id"], order())
        merge_latest_by_bucket(spark, rows, b, ["id"], order(), bucket_rows=25)
        assert _bag(spark.table(b)) == _bag(spark.table(a))
    assert bucket_column(spark.table(b)) == "_bucket_of_9"


def test_other_buckets_are_neither_read_nor_written(spark, monkeypatch):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([(i, 1, "old") for i in range(300)], SCHEMA))
    merge_latest_by_bucket(spark, spark.createDataFrame([], SCHEMA), target, ["id"], order(), bucket_rows=20)
    before = _files(spark, target)
    assert len(before) == 16
    plans = []

    def spy(session, rows, table):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace_partitions(session, rows, table)

    monkeypatch.setattr("loadwright.operators.keyed.replace_partitions", spy)
    merge_latest_by_bucket(spark, spark.createDataFrame([(7, 2, "new")], SCHEMA), target, ["id"], order(),
                           bucket_rows=20)
    after = _files(spark, target)
    assert sum(before[b] != after[b] for b in before) == 1
    assert "PartitionFilters: [isnotnull(_bucket_of_16" in plans[0]
    assert spark.table(target).where("value = 'new'").count() == 1
    assert spark.table(target).count() == 300


def test_a_merge_killed_between_buckets_is_completed_by_the_next(spark, monkeypatch):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([(i, 1, "old") for i in range(50)], SCHEMA))
    merge_latest_by_bucket(spark, spark.createDataFrame([], SCHEMA), target, ["id"], order(), bucket_rows=16)

    def killed(session, source, table):
        # the old files of one bucket are gone and the new ones not yet there
        gone = session.table(source).select("_bucket_of_4").first()[0]
        session.sql(f"ALTER TABLE {table} DROP PARTITION (_bucket_of_4 = {gone})")
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "overwrite_partitions", killed)
    try:
        merge_latest_by_bucket(spark, spark.createDataFrame([(3, 2, "new")], SCHEMA), target, ["id"], order())
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(loads, "overwrite_partitions", overwrite_partitions)
    assert spark.table(target).count() < 50
    merge_latest_by_bucket(spark, spark.createDataFrame([(4, 2, "new")], SCHEMA), target, ["id"], order())
    rows = {r.id: r.value for r in spark.table(target).collect()}
    assert rows == {i: "new" if i in (3, 4) else "old" for i in range(50)}


def test_a_table_that_outgrew_its_buckets_is_laid_out_anew(spark):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame([], SCHEMA))
    for first, expected in ((0, 1), (100, 11), (120, 11)):
        rows = spark.createDataFrame([(i, 1, "v") for i in range(first, first + 100)], SCHEMA)
        merge_latest_by_bucket(spark, rows, target, ["id"], order(), bucket_rows=10)
        assert bucket_column(spark.table(target)) == f"_bucket_of_{expected}"
    assert sorted(r.id for r in spark.table(target).collect()) == list(range(220))
