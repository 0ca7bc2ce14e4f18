import pytest

from loadwright.operators.publish import Workspace
from loadwright.plans import warehouse as W
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_report_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(W.warehouse_daily_run(spark, data_dir), W.WAREHOUSE_DAILY_RUN_SQL, data_dir)


def test_changes_count_repeats_and_nulls(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "id int, v string")
    new = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (2, "a"), (4, None)], "id int, v string")
    none = old.limit(0)

    def changes(a, b):
        return tuple(W.row_changes(W.counted_rows(a), W.counted_rows(b)).first())

    assert changes(old, new) == (4, 5, 3, 2)
    assert changes(none, new) == (0, 5, 5, 0)
    assert changes(none, none) == (0, 0, 0, 0)


def test_a_failed_load_stops_only_those_that_read_its_table(spark):
    ws = Workspace(spark)
    tables = [ws.create(name, spark.range(3)) for name in ("a", "b", "c")]

    def fail():
        raise ValueError("source is gone")

    def add(table):
        return lambda: spark.range(3, 5).write.insertInto(table)

    report = W.run_loads(spark, [W.Load("a", tables[0], fail), W.Load("b", tables[1], add(tables[1]), ["a"]),
                                 W.Load("c", tables[2], add(tables[2]))])
    assert [tuple(r) for r in report.orderBy("table_name").collect()] == [
        ("a", 3, 3, 0, 0, True), ("b", 3, 3, 0, 0, True), ("c", 3, 5, 2, 0, False)]
