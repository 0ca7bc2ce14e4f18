import datetime as dt

import pytest

from loadwright.operators.gates import GateFailed, RowCountCheck, run_checks
from loadwright.operators.loads import upsert_by_key, merge_latest
from loadwright.operators.publish import Workspace
from loadwright.operators.summary import SummarySpec, maintain_summary
from loadwright.plans import nps as P
from loadwright.functions.ordering import greatest_first
from pyspark.sql import functions as F
from tests.helpers import assert_bags_equal, assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_nps_daily_upsert_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(P.nps_daily_upsert(spark, d), P.NPS_DAILY_UPSERT_SQL, d)


def test_nps_daily_upsert_range_matches_sql(spark, sf001):
    assert_matches_sql(P.nps_daily_upsert_range(spark, sf001),
                       P.NPS_DAILY_UPSERT_RANGE_SQL, sf001)


def test_nps_daily_checked_matches_sql(spark, sf001):
    assert_matches_sql(P.nps_daily_checked(spark, sf001), P.NPS_DAILY_CHECKED_SQL, sf001)


def test_checked_job_publishes_when_gates_pass(spark, sf001):
    got = P.nps_daily_checked(spark, sf001, min_input=1, min_stage=1)
    want = P.NPS_DAILY_CHECKED_SQL.replace("150000", "1").replace(">= 12", ">= 1")
    assert_matches_sql(got, want, sf001)


def test_upsert_golden(spark):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3)], "key string, value int"))
    stage = spark.createDataFrame([("b", 20), ("b", 21), ("c", 30), (None, 40)],
                                  "key string, value int")
    upsert_by_key(spark, stage, target, ["key"])
    assert_bags_equal([tuple(r) for r in spark.table(target).collect()],
                      [("a", 1), (None, 3), ("b", 20), ("b", 21), ("c", 30), (None, 40)])
    # no stage or backup tables are left behind
    assert [t.name for t in spark.catalog.listTables(ws.name) if not t.isTemporary] == ["t"]


def test_merge_latest_golden(spark):
    ws = Workspace(spark)
    target = ws.create("t", spark.createDataFrame(
        [("a", 1, 1), ("b", 2, 1), ("c", 3, 5), ("d", 4, 2), ("e", 5, None)],
        "key string, value int, version int"))
    incoming = spark.createDataFrame(
        [("b", 20, 2), ("c", 30, 4), ("d", 40, 2), ("e", 50, 9), ("f", 60, 1)],
        "key string, value int, version int")
    merge_latest(spark, incoming, target, ["key"],
                 [greatest_first("version"), F.col("_incoming").desc()])
    assert_bags_equal([tuple(r) for r in spark.table(target).collect()],
                      [("a", 1, 1), ("b", 20, 2), ("c", 3, 5), ("d", 40, 2),
                       ("e", 5, None), ("f", 60, 1)])


@pytest.mark.parametrize("observed,passed", [(11, False), (12, True), (13, True), (None, False)])
def test_gate_threshold(spark, observed, passed):
    chk = RowCountCheck("c", 12, measure=lambda s, st: observed)
    if passed:
        assert run_checks(spark, [chk])[0].passed
    else:
        with pytest.raises(GateFailed):
            run_checks(spark, [chk])
    assert run_checks(spark, []) == []


def test_failed_output_gate_leaves_target_and_no_stage(spark):
    ws = Workspace(spark)
    target = ws.create("s", spark.createDataFrame([(dt.date(2024, 1, 1), 0.5)],
                                                  "date date, nps double"))
    spec = SummarySpec(target=target, primary_key=("date",),
                       build=lambda s: s.createDataFrame([(dt.date(2024, 1, 1), 0.9)],
                                                         "date date, nps double"),
                       output_checks=(RowCountCheck("stage_rows", 12,
                                                    sql="SELECT COUNT(1) FROM {stage}"),))
    with pytest.raises(GateFailed):
        maintain_summary(spark, spec)
    assert [tuple(r) for r in spark.table(target).collect()] == [(dt.date(2024, 1, 1), 0.5)]
    assert [t.name for t in spark.catalog.listTables(ws.name) if not t.isTemporary] == ["s"]
    # a rerun with a satisfiable check succeeds
    spec2 = SummarySpec(target=target, primary_key=("date",), build=spec.build)
    maintain_summary(spark, spec2)
    assert [tuple(r) for r in spark.table(target).collect()] == [(dt.date(2024, 1, 1), 0.9)]


def test_nps_formula_goldens(spark):
    rows = [(dt.datetime(2023, 1, 1, 9), s) for s in (10, 9, 8, 3)] + \
           [(dt.datetime(2023, 1, 2, 9), s) for s in (10, None)] + \
           [(dt.datetime(2023, 1, 3, 9), s) for s in (7, 8)] + \
           [(dt.datetime(2023, 1, 4, 9), None)] + \
           [(dt.datetime(2023, 1, 5, 9), s) for s in (11, 0)] + \
           [(dt.datetime(2023, 1, 6, 9), s) for s in (-1, 6)] + [(None, 9)]
    df = spark.createDataFrame(rows, "created_at timestamp_ntz, score int")
    a6 = {r[0]: r[1] for r in P.daily_nps_answered(df).collect()}
    a7 = {r[0]: r[1] for r in P.daily_nps_all_rows(df).collect()}
    d = dt.date
    assert a6 == {d(2023, 1, 1): 0.25, d(2023, 1, 2): 1.0, d(2023, 1, 3): 0.0,
                  d(2023, 1, 4): None, d(2023, 1, 5): -0.5, d(2023, 1, 6): -1.0, None: 1.0}
    assert a7 == {d(2023, 1, 1): 0.25, d(2023, 1, 2): 0.5, d(2023, 1, 3): None,
                  d(2023, 1, 4): None, d(2023, 1, 5): 0.0, d(2023, 1, 6): -1.0, None: 1.0}


def test_declared_summary_matches_upsert(spark, sf001):
    from loadwright.plans.summary import summary_from_spec
    assert_matches_sql(summary_from_spec(spark, sf001), P.NPS_DAILY_UPSERT_SQL, sf001)


def test_partitioned_merge_rewrites_only_touched_partitions(spark):
    from loadwright.operators.loads import merge_latest_into_partitions, merge_latest_state
    ws = Workspace(spark)
    target = ws.table("p")
    rows = [("a", 1, 1, "m1"), ("b", 2, 1, "m1"), ("c", 3, 5, "m2"), ("d", 4, None, "m2")]
    (spark.createDataFrame(rows, "key string, value int, version int, part string")
     .write.partitionBy("part").saveAsTable(target))
    before = {f for f in spark.table(target).inputFiles() if "part=m2" in f}
    incoming = spark.createDataFrame([("a", 10, 2, "m1"), ("e", 50, 1, "m1")],
                                     "key string, value int, version int, part string")
    order = [greatest_first("version"), F.col("value").desc()]
    want = merge_latest_state(spark.table(target), incoming, ["key"], order).collect()
    merge_latest_into_partitions(spark, incoming, target, ["key"], order, "part")
    got = spark.table(target).select("key", "value", "version", "part").collect()
    assert_bags_equal([tuple(r) for r in got],
                      [(r.key, r.value, r.version, r.part) for r in want])
    after = {f for f in spark.table(target).inputFiles() if "part=m2" in f}
    assert before and after == before


def test_checked_job_input_gate_agrees_with_gate_report(spark, sf001):
    from loadwright.operators.gates import report_frame
    nps = spark.read.parquet(f"{sf001}/nps.parquet")
    nps.createOrReplaceTempView("nps_gate_view")
    results = run_checks(spark, P.nps_input_checks("nps_gate_view"), stop_at_first=False)
    got = [tuple(r) for r in report_frame(spark, results).collect()]
    report = {r.check: tuple(r) for r in P.nps_gate_report(spark, sf001).collect()}
    assert got == [report["input_rows"]]


def test_partitioned_merge_handles_a_null_partition(spark):
    from loadwright.operators.loads import merge_latest_into_partitions, merge_latest_state
    ws = Workspace(spark)
    target = ws.table("pn")
    rows = [("a", 1, 1, None), ("b", 2, 1, None), ("c", 3, 5, "m2")]
    (spark.createDataFrame(rows, "key string, value int, version int, part string")
     .write.partitionBy("part").saveAsTable(target))
    incoming = spark.createDataFrame([("a", 10, 2, None), (None, 7, 1, None)],
                                     "key string, value int, version int, part string")
    order = [greatest_first("version"), F.col("value").desc()]
    want = merge_latest_state(spark.table(target), incoming, ["key"], order).collect()
    merge_latest_into_partitions(spark, incoming, target, ["key"], order, "part")
    got = spark.table(target).select("key", "value", "version", "part").collect()
    assert_bags_equal([tuple(r) for r in got],
                      [(r.key, r.value, r.version, r.part) for r in want])
