"""Property tests of the load strategies against plain Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions.ordering import greatest_first
from loadwright.operators.loads import merge_latest_state, upsert_next_state
from tests.helpers import assert_bags_equal

SCHEMA = "key string, value int, version int"
rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                             st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))),
                   max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order():
    return [greatest_first("version"), F.col("_incoming").desc(), greatest_first("value")]


def _brute_merge(old, new):
    best = {}
    for incoming, rows in ((0, old), (1, new)):
        for key, value, version in rows:
            rank = (version is None, version if version is not None else 0, incoming, value)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (key, value, version))
    return [r for _, r in best.values()]


@SETTINGS
@given(old=rows_st, new=rows_st, parts=st.integers(1, 4))
def test_merge_latest_matches_python_and_ignores_partitioning(spark, old, new, parts):
    a = spark.createDataFrame(old, SCHEMA).repartition(parts)
    b = spark.createDataFrame(new, SCHEMA).repartition(parts)
    got = merge_latest_state(a, b, ["key"], _order()).collect()
    assert_bags_equal([tuple(r) for r in got], _brute_merge(old, new))


@SETTINGS
@given(current=rows_st, stage=rows_st)
def test_upsert_matches_delete_then_insert(spark, current, stage):
    a = spark.createDataFrame(current, SCHEMA)
    b = spark.createDataFrame(stage, SCHEMA)
    staged = {k for k, _, _ in stage if k is not None}
    want = [r for r in current if r[0] is None or r[0] not in staged] + stage
    got = upsert_next_state(a, b, ["key"]).collect()
    assert_bags_equal([tuple(r) for r in got], want)


@SETTINGS
@given(current=rows_st, stage=rows_st)
def test_upsert_is_idempotent_for_non_null_keys(spark, current, stage):
    stage = [r for r in stage if r[0] is not None]
    a = spark.createDataFrame(current, SCHEMA)
    b = spark.createDataFrame(stage, SCHEMA)
    once = upsert_next_state(a, b, ["key"])
    twice = upsert_next_state(once, b, ["key"])
    assert_bags_equal([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
