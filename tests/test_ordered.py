"""Ordered work over several blocks per key, against a plain Python reading."""

import datetime as dt
import random

import pytest

from loadwright.operators.ordered import BLOCK, deal_in_order
from loadwright.operators.paths import neighbour_pairs, ordered_paths
from loadwright.plans.sessions import NPS_ANSWER_SESSION_SQL, answer_sessions, nps_answer_session
from tests.helpers import assert_bags_equal, assert_matches_sql

START = dt.datetime(2024, 5, 1, 9)
JOINED = "userid bigint, sessionid string, channel string, ts timestamp_ntz"
ANSWERS = "id bigint, userid bigint, created_at timestamp_ntz, score int"


def busy_user(n, seed=1):
    """One user with all touches in one hour, many at the same second, and a few others."""
    rng = random.Random(seed)
    rows = [(1 if rng.random() < 0.9 else rng.randint(2, 4), f"s{rng.randint(0, n)}",
             rng.choice(["mail", "ads", "", None]),
             rng.choice([None, *[START + dt.timedelta(seconds=rng.randint(0, 300))] * 9]))
            for _ in range(n)]
    return rows + rows[:20]


def last_session(user, at, joined):
    before = [(ts, sid, ch is None, ch or "", ch) for u, sid, ch, ts in joined
              if None not in (user, at, ts) and u == user and ts <= at]
    if not before:
        return None, None, None, None
    ts, sid, *_, channel = max(before)
    return sid, channel, ts, int((at - ts).total_seconds() // 1)


@pytest.mark.parametrize("blocks", [None, 7])
def test_answers_find_their_last_session(spark, blocks):
    joined = busy_user(600) + [(9, "early", "ads", START), (None, "lost", "ads", START)]
    rng = random.Random(2)
    answers = [(i, rng.choice([1, 1, 1, 2, 3, 7, None]), rng.choice(
        [None, START - dt.timedelta(days=1), *[START + dt.timedelta(seconds=rng.randint(0, 320),
                                                                    microseconds=5)] * 8]), i % 11)
        for i in range(200)] + [(900, 9, START + dt.timedelta(days=400), 3), (901, 9, START, None)]
    answers += answers[:3]
    got = answer_sessions(spark.createDataFrame(answers, ANSWERS),
                          spark.createDataFrame(joined, JOINED), blocks=blocks)
    assert_bags_equal(got.collect(), [(*a, *last_session(a[1], a[2], joined)) for a in answers])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answer_sessions_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(nps_answer_session(spark, path), NPS_ANSWER_SESSION_SQL, path)


def test_a_busy_user_fills_several_blocks(spark):
    rows = busy_user(2000)
    joined = spark.createDataFrame(rows, JOINED)
    dealt = deal_in_order(joined, "userid", "ts", "sessionid", blocks=8)
    assert dealt.where("userid = 1").select(BLOCK).distinct().count() >= 6
    assert dealt.groupBy(BLOCK).count().agg({"count": "max"}).first()[0] < 800
    paths = {}
    for user, sid, ch, ts in rows:
        paths.setdefault(user, []).append((ts is None, ts or START, sid, ch is None, ch or "", ch))
    paths = {user: [t[-1] for t in sorted(own)] for user, own in paths.items()}
    assert {r.userid: r.path for r in ordered_paths(joined, blocks=8).collect()} == paths
    assert_bags_equal(neighbour_pairs(joined, blocks=8).collect(),
                      [(u, a, b) for u, path in paths.items() for a, b in zip(path, path[1:])])


def test_no_sessions_and_no_answers(spark):
    nobody, nothing = spark.createDataFrame([], JOINED), spark.createDataFrame([], ANSWERS)
    answer = spark.createDataFrame([(1, 1, START, 5)], ANSWERS)
    assert_bags_equal(answer_sessions(answer, nobody).collect(),
                      [(1, 1, START, 5, None, None, None, None)])
    assert answer_sessions(nothing, nobody).count() == 0
