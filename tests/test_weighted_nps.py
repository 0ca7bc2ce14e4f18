import datetime as dt
from collections import defaultdict

import pytest

from loadwright.functions.cleaning import clean_label_text
from loadwright.plans import users as U

JOINED = "userid bigint, sessionid string, channel string, ts timestamp_ntz"
ANSWERS = "id bigint, created_at timestamp_ntz, score int, userid bigint"


def test_hand_worked_month(spark):
    # made-up users: three by "ads", one by "mail", one without a channel who never answers
    day = dt.datetime(2024, 5, 3)
    joined = spark.createDataFrame(
        [(1, "a", "Ads", day), (1, "a", "Ads", day), (2, "b", "ads ", day), (3, "c", "ADS", day),
         (4, "d", "mail", day), (5, "e", None, day), (6, "f", "mail", None)], JOINED)
    answers = spark.createDataFrame(
        [(1, day, 10, 1), (2, day, 3, 4), (3, day, 4, 4), (4, day, 8, 4), (5, day, None, 5),
         (6, day, 9, 6), (7, dt.datetime(2024, 6, 1), 9, 1), (8, None, 9, 1)], ANSWERS)
    (row,) = U.weighted_nps(joined, answers).collect()
    # ads: 1 of 1 promoters, weight 3; mail: (0 - 2) / 3, weight 1
    assert (row.month, row.active_users, row.respondents) == (dt.date(2024, 5, 1), 5, 2)
    assert row.response_rate == pytest.approx(2 / 5)
    assert row.nps == pytest.approx(-1 / 4)
    assert row.nps_weighted == pytest.approx((3 * 1 - 1 * 2 / 3) / 4)
    assert row.covered == pytest.approx(4 / 5)


def test_month_without_answers(spark):
    joined = spark.createDataFrame([(1, "a", "x", dt.datetime(2024, 5, 3))], JOINED)
    (row,) = U.weighted_nps(joined, spark.createDataFrame([], ANSWERS)).collect()
    assert tuple(row)[1:] == (1, 0, 0.0, None, None, 0.0)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    times = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/session_timestamp.parquet").collect():
        times[r.sessionid].append(r.ts)
    touches, active = defaultdict(list), defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/user_session_channel.parquet").collect():
        for ts in times.get(r.sessionid, [None]):
            touches[r.userid].append((ts is None, ts or dt.datetime.min, r.sessionid,
                                      r.channel is None, r.channel or ""))
            if ts:
                active[ts.date().replace(day=1)].add(r.userid)
    group = {}
    for user, rows in touches.items():
        first = min(rows)
        group[user] = None if first[3] else clean_label_text(first[4])
    latest = {}
    for r in spark.read.parquet(f"{data_dir}/nps.parquet").collect():
        rank = tuple((v is None, v if v is not None else 0) for v in (
            r.created_at and r.created_at.timestamp(), r.score, r.userid))
        if r.id not in latest or rank > latest[r.id][0]:
            latest[r.id] = (rank, r)
    scores = defaultdict(lambda: defaultdict(list))
    for _, r in latest.values():
        if r.score is not None and r.created_at:
            month = r.created_at.date().replace(day=1)
            if r.userid in active.get(month, ()):
                scores[month][r.userid].append((r.score in (9, 10)) - (r.score < 7))
    got = {r.month: r for r in U.nps_weighted_monthly(spark, data_dir).collect()}
    assert set(got) == set(active)
    for month, users in active.items():
        votes = [v for user in scores[month].values() for v in user]
        sizes, heard = defaultdict(int), defaultdict(list)
        for user in users:
            sizes[group[user]] += 1
            heard[group[user]] += scores[month].get(user, [])
        weight = sum(sizes[g] for g in heard if heard[g])
        weighted = sum(sizes[g] * sum(v) / len(v) for g, v in heard.items() if v)
        r = got[month]
        assert (r.active_users, r.respondents) == (len(users), sum(map(bool, scores[month].values())))
        assert r.covered == pytest.approx(weight / len(users))
        assert r.nps == (pytest.approx(sum(votes) / len(votes)) if votes else None)
        assert r.nps_weighted == (pytest.approx(weighted / weight) if votes else None)
