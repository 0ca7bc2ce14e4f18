import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadwright.functions.cleaning import clean_label_text
from loadwright.operators.paths import neighbour_pairs, ordered_paths
from loadwright.plans import sessions as S
from tests.helpers import assert_bags_equal, assert_matches_sql

CASES = [
    (S.channel_summary_rebuild, S.CHANNEL_SUMMARY_REBUILD_SQL),
    (S.channel_touch_users, S.CHANNEL_TOUCH_USERS_SQL),
    (S.user_channel_paths, S.USER_CHANNEL_PATHS_SQL),
    (S.channel_transitions, S.CHANNEL_TRANSITIONS_SQL),
    (S.channel_linear_credit, S.CHANNEL_LINEAR_CREDIT_SQL),
    (S.channel_position_credit, S.CHANNEL_POSITION_CREDIT_SQL),
    (S.channel_sessions_daily, S.CHANNEL_SESSIONS_DAILY_SQL),
    (S.sessions_missing_timestamp, S.SESSIONS_MISSING_TIMESTAMP_SQL),
    (S.session_timestamp_conflicts, S.SESSION_TIMESTAMP_CONFLICTS_SQL),
    (S.channel_top3_monthly, S.CHANNEL_TOP3_MONTHLY_SQL),
    (S.daily_active_users, S.DAILY_ACTIVE_USERS_SQL),
    (S.new_users_by_first_channel_monthly, S.NEW_USERS_BY_FIRST_CHANNEL_MONTHLY_SQL),
    (S.sessions_clean, S.SESSIONS_CLEAN_SQL),
    (S.nps_by_touch_channel, S.NPS_BY_TOUCH_CHANNEL_SQL),
    (S.nps_by_tenure, S.NPS_BY_TENURE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query.__name__)


def _touch_fixture(spark):
    def t(hour):
        return dt.datetime(2024, 1, 1, hour)

    sessions = spark.createDataFrame(
        [(1, "a", "search"), (1, "b", "mail"), (1, "c", "social"),
         (2, "d", "mail"), (2, "e", "ads"),
         (3, "f", "ads"), (3, "g", "search"),
         (4, "h", None), (4, "i", "mail"),
         (5, "j", "social")], "userid bigint, sessionid string, channel string")
    stamps = spark.createDataFrame(
        [("a", t(9)), ("b", t(10)), ("c", t(11)), ("d", t(9)), ("f", t(9)),
         ("g", t(9)), ("h", t(9)), ("i", t(10))], "sessionid string, ts timestamp_ntz")
    return sessions, stamps


def test_first_last_touch_goldens(spark):
    sessions, stamps = _touch_fixture(spark)
    got = S.channel_summary(S.joined_sessions(sessions, stamps)).collect()
    assert_bags_equal([tuple(r) for r in got],
                      [(1, "search", "social"), (2, "mail", "ads"), (3, "ads", "search"),
                       (4, None, "mail"), (5, "social", "social")])


def test_paths_and_pairs_span_many_buckets(spark):
    # one user with touches over many hours plus untimed sessions, built here
    rows, stamps = [], []
    for i in range(60):
        sid = f"{i:02x}session"
        rows.append((7, sid, f"c{i % 4}" if i % 9 else None))
        if i % 5:
            stamps.append((sid, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i)))
    rows.append((8, "zz", "solo"))
    sessions = spark.createDataFrame(rows, "userid bigint, sessionid string, channel string")
    ts = spark.createDataFrame(stamps, "sessionid string, ts timestamp_ntz")
    joined = S.joined_sessions(sessions, ts)
    local = sorted(((r.ts is None, r.ts or dt.datetime.min, r.sessionid,
                     r.channel is None, r.channel or "", r.channel, r.userid)
                    for r in joined.collect()))
    want_path = [x[5] for x in local if x[6] == 7]
    paths = {r.userid: r.path for r in ordered_paths(joined).collect()}
    assert paths[7] == want_path and paths[8] == ["solo"]
    want_pairs = list(zip(want_path, want_path[1:]))
    got_pairs = [(r.from_channel, r.to_channel) for r in neighbour_pairs(joined).collect()
                 if r.userid == 7]
    assert_bags_equal(got_pairs, want_pairs)


def test_channel_label_cleanup_brute_force(spark, odd_dir):
    got = {r.raw: (r.clean, r.rows) for r in S.channel_label_cleanup(spark, odd_dir).collect()}
    raw = spark.read.parquet(f"{odd_dir}/user_session_channel.parquet").select("channel").collect()
    counts = {}
    for r in raw:
        counts[r.channel] = counts.get(r.channel, 0) + 1
    assert set(got) == set(counts)
    for value, n in counts.items():
        assert got[value] == (clean_label_text(value), n)
        clean = got[value][0]
        assert clean_label_text(clean) == clean
    # made-up spellings differing in case and surrounding space share a label
    assert clean_label_text(" ​Email\t") == clean_label_text("EMAIL") == "email"
    assert clean_label_text("　") is None
    # the accent joins its letter once the zero-width space between them is gone
    assert clean_label_text("Caf\u0065\u200b\u0301") == "caf\u00e9"


def _exact_users(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/user_session_channel.parquet")
    return {r.channel: (r.n, r.u) for r in df.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("userid").alias("u")).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_users_per_channel(spark, request, which):
    d = request.getfixturevalue(which)
    exact = _exact_users(spark, d)
    got = {r.channel: (r.rows, r.approx_users) for r in S.approx_users_per_channel(spark, d).collect()}
    assert set(got) == set(exact)
    for ch, (n, u) in exact.items():
        assert got[ch][0] == n
        assert abs(got[ch][1] - u) <= max(1 if u == 1 else 0, 0.05 * u)


def test_sessions_per_user_quantiles(spark, sf001):
    df = spark.read.parquet(f"{sf001}/user_session_channel.parquet")
    s = sorted(r.s for r in df.groupBy("userid").agg(F.countDistinct("sessionid").alias("s")).collect())
    got = S.sessions_per_user_quantiles(spark, sf001).collect()[0]
    assert got.users == len(s) and got.max_sessions == s[-1]
    slack = max(1, int(0.01 * len(s)))
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        rank = math.ceil(q * len(s))
        window = s[max(0, rank - 1 - slack): rank + slack]
        assert v in window


def test_rebuild_refuses_empty_and_keeps_old(spark):
    from loadwright.operators.gates import EmptyResult
    from loadwright.operators.publish import Workspace
    sessions, stamps = _touch_fixture(spark)
    ws = Workspace(spark)
    target = ws.table("channel_summary")
    S.rebuild_channel_summary(spark, target, sessions, stamps)
    before = sorted(tuple(r) for r in spark.table(target).collect())
    with pytest.raises(EmptyResult):
        S.rebuild_channel_summary(spark, target, sessions.limit(0), stamps)
    assert sorted(tuple(r) for r in spark.table(target).collect()) == before
    assert [t.name for t in spark.catalog.listTables(ws.name) if not t.isTemporary] == \
        ["channel_summary"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_session_channel_conflicts_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(S.session_channel_conflicts(spark, d), S.SESSION_CHANNEL_CONFLICTS_SQL, d)


def test_channel_clean_touch_users_brute_force(spark, odd_dir):
    from collections import Counter
    touch = {r.channel: (r.first_touch_users, r.last_touch_users)
             for r in S.channel_touch_users(spark, odd_dir).collect()}
    f, l, n = Counter(), Counter(), Counter()
    for raw, (a, b) in touch.items():
        c = clean_label_text(raw)
        f[c] += a
        l[c] += b
        n[c] += 1
    got = {r.clean: (r.first_touch_users, r.last_touch_users, r.spellings)
           for r in S.channel_clean_touch_users(spark, odd_dir).collect()}
    assert got == {c: (f[c], l[c], n[c]) for c in f}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_path_chunks_concatenate_to_paths(spark, request, which):
    d = request.getfixturevalue(which)
    whole = {r.userid: list(r.path) for r in S.user_channel_paths(spark, d).collect()}
    chunks = {}
    for r in S.user_channel_path_chunks(spark, d).collect():
        assert r.touches == len(r.path) > 0
        chunks.setdefault(r.userid, []).append((r.chunk_no, list(r.path)))
    assert set(chunks) == set(whole)
    for user, parts in chunks.items():
        parts.sort()
        assert [n for n, _ in parts] == list(range(len(parts)))
        assert [c for _, p in parts for c in p] == whole[user]
