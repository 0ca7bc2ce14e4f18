"""Touch ordering operators against a plain sort of each user's rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadwright.operators.paths import neighbour_pairs, ordered_path_chunks, ordered_paths
from loadwright.plans.sessions import first_last_touch, joined_sessions
from tests.helpers import assert_bags_equal

SESSIONS = ["a1", "a2", "B1", "b1", "c"]
CHANNELS = ["search", "mail", "", None]
TIMES = [None, dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9, 30),
         dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 2, 0, 5)]

session_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(SESSIONS),
                                  st.sampled_from(CHANNELS)), min_size=1, max_size=10)
stamp_rows = st.lists(st.tuples(st.sampled_from(SESSIONS), st.sampled_from(TIMES)), max_size=8)


def _brute(sessions, stamps):
    times = {}
    for sid, ts in stamps:
        times.setdefault(sid, []).append(ts)
    paths = {}
    for user, sid, ch in sessions:
        for ts in times.get(sid, [None]):
            paths.setdefault(user, []).append(
                (ts is None, ts or dt.datetime.min, sid, ch is None, ch or "", ch))
    return {u: [t[-1] for t in sorted(rows)] for u, rows in paths.items()}


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, stamps=stamp_rows)
def test_ordering_operators_match_a_plain_sort(spark, sessions, stamps):
    s = spark.createDataFrame(sessions, "userid bigint, sessionid string, channel string")
    t = spark.createDataFrame(stamps, "sessionid string, ts timestamp_ntz")
    joined = joined_sessions(s, t)
    want = _brute(sessions, stamps)

    assert {r.userid: list(r.path) for r in ordered_paths(joined).collect()} == want

    chunks = {}
    for r in ordered_path_chunks(joined).collect():
        chunks.setdefault(r.userid, []).append((r.chunk_no, list(r.path)))
    assert {u: [c for _, p in sorted(v) for c in p] for u, v in chunks.items()} == want

    pairs = [(r.userid, r.from_channel, r.to_channel) for r in neighbour_pairs(joined).collect()]
    assert_bags_equal(pairs, [(u, a, b) for u, p in want.items() for a, b in zip(p, p[1:])])

    ends = {r.userid: (r.first_channel, r.last_channel, r.touches)
            for r in first_last_touch(joined).collect()}
    assert ends == {u: (p[0], p[-1], len(p)) for u, p in want.items()}
