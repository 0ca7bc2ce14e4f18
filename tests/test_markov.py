import pytest

from loadwright.plans import markov as M


def test_effects_of_hand_checked_paths(spark):
    """Users 1 and 2 convert; removing 'ads' loses both, 'mail' only user 1."""
    sessions = spark.createDataFrame(
        [(1, "a", "ads"), (1, "b", "Mail "), (1, "c", "mail"), (2, "d", "ADS"), (3, "e", "ads"),
         (4, "f", None), (None, "g", "ads")], "userid long, sessionid string, channel string")
    outcome = spark.createDataFrame([(1, True), (2, True), (3, False)], "userid long, converted boolean")
    rows = {r.channel: tuple(r)[1:] for r in
            M.removal_effects(M.labelled_touches(sessions), outcome).collect()}
    assert rows["ads"] == (3, 0.0, 1.0, pytest.approx(2 / 3), pytest.approx(4 / 3))
    assert rows["mail"] == (2, 0.25, 0.5, pytest.approx(1 / 3), pytest.approx(2 / 3))
    assert rows["(none)"] == (1, 0.5, 0.0, 0.0, 0.0)


def test_every_one_of_many_labels_has_its_own_result(spark):
    """Channel i is touched by users 0 to i; all users convert."""
    sessions = spark.createDataFrame([(u, f"s{u}-{i}", f"channel {i}") for i in range(250)
                                      for u in range(0, i + 1, 50)],
                                     "userid long, sessionid string, channel string")
    outcome = spark.createDataFrame([(u, True) for u in range(0, 250, 50)], "userid long, converted boolean")
    rows = M.removal_effects(M.labelled_touches(sessions), outcome).collect()
    assert {r.channel: r.removal_effect for r in rows} == {
        f"channel {i}": (i // 50 + 1) / 5 for i in range(250)}


def test_no_conversion_at_all(spark):
    sessions = spark.createDataFrame([(1, "a", "x")], "userid long, sessionid string, channel string")
    none = spark.createDataFrame([], "userid long, converted boolean")
    assert tuple(M.removal_effects(M.labelled_touches(sessions), none).first()) == ("x", 1, 0, 0, 0, 0)


def test_credit_of_the_table_adds_up(spark, sf001):
    rows = M.channel_markov_removal_effect(spark, sf001).collect()
    assert sum(r.credit_share for r in rows) == pytest.approx(1)
    assert all(0 <= r.conversion_probability <= 1 and 0 <= r.removal_effect <= 1 for r in rows)
