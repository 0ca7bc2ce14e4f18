import datetime as dt

import pytest

from loadwright.plans.users import USER_GROWTH_MONTHLY_SQL, monthly_growth, user_growth_monthly
from tests.helpers import assert_bags_equal, assert_matches_sql

JOINED = "userid bigint, sessionid string, channel string, ts timestamp_ntz"


def test_hand_worked_months(spark):
    active = {1: [1, 2, 3], 2: [1, 3], 3: [3], 4: [1], 5: [6]}
    rows = [(user, "s", None, dt.datetime(2024, month, day, 23, 59))
            for user, months in active.items() for month in months for day in (1, 28)]
    got = monthly_growth(spark.createDataFrame([*rows, (6, "s", None, None)], JOINED)).collect()
    # month, active, new, retained, reactivated, lapsed; nobody is active in April and May
    assert_bags_equal(got, [(dt.date(2024, 1, 1), 3, 3, 0, 0, 0), (dt.date(2024, 2, 1), 1, 0, 1, 0, 2),
                            (dt.date(2024, 3, 1), 3, 1, 1, 1, 0), (dt.date(2024, 4, 1), 0, 0, 0, 0, 3),
                            (dt.date(2024, 6, 1), 1, 1, 0, 0, 0)])
    assert monthly_growth(spark.createDataFrame([], JOINED)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(user_growth_monthly(spark, path), USER_GROWTH_MONTHLY_SQL, path)
