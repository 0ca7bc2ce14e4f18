import datetime as dt

import pytest

from loadwright.plans import forecast_history as H
from loadwright.plans import users as U
from loadwright.plans.forecast import forecast_incremental_merge
from tests.helpers import assert_bags_equal, assert_matches_sql

CASES = [(U.user_retention_monthly, U.USER_RETENTION_MONTHLY_SQL),
         (U.user_summary_rebuild, U.USER_SUMMARY_REBUILD_SQL),
         (H.forecast_fetch_outages, H.FORECAST_FETCH_OUTAGES_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query.__name__)


def test_outages_across_days(spark):
    """Two failures over midnight, a recovery, and one failure that is still open."""
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    rows = [(1, 7, at(1, 9), True), (2, 7, at(1, 20), False), (3, 7, at(2, 3), False), (4, 7, at(4, 1), True),
            (5, 7, at(4, 2), False), (6, 8, at(2, 4), True)]
    out = H.fetch_outages(spark.createDataFrame(
        rows, "payload_id long, location_id long, fetched_at timestamp_ntz, ok boolean"))
    assert_bags_equal([tuple(r) for r in out.collect()],
                      [(7, 2, at(1, 20), at(2, 3), 2, at(4, 1)), (7, 5, at(4, 2), at(4, 2), 1, None)])


def test_current_versions_are_the_merged_forecasts(spark, sf001):
    history = H.forecast_version_history(spark, sf001)
    now = history.where("is_current").select("location_id", "date", "temp", "min_temp", "max_temp", "valid_from")
    assert_bags_equal([tuple(r) for r in now.collect()],
                      [tuple(r) for r in forecast_incremental_merge(spark, sf001).collect()])
    assert history.select("loaded_at").distinct().count() == 1
    assert history.where("loaded_at IS NULL").count() == 0


def test_versions_of_one_day(spark):
    day, t = dt.date(2024, 1, 5), [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, day, 5.0, None, None, t[1]), (1, day, 4.0, None, None, t[0]), (1, day, 6.0, None, None, t[1]),
            (1, day, 9.0, None, None, None)]
    current = spark.createDataFrame(rows, "location_id long, date date, temp double, min_temp double, "
                                          "max_temp double, created_date timestamp_ntz")
    none = spark.createDataFrame([], "payload_id long, location_id long, fetched_at timestamp_ntz, "
                                     "status int, body string")
    got = H.forecast_versions(current, none).select("version", "temp", "valid_from", "valid_to", "is_current")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 4.0, t[0], t[1], False), (2, 6.0, t[1], None, False), (3, 9.0, None, None, True)]
