"""Results do not depend on the session time zone."""

import pytest

from loadwright.plans import forecast as FC
from loadwright.plans import nps as P
from loadwright.plans import sessions as S
from tests.helpers import assert_matches_sql

CASES = [
    (FC.forecast_rows_parse, FC.FORECAST_ROWS_PARSE_SQL),
    (FC.forecast_late_arrivals, FC.FORECAST_LATE_ARRIVALS_SQL),
    (P.nps_daily_upsert_range, P.NPS_DAILY_UPSERT_RANGE_SQL),
    (S.session_timestamp_conflicts, S.SESSION_TIMESTAMP_CONFLICTS_SQL),
    (S.nps_by_tenure, S.NPS_BY_TENURE_SQL),
    (S.channel_top3_monthly, S.CHANNEL_TOP3_MONTHLY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_in_another_zone(spark, sf001, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_matches_sql(query(spark, sf001), sql, sf001, query.__name__)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
