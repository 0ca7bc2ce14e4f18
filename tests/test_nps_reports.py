import pytest

from loadwright.plans import nps as P
from tests.helpers import assert_matches_sql

CASES = [
    (P.nps_daily_breakdown, P.NPS_DAILY_BREAKDOWN_SQL),
    (P.nps_monthly_breakdown, P.NPS_MONTHLY_BREAKDOWN_SQL),
    (P.nps_daily_margin, P.NPS_DAILY_MARGIN_SQL),
    (P.nps_score_histogram_daily, P.NPS_SCORE_HISTOGRAM_DAILY_SQL),
    (P.nps_invalid_responses, P.NPS_INVALID_RESPONSES_SQL),
    (P.nps_current_responses, P.NPS_CURRENT_RESPONSES_SQL),
    (P.nps_top_respondents, P.NPS_TOP_RESPONDENTS_SQL),
    (P.nps_user_level, P.NPS_USER_LEVEL_SQL),
    (P.nps_rolling_7day, P.NPS_ROLLING_7DAY_SQL),
    (P.nps_summary_replaced_rows, P.NPS_SUMMARY_REPLACED_ROWS_SQL),
    (P.nps_summary_drift, P.NPS_SUMMARY_DRIFT_SQL),
    (P.nps_gate_report, P.NPS_GATE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query.__name__)


def test_approx_daily_respondents_within_error(spark, sf001):
    from pyspark.sql import functions as F
    got = {r["date"]: r for r in P.approx_daily_respondents(spark, sf001).collect()}
    nps = spark.read.parquet(f"{sf001}/nps.parquet").where(F.col("created_at").isNotNull())
    exact = (nps.groupBy(F.to_date("created_at").alias("date"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("userid").alias("u"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["date"]]
        assert g["responses"] == r["n"]
        if r["u"] == 0:
            assert g["approx_users"] == 0
        else:
            assert abs(g["approx_users"] - r["u"]) <= 0.05 * r["u"]


def test_sketch_of_only_null_users_is_exactly_zero(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, None), (1, None), (2, 7)], "g int, userid bigint")
    got = {r.g: r.n for r in df.groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userid", 14)).alias("n")).collect()}
    assert got == {1: 0, 2: 1}
