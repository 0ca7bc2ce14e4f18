"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from loadwright.plans import forecast as FC
from loadwright.plans import nps as P
from loadwright.plans import sessions as S


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_and_after_the_shuffle(spark, sf001):
    text = plan(P.nps_current_responses(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_day_range_reaches_the_scan(spark, sf001):
    nps = spark.read.parquet(f"{sf001}/nps.parquet")
    nps.createOrReplaceTempView("nps_plan_view")
    spec = P.daily_answered_spec("t", "nps_plan_view", dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    text = plan(spec.build(spark))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<created_at:timestamp_ntz,score:int>" in text


def test_touch_attribution_stays_on_the_jvm_and_combines_before_shuffle(spark, sf001):
    for df in (S.channel_touch_users(spark, sf001), S.channel_transitions(spark, sf001),
               S.channel_linear_credit(spark, sf001), S.channel_position_credit(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text
        assert "partial_" in text


def test_forecast_parsing_reads_only_needed_columns(spark, sf001):
    text = plan(FC.forecast_rows_parse(spark, sf001))
    assert "EvalPython" not in text
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]
