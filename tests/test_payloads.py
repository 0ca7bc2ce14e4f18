"""Hand-worked readings of forecast bodies, all made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.plans.forecast import parsed_forecast_rows, quarantine_reason

DAY = '{"dt":1706786400,"temp":{"day":1,"min":null,"max":2.5}}'
GOOD = f'{{"daily":[{{"dt":0}},{DAY}]}}'
ROW = (1, 1706786400, dt.date(2024, 2, 1), 1.0, None, 2.5)

BODIES = [
    (GOOD, None, [ROW]),
    (f"\n {GOOD} ", None, [ROW]),
    (GOOD.replace("6400,", "6400.0,"), None, [ROW]),
    (f'{{"daily":[],"daily":[{{}},{DAY}]}}', None, [ROW]),
    (f'{{"daily":[0,5,{DAY},"x"]}}', None, [(1, *[None] * 5), (2, *ROW[1:]), (3, *[None] * 5)]),
    ('{"daily":[{},{"dt":1706786400000000000}]}', None, [(1, 1706786400000000000, *[None] * 4)]),
    ('{"daily":[]}', None, []),
    (GOOD + " and more", "malformed", []),
    (GOOD + GOOD, "malformed", []),
    (f"{GOOD},{GOOD}", "malformed", []),
    (GOOD + '],"w":[0', "malformed", []),
    (GOOD + "],[0", "malformed", []),
    (GOOD + "]] and more", "malformed", []),
    (GOOD.replace('"', "'"), "malformed", []),
    (GOOD[:-3], "malformed", []),
    ("", "malformed", []),
    (None, "malformed", []),
    (f"[{GOOD}]", "no_daily", []),
    ("5", "no_daily", []),
    ("null", "no_daily", []),
    ('{"daily":{"dt":1}}', "no_daily", []),
    ('{"cod":401}', "no_daily", []),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(
        [(i, 7, dt.datetime(2024, 2, 1), 200, body) for i, (body, _, _) in enumerate(BODIES)],
        "payload_id long, location_id long, fetched_at timestamp_ntz, status int, body string")


def test_rows_of_each_body(payloads):
    got = {}
    for r in parsed_forecast_rows(payloads).orderBy("pos").collect():
        got.setdefault(r.payload_id, []).append(
            (r["pos"], r["dt"], r["date"], r["temp"], r["min_temp"], r["max_temp"]))
    assert got == {i: rows for i, (_, _, rows) in enumerate(BODIES) if rows}


def test_no_body_is_both_loaded_and_quarantined(payloads):
    reasons = payloads.select("payload_id", quarantine_reason(F.col("status"), F.col("body")))
    assert dict(tuple(r) for r in reasons.collect()) == {i: b[1] for i, b in enumerate(BODIES)}
