"""Comparison helpers: Spark results against DuckDB SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["nps", "prod_nps", "nps_summary", "user_session_channel",
          "session_timestamp", "forecast_locations", "forecast_payloads",
          "weather_forecast_incremental", "gender_files", "sheet_grid",
          "sheet_targets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_bags_equal(got_rows, want_rows, label=""):
    got, want = bag(got_rows), bag(want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")


def assert_matches_sql(df, sql: str, data_dir: str, label: str = ""):
    """Collect ``df`` and compare it, column by column in order, with ``sql``."""
    want = duck(data_dir).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_bags_equal(got, want, label)


def shuffled_bytes(spark):
    """Size of the shuffle files that the session holds."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size())
               if files.apply(i).getName().startswith("shuffle_"))
