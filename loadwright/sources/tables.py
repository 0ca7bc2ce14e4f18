"""Scans of the raw and target tables (one Parquet dataset per table).

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Column layouts of the tables the jobs read, in storage order. Loads bind
#: by position, so the order matters as much as the types.
SCHEMAS = {
    "nps": "id BIGINT, created_at TIMESTAMP_NTZ, score INT, userid BIGINT",
    "prod_nps": "id BIGINT, created_at TIMESTAMP_NTZ, score INT, userid BIGINT",
    "nps_summary": "date DATE, nps DOUBLE",
    "user_session_channel": "userid BIGINT, sessionid STRING, channel STRING",
    "session_timestamp": "sessionid STRING, ts TIMESTAMP_NTZ",
    "forecast_locations": ("location_id BIGINT, name STRING, lat DOUBLE, "
                           "lon DOUBLE, tz_offset_s INT"),
    "forecast_payloads": ("payload_id BIGINT, location_id BIGINT, "
                          "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, "
                          "url STRING, status INT, body STRING"),
    "weather_forecast_incremental": (
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, "
        "max_temp DOUBLE, created_date TIMESTAMP_NTZ"),
    "gender_files": ("file_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, "
                     "status INT, body STRING"),
    "sheet_grid": ("sheet STRING, tab STRING, tab_index INT, row_no BIGINT, "
                   "cells ARRAY<STRING>"),
    "sheet_targets": ("sheet STRING, tab STRING, target_table STRING, "
                      "header_line INT, remove_dollar_comma INT, "
                      "rate_to_float INT"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def schema_of(name: str) -> str:
    return SCHEMAS[name]
