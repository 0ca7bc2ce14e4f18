"""The warehouse's daily loads as one job, with a report of what they changed.

Each load publishes its table as a whole or leaves it as it was. A failed load
stops only those that read its table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import table_rows
from ..operators.publish import Workspace, existing_table
from ..operators.summary import maintain_summary
from ..session import checkpoint_root
from ..sources.tables import read_table, table_path
from . import forecast, names, nps, replication, sessions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """``run`` loads ``table``, which must exist, from the tables in ``after`` and others."""

    name: str
    table: str
    run: Callable[[], object]
    after: Sequence[str] = ()


def counted_rows(table: DataFrame) -> DataFrame:
    """Every different row of ``table`` once, with its number ``_n``."""
    return table.groupBy(*(F.col(f"`{c}`") for c in table.columns)).agg(F.count(F.lit(1)).alias("_n"))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, added and removed.

    Both inputs come from ``counted_rows``. Rows are equal if all columns are, NULL
    included; a column that only one side has is NULL on the other.
    """
    sides = before.withColumn("_old", F.col("_n")).withColumn("_new", F.lit(0)).unionByName(
        after.withColumn("_old", F.lit(0)).withColumn("_new", F.col("_n")), allowMissingColumns=True)
    rows = (sides.groupBy(*(F.col(f"`{c}`") for c in sides.columns if c not in ("_n", "_old", "_new")))
            .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    more = F.col("_new") - F.col("_old")

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    return rows.agg(total(F.col("_old")).alias("rows_before"), total(F.col("_new")).alias("rows_after"),
                    total(F.greatest(more, F.lit(0))).alias("added"),
                    total(F.greatest(-more, F.lit(0))).alias("removed"))


def run_loads(spark: SparkSession, loads: Sequence[Load]) -> DataFrame:
    """Run ``loads`` in order and report the changes of each table.

    The old rows are written to the shared work folder before a load, since
    publishing removes their files.
    """
    checkpoint_root(spark)
    failed: set[str] = set()
    report = []
    for load in loads:
        before = counted_rows(table_rows(existing_table(spark, load.table))).checkpoint()
        if failed.intersection(load.after):
            log.error("%s not loaded: it reads a table that could not be loaded", load.name)
            failed.add(load.name)
        else:
            try:
                load.run()
            except Exception:
                log.exception("%s could not be loaded", load.name)
                failed.add(load.name)
        after = counted_rows(table_rows(existing_table(spark, load.table)))
        report.append(row_changes(before, after).select(
            F.lit(load.name).alias("table_name"), "*", F.lit(load.name in failed).alias("failed")))
    lines = report[0]
    for line in report[1:]:
        lines = lines.unionByName(line)
    return lines


def daily_loads(spark: SparkSession, data_dir: str, tables: dict[str, str]) -> list[Load]:
    """The daily loads into ``tables`` (catalog names by table) from newly landed data."""
    def landed(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def load(name: str, run: Callable[[str], object], after: Sequence[str] = ()) -> Load:
        return Load(name, tables[name], lambda: run(tables[name]), after)

    return [
        load("nps", lambda table: replication.replicate(spark, landed("prod_nps"), table)),
        load("nps_summary", lambda table: maintain_summary(
            spark, nps.daily_answered_spec(table, tables["nps"])), after=["nps"]),
        load("channel_summary", lambda table: sessions.rebuild_channel_summary(
            spark, table, landed("user_session_channel"), landed("session_timestamp"))),
        load("name_gender", lambda table: names.refresh_lookup(spark, landed("gender_files"), table)),
        load("weather_forecast", lambda table: forecast.refresh_forecast(
            spark, landed("forecast_payloads"), table)),
        load("weather_forecast_incremental", lambda table: forecast.merge_forecast_payloads(
            spark, landed("forecast_payloads"), table)),
    ]


#: Tables that a new warehouse starts with empty.
NEW_TABLES = {
    "channel_summary": "userid BIGINT, first_channel STRING, last_channel STRING",
    "name_gender": "url STRING, name STRING, gender STRING",
    "weather_forecast": ("location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, "
                         "max_temp DOUBLE"),
}


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six warehouse tables and report what changed in each."""
    ws = Workspace(spark)
    tables = {name: ws.attach(name, table_path(data_dir, name))
              for name in ("nps", "nps_summary", "weather_forecast_incremental")}
    tables |= {name: ws.create_empty(name, columns) for name, columns in NEW_TABLES.items()}
    return run_loads(spark, daily_loads(spark, data_dir, tables))


def _changes_sql(name: str, new: str, old: str | None) -> str:
    old = old or f"SELECT * FROM ({new}) WHERE FALSE"
    return f"""
SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({old})) AS rows_before,
       (SELECT COUNT(*) FROM ({new})) AS rows_after,
       (SELECT COUNT(*) FROM (SELECT * FROM ({new}) EXCEPT ALL SELECT * FROM ({old}))) AS added,
       (SELECT COUNT(*) FROM (SELECT * FROM ({old}) EXCEPT ALL SELECT * FROM ({new}))) AS removed,
       FALSE AS failed"""


WAREHOUSE_DAILY_RUN_SQL = " UNION ALL ".join([
    _changes_sql("nps", replication.NPS_REPLICATE_UPSERT_SQL, "SELECT id, created_at, score, userid FROM nps"),
    _changes_sql("nps_summary", "WITH loaded AS (" + replication.NPS_REPLICATE_UPSERT_SQL + ") SELECT * FROM ("
                 + nps.NPS_DAILY_UPSERT_SQL.replace("FROM nps ", "FROM loaded ") + ")",
                 "SELECT date, nps FROM nps_summary"),
    _changes_sql("channel_summary", sessions.CHANNEL_SUMMARY_REBUILD_SQL, None),
    _changes_sql("name_gender", names.NAME_GENDER_REFRESH_SQL, None),
    _changes_sql("weather_forecast", forecast.FORECAST_FULL_REFRESH_SQL, None),
    _changes_sql("weather_forecast_incremental", forecast.FORECAST_INCREMENTAL_MERGE_SQL,
                 "SELECT location_id, date, temp, min_temp, max_temp, created_date "
                 "FROM weather_forecast_incremental"),
])
