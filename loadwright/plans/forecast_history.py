"""Forecast fetch outages, and the history of every forecast day's versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import latest_per_key
from ..operators.loads import refresh_by_name
from ..operators.publish import Workspace
from .forecast import (_USABLE_SQL, TARGET_COLUMNS, _payloads, _target, incoming_versions, merge_order,
                       payload_health)


def fetch_outages(fetches: DataFrame) -> DataFrame:
    """Series of failed fetches of a location without a usable one between them.

    ``fetches`` has payload_id, location_id, fetched_at and ok, one row per
    payload. All failures with the same next usable fetch form one outage. That
    fetch is looked up within the day first and among the firsts of later days
    otherwise, so a location with very many fetches is spread over its days.
    """
    place = ["location_id", "day"]
    rows = fetches.select("location_id", "ok", F.to_date("fetched_at").alias("day"),
                          F.struct("fetched_at", "payload_id").alias("at"))
    usable = F.when(F.col("ok"), F.col("at"))
    after = (Window.partitionBy(*place).orderBy(F.col("at").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = (Window.partitionBy("location_id").orderBy(F.col("day").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    firsts = (rows.groupBy(*place).agg(F.min(usable).alias("first"))
              .select(F.col("location_id").alias("l"), F.col("day").alias("d"),
                      F.min("first").over(later).alias("later")))
    failed = (rows.withColumn("next", F.min(usable).over(after)).where(~F.col("ok"))
              .join(firsts, F.col("location_id").eqNullSafe(F.col("l")) & F.col("day").eqNullSafe(F.col("d")))
              .withColumn("next", F.coalesce("next", "later")))
    return (failed.groupBy("location_id", "next")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                 F.count(F.lit(1)).alias("failed_fetches"))
            .select("location_id", F.col("first.payload_id").alias("first_payload_id"),
                    F.col("first.fetched_at").alias("started_at"),
                    F.col("last.fetched_at").alias("last_failed_at"), "failed_fetches",
                    F.col("next.fetched_at").alias("recovered_at")))


def forecast_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a location's forecast fetches kept failing."""
    return fetch_outages(payload_health(_payloads(spark, data_dir)))


FORECAST_FETCH_OUTAGES_SQL = f"""WITH {_USABLE_SQL},
d AS (SELECT DISTINCT payload_id, location_id, fetched_at,
             payload_id IN (SELECT payload_id FROM usable) AS ok FROM forecast_payloads),
n AS (SELECT *, COUNT(*) FILTER (WHERE ok) OVER w AS series,
             MIN(CASE WHEN ok THEN fetched_at END) OVER (PARTITION BY location_id
               ORDER BY fetched_at, payload_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next
      FROM d WINDOW w AS (PARTITION BY location_id ORDER BY fetched_at, payload_id))
SELECT location_id, arg_min(payload_id, (fetched_at, payload_id)) AS first_payload_id,
       MIN(fetched_at) AS started_at, MAX(fetched_at) AS last_failed_at, COUNT(*) AS failed_fetches,
       MAX(next) AS recovered_at
FROM n WHERE NOT ok GROUP BY location_id, series
"""

HISTORY_DDL = ("location_id BIGINT, date DATE, version INT, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, "
               "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN, "
               "loaded_at TIMESTAMP_NTZ DEFAULT localtimestamp()")


def forecast_versions(current: DataFrame, payloads: DataFrame) -> DataFrame:
    """All versions of each (location, date) with the period in which each was current."""
    pool = (current.select(*TARGET_COLUMNS).withColumn("_incoming", F.lit(False))
            .unionByName(incoming_versions(payloads).withColumn("_incoming", F.lit(True))))
    key = ["location_id", "date"]
    versions = latest_per_key(pool, [*key, "created_date"], merge_order()).drop("_incoming")
    order = Window.partitionBy(*key).orderBy(F.col("created_date").asc_nulls_last())
    following = F.lead(F.struct("created_date")).over(order)
    return versions.select(*key, F.row_number().over(order).alias("version"), "temp", "min_temp", "max_temp",
                           F.col("created_date").alias("valid_from"), following["created_date"].alias("valid_to"),
                           following.isNull().alias("is_current"))


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of all forecast versions; the table fills in the load time."""
    target = Workspace(spark).create_empty("forecast_history", HISTORY_DDL)
    refresh_by_name(spark, forecast_versions(_target(spark, data_dir), _payloads(spark, data_dir)), target)
    return spark.table(target)
