"""Weather forecast loads and monitoring.

Inputs: ``forecast_payloads`` (raw API responses, one per fetch),
``weather_forecast_incremental`` (the latest-wins target as it stands) and
``forecast_locations`` (the known places).

Loads:

* ``forecast_full_refresh``: the coming days of each location's newest usable
  fetch replace the table as a whole. Refuses to run when no payload is
  usable, so an outage of the API never empties the table.
* ``forecast_incremental_merge``: every usable fetch is pooled with the
  current rows and the newest version of each (location, date) is kept.

Parsing happens once per payload and only the four measures in use are
materialised; bodies never travel through a shuffle (de-duplication of
repeated payload rows runs on the parsed rows or on id columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import greatest_first, latest_per_key
from ..operators.gates import RowCountCheck, run_checks
from ..operators.keyed import merge_latest_by_bucket, table_rows
from ..operators.loads import full_refresh, merge_latest_state
from ..operators.publish import Workspace
from ..sources.payloads import (distinct_payload_meta, epoch_to_local_date, forecast_rows,
                                is_json_value, parsed_daily, with_daily)
from ..sources.tables import read_table, table_path

TARGET_COLUMNS = ("location_id", "date", "temp", "min_temp", "max_temp", "created_date")

#: Alert thresholds in degrees Celsius.
HEAT_THRESHOLD = 30.0
COLD_THRESHOLD = -10.0


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "forecast_payloads")


def _target(spark, data_dir):
    return read_table(spark, data_dir, "weather_forecast_incremental")


def parsed_forecast_rows(payloads: DataFrame) -> DataFrame:
    """Rows of every usable payload (repeats of a payload_id counted once)."""
    rows = forecast_rows(with_daily(payloads))
    return rows.dropDuplicates(["payload_id", "pos"])


def forecast_rows_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per forecast day after the first, for every usable payload."""
    return parsed_forecast_rows(_payloads(spark, data_dir))


_USABLE_SQL = """usable AS (
  SELECT DISTINCT payload_id, location_id, fetched_at, body FROM forecast_payloads
  WHERE status = 200 AND json_valid(body)
    AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
              AND coalesce(json_type(body, '$.daily') = 'ARRAY', false) ELSE false END)),
idx AS (
  SELECT payload_id, location_id, fetched_at, body,
         unnest(range(1, CAST(json_array_length(body, '$.daily') AS BIGINT))) AS i
  FROM usable),
rows AS (
  SELECT payload_id, location_id, fetched_at, CAST(i AS INTEGER) AS pos,
         CAST(json_extract_string(body, '$.daily[' || i || '].dt') AS BIGINT) AS dt,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract_string(body, '$.daily[' || i || '].dt') AS BIGINT) / 86400) AS INTEGER) AS date,
         CAST(json_extract_string(body, '$.daily[' || i || '].temp.day') AS DOUBLE) AS temp,
         CAST(json_extract_string(body, '$.daily[' || i || '].temp.min') AS DOUBLE) AS min_temp,
         CAST(json_extract_string(body, '$.daily[' || i || '].temp.max') AS DOUBLE) AS max_temp
  FROM idx)"""

FORECAST_ROWS_PARSE_SQL = f"WITH {_USABLE_SQL}\nSELECT * FROM rows"


def merge_order() -> list[Column]:
    """Newest created_date first (NULL newest), a payload row beating an
    existing row, then greater temp, min_temp, max_temp (NULL greatest)."""
    return [greatest_first("created_date"), F.col("_incoming").desc(),
            greatest_first("temp"), greatest_first("min_temp"),
            greatest_first("max_temp")]


def incoming_versions(payloads: DataFrame) -> DataFrame:
    """New forecast versions: parsed rows stamped with their fetch time.

    Repeated payloads give repeated rows; the merge keeps one version per key.
    """
    return forecast_rows(with_daily(payloads)).select(
        "location_id", "date", "temp", "min_temp", "max_temp",
        F.col("fetched_at").alias("created_date"))


def merged_forecast(current: DataFrame, payloads: DataFrame) -> DataFrame:
    """The merged table: best row per (location_id, date) of old and new."""
    return merge_latest_state(current.select(*TARGET_COLUMNS),
                              incoming_versions(payloads),
                              ["location_id", "date"], merge_order())


_MERGED_SQL = _USABLE_SQL + """,
pool AS (
  SELECT location_id, date, temp, min_temp, max_temp, created_date, 0 AS inc
  FROM weather_forecast_incremental
  UNION ALL
  SELECT location_id, date, temp, min_temp, max_temp, fetched_at, 1 FROM rows),
merged AS (
  SELECT location_id, date, temp, min_temp, max_temp, created_date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY
      created_date DESC NULLS FIRST, inc DESC, temp DESC NULLS FIRST,
      min_temp DESC NULLS FIRST, max_temp DESC NULLS FIRST) AS rn FROM pool)
  WHERE rn = 1)"""

FORECAST_INCREMENTAL_MERGE_SQL = f"WITH {_MERGED_SQL}\nSELECT * FROM merged"


def merge_forecast_payloads(spark: SparkSession, payloads: DataFrame,
                            target: str) -> None:
    """Merge every usable payload into ``target`` (latest version wins).

    Only the buckets of locations and dates that the payloads hold are rewritten.
    """
    merge_latest_by_bucket(spark, incoming_versions(payloads), target,
                 ["location_id", "date"], merge_order())


def forecast_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all usable fetches into the forecast table and publish it."""
    ws = Workspace(spark)
    target = ws.attach("weather_forecast_incremental",
                       table_path(data_dir, "weather_forecast_incremental"))
    merge_forecast_payloads(spark, _payloads(spark, data_dir), target)
    return table_rows(spark.table(target))


def newest_usable_payload_rows(payloads: DataFrame) -> DataFrame:
    """Forecast rows of each location's newest usable payload (greatest
    fetched_at, then greatest payload_id).

    One aggregate picks the winner and carries its parsed days along, so each
    body is parsed once and only one partial per location and map task
    crosses the shuffle; copies of a payload are identical, so any copy wins.
    """
    best = (with_daily(payloads).groupBy("location_id")
            .agg(F.max_by(F.struct("payload_id", "fetched_at", "daily"),
                          F.struct("fetched_at", "payload_id")).alias("b"))
            .select("location_id", "b.payload_id", "b.fetched_at", "b.daily"))
    return forecast_rows(best).select("location_id", "date", "temp", "min_temp", "max_temp")


def refresh_forecast(spark: SparkSession, payloads: DataFrame, target: str) -> None:
    """Replace ``target`` with the newest usable forecasts.

    An input gate requires at least one usable payload: bodies without a
    ``daily`` array fail validation instead of emptying the table.
    """
    usable = with_daily(payloads)
    run_checks(spark, [RowCountCheck(
        "usable_payloads", 1, measure=lambda s, _: usable.limit(1).count())])
    full_refresh(spark, newest_usable_payload_rows(payloads), target)


def forecast_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the forecast table with each location's newest usable fetch."""
    ws = Workspace(spark)
    target = ws.create_empty("weather_forecast", "location_id BIGINT, date DATE, "
                             "temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE")
    refresh_forecast(spark, _payloads(spark, data_dir), target)
    return spark.table(target)


FORECAST_FULL_REFRESH_SQL = f"""WITH {_USABLE_SQL},
newest AS (SELECT payload_id FROM (
  SELECT payload_id, ROW_NUMBER() OVER (PARTITION BY location_id
         ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM usable) WHERE rn = 1)
SELECT location_id, date, temp, min_temp, max_temp FROM rows
WHERE payload_id IN (SELECT payload_id FROM newest)
"""


def forecast_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days dated in each location's own zone as well as in UTC.

    ``local_date`` is the calendar day of ``dt`` at the location's UTC offset
    (NULL for locations missing from the location list). The location list
    is a small dimension; adaptive execution broadcasts it when it is small.
    """
    rows = forecast_rows_parse(spark, data_dir)
    locs = read_table(spark, data_dir, "forecast_locations").select("location_id", "tz_offset_s")
    return (rows.join(locs, "location_id", "left")
            .select("payload_id", "pos", "location_id", "dt", F.col("date").alias("utc_date"),
                    epoch_to_local_date(F.col("dt"), F.col("tz_offset_s")).alias("local_date"),
                    "tz_offset_s", "temp", "min_temp", "max_temp"))


FORECAST_LOCAL_DAYS_SQL = f"""WITH {_USABLE_SQL}
SELECT r.payload_id, r.pos, r.location_id, r.dt, r.date AS utc_date,
       DATE '1970-01-01' + CAST(floor((r.dt + l.tz_offset_s) / 86400) AS INTEGER) AS local_date,
       l.tz_offset_s, r.temp, r.min_temp, r.max_temp
FROM rows r LEFT JOIN forecast_locations l ON r.location_id = l.location_id
"""


def forecast_target_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing forecast table reduced to one version per key."""
    order = [greatest_first("created_date"), greatest_first("temp"),
             greatest_first("min_temp"), greatest_first("max_temp")]
    return latest_per_key(_target(spark, data_dir).select(*TARGET_COLUMNS),
                          ["location_id", "date"], order)


FORECAST_TARGET_DEDUP_SQL = """
SELECT location_id, date, temp, min_temp, max_temp, created_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY
    created_date DESC NULLS FIRST, temp DESC NULLS FIRST, min_temp DESC NULLS FIRST,
    max_temp DESC NULLS FIRST) AS rn FROM weather_forecast_incremental) WHERE rn = 1
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, day): versions and how the day temperature moved."""
    rows = forecast_rows_parse(spark, data_dir).where(F.col("date").isNotNull())
    agg = rows.groupBy("location_id", "date").agg(
        F.countDistinct("payload_id").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.struct("fetched_at", "payload_id", "pos", "temp")).alias("_first"),
        F.max(F.struct("fetched_at", "payload_id", "pos", "temp")).alias("_last"),
        (F.max("temp") - F.min("temp")).alias("temp_spread"))
    return agg.select(
        "location_id", "date", "versions", "first_fetched_at", "last_fetched_at",
        F.col("_first.temp").alias("first_temp"), F.col("_last.temp").alias("last_temp"),
        (F.col("_last.temp") - F.col("_first.temp")).alias("temp_change"),
        "temp_spread")


FORECAST_REVISIONS_SQL = f"""WITH {_USABLE_SQL},
r AS (SELECT * FROM rows WHERE date IS NOT NULL),
f AS (SELECT location_id, date, temp AS first_temp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY fetched_at, payload_id, pos) rn
  FROM r) WHERE rn = 1),
l AS (SELECT location_id, date, temp AS last_temp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC,
         payload_id DESC, pos DESC) rn FROM r) WHERE rn = 1),
a AS (SELECT location_id, date, COUNT(DISTINCT payload_id) AS versions,
             MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at,
             MAX(temp) - MIN(temp) AS temp_spread FROM r GROUP BY 1, 2)
SELECT a.location_id, a.date, versions, first_fetched_at, last_fetched_at, first_temp,
       last_temp, last_temp - first_temp AS temp_change, temp_spread
FROM a JOIN f USING (location_id, date) JOIN l USING (location_id, date)
"""


def forecast_lead_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of earlier forecasts against the final one, by lead time in days."""
    rows = (forecast_rows_parse(spark, data_dir)
            .where(F.col("date").isNotNull() & F.col("temp").isNotNull()))
    finals = (rows.groupBy("location_id", "date")
              .agg(F.max(F.struct("fetched_at", "payload_id", "pos", "temp")).alias("f")))
    x = rows.join(finals, ["location_id", "date"])
    earlier = x.where(~((F.col("payload_id") == F.col("f.payload_id"))
                        & (F.col("pos") == F.col("f.pos"))))
    lead = F.datediff(F.col("date"), F.to_date("fetched_at"))
    diff = F.abs(F.col("temp") - F.col("f.temp"))
    return (earlier.groupBy(lead.alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(diff).alias("mean_abs_diff"),
                 F.max(diff).alias("max_abs_diff")))


FORECAST_LEAD_TIME_ERROR_SQL = f"""WITH {_USABLE_SQL},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC,
             payload_id DESC, pos DESC) AS rn
      FROM rows WHERE date IS NOT NULL AND temp IS NOT NULL),
f AS (SELECT location_id, date, temp AS ft FROM r WHERE rn = 1)
SELECT CAST(r.date - CAST(r.fetched_at AS DATE) AS INTEGER) AS lead_days, COUNT(*) AS rows,
       AVG(abs(r.temp - f.ft)) AS mean_abs_diff, MAX(abs(r.temp - f.ft)) AS max_abs_diff
FROM r JOIN f USING (location_id, date) WHERE r.rn > 1 GROUP BY 1
"""


def forecast_late_arrivals(spark: SparkSession, data_dir: str,
                           max_delay_hours: float = 24.0) -> DataFrame:
    """Payloads that landed more than ``max_delay_hours`` after their fetch."""
    meta = distinct_payload_meta(_payloads(spark, data_dir),
                                 ("payload_id", "location_id", "fetched_at", "landed_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    return (meta.where(micros > F.lit(int(max_delay_hours * 3600 * 1_000_000)))
            .select("payload_id", "location_id", "fetched_at", "landed_at",
                    (micros / F.lit(3_600_000_000.0)).alias("delay_hours")))


FORECAST_LATE_ARRIVALS_SQL = """
SELECT DISTINCT payload_id, location_id, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM forecast_payloads WHERE landed_at > fetched_at + INTERVAL 24 HOUR
"""


def _merged(spark, data_dir):
    return merged_forecast(_target(spark, data_dir), _payloads(spark, data_dir))


def forecast_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days held and days missing within the range, per known location."""
    stats = (_merged(spark, data_dir).groupBy("location_id")
             .agg(F.countDistinct("date").alias("days"), F.min("date").alias("first_date"),
                  F.max("date").alias("last_date")))
    locs = read_table(spark, data_dir, "forecast_locations").select("location_id", "name")
    x = locs.join(stats, "location_id", "left")
    return x.select(
        "location_id", "name", F.coalesce(F.col("days"), F.lit(0)).alias("days"),
        "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long")
        .alias("missing_days"))


FORECAST_LOCATION_COVERAGE_SQL = f"""WITH {_MERGED_SQL},
s AS (SELECT location_id, COUNT(DISTINCT date) AS days, MIN(date) AS first_date,
             MAX(date) AS last_date FROM merged GROUP BY 1)
SELECT l.location_id, l.name, COALESCE(s.days, 0) AS days, s.first_date, s.last_date,
       CAST(s.last_date - s.first_date + 1 - s.days AS BIGINT) AS missing_days
FROM forecast_locations l LEFT JOIN s ON l.location_id = s.location_id
"""


def forecast_monthly_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature summary per location from the merged forecasts."""
    return (_merged(spark, data_dir)
            .groupBy("location_id", F.trunc(F.col("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("temp").alias("avg_temp"),
                 F.min("min_temp").alias("lowest_min"), F.max("max_temp").alias("highest_max")))


FORECAST_MONTHLY_LOCATION_STATS_SQL = f"""WITH {_MERGED_SQL}
SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS days,
       AVG(temp) AS avg_temp, MIN(min_temp) AS lowest_min, MAX(max_temp) AS highest_max
FROM merged GROUP BY 1, 2
"""


def forecast_extreme_days(spark: SparkSession, data_dir: str,
                          heat: float = HEAT_THRESHOLD,
                          cold: float = COLD_THRESHOLD) -> DataFrame:
    """Merged forecast days with heat or frost beyond the thresholds."""
    hot = F.col("max_temp") >= heat
    flagged = _merged(spark, data_dir).where(hot | (F.col("min_temp") <= cold))
    locs = read_table(spark, data_dir, "forecast_locations").select("location_id", "name")
    return (flagged.join(locs, "location_id", "left")
            .select("location_id", "name", "date", "min_temp", "max_temp",
                    F.when(F.coalesce(hot, F.lit(False)), "heat").otherwise("cold")
                    .alias("kind")))


FORECAST_EXTREME_DAYS_SQL = f"""WITH {_MERGED_SQL}
SELECT m.location_id, l.name, m.date, m.min_temp, m.max_temp,
       CASE WHEN m.max_temp >= 30.0 THEN 'heat' ELSE 'cold' END AS kind
FROM merged m LEFT JOIN forecast_locations l ON m.location_id = l.location_id
WHERE m.max_temp >= 30.0 OR m.min_temp <= -10.0
"""


def forecast_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used by fetches or the forecast table but not listed."""
    p = (_payloads(spark, data_dir).select("location_id", "payload_id")
         .groupBy("location_id").agg(F.countDistinct("payload_id").alias("payloads"),
                                     F.lit(0).cast("long").alias("target_rows")))
    t = (_target(spark, data_dir).groupBy("location_id")
         .agg(F.lit(0).cast("long").alias("payloads"),
              F.count(F.lit(1)).alias("target_rows")))
    both = (p.unionByName(t).groupBy("location_id")
            .agg(F.sum("payloads").cast("long").alias("payloads"),
                 F.sum("target_rows").cast("long").alias("target_rows")))
    known = read_table(spark, data_dir, "forecast_locations").select("location_id")
    return both.join(known, "location_id", "left_anti")


FORECAST_UNKNOWN_LOCATIONS_SQL = """
WITH ids AS (SELECT location_id FROM forecast_payloads UNION
             SELECT location_id FROM weather_forecast_incremental)
SELECT i.location_id,
       (SELECT COUNT(DISTINCT payload_id) FROM forecast_payloads p WHERE p.location_id = i.location_id) AS payloads,
       (SELECT COUNT(*) FROM weather_forecast_incremental w WHERE w.location_id = i.location_id) AS target_rows
FROM ids i WHERE i.location_id NOT IN (SELECT location_id FROM forecast_locations)
"""


def payload_health(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with their ``ok`` flag (usable body) and status."""
    flagged = payloads.select(
        "payload_id", "location_id", "fetched_at", "status",
        ((F.col("status") == 200) & parsed_daily(F.col("body")).isNotNull()).alias("ok"))
    return flagged.dropDuplicates(["payload_id"])


def forecast_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: fetches, successes, HTTP errors and bad bodies."""
    h = payload_health(_payloads(spark, data_dir))
    return (h.groupBy("location_id", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("ok"),
                 F.count_if(F.col("status") != 200).alias("http_errors"),
                 F.count_if((F.col("status") == 200) & ~F.col("ok")).alias("bad_bodies")))


FORECAST_FETCH_HEALTH_SQL = f"""WITH {_USABLE_SQL},
d AS (SELECT DISTINCT payload_id, location_id, fetched_at, status FROM forecast_payloads),
ok AS (SELECT DISTINCT payload_id FROM usable)
SELECT location_id, CAST(fetched_at AS DATE) AS day, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE payload_id IN (SELECT payload_id FROM ok)) AS ok,
       COUNT(*) FILTER (WHERE status <> 200) AS http_errors,
       COUNT(*) FILTER (WHERE status = 200 AND payload_id NOT IN (SELECT payload_id FROM ok)) AS bad_bodies
FROM d GROUP BY 1, 2
"""


def quarantine_reason(status: Column, body: Column) -> Column:
    """'status', 'malformed', 'no_daily' or NULL (loadable)."""
    return (F.when(status != 200, "status")
            .when(~is_json_value(body), "malformed")
            .when(parsed_daily(body).isNull(), "no_daily"))


def quarantine_payloads(spark: SparkSession, payloads: DataFrame, target: str) -> None:
    """Keep the unloadable payloads apart, unchanged, with their reason."""
    bad = (payloads.withColumn("reason", quarantine_reason(F.col("status"), F.col("body")))
           .where(F.col("reason").isNotNull())
           .dropDuplicates(["payload_id"]))
    full_refresh(spark, bad, target)


def forecast_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable payloads with the first reason that applies."""
    ws = Workspace(spark)
    target = ws.table("forecast_payload_quarantine")
    quarantine_payloads(spark, _payloads(spark, data_dir), target)
    return spark.table(target).select("payload_id", "location_id", "status", "reason")


FORECAST_PAYLOAD_QUARANTINE_SQL = """
SELECT DISTINCT payload_id, location_id, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'no_daily' END AS reason
FROM forecast_payloads
WHERE status <> 200 OR NOT json_valid(body)
   OR NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                AND coalesce(json_type(body, '$.daily') = 'ARRAY', false) ELSE false END)
"""
