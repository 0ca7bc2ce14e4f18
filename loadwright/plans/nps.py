"""Survey-score (NPS) reports and the daily NPS summary loads.

Every report is one aggregation plan over the ``nps`` table: a partial
aggregate per input split, one shuffle on the (small) group key, a final
aggregate. Hot respondents (a test account answering often) are absorbed by
the partial aggregate before the shuffle.

The loads keep ``nps_summary`` current:

* ``nps_daily_upsert``   answered-score NPS per day, upserted by date.
* ``nps_daily_checked``  all-rows NPS per day between an input gate (rows of
                         ``nps``) and an output gate (staged days).
* ``nps_daily_upsert_range``  the answered-score upsert restricted to a day
                         range; the range reaches the Parquet scan as a filter.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import nps as N
from ..functions.ordering import greatest_first, latest_per_key
from ..operators.gates import GateFailed, RowCountCheck
from ..operators.loads import full_refresh
from ..operators.publish import Workspace
from ..session import unique_suffix
from ..operators.summary import SummarySpec, maintain_summary
from ..sources.tables import read_table, table_path

log = logging.getLogger(__name__)

#: Thresholds of the checked daily job: rows ``nps`` must hold, and days the
#: stage must hold, before anything is published.
MIN_INPUT_ROWS = 150000
MIN_STAGE_ROWS = 12


def _nps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nps")


def day_of(col: str = "created_at"):
    return F.to_date(F.col(col))


# --------------------------------------------------------------------------
# Daily stages (the fresh rows of the summary loads)

def daily_nps_answered(nps: DataFrame) -> DataFrame:
    """(date, nps): answered-score NPS per calendar day, NULL day a group."""
    return (nps.groupBy(day_of().alias("date"))
               .agg(N.nps_answered(F.col("score")).alias("nps")))


def daily_nps_all_rows(nps: DataFrame) -> DataFrame:
    """(date, nps): all-rows NPS per calendar day, NULL day a group."""
    return (nps.groupBy(day_of().alias("date"))
               .agg(N.nps_all_rows(F.col("score")).alias("nps")))


# --------------------------------------------------------------------------
# Reports

def nps_daily_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: response counts by score class and both NPS formulas."""
    s = F.col("score")
    agg = (_nps(spark, data_dir).groupBy(day_of().alias("date")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(s).alias("answered"),
        F.count_if(N.is_promoter(s)).alias("promoters"),
        F.count_if(N.is_passive(s)).alias("passives"),
        F.count_if(N.is_detractor(s)).alias("detractors"),
        F.count_if(s > 10).alias("above_scale"),
        N.nps_all_rows(s).alias("nps_all_rows")))
    return agg.select(
        "date", "responses", "answered", "promoters", "passives", "detractors",
        "above_scale",
        N.nps_from_counts(F.col("promoters"), F.col("detractors"),
                          F.col("answered")).alias("nps_answered"),
        "nps_all_rows")


NPS_DAILY_BREAKDOWN_SQL = """
SELECT CAST(created_at AS DATE) AS date,
       COUNT(*) AS responses,
       COUNT(score) AS answered,
       COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) AS promoters,
       COUNT(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       COUNT(*) FILTER (WHERE score < 7) AS detractors,
       COUNT(*) FILTER (WHERE score > 10) AS above_scale,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10)
            - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE)
         / NULLIF(COUNT(score), 0) AS nps_answered,
       CAST(SUM(CASE WHEN score >= 9 THEN 1 WHEN score <= 6 THEN -1 END) AS DOUBLE)
         / COUNT(*) AS nps_all_rows
FROM nps GROUP BY 1
"""


def nps_monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: response counts by score class and answered NPS."""
    s = F.col("score")
    agg = (_nps(spark, data_dir)
           .groupBy(F.trunc(F.col("created_at"), "month").alias("month")).agg(
               F.count(F.lit(1)).alias("responses"),
               F.count(s).alias("answered"),
               F.count_if(N.is_promoter(s)).alias("promoters"),
               F.count_if(N.is_passive(s)).alias("passives"),
               F.count_if(N.is_detractor(s)).alias("detractors")))
    return agg.withColumn("nps", N.nps_from_counts(
        F.col("promoters"), F.col("detractors"), F.col("answered")))


NPS_MONTHLY_BREAKDOWN_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       COUNT(*) AS responses, COUNT(score) AS answered,
       COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) AS promoters,
       COUNT(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       COUNT(*) FILTER (WHERE score < 7) AS detractors,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10)
            - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE)
         / NULLIF(COUNT(score), 0) AS nps
FROM nps GROUP BY 1
"""


def nps_daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily answered NPS with its standard error and 95% margin."""
    agg = (_nps(spark, data_dir).groupBy(day_of().alias("date"))
           .agg(*N.answered_counts(F.col("score"))))
    n = F.col("answered").cast("double")
    p = F.try_divide(F.col("promoters").cast("double"), n)
    q = F.try_divide(F.col("detractors").cast("double"), n)
    se = F.sqrt(F.try_divide(p + q - F.pow(p - q, 2), n))
    return agg.select("date", "answered", (p - q).alias("nps"),
                      se.alias("std_error"), (F.lit(1.96) * se).alias("margin_95"))


NPS_DAILY_MARGIN_SQL = """
WITH c AS (
  SELECT CAST(created_at AS DATE) AS date, COUNT(score) AS n,
         COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) AS pr,
         COUNT(*) FILTER (WHERE score < 7) AS de
  FROM nps GROUP BY 1),
pq AS (SELECT date, n, pr::DOUBLE / NULLIF(n, 0) AS p, de::DOUBLE / NULLIF(n, 0) AS q FROM c)
SELECT date, n AS answered, p - q AS nps,
       sqrt((p + q - (p - q) * (p - q)) / n) AS std_error,
       1.96 * sqrt((p + q - (p - q) * (p - q)) / n) AS margin_95
FROM pq
"""


def nps_score_histogram_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per (day, score as stored); NULLs and off-scale kept."""
    return (_nps(spark, data_dir)
            .groupBy(day_of().alias("date"), F.col("score"))
            .agg(F.count(F.lit(1)).alias("responses")))


NPS_SCORE_HISTOGRAM_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS date, score, COUNT(*) AS responses
FROM nps GROUP BY 1, 2
"""


def nps_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cannot count in a daily score, with the first reason.

    The rows are kept apart, unchanged, in a table of their own.
    """
    s = F.col("score")
    reason = (F.when(F.col("created_at").isNull(), "no_time")
              .when(s.isNull(), "no_score")
              .when((s < 0) | (s > 10), "out_of_range"))
    bad = (_nps(spark, data_dir)
           .select("id", "created_at", "score", "userid", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    target = Workspace(spark).table("nps_quarantine")
    full_refresh(spark, bad, target)
    return spark.table(target)


NPS_INVALID_RESPONSES_SQL = """
SELECT id, created_at, score, userid,
       CASE WHEN created_at IS NULL THEN 'no_time'
            WHEN score IS NULL THEN 'no_score'
            ELSE 'out_of_range' END AS reason
FROM nps
WHERE created_at IS NULL OR score IS NULL OR score < 0 OR score > 10
"""


def current_responses(nps: DataFrame) -> DataFrame:
    """One row per id: newest created_at (NULL newest), then greater score,
    then greater userid (NULL greatest)."""
    return latest_per_key(
        nps.select("id", "created_at", "score", "userid"), ["id"],
        [greatest_first("created_at"), greatest_first("score"),
         greatest_first("userid")])


def nps_current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse survey copy reduced to one current version per id."""
    return current_responses(_nps(spark, data_dir))


NPS_CURRENT_RESPONSES_SQL = """
SELECT id, created_at, score, userid FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS FIRST,
         score DESC NULLS FIRST, userid DESC NULLS FIRST) AS rn FROM nps) WHERE rn = 1
"""


def nps_top_respondents(spark: SparkSession, data_dir: str,
                        top: int = 10) -> DataFrame:
    """The ``top`` users answering most often (ties to the smaller userid)."""
    per_user = (_nps(spark, data_dir).where(F.col("userid").isNotNull())
                .groupBy("userid")
                .agg(F.count(F.lit(1)).alias("responses"),
                     F.count("score").alias("answered")))
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject):
    # each partition keeps its best ``top`` rows, only those reach one task.
    best = per_user.orderBy(F.col("responses").desc(), F.col("userid").asc()).limit(top)
    w = Window.orderBy(F.col("responses").desc(), F.col("userid").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "userid", "responses", "answered")


NPS_TOP_RESPONDENTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY responses DESC, userid) AS INTEGER) AS rank,
       userid, responses, answered
FROM (SELECT userid, COUNT(*) AS responses, COUNT(score) AS answered
      FROM nps WHERE userid IS NOT NULL GROUP BY userid)
ORDER BY responses DESC, userid LIMIT 10
"""


def nps_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent: answer counts and the class of the latest answered score."""
    nps = _nps(spark, data_dir).where(F.col("userid").isNotNull())
    answered_row = F.when(
        F.col("score").isNotNull() & F.col("created_at").isNotNull(),
        F.struct("created_at", "id", "score"))
    agg = nps.groupBy("userid").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("score").alias("answered"),
        F.max(answered_row).alias("latest"))
    return agg.select(
        "userid", "responses", "answered",
        F.col("latest.score").alias("last_score"),
        F.col("latest.created_at").alias("last_created_at"),
        N.score_category(F.col("latest.score")).alias("category"))


NPS_USER_LEVEL_SQL = """
WITH base AS (SELECT * FROM nps WHERE userid IS NOT NULL),
latest AS (
  SELECT userid, score, created_at FROM (
    SELECT userid, score, created_at, ROW_NUMBER() OVER (PARTITION BY userid
           ORDER BY created_at DESC, id DESC, score DESC) AS rn
    FROM base WHERE score IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1),
counts AS (SELECT userid, COUNT(*) AS responses, COUNT(score) AS answered
           FROM base GROUP BY userid)
SELECT c.userid, c.responses, c.answered, l.score AS last_score,
       l.created_at AS last_created_at,
       CASE WHEN l.score BETWEEN 9 AND 10 THEN 'promoter'
            WHEN l.score BETWEEN 7 AND 8 THEN 'passive'
            WHEN l.score < 7 THEN 'detractor'
            WHEN l.score > 10 THEN 'off_scale' END AS category
FROM counts c LEFT JOIN latest l USING (userid)
"""


def nps_rolling_7day(spark: SparkSession, data_dir: str,
                     days: int = 7) -> DataFrame:
    """Answered NPS over each response day and the six calendar days before.

    Rows are first reduced to one count row per day; each day row is then
    fanned out to the ``days`` window ends it belongs to and re-aggregated.
    Everything stays partitioned; no single-partition window is needed.
    """
    daily = (_nps(spark, data_dir).where(F.col("created_at").isNotNull())
             .groupBy(day_of().alias("day"))
             .agg(*N.answered_counts(F.col("score"))))
    fanned = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1)))
        .alias("date"), "answered", "promoters", "detractors")
    rolled = fanned.groupBy("date").agg(
        F.sum("answered").alias("answered"),
        F.sum("promoters").alias("promoters"),
        F.sum("detractors").alias("detractors"))
    ends = daily.select(F.col("day").alias("date"))
    return (rolled.join(ends, "date", "left_semi")
            .select("date", F.col("answered").cast("long").alias("answered"),
                    N.nps_from_counts(F.col("promoters"), F.col("detractors"),
                                      F.col("answered")).alias("nps_7d")))


NPS_ROLLING_7DAY_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS day, COUNT(score) AS n,
         COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) AS pr,
         COUNT(*) FILTER (WHERE score < 7) AS de
  FROM nps WHERE created_at IS NOT NULL GROUP BY 1)
SELECT a.day AS date, CAST(SUM(b.n) AS BIGINT) AS answered,
       CAST(SUM(b.pr) - SUM(b.de) AS DOUBLE) / NULLIF(SUM(b.n), 0) AS nps_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day
"""


def approx_daily_respondents(spark: SparkSession, data_dir: str,
                             lg_config_k: int = 14) -> DataFrame:
    """Exact responses and sketched distinct respondents per day.

    Uses the mergeable HLL sketch (``hll_sketch_agg``): small days are kept
    as exact coupon lists, large ones switch to 2^``lg_config_k`` registers
    (relative standard error about 1.04 / 2^(k/2), 0.8% for k = 14), so the
    5% bound holds with a wide margin while each sketch stays a few KB and is
    combined map-side before the shuffle.
    """
    return (_nps(spark, data_dir).where(F.col("created_at").isNotNull())
            .groupBy(day_of().alias("date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_config_k))
                 .alias("approx_users")))


# --------------------------------------------------------------------------
# Audits of the daily summary load

def nps_summary_replaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old summary rows the next daily upsert will delete."""
    days = _nps(spark, data_dir).select(day_of().alias("date")).distinct()
    return (read_table(spark, data_dir, "nps_summary")
            .join(days, "date", "left_semi").select("date", "nps"))


NPS_SUMMARY_REPLACED_ROWS_SQL = """
SELECT date, nps FROM nps_summary s
WHERE date IN (SELECT CAST(created_at AS DATE) FROM nps WHERE created_at IS NOT NULL)
"""


def nps_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old versus recomputed daily NPS for every published day still in ``nps``."""
    stage = daily_nps_answered(_nps(spark, data_dir)).withColumnRenamed("nps", "new_nps")
    old = read_table(spark, data_dir, "nps_summary").withColumnRenamed("nps", "old_nps")
    return (old.join(stage, "date", "inner")
            .select("date", "old_nps", "new_nps",
                    (F.col("new_nps") - F.col("old_nps")).alias("delta")))


NPS_SUMMARY_DRIFT_SQL = """
WITH st AS (
  SELECT CAST(created_at AS DATE) AS date,
         CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10)
              - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE) / NULLIF(COUNT(score), 0) AS nps
  FROM nps GROUP BY 1)
SELECT s.date, s.nps AS old_nps, st.nps AS new_nps, st.nps - s.nps AS delta
FROM nps_summary s JOIN st ON s.date = st.date
"""


def nps_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two row-count checks of the checked daily job, both always shown."""
    nps = _nps(spark, data_dir)
    input_rows = nps.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("input_rows").alias("check"), "observed",
        F.lit(MIN_INPUT_ROWS).cast("long").alias("minimum"))
    stage_rows = (nps.select(day_of().alias("date")).distinct()
                  .agg(F.count(F.lit(1)).alias("observed"))
                  .select(F.lit("stage_rows").alias("check"), "observed",
                          F.lit(MIN_STAGE_ROWS).cast("long").alias("minimum")))
    both = input_rows.unionByName(stage_rows)
    return both.withColumn("passed", F.coalesce(
        F.col("observed") >= F.col("minimum"), F.lit(False)))


NPS_GATE_REPORT_SQL = """
SELECT 'input_rows' AS "check", COUNT(*) AS observed, CAST(150000 AS BIGINT) AS minimum,
       COUNT(*) >= 150000 AS passed FROM nps
UNION ALL
SELECT 'stage_rows', COUNT(*), CAST(12 AS BIGINT), COUNT(*) >= 12
FROM (SELECT DISTINCT CAST(created_at AS DATE) FROM nps)
"""


# --------------------------------------------------------------------------
# Loads of the daily summary

def nps_input_checks(nps_table: str, minimum: int = MIN_INPUT_ROWS):
    return (RowCountCheck("input_rows", minimum,
                          sql=f"SELECT COUNT(1) FROM {nps_table}"),)


def stage_checks(minimum: int = MIN_STAGE_ROWS):
    return (RowCountCheck("stage_rows", minimum,
                          sql="SELECT COUNT(1) FROM {stage}"),)


def daily_answered_spec(target: str, nps_table: str,
                        start: dt.date | None = None,
                        end: dt.date | None = None) -> SummarySpec:
    """The answered-score daily upsert, optionally limited to [start, end]."""
    def build(spark: SparkSession) -> DataFrame:
        nps = spark.table(nps_table)
        if start is not None or end is not None:
            # A range on the raw timestamp (not on to_date of it) so the
            # filter is pushed into the scan and prunes row groups/partitions.
            # zoneless literals built from text, so no session time zone applies
            cond = F.col("created_at").isNotNull()
            if start:
                lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
                cond = cond & (F.col("created_at") >= lo)
            if end:
                nxt = end + dt.timedelta(days=1)
                hi = F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz")
                cond = cond & (F.col("created_at") < hi)
            nps = nps.where(cond)
        return daily_nps_answered(nps)
    return SummarySpec(target=target, primary_key=("date",), build=build)


def daily_all_rows_spec(target: str, nps_table: str,
                        min_input: int = MIN_INPUT_ROWS,
                        min_stage: int = MIN_STAGE_ROWS) -> SummarySpec:
    """The checked all-rows daily upsert."""
    return SummarySpec(
        target=target, primary_key=("date",),
        build=lambda spark: daily_nps_all_rows(spark.table(nps_table)),
        input_checks=nps_input_checks(nps_table, min_input),
        output_checks=stage_checks(min_stage))


def _summary_workspace(spark: SparkSession, data_dir: str):
    ws = Workspace(spark)
    target = ws.attach("nps_summary", table_path(data_dir, "nps_summary"))
    nps_view = f"nps_{unique_suffix()}"
    _nps(spark, data_dir).createOrReplaceTempView(nps_view)
    return ws, target, nps_view


def nps_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute answered daily NPS and upsert it into the summary by date."""
    _, target, nps_table = _summary_workspace(spark, data_dir)
    maintain_summary(spark, daily_answered_spec(target, nps_table))
    return spark.table(target)


def nps_daily_upsert_range(spark: SparkSession, data_dir: str,
                           start: dt.date = dt.date(2024, 3, 1),
                           end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Answered daily NPS upsert for the days in [start, end] only."""
    _, target, nps_table = _summary_workspace(spark, data_dir)
    maintain_summary(spark, daily_answered_spec(target, nps_table, start, end))
    return spark.table(target)


def publish_daily_checked(spark: SparkSession, data_dir: str,
                          min_input: int = MIN_INPUT_ROWS,
                          min_stage: int = MIN_STAGE_ROWS) -> DataFrame:
    """All-rows daily NPS upsert between the input and output gates.

    Returns the new summary. Raises ``GateFailed``, which names the check, what
    it observed and its minimum, when a gate fails; nothing changes then.
    """
    _, target, nps_table = _summary_workspace(spark, data_dir)
    done = maintain_summary(spark, daily_all_rows_spec(target, nps_table, min_input, min_stage))
    for result in done.input_checks + done.output_checks:
        log.info("%s", result)
    return spark.table(target)


def nps_daily_checked(spark: SparkSession, data_dir: str,
                      min_input: int = MIN_INPUT_ROWS,
                      min_stage: int = MIN_STAGE_ROWS) -> DataFrame:
    """The summary after ``publish_daily_checked``: the old one if a gate failed."""
    try:
        return publish_daily_checked(spark, data_dir, min_input, min_stage)
    except GateFailed as failure:
        log.warning("daily NPS not published: %s", failure)
        return read_table(spark, data_dir, "nps_summary")


_ANSWERED_STAGE_SQL = """
SELECT CAST(created_at AS DATE) AS date,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10)
            - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE) / NULLIF(COUNT(score), 0) AS nps
FROM nps {where} GROUP BY 1
"""

_UPSERT_SQL = """
WITH st AS ({stage})
SELECT date, nps FROM st
UNION ALL
SELECT date, nps FROM nps_summary s
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.date = s.date)
"""

NPS_DAILY_UPSERT_SQL = _UPSERT_SQL.format(stage=_ANSWERED_STAGE_SQL.format(where=""))

NPS_DAILY_UPSERT_RANGE_SQL = _UPSERT_SQL.format(stage=_ANSWERED_STAGE_SQL.format(
    where="WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"))

#: With fewer than 150000 rows in ``nps`` the input gate fails and the summary
#: stays as it was; otherwise the all-rows stage is upserted.
NPS_DAILY_CHECKED_SQL = """
WITH st AS (
  SELECT CAST(created_at AS DATE) AS date,
         CAST(SUM(CASE WHEN score >= 9 THEN 1 WHEN score <= 6 THEN -1 END) AS DOUBLE)
           / COUNT(*) AS nps
  FROM nps GROUP BY 1),
ok AS (SELECT (SELECT COUNT(*) FROM nps) >= 150000 AND (SELECT COUNT(*) FROM st) >= 12 AS pass)
SELECT date, nps FROM st WHERE (SELECT pass FROM ok)
UNION ALL
SELECT date, nps FROM nps_summary s
WHERE NOT (SELECT pass FROM ok) OR NOT EXISTS (SELECT 1 FROM st WHERE st.date = s.date)
"""
