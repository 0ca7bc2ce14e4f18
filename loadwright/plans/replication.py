"""Replicating the operational survey table into the warehouse copy.

The operational table (``prod_nps``, primary key ``id``) is extracted whole,
staged as headerless UTF-8 CSV under the key of the target's schema and
table, read back typed by position (failing on a malformed row), and merged
into the copy (``nps``): per id the version with the greatest ``created_at``
wins, NULL counting as greatest; on a tie the incoming row wins, then the
greater score, then the greater userid (NULL greatest). Nothing is deleted
for ids the source no longer has. The new copy is published only when it has
been completely written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import greatest_first
from ..operators.keyed import merge_latest_by_bucket, table_rows
from ..operators.publish import Workspace
from ..plans.nps import current_responses
from ..session import work_path
from ..sources.csv_stage import read_csv_typed, stage_csv
from ..sources.tables import read_table, schema_of, table_path

COPY_COLUMNS = ("id", "created_at", "score", "userid")


def replication_order() -> list[Column]:
    return [greatest_first("created_at"), F.col("_incoming").desc(),
            greatest_first("score"), greatest_first("userid")]


def nps_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole operational table, each row once, columns unchanged.

    Here the source is a Parquet snapshot (immutable files, read in parallel
    splits); ``sources.jdbc.extract_parallel`` is the database equivalent.
    """
    return read_table(spark, data_dir, "prod_nps").select(*COPY_COLUMNS)


NPS_SOURCE_EXTRACT_SQL = "SELECT id, created_at, score, userid FROM prod_nps"


def stage_extract(spark: SparkSession, extract: DataFrame, schema: str, table: str,
                  root: str | None = None) -> DataFrame:
    """Stage the extract as headerless CSV and return it read back typed."""
    root = root or work_path(spark, "staged", "extracts")
    path = stage_csv(extract.select(*COPY_COLUMNS), root, schema, table)
    return read_csv_typed(spark, path, schema_of("nps"))


def nps_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey extract after a round trip through a staged CSV object."""
    return stage_extract(spark, nps_source_extract(spark, data_dir), "warehouse", "nps")


def replicate(spark: SparkSession, extract: DataFrame, target: str,
              schema: str = "warehouse", table: str = "nps") -> None:
    """Stage ``extract`` as CSV, read it back typed, merge it into ``target``.

    Only the buckets of ids that the extract holds are rewritten.
    """
    staged = stage_extract(spark, extract, schema, table)
    merge_latest_by_bucket(spark, staged, target, ["id"], replication_order())


def nps_replicate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the operational table into the warehouse copy and publish it."""
    ws = Workspace(spark)
    target = ws.attach("nps", table_path(data_dir, "nps"))
    replicate(spark, nps_source_extract(spark, data_dir), target)
    return table_rows(spark.table(target))


NPS_REPLICATE_UPSERT_SQL = """
SELECT id, created_at, score, userid FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS FIRST,
         inc DESC, score DESC NULLS FIRST, userid DESC NULLS FIRST) AS rn
  FROM (SELECT id, created_at, score, userid, 0 AS inc FROM nps
        UNION ALL SELECT id, created_at, score, userid, 1 FROM prod_nps)) WHERE rn = 1
"""


def incoming_wins(new_ts: Column, old_ts: Column) -> Column:
    """Whether an incoming created_at beats the current one (NULL greatest,
    ties to the incoming row)."""
    return (F.when(new_ts.isNull(), F.lit(True))
            .when(old_ts.isNull(), F.lit(False))
            .otherwise(new_ts >= old_ts))


def replication_diff(current: DataFrame, extract: DataFrame) -> DataFrame:
    """Classify each extract row against the copy's current version."""
    w = current_responses(current).select(
        "id", F.col("created_at").alias("w_ca"), F.col("score").alias("w_score"),
        F.col("userid").alias("w_userid"), F.lit(True).alias("known"))
    x = extract.select(*COPY_COLUMNS).join(w, "id", "left")
    same = (F.col("created_at").eqNullSafe(F.col("w_ca"))
            & F.col("score").eqNullSafe(F.col("w_score"))
            & F.col("userid").eqNullSafe(F.col("w_userid")))
    change = (F.when(F.col("known").isNull(), "insert")
              .when(same, "unchanged")
              .when(incoming_wins(F.col("created_at"), F.col("w_ca")), "update")
              .otherwise("stale"))
    return x.select("id", change.alias("change"), F.col("w_ca").alias("old_created_at"),
                    F.col("created_at").alias("new_created_at"))


def nps_replicate_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update, unchanged or stale, per row of the operational extract."""
    return replication_diff(read_table(spark, data_dir, "nps"),
                            read_table(spark, data_dir, "prod_nps"))


NPS_REPLICATE_DIFF_SQL = """
WITH w AS (SELECT id, created_at, score, userid FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS FIRST,
         score DESC NULLS FIRST, userid DESC NULLS FIRST) AS rn FROM nps) WHERE rn = 1)
SELECT p.id,
       CASE WHEN w.id IS NULL THEN 'insert'
            WHEN p.created_at IS NOT DISTINCT FROM w.created_at AND p.score IS NOT DISTINCT FROM w.score
                 AND p.userid IS NOT DISTINCT FROM w.userid THEN 'unchanged'
            WHEN p.created_at IS NULL THEN 'update'
            WHEN w.created_at IS NULL THEN 'stale'
            WHEN p.created_at >= w.created_at THEN 'update'
            ELSE 'stale' END AS change,
       w.created_at AS old_created_at, p.created_at AS new_created_at
FROM prod_nps p LEFT JOIN w ON p.id = w.id
"""
