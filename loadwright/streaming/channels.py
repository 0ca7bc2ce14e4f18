"""First- and last-touch channel per user, maintained from two streams.

Session rows (userid, sessionid, channel) and start times (sessionid, ts)
land independently and in any order; a start time may arrive long before or
after its session row. A stream-stream join would need watermarks and would
drop such late matches, so both streams are unioned into one query and each
micro-batch updates four tables:

* ``seen_sessions`` and ``seen_timestamps``: the raw rows, partitioned by
  batch id. Re-running a batch rewrites only its own partition, so a replay
  after a crash adds nothing twice.
* ``matched_extremes``: per user, the smallest and greatest touch-order key
  among joined rows that have a timestamp row. Such rows are only ever
  added, so the batch's new joined rows (its new sessions against all start
  times seen, all sessions seen against its new start times) are merged with
  ``min``/``max``, which is idempotent.
* ``unmatched_sessions``: session rows whose sessionid has no start time yet.
  These are the only joined rows that can disappear (when a start time
  arrives), so they are kept apart; the table stays small.

First touch = min(matched min, unmatched min) and last touch = max(matched
max, unmatched max). Only the users a batch touches are recomputed, from
their extremes and their unmatched rows. Each batch still scans the seen rows
once and writes the extremes, the unmatched rows and the summary anew, so few
large batches cost less than many small ones. The summary is published as a
whole after each batch and never empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.gates import EmptyResult
from ..operators.loads import upsert_next_state
from ..operators.paths import touch_key
from ..operators.publish import Workspace, publish, table_exists
from ..session import checkpoint_root, unique_suffix
from .merges import run_available

SEEN_SESSIONS_DDL = "userid BIGINT, sessionid STRING, channel STRING, batch_id BIGINT"
SEEN_TIMESTAMPS_DDL = "sessionid STRING, ts TIMESTAMP_NTZ, batch_id BIGINT"
UNMATCHED_DDL = "userid BIGINT, sessionid STRING, channel STRING"
SUMMARY_DDL = "userid BIGINT, first_channel STRING, last_channel STRING"


def order_key() -> Column:
    """Touch-order key of a joined row, carrying its channel as ``v``."""
    return F.struct(touch_key().alias("k"), F.col("channel").alias("v"))


def extremes(rows: DataFrame, lo: str, hi: str) -> DataFrame:
    """(userid, lo, hi): smallest and greatest order key per user."""
    return rows.groupBy("userid").agg(F.min(order_key()).alias(lo),
                                      F.max(order_key()).alias(hi))


class ChannelSummaryState:
    """The tables behind the streamed summary (see module doc)."""

    def __init__(self, spark: SparkSession, workspace: Workspace):
        self.spark = spark
        self.sessions = workspace.table("seen_sessions")
        self.timestamps = workspace.table("seen_timestamps")
        self.unmatched = workspace.table("unmatched_sessions")
        self.extremes = workspace.table("matched_extremes")
        self.summary = workspace.table("channel_summary")
        for name, ddl in ((self.sessions, SEEN_SESSIONS_DDL),
                          (self.timestamps, SEEN_TIMESTAMPS_DDL)):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
                      f"PARTITIONED BY (batch_id)")
        for name, ddl in ((self.unmatched, UNMATCHED_DDL), (self.summary, SUMMARY_DDL)):
            if not table_exists(spark, name):
                spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet")
        if not table_exists(spark, self.extremes):
            empty = spark.createDataFrame([], "userid BIGINT, sessionid STRING, channel STRING, "
                                              "ts TIMESTAMP_NTZ")
            extremes(empty, "mmin", "mmax").write.format("parquet").saveAsTable(self.extremes)

    def append(self, rows: DataFrame, table: str, batch_id: int) -> None:
        """Write ``rows`` as partition ``batch_id`` of ``table``, replacing
        only that partition (so a replayed batch is not added twice)."""
        session = rows.sparkSession
        view = f"batch_rows_{unique_suffix()}"
        rows.createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) "
                        f"SELECT * FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        checkpoint_root(spark)
        self.append(batch.where(F.col("kind") == "s").select("userid", "sessionid", "channel"),
                    self.sessions, batch_id)
        self.append(batch.where(F.col("kind") == "t").select("sessionid", "ts"),
                    self.timestamps, batch_id)
        seen_s = spark.table(self.sessions).select("userid", "sessionid", "channel")
        seen_t = spark.table(self.timestamps).select("sessionid", "ts")
        new_s = (spark.table(self.sessions).where(F.col("batch_id") == batch_id)
                 .select("userid", "sessionid", "channel"))
        new_t = (spark.table(self.timestamps).where(F.col("batch_id") == batch_id)
                 .select("sessionid", "ts"))

        # joined rows with a timestamp row that this batch adds
        added = new_s.join(seen_t, "sessionid").unionByName(
            seen_s.join(new_t, "sessionid"))
        # the per-user delta and the new unmatched rows are each read twice;
        # writing them once keeps the seen tables to one scan per batch
        delta = extremes(added, "mmin", "mmax").checkpoint(eager=True)
        merged = (spark.table(self.extremes).unionByName(delta).groupBy("userid")
                  .agg(F.min("mmin").alias("mmin"), F.max("mmax").alias("mmax")))
        publish(spark, merged, self.extremes)

        # session rows still without any timestamp row
        fresh_unmatched = (new_s.join(seen_t.select("sessionid"), "sessionid", "left_anti")
                           .checkpoint(eager=True))
        kept = spark.table(self.unmatched).join(new_t.select("sessionid"), "sessionid",
                                                "left_anti")
        publish(spark, kept.unionByName(fresh_unmatched).distinct(), self.unmatched)

        # users whose first or last touch may have changed: new matched rows,
        # or new unmatched rows (rows that stopped being unmatched gained a
        # matched row, so their users are in ``delta`` already)
        touched = (delta.select("userid").unionByName(fresh_unmatched.select("userid"))
                   .distinct())
        ext = spark.table(self.extremes).join(touched, "userid", "left_semi")
        unm = extremes(spark.table(self.unmatched).join(touched, "userid", "left_semi")
                       .withColumn("ts", F.lit(None).cast("timestamp_ntz")), "umin", "umax")
        both = ext.join(unm, "userid", "full_outer")
        fresh = both.select(
            "userid",
            F.least("mmin", "umin").getField("v").alias("first_channel"),
            F.greatest("mmax", "umax").getField("v").alias("last_channel"))
        nxt = upsert_next_state(spark.table(self.summary), fresh, ["userid"])
        try:
            publish(spark, nxt, self.summary, forbid_empty=True)
        except EmptyResult:
            pass


def tagged_union(sessions: DataFrame, timestamps: DataFrame) -> DataFrame:
    """One stream of both kinds of rows, tagged 's' and 't'."""
    s = sessions.select(F.lit("s").alias("kind"), "userid", "sessionid", "channel",
                        F.lit(None).cast("timestamp_ntz").alias("ts"))
    t = timestamps.select(F.lit("t").alias("kind"), F.lit(None).cast("long").alias("userid"),
                          "sessionid", F.lit(None).cast("string").alias("channel"), "ts")
    return s.unionByName(t)


def maintain_channel_summary(spark: SparkSession, sessions: DataFrame,
                             timestamps: DataFrame, state: ChannelSummaryState,
                             checkpoint: str) -> None:
    """Run the two streams until everything landed so far is applied."""
    run_available(tagged_union(sessions, timestamps), state.apply_batch, checkpoint)
