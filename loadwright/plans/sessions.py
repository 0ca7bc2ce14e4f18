"""Session and marketing-channel jobs: first/last touch, paths, attribution.

Input: ``user_session_channel`` (userid, sessionid, channel) and
``session_timestamp`` (sessionid, ts). *Joined rows* are every session row
left-joined to every timestamp row with exactly the same sessionid, so
repeats on either side multiply and an unmatched session gets a NULL ts.
The join shuffles both sides on sessionid, a high-cardinality key with no hot
values; everything per user afterwards is either a mergeable aggregate
(min/max of an order struct, counts), combined before the shuffle, or runs on
per-(user, hour) buckets (``operators.paths``), so a crawler holding a large
share of the rows never lands in a single task.

Touch order within a user: ts ascending with NULL last, then sessionid, then
channel with NULL last; strings compare by code point. Channels are taken as
written: NULL, empty and odd spellings are values like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import nps as N
from ..functions.cleaning import clean_channel_label
from ..operators.loads import full_refresh, rebuild_and_swap
from ..operators.ordered import join_latest
from ..operators.paths import neighbour_pairs, ordered_path_chunks, ordered_paths, touch_key
from ..operators.publish import Workspace
from ..sources.tables import read_table
from .nps import current_responses


def _usc(spark, data_dir):
    return read_table(spark, data_dir, "user_session_channel")


def _st(spark, data_dir):
    return read_table(spark, data_dir, "session_timestamp")


def joined_sessions(sessions: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Every session row left-joined to every timestamp row of its sessionid."""
    return (sessions.select("userid", "sessionid", "channel")
            .join(timestamps.select("sessionid", "ts"), "sessionid", "left")
            .select("userid", "sessionid", "channel", "ts"))


def _joined(spark, data_dir):
    return joined_sessions(_usc(spark, data_dir), _st(spark, data_dir))


_JOINED_SQL = """joined AS (
  SELECT u.userid, u.sessionid, u.channel, t.ts
  FROM user_session_channel u LEFT JOIN session_timestamp t ON u.sessionid = t.sessionid)"""

_ORDER_SQL = "ts ASC NULLS LAST, sessionid ASC, channel ASC NULLS LAST"


def first_last_touch(joined: DataFrame, value: str = "channel") -> DataFrame:
    """(userid, first_channel, last_channel, first_ts, touches).

    The first and last touch are the smallest and greatest touch-order keys;
    ``value`` names the column reported for them (the channel by default).
    """
    k = F.struct(touch_key().alias("k"), F.col(value).alias("v"))
    return (joined.groupBy("userid")
            .agg(F.min(k).alias("_first"), F.max(k).alias("_last"),
                 F.count(F.lit(1)).alias("touches"))
            .select("userid", F.col("_first.v").alias("first_channel"),
                    F.col("_last.v").alias("last_channel"),
                    F.col("_first.k.v0").alias("first_ts"), "touches"))


def channel_summary(joined: DataFrame) -> DataFrame:
    return first_last_touch(joined).select("userid", "first_channel", "last_channel")


_SUMMARY_SQL = f"""WITH {_JOINED_SQL},
ranked AS (
  SELECT userid, channel,
         ROW_NUMBER() OVER (PARTITION BY userid ORDER BY {_ORDER_SQL}) AS rf,
         ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST,
                            sessionid DESC, channel DESC NULLS FIRST) AS rl
  FROM joined),
summary AS (
  SELECT userid, MAX(CASE WHEN rf = 1 THEN channel END) AS first_channel,
         MAX(CASE WHEN rl = 1 THEN channel END) AS last_channel
  FROM ranked GROUP BY userid)"""

CHANNEL_SUMMARY_REBUILD_SQL = _SUMMARY_SQL + "\nSELECT userid, first_channel, last_channel FROM summary"


def rebuild_channel_summary(spark: SparkSession, target: str,
                            sessions: DataFrame | str,
                            timestamps: DataFrame | str) -> DataFrame:
    """Rebuild ``target`` (schema.table) from the session tables and swap it
    in as a whole; an empty result raises and leaves the old table."""
    s = spark.table(sessions) if isinstance(sessions, str) else sessions
    t = spark.table(timestamps) if isinstance(timestamps, str) else timestamps
    rebuild_and_swap(spark, channel_summary(joined_sessions(s, t)), target)
    return spark.table(target)


def channel_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user first- and last-touch channel, rebuilt and swapped in."""
    ws = Workspace(spark)
    return rebuild_channel_summary(spark, ws.table("channel_summary"),
                                   _usc(spark, data_dir), _st(spark, data_dir))


def channel_touch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users won by each channel under first-touch and last-touch."""
    s = channel_summary(_joined(spark, data_dir))
    votes = (s.select(F.col("first_channel").alias("channel"),
                      F.lit(1).alias("f"), F.lit(0).alias("l"))
             .unionByName(s.select(F.col("last_channel").alias("channel"),
                                   F.lit(0).alias("f"), F.lit(1).alias("l"))))
    return (votes.groupBy("channel")
            .agg(F.sum("f").cast("long").alias("first_touch_users"),
                 F.sum("l").cast("long").alias("last_touch_users")))


CHANNEL_TOUCH_USERS_SQL = _SUMMARY_SQL + """
SELECT channel, CAST(SUM(f) AS BIGINT) AS first_touch_users, CAST(SUM(l) AS BIGINT) AS last_touch_users
FROM (SELECT first_channel AS channel, 1 AS f, 0 AS l FROM summary
      UNION ALL SELECT last_channel, 0, 1 FROM summary) GROUP BY channel
"""


def user_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's channels in touch order (NULLs kept, no deduplication)."""
    paths = ordered_paths(_joined(spark, data_dir))
    return paths.select(
        "userid", "path", F.size("path").cast("long").alias("touches"),
        F.size(F.array_distinct(F.filter("path", lambda c: c.isNotNull())))
        .alias("distinct_channels"))


def user_channel_path_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's touch path as consecutive chunks of bounded size.

    Same order and content as ``user_channel_paths``; a chunk holds one
    hour's touches (untimed touches are chunked by sessionid prefix), so a
    user with a very long history is spread over many rows.
    """
    chunks = ordered_path_chunks(_joined(spark, data_dir))
    return chunks.select("userid", "chunk_no", "path",
                         F.size("path").cast("long").alias("touches"))


USER_CHANNEL_PATHS_SQL = f"""WITH {_JOINED_SQL}
SELECT userid, list(channel ORDER BY {_ORDER_SQL}) AS path, COUNT(*) AS touches,
       CAST(COUNT(DISTINCT channel) AS INTEGER) AS distinct_channels
FROM joined GROUP BY userid
"""


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one channel follows another in users' touch paths."""
    pairs = neighbour_pairs(_joined(spark, data_dir))
    per_user = (pairs.groupBy("from_channel", "to_channel", "userid")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("from_channel", "to_channel")
            .agg(F.sum("n").cast("long").alias("transitions"),
                 F.count(F.lit(1)).alias("users")))


CHANNEL_TRANSITIONS_SQL = f"""WITH {_JOINED_SQL},
seq AS (SELECT userid, channel AS from_channel,
               LEAD(channel) OVER (PARTITION BY userid ORDER BY {_ORDER_SQL}) AS to_channel,
               LEAD(1) OVER (PARTITION BY userid ORDER BY {_ORDER_SQL}) AS has_next
        FROM joined)
SELECT from_channel, to_channel, COUNT(*) AS transitions, COUNT(DISTINCT userid) AS users
FROM seq WHERE has_next IS NOT NULL GROUP BY 1, 2
"""


def _channel_counts_per_user(joined: DataFrame) -> DataFrame:
    """(userid, channel, cnt, n): touches per user and channel, and per user."""
    per = joined.groupBy("userid", "channel").agg(F.count(F.lit(1)).alias("cnt"))
    totals = per.groupBy("userid").agg(F.sum("cnt").alias("n"))
    return per.join(totals, "userid")


def channel_linear_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear attribution: each user's unit of credit split over its touches."""
    per = _channel_counts_per_user(_joined(spark, data_dir))
    return (per.groupBy("channel")
            .agg(F.sum(F.col("cnt") / F.col("n")).alias("credit"),
                 F.sum("cnt").cast("long").alias("touches"),
                 F.count(F.lit(1)).alias("users")))


CHANNEL_LINEAR_CREDIT_SQL = f"""WITH {_JOINED_SQL},
per AS (SELECT userid, channel, COUNT(*) AS cnt FROM joined GROUP BY 1, 2),
tot AS (SELECT userid, SUM(cnt) AS n FROM per GROUP BY 1)
SELECT channel, SUM(cnt::DOUBLE / n) AS credit, CAST(SUM(cnt) AS BIGINT) AS touches,
       COUNT(*) AS users
FROM per JOIN tot USING (userid) GROUP BY channel
"""


def channel_position_credit(spark: SparkSession, data_dir: str,
                            end_share: float = 0.4) -> DataFrame:
    """Position-based attribution: ``end_share`` each to the first and last
    touch, the rest spread evenly over the touches between (one touch takes
    all, two touches half each)."""
    # one pass over the joined rows: counts and extreme order keys per
    # (user, channel), rolled up per user for the first and last touch
    k = F.struct(touch_key().alias("k"), F.col("channel").alias("v"))
    per = (_joined(spark, data_dir).groupBy("userid", "channel")
           .agg(F.count(F.lit(1)).alias("cnt"), F.min(k).alias("kmin"), F.max(k).alias("kmax")))
    ends = (per.groupBy("userid")
            .agg(F.sum("cnt").alias("n"), F.min("kmin").alias("f"), F.max("kmax").alias("l"))
            .select("userid", "n", F.col("f.v").alias("first_channel"),
                    F.col("l.v").alias("last_channel")))
    x = per.select("userid", "channel", "cnt").join(ends, "userid")
    is_first = F.col("channel").eqNullSafe(F.col("first_channel")).cast("int")
    is_last = F.col("channel").eqNullSafe(F.col("last_channel")).cast("int")
    n = F.col("n")
    ends_part = (F.when(n == 1, F.lit(1.0))
                 .when(n == 2, 0.5 * (is_first + is_last))
                 .otherwise(end_share * (is_first + is_last)))
    middle = F.when(n >= 3, (F.col("cnt") - is_first - is_last)
                    * ((1.0 - 2 * end_share) / (n - 2))).otherwise(F.lit(0.0))
    return (x.groupBy("channel")
            .agg(F.sum(ends_part + middle).alias("credit"),
                 F.sum(ends_part).alias("first_last_credit")))


CHANNEL_POSITION_CREDIT_SQL = f"""WITH {_JOINED_SQL},
seq AS (SELECT channel, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY {_ORDER_SQL}) AS pos,
               COUNT(*) OVER (PARTITION BY userid) AS n FROM joined),
sh AS (SELECT channel,
              CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
                   WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / (n - 2) END AS share,
              CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
                   WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.0 END AS fl
       FROM seq)
SELECT channel, SUM(share)::DOUBLE AS credit, SUM(fl)::DOUBLE AS first_last_credit
FROM sh GROUP BY channel
"""


def channel_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions, distinct users and joined rows per (day, channel)."""
    return (_joined(spark, data_dir)
            .groupBy(F.to_date("ts").alias("date"), "channel")
            .agg(F.countDistinct("sessionid").alias("sessions"),
                 F.countDistinct("userid").alias("users"),
                 F.count(F.lit(1)).alias("rows")))


CHANNEL_SESSIONS_DAILY_SQL = f"""WITH {_JOINED_SQL}
SELECT CAST(ts AS DATE) AS date, channel, COUNT(DISTINCT sessionid) AS sessions,
       COUNT(DISTINCT userid) AS users, COUNT(*) AS rows
FROM joined GROUP BY 1, 2
"""


def sessions_missing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine distinct session rows without a start time, with the reason.

    The rows are kept apart, unchanged, in a table of their own.
    """
    ts_state = (_st(spark, data_dir).groupBy("sessionid")
                .agg(F.max(F.col("ts").isNotNull()).alias("has_ts")))
    rows = _usc(spark, data_dir).select("userid", "sessionid", "channel").distinct()
    x = rows.join(ts_state, "sessionid", "left")
    reason = F.when(F.col("has_ts").isNull(), "no_row").when(~F.col("has_ts"), "null_ts")
    bad = (x.select("userid", "sessionid", "channel", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    target = Workspace(spark).table("sessions_quarantine")
    full_refresh(spark, bad, target)
    return spark.table(target)


SESSIONS_MISSING_TIMESTAMP_SQL = """
WITH s AS (SELECT sessionid, bool_or(ts IS NOT NULL) AS has_ts FROM session_timestamp GROUP BY 1)
SELECT DISTINCT u.userid, u.sessionid, u.channel,
       CASE WHEN s.has_ts IS NULL THEN 'no_row' ELSE 'null_ts' END AS reason
FROM user_session_channel u LEFT JOIN s ON u.sessionid = s.sessionid
WHERE s.has_ts IS NULL OR NOT s.has_ts
"""


def session_timestamp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions recorded with two or more distinct non-NULL start times."""
    return (_st(spark, data_dir).where(F.col("ts").isNotNull())
            .groupBy("sessionid")
            .agg(F.countDistinct("ts").alias("n_ts"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("n_ts") >= 2)
            .withColumn("span_seconds",
                        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts"))))


SESSION_TIMESTAMP_CONFLICTS_SQL = """
SELECT sessionid, COUNT(DISTINCT ts) AS n_ts, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       CAST(floor(epoch(MAX(ts)) - epoch(MIN(ts))) AS BIGINT) AS span_seconds
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY sessionid HAVING COUNT(DISTINCT ts) >= 2
"""


def channel_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw channel spelling with its clean label and row count.

    Rows are counted per raw value first; the Unicode cleaning then runs once
    per distinct spelling, not once per row.
    """
    raw = (_usc(spark, data_dir).groupBy(F.col("channel").alias("raw"))
           .agg(F.count(F.lit(1)).alias("rows")))
    return raw.select("raw", clean_channel_label(F.col("raw")).alias("clean"), "rows")


def channel_top3_monthly(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` channels by distinct sessions started in each month."""
    j = _joined(spark, data_dir).where(F.col("ts").isNotNull() & F.col("channel").isNotNull())
    per = (j.groupBy(F.trunc(F.col("ts"), "month").alias("month"), "channel")
           .agg(F.countDistinct("sessionid").alias("sessions")))
    w = Window.partitionBy("month").orderBy(F.col("sessions").desc(), F.col("channel").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("month", "rank", "channel", "sessions"))


CHANNEL_TOP3_MONTHLY_SQL = f"""WITH {_JOINED_SQL},
per AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, channel,
               COUNT(DISTINCT sessionid) AS sessions
        FROM joined WHERE ts IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
SELECT month, rank, channel, sessions FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY sessions DESC, channel) AS INTEGER) AS rank
  FROM per) WHERE rank <= 3
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, sessions and first-time users per day."""
    j = _joined(spark, data_dir).where(F.col("ts").isNotNull())
    active = (j.groupBy(F.to_date("ts").alias("date"))
              .agg(F.countDistinct("userid").alias("users"),
                   F.countDistinct("sessionid").alias("sessions")))
    new = (j.groupBy("userid").agg(F.min("ts").alias("first_seen"))
           .groupBy(F.to_date("first_seen").alias("date"))
           .agg(F.count(F.lit(1)).alias("new_users")))
    return (active.join(new, "date", "left")
            .select("date", "users", "sessions",
                    F.coalesce(F.col("new_users"), F.lit(0)).alias("new_users")))


DAILY_ACTIVE_USERS_SQL = f"""WITH {_JOINED_SQL},
j AS (SELECT * FROM joined WHERE ts IS NOT NULL),
fs AS (SELECT CAST(MIN(ts) AS DATE) AS date FROM j GROUP BY userid),
nu AS (SELECT date, COUNT(*) AS new_users FROM fs GROUP BY 1)
SELECT CAST(j.ts AS DATE) AS date, COUNT(DISTINCT userid) AS users,
       COUNT(DISTINCT sessionid) AS sessions, COALESCE(MAX(nu.new_users), 0) AS new_users
FROM j LEFT JOIN nu ON CAST(j.ts AS DATE) = nu.date GROUP BY 1
"""


def approx_users_per_channel(spark: SparkSession, data_dir: str,
                             lg_config_k: int = 14) -> DataFrame:
    """Exact rows and sketched distinct users per raw channel value."""
    return (_usc(spark, data_dir).groupBy("channel")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_config_k))
                 .alias("approx_users")))


def sessions_per_user_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of distinct sessions per user, exact max.

    ``percentile_approx`` keeps mergeable summaries per partition; with
    ``accuracy`` 10000 the rank error is at most 0.01% of users.
    """
    s = (_usc(spark, data_dir).select("userid", "sessionid").distinct()
         .groupBy("userid").agg(F.count(F.lit(1)).alias("s")))
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy)
    return (s.agg(F.count(F.lit(1)).alias("users"), q.alias("q"),
                  F.max("s").alias("max_sessions"))
            .select("users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_sessions"))


def new_users_by_first_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per month of their first touch, by first-touch channel."""
    f = first_last_touch(_joined(spark, data_dir))
    return (f.groupBy(F.trunc(F.col("first_ts"), "month").alias("month"),
                      F.col("first_channel"))
            .agg(F.count(F.lit(1)).alias("new_users")))


NEW_USERS_BY_FIRST_CHANNEL_MONTHLY_SQL = f"""WITH {_JOINED_SQL},
r AS (SELECT userid, channel, ts,
             ROW_NUMBER() OVER (PARTITION BY userid ORDER BY {_ORDER_SQL}) AS rn FROM joined)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, channel AS first_channel,
       COUNT(*) AS new_users
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


def sessions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, session): a single channel and its earliest start."""
    per = (_usc(spark, data_dir).groupBy("userid", "sessionid")
           .agg(F.min("channel").alias("channel"),
                F.countDistinct("channel").cast("int").alias("channels")))
    starts = (_st(spark, data_dir).groupBy("sessionid")
              .agg(F.min("ts").alias("start_ts"),
                   F.countDistinct("ts").cast("int").alias("start_times")))
    return (per.join(starts, "sessionid", "left")
            .select("userid", "sessionid", "channel", "channels", "start_ts",
                    F.coalesce(F.col("start_times"), F.lit(0)).alias("start_times")))


SESSIONS_CLEAN_SQL = """
WITH per AS (SELECT userid, sessionid, MIN(channel) AS channel,
                    CAST(COUNT(DISTINCT channel) AS INTEGER) AS channels
             FROM user_session_channel GROUP BY 1, 2),
st AS (SELECT sessionid, MIN(ts) AS start_ts, CAST(COUNT(DISTINCT ts) AS INTEGER) AS start_times
       FROM session_timestamp GROUP BY 1)
SELECT per.userid, per.sessionid, per.channel, per.channels, st.start_ts,
       COALESCE(st.start_times, 0) AS start_times
FROM per LEFT JOIN st ON per.sessionid = st.sessionid
"""


# --------------------------------------------------------------------------
# Survey scores by session history

def nps_by_touch_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered NPS of respondents grouped by first-touch and last-touch channel.

    Answers are reduced to one row per user before meeting the one-row-per-user
    channel summary, so a respondent who answers very often does not skew the
    join.
    """
    s = F.col("score")
    answers = (read_table(spark, data_dir, "nps").where(F.col("userid").isNotNull())
               .groupBy("userid")
               .agg(F.count(F.lit(1)).alias("responses"), *N.answered_counts(s)))
    summary = channel_summary(_joined(spark, data_dir))
    x = answers.join(summary, "userid").select(
        "userid", "responses", "answered", "promoters", "detractors",
        F.explode(F.array(
            F.struct(F.lit("first").alias("touch"), F.col("first_channel").alias("channel")),
            F.struct(F.lit("last").alias("touch"), F.col("last_channel").alias("channel"))))
        .alias("t"))
    agg = (x.groupBy(F.col("t.touch").alias("touch"), F.col("t.channel").alias("channel"))
           .agg(F.count(F.lit(1)).alias("users"),
                F.sum("responses").cast("long").alias("responses"),
                F.sum("answered").cast("long").alias("answered"),
                F.sum("promoters").alias("promoters"),
                F.sum("detractors").alias("detractors")))
    return agg.select("touch", "channel", "users", "responses", "answered",
                      N.nps_from_counts(F.col("promoters"), F.col("detractors"),
                                        F.col("answered")).alias("nps"))


NPS_BY_TOUCH_CHANNEL_SQL = _SUMMARY_SQL + """,
x AS (SELECT n.userid, n.score, s.first_channel, s.last_channel
      FROM nps n JOIN summary s ON n.userid = s.userid)
SELECT touch, channel, COUNT(DISTINCT userid) AS users, COUNT(*) AS responses,
       COUNT(score) AS answered,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE)
         / NULLIF(COUNT(score), 0) AS nps
FROM (SELECT userid, score, 'first' AS touch, first_channel AS channel FROM x
      UNION ALL SELECT userid, score, 'last', last_channel FROM x)
GROUP BY 1, 2
"""


def answer_sessions(answers: DataFrame, joined: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each answer with the respondent's last session at or before it.

    An answer without user, time or such a session keeps NULLs. Sessions that
    began at the same time rank by sessionid, then channel (NULL greatest).
    """
    matched = join_latest(answers.select("id", "userid", "created_at", "score"), joined, "userid",
                          "created_at", "ts", ties=["sessionid", "channel"], match="s", blocks=blocks)
    return matched.select("id", "userid", "created_at", "score", "s.sessionid", "s.channel",
                          F.col("s.ts").alias("session_ts"),
                          F.timestamp_diff("SECOND", F.col("s.ts"), F.col("created_at"))
                          .alias("seconds_since"))


def nps_answer_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session that led to each survey answer, for scores by channel as of answering."""
    return answer_sessions(current_responses(read_table(spark, data_dir, "nps")),
                           _joined(spark, data_dir))


NPS_ANSWER_SESSION_SQL = f"""WITH {_JOINED_SQL},
answers AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS FIRST,
         score DESC NULLS FIRST, userid DESC NULLS FIRST) AS version FROM nps),
ranked AS (
  SELECT a.*, j.sessionid, j.channel, j.ts,
         ROW_NUMBER() OVER (PARTITION BY a.id ORDER BY j.ts DESC NULLS LAST, j.sessionid DESC,
                            j.channel DESC NULLS FIRST) AS nth
  FROM answers a LEFT JOIN joined j ON j.userid = a.userid AND j.ts <= a.created_at
  WHERE version = 1)
SELECT id, userid, created_at, score, sessionid, channel, ts AS session_ts,
       CAST(FLOOR(EPOCH(created_at - ts)) AS BIGINT) AS seconds_since
FROM ranked WHERE nth = 1
"""


def nps_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered NPS by how long the respondent had been visiting.

    The per-user first_seen table has one row per user; adaptive execution
    splits the partition of a very frequent respondent on the answer side.
    """
    first_seen = (_joined(spark, data_dir).where(F.col("ts").isNotNull())
                  .groupBy("userid").agg(F.min("ts").alias("first_seen")))
    answers = (read_table(spark, data_dir, "nps")
               .where(F.col("userid").isNotNull() & F.col("created_at").isNotNull())
               .select("userid", "created_at", "score"))
    x = answers.join(first_seen, "userid", "left")
    days = F.timestamp_diff("DAY", F.col("first_seen"), F.col("created_at"))
    tenure = (F.when(F.col("first_seen").isNull(), "no_sessions")
              .when(F.col("created_at") < F.col("first_seen"), "before_first_session")
              .when(days < 7, "0-6").when(days < 30, "7-29")
              .when(days < 90, "30-89").otherwise("90+"))
    s = F.col("score")
    return (x.groupBy(tenure.alias("tenure"))
            .agg(F.count(F.lit(1)).alias("responses"), F.count(s).alias("answered"),
                 N.nps_answered(s).alias("nps")))


NPS_BY_TENURE_SQL = f"""WITH {_JOINED_SQL},
fs AS (SELECT userid, MIN(ts) AS first_seen FROM joined WHERE ts IS NOT NULL GROUP BY 1),
x AS (SELECT n.score, n.created_at, fs.first_seen,
             floor((epoch(n.created_at) - epoch(fs.first_seen)) / 86400) AS d
      FROM nps n LEFT JOIN fs ON n.userid = fs.userid
      WHERE n.userid IS NOT NULL AND n.created_at IS NOT NULL)
SELECT CASE WHEN first_seen IS NULL THEN 'no_sessions'
            WHEN created_at < first_seen THEN 'before_first_session'
            WHEN d < 7 THEN '0-6' WHEN d < 30 THEN '7-29' WHEN d < 90 THEN '30-89'
            ELSE '90+' END AS tenure,
       COUNT(*) AS responses, COUNT(score) AS answered,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 9 AND 10) - COUNT(*) FILTER (WHERE score < 7) AS DOUBLE)
         / NULLIF(COUNT(score), 0) AS nps
FROM x GROUP BY 1
"""


# --------------------------------------------------------------------------
# Data-quality and merged-label views

def session_channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions logged with more than one channel value (NULL counts as a
    value), which make a session's channel ambiguous.

    A session has a handful of rows, so distinct values are counted as set
    sizes in one hash aggregate (no row duplication for several distincts).
    """
    no_channel = F.lit("\u0000")
    per = (_usc(spark, data_dir).groupBy("sessionid")
           .agg(F.collect_set(F.coalesce(F.col("channel"), no_channel)).alias("_values"),
                F.collect_set("userid").alias("_users"),
                F.count(F.lit(1)).alias("rows")))
    return (per.where(F.size("_values") >= 2)
            .select("sessionid", F.size("_values").alias("n_channels"),
                    F.array_sort(F.array_remove("_values", no_channel)).alias("channels"),
                    F.array_contains("_values", no_channel).alias("has_null"),
                    F.size("_users").cast("long").alias("users"), "rows"))


SESSION_CHANNEL_CONFLICTS_SQL = """
SELECT sessionid, CAST(COUNT(DISTINCT coalesce(channel, chr(0))) AS INTEGER) AS n_channels,
       list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))) AS channels,
       bool_or(channel IS NULL) AS has_null, COUNT(DISTINCT userid) AS users, COUNT(*) AS rows
FROM user_session_channel GROUP BY sessionid
HAVING COUNT(DISTINCT coalesce(channel, chr(0))) >= 2
"""


def channel_clean_touch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- and last-touch users per clean channel label.

    The touch order uses the raw values; only the reported first and last
    channels are mapped to their clean label, so spelling variants of one
    channel are counted together. The label mapping is computed once per
    distinct raw value.
    """
    usc = _usc(spark, data_dir)
    labels = (usc.select(F.col("channel").alias("raw")).distinct()
              .select("raw", clean_channel_label(F.col("raw")).alias("clean")))
    s = channel_summary(joined_sessions(usc, _st(spark, data_dir)))
    votes = (s.select(F.col("first_channel").alias("raw"), F.lit(1).alias("f"),
                      F.lit(0).alias("l"))
             .unionByName(s.select(F.col("last_channel").alias("raw"), F.lit(0).alias("f"),
                                   F.lit(1).alias("l"))))
    per_raw = votes.groupBy("raw").agg(F.sum("f").alias("f"), F.sum("l").alias("l"))
    x = per_raw.join(labels, per_raw.raw.eqNullSafe(labels.raw), "left")
    return (x.groupBy("clean")
            .agg(F.sum("f").cast("long").alias("first_touch_users"),
                 F.sum("l").cast("long").alias("last_touch_users"),
                 F.count(F.lit(1)).alias("spellings")))
