"""Reports with one row per user or per cohort of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import nps as N
from ..functions.cleaning import clean_channel_label
from ..operators.loads import rebuild_and_swap
from ..operators.publish import Workspace
from ..sources.tables import read_table
from .nps import NPS_USER_LEVEL_SQL, current_responses, nps_user_level
from .sessions import _JOINED_SQL, _SUMMARY_SQL, _joined, first_last_touch


def user_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in each month, how many are active in each later month.

    Sessions are reduced to distinct (user, month) pairs first, so a very
    active user weighs no more than any other.
    """
    active = (_joined(spark, data_dir).where(F.col("ts").isNotNull())
              .select("userid", F.trunc("ts", "month").alias("month")).distinct())
    first = active.groupBy("userid").agg(F.min("month").alias("cohort"))
    month_no = ((F.year("month") - F.year("cohort")) * 12
                + F.month("month") - F.month("cohort")).cast("int")
    counts = (active.join(first, "userid").groupBy("cohort", month_no.alias("month_no"))
              .agg(F.count(F.lit(1)).alias("users")))
    everyone = F.max(F.when(F.col("month_no") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_users", everyone)
            .withColumn("retention", F.col("users") / F.col("cohort_users")))


USER_RETENTION_MONTHLY_SQL = f"""WITH {_JOINED_SQL},
active AS (SELECT DISTINCT userid, date_trunc('month', ts)::DATE AS m FROM joined WHERE ts IS NOT NULL),
first AS (SELECT userid, MIN(m) AS cohort FROM active GROUP BY 1),
size AS (SELECT cohort, COUNT(*) AS cohort_users FROM first GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INT) AS month_no, COUNT(*) AS users,
       cohort_users, COUNT(*) / cohort_users::DOUBLE AS retention
FROM active JOIN first USING (userid) JOIN size USING (cohort) GROUP BY cohort, m, cohort_users
"""


def monthly_growth(joined: DataFrame) -> DataFrame:
    """New, retained, reactivated and lapsed users of each month.

    Sessions are reduced to distinct (user, month) pairs; each pair looks only at the
    months next to it in which the user was active.
    """
    active = (joined.where(F.col("ts").isNotNull())
              .select("userid", F.trunc("ts", "month").alias("month")).distinct())
    order = Window.partitionBy("userid").orderBy("month")
    near = active.select("month", F.lag("month").over(order).alias("before"),
                         F.lead("month").over(order).alias("after"))
    following = F.add_months("month", 1)
    present = near.select("month", F.when(F.col("before").isNull(), "new").when(
        F.col("before") == F.add_months("month", -1), "retained").otherwise("back").alias("how"))
    gone = (near.where(F.col("after").isNull() | (F.col("after") != following))
            .select(following.alias("month"), F.lit("gone").alias("how")))
    how = F.col("how")
    months = present.union(gone).groupBy("month").agg(
        F.count_if(how != "gone").alias("active"), F.count_if(how == "new").alias("new_users"),
        F.count_if(how == "retained").alias("retained"),
        F.count_if(how == "back").alias("reactivated"), F.count_if(how == "gone").alias("lapsed"))
    # nobody can be said to have lapsed in a month that has not begun; there are few months
    latest = F.max(F.when(F.col("active") > 0, F.col("month"))).over(Window.partitionBy())
    return months.withColumn("_latest", latest).where("month <= _latest").drop("_latest")


def user_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth accounting of active users per month."""
    return monthly_growth(_joined(spark, data_dir))


USER_GROWTH_MONTHLY_SQL = f"""WITH {_JOINED_SQL},
active AS (SELECT DISTINCT userid, date_trunc('month', ts)::DATE AS m FROM joined WHERE ts IS NOT NULL),
months AS (SELECT m FROM active UNION SELECT (m + INTERVAL 1 MONTH)::DATE FROM active),
users AS (
  SELECT months.m, a.userid, BOOL_OR(a.m = months.m) AS now,
         BOOL_OR(a.m = months.m - INTERVAL 1 MONTH) AS just_before, BOOL_OR(a.m < months.m) AS earlier
  FROM months JOIN active a ON a.m <= months.m
  WHERE months.m <= (SELECT MAX(m) FROM active) GROUP BY 1, 2)
SELECT m AS month, COUNT(*) FILTER (WHERE now) AS active,
       COUNT(*) FILTER (WHERE now AND NOT earlier) AS new_users,
       COUNT(*) FILTER (WHERE now AND just_before) AS retained,
       COUNT(*) FILTER (WHERE now AND earlier AND NOT just_before) AS reactivated,
       COUNT(*) FILTER (WHERE NOT now AND just_before) AS lapsed
FROM users GROUP BY m HAVING BOOL_OR(now OR just_before)
"""


def user_summary(joined: DataFrame, answers: DataFrame) -> DataFrame:
    """Channels, activity span and latest score of every user with a session or an answer."""
    seen = joined.groupBy("userid").agg(F.countDistinct("sessionid").alias("sessions"),
                                        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    touches = first_last_touch(joined).select("userid", "first_channel", "last_channel")
    return (touches.join(seen, "userid").join(answers, "userid", "full")
            .select("userid", "first_channel", "last_channel",
                    F.coalesce("sessions", F.lit(0)).alias("sessions"), "first_seen", "last_seen",
                    F.coalesce("responses", F.lit(0)).alias("responses"), "last_score", "category"))


def user_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of one row per user; an empty result leaves the old one."""
    target = Workspace(spark).table("user_summary")
    rebuild_and_swap(spark, user_summary(_joined(spark, data_dir), nps_user_level(spark, data_dir)), target)
    return spark.table(target)


USER_SUMMARY_REBUILD_SQL = f"""{_SUMMARY_SQL},
seen AS (SELECT userid, COUNT(DISTINCT sessionid) AS sessions, MIN(ts) AS first_seen, MAX(ts) AS last_seen
         FROM joined GROUP BY 1),
answers AS ({NPS_USER_LEVEL_SQL})
SELECT COALESCE(s.userid, a.userid) AS userid, first_channel, last_channel, COALESCE(sessions, 0) AS sessions,
       first_seen, last_seen, COALESCE(responses, 0) AS responses, last_score, category
FROM summary s JOIN seen USING (userid) FULL JOIN answers a ON s.userid = a.userid
"""


def weighted_nps(joined: DataFrame, responses: DataFrame) -> DataFrame:
    """Per month: response rate, NPS, and NPS with each channel weighted by its active users.

    Users belong to the clean label of their first channel. Channels whose users
    answer often weigh no more in ``nps_weighted`` than their share of active users;
    those without any answer are left out of it, and ``covered`` tells how much is left.
    Answers of users without a session in that month don't count.
    """
    active = (joined.where(F.col("ts").isNotNull())
              .select("userid", F.trunc("ts", "month").alias("month")).distinct())
    first = first_last_touch(joined).select("userid", "first_channel")
    labels = first.select("first_channel").distinct().withColumn(
        "label", clean_channel_label(F.col("first_channel")))
    groups = (first.join(labels, first["first_channel"].eqNullSafe(labels["first_channel"]))
              .select("userid", "label"))
    answers = (responses.where(F.col("score").isNotNull())
               .groupBy("userid", F.trunc("created_at", "month").alias("month"))
               .agg(*N.answered_counts(F.col("score"))))
    per_group = (active.join(groups, "userid").join(answers, ["userid", "month"], "left")
                 .groupBy("month", "label")
                 .agg(F.count(F.lit(1)).alias("users"), F.count("answered").alias("respondents"),
                      F.sum("answered").alias("answered"),
                      F.sum(F.col("promoters") - F.col("detractors")).alias("balance")))
    heard = F.when(F.col("answered") > 0, F.col("users"))
    users, heard_users = F.sum("users"), F.coalesce(F.sum(heard), F.lit(0))
    return per_group.groupBy("month").agg(
        users.alias("active_users"), F.sum("respondents").alias("respondents"),
        (F.sum("respondents") / users).alias("response_rate"),
        (F.sum("balance") / F.sum("answered")).alias("nps"),
        F.try_divide(F.sum(heard * F.col("balance") / F.col("answered")), heard_users)
        .alias("nps_weighted"),
        (heard_users / users).alias("covered"))


def nps_weighted_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly survey response rate and channel-weighted NPS."""
    return weighted_nps(_joined(spark, data_dir), current_responses(read_table(spark, data_dir, "nps")))
