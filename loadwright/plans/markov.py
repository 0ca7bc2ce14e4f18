"""Multi-touch attribution by removal effect, with whole paths as the chain.

Each user's touches form one path, which ends in a conversion when the user's
latest answered survey score is a promoter score (9 or 10). Removing a channel
sends every path through it to "no conversion". Its removal effect is therefore
the share of converting users who touched it, and one aggregate over distinct
(user, channel) pairs gives the effect of all channels at once, however many
there are.

Labels are cleaned (case, white space, invisible characters) so spelling
variants form one channel; a missing or empty label is the channel ``(none)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import nps as N
from ..functions.cleaning import clean_channel_label
from ..sources.tables import read_table
from .sessions import _usc

NONE_LABEL = "(none)"


def labelled_touches(sessions: DataFrame) -> DataFrame:
    """(userid, channel, touches): how often each user touched each clean label."""
    counted = (sessions.where(F.col("userid").isNotNull())
               .groupBy("userid", F.col("channel").alias("raw")).agg(F.count(F.lit(1)).alias("n")))
    label = F.coalesce(clean_channel_label(F.col("raw")), F.lit(NONE_LABEL))
    labels = counted.select("raw").distinct().withColumn("channel", label)
    return (counted.join(labels, counted["raw"].eqNullSafe(labels["raw"]))
            .groupBy("userid", "channel").agg(F.sum("n").alias("touches")))


def outcomes(nps: DataFrame) -> DataFrame:
    """(userid, converted): latest answered score is a promoter score."""
    answered = F.when(F.col("score").isNotNull() & F.col("created_at").isNotNull(),
                      F.struct("created_at", "id", "score"))
    latest = (nps.where(F.col("userid").isNotNull()).groupBy("userid")
              .agg(F.max(answered).alias("l")))
    return latest.select("userid", N.is_promoter(F.col("l.score")).alias("converted"))


def removal_effects(touches: DataFrame, outcome: DataFrame) -> DataFrame:
    """Removal effect and credit of each channel.

    ``conversion_probability`` is what is left of the conversion rate without
    the channel; ``credit_share`` divides the effects by their sum, and
    ``attributed_conversions`` hands out the observed conversions that way.
    Without any conversion all of them are 0.
    """
    paths = touches.join(outcome, "userid", "left").withColumn(
        "converted", F.coalesce("converted", F.lit(False)))
    users = paths.groupBy("userid").agg(F.first("converted").alias("converted")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("conversions"))
    channels = paths.groupBy("channel").agg(F.sum("touches").alias("touches"),
                                            F.count_if("converted").alias("lost"))
    total = channels.agg(F.sum("lost").alias("all_lost"))
    share = F.coalesce(F.try_divide(F.col("lost"), F.col("all_lost")), F.lit(0.0))
    # users and total are one row each
    return channels.join(users).join(total).select(
        "channel", "touches",
        ((F.col("conversions") - F.col("lost")) / F.col("users")).alias("conversion_probability"),
        F.coalesce(F.try_divide(F.col("lost"), F.col("conversions")), F.lit(0.0)).alias("removal_effect"),
        share.alias("credit_share"), (share * F.col("conversions")).alias("attributed_conversions"))


def channel_markov_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal-effect attribution of promoter outcomes to channels."""
    return removal_effects(labelled_touches(_usc(spark, data_dir)),
                           outcomes(read_table(spark, data_dir, "nps")))
