"""Ordered touch paths without sorting a whole user in one task.

Attribution orders each user's joined session rows by (ts ascending, NULL
last; sessionid; channel, NULL last). Some users are huge (a crawler may hold
a large share of all rows), so a window partitioned by user alone would put
that user's rows into one task.

Neighbour pairs and whole paths are therefore made from blocks of one total
order (``operators.ordered``): a frequent user fills several blocks, and only
each block's first and last element, or its sorted part of the path, crosses to
the per-user step. Path chunks are cut by time instead, so that they stay the
same from run to run: a chunk is the hour of ``ts`` for timed rows, and the first
two characters of ``sessionid`` for untimed ones (which sort last, by sessionid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import nulls_last_key
from .ordered import BLOCK, deal_in_order

BUCKET_COLS = ("_b_untimed", "_b_hour", "_b_prefix")


def touch_key(ts: str = "ts", sessionid: str = "sessionid",
              channel: str = "channel") -> Column:
    """Struct comparing in touch order; ``min``/``max`` give first/last touch."""
    return nulls_last_key(ts, sessionid, channel)


def with_buckets(df: DataFrame, ts: str = "ts",
                 sessionid: str = "sessionid") -> DataFrame:
    untimed = F.col(ts).isNull()
    return df.select(
        "*",
        untimed.alias("_b_untimed"),
        F.date_trunc("hour", F.col(ts)).alias("_b_hour"),
        F.when(untimed, F.substring(F.col(sessionid), 1, 2)).alias("_b_prefix"))


def _touch_order(ts: str, sessionid: str, channel: str):
    return [F.col(ts).asc_nulls_last(), F.col(sessionid).asc(),
            F.col(channel).asc_nulls_last()]


def neighbour_pairs(joined: DataFrame, user: str = "userid", ts: str = "ts",
                    sessionid: str = "sessionid", channel: str = "channel",
                    value: str | None = None, blocks: int | None = None) -> DataFrame:
    """Every pair of consecutive touches: (user, from_channel, to_channel).

    Touches are ordered by (ts, sessionid, channel); the pair holds the
    ``value`` column of the two touches (the channel itself by default).
    Pairs inside a block come from ``lead`` over (user, block); pairs that
    straddle two blocks join the last touch of one with the user's first touch
    in the next.
    """
    value = value or channel
    cols = [user, ts, sessionid, channel] + ([value] if value != channel else [])
    order = _touch_order(ts, sessionid, channel)
    dealt = deal_in_order(joined.select(*cols), user, *order, blocks=blocks)
    w = Window.partitionBy(user, BLOCK).orderBy(*order)
    marked = dealt.select(
        user, BLOCK, F.col(value).alias("_v"),
        F.lead(value).over(w).alias("_next"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        F.lag(F.lit(1)).over(w).isNull().alias("_is_first"))
    inner = (marked.where(~F.col("_is_last"))
             .select(user, F.col("_v").alias("from_channel"),
                     F.col("_next").alias("to_channel")))
    ends = (marked.where(F.col("_is_last") | F.col("_is_first"))
            .groupBy(user, BLOCK)
            .agg(F.max(F.when(F.col("_is_first"), F.struct(F.col("_v").alias("c"))))
                 .alias("_first"),
                 F.max(F.when(F.col("_is_last"), F.struct(F.col("_v").alias("c"))))
                 .alias("_last")))
    wu = Window.partitionBy(user).orderBy(BLOCK)
    across = (ends.select(user, F.col("_last.c").alias("from_channel"),
                          F.lead(F.col("_first")).over(wu).alias("_nf"))
              .where(F.col("_nf").isNotNull())
              .select(user, "from_channel", F.col("_nf.c").alias("to_channel")))
    return inner.unionByName(across)


def _sorted_bucket_touches(joined: DataFrame, user: str, ts: str, sessionid: str,
                           channel: str) -> DataFrame:
    """(user, _bk, _chs): each (user, bucket)'s channels in touch order, with a
    struct ``_bk`` that compares in bucket order."""
    b = with_buckets(joined.select(user, ts, sessionid, channel), ts, sessionid)
    per_bucket = (b.groupBy(user, *BUCKET_COLS)
                  .agg(F.array_sort(F.collect_list(F.struct(
                      touch_key(ts, sessionid, channel).alias("k"),
                      F.col(channel).alias("c")))).alias("_touches")))
    return per_bucket.select(
        user, F.struct(F.col("_b_untimed"), F.col("_b_hour").isNull(),
                       F.col("_b_hour"), F.col("_b_prefix").isNull(),
                       F.col("_b_prefix")).alias("_bk"),
        F.transform("_touches", lambda t: t["c"]).alias("_chs"))


def ordered_paths(joined: DataFrame, user: str = "userid", ts: str = "ts",
                  sessionid: str = "sessionid", channel: str = "channel",
                  blocks: int | None = None) -> DataFrame:
    """(user, path): each user's channels in touch order, as one array.

    The path of a user is inherently one value, so its size is that user's
    touch count; each block is sorted in its own task first and the per-user
    step only concatenates sorted arrays.
    """
    dealt = deal_in_order(joined.select(user, ts, sessionid, channel), user,
                          *_touch_order(ts, sessionid, channel), blocks=blocks)
    parts = dealt.groupBy(user, BLOCK).agg(F.array_sort(F.collect_list(F.struct(
        touch_key(ts, sessionid, channel).alias("k"), F.col(channel).alias("c")))).alias("_touches"))
    return (parts.groupBy(user)
            .agg(F.array_sort(F.collect_list(F.struct(BLOCK, F.col("_touches.c").alias("c"))))
                 .alias("_parts"))
            .select(user, F.flatten("_parts.c").alias("path")))


def ordered_path_chunks(joined: DataFrame, user: str = "userid", ts: str = "ts",
                        sessionid: str = "sessionid", channel: str = "channel"
                        ) -> DataFrame:
    """(user, chunk_no, path): each user's path cut into consecutive chunks.

    A chunk is one bucket's touches in order; ``chunk_no`` (0-based) numbers
    a user's non-empty buckets in touch order, so concatenating the chunks by
    ``chunk_no`` gives the user's whole path. No value holds more than one
    bucket, and the per-user numbering sees one small row per bucket.
    """
    per_bucket = _sorted_bucket_touches(joined, user, ts, sessionid, channel)
    w = Window.partitionBy(user).orderBy("_bk")
    return per_bucket.select(user, (F.row_number().over(w) - 1).cast("int").alias("chunk_no"),
                             F.col("_chs").alias("path"))
