"""Work that needs a key's rows in order, spread over tasks whatever their number.

A window over a key puts all its rows into one task. Here all rows are dealt out
in one total order (key first), so a very frequent key fills several blocks and a
block never holds more than its share. What a row needs from earlier blocks of
its key is one value per block edge.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import nulls_last_key
from ..session import checkpoint_root

BLOCK = "_block"


def deal_in_order(rows: DataFrame, *order: Column | str, blocks: int | None = None) -> DataFrame:
    """Number the ``_block`` of each row, ascending in ``order``.

    Rows equal in ``order`` share a block. The result is checkpointed, since the
    edges between blocks come from a sample and must not move when it is read again.
    ``blocks`` defaults to what the session's shuffles use.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*([blocks] if blocks else []), *order)
    return dealt.withColumn(BLOCK, F.spark_partition_id()).checkpoint()


def join_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                ties: Sequence[str] = (), match: str = "match", blocks: int | None = None
                ) -> DataFrame:
    """Add to each ``left`` row the latest ``right`` row of its key at or before its time.

    The matched row is the struct column ``match``, NULL if there is none or if key
    or time are NULL. Of right rows with the same time, the one greatest in ``ties``
    wins, NULL being greatest. Every left row stays, repeated ones too.
    """
    dated = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    row, found = F.struct(*left.columns), F.struct(*right.columns)
    nothing = F.lit(None)
    events = left.where(dated).select(
        F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(True).alias("_asks"),
        row.alias("_row"), nothing.cast(right.select(found).schema[0].dataType).alias("_match"))
    history = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
               .select(F.col(key).alias("_key"), F.col(right_time).alias("_time"),
                       F.lit(False).alias("_asks"),
                       nothing.cast(left.select(row).schema[0].dataType).alias("_row"),
                       found.alias("_match")))
    # a question comes after all that happened by its time
    order = ["_time", "_asks", nulls_last_key(*(F.col("_match")[tie] for tie in ties or [right_time]))]
    dealt = deal_in_order(history.union(events), "_key", *order, blocks=blocks)
    so_far = Window.partitionBy("_key", BLOCK).orderBy(*order)
    asked = (dealt.withColumn("_match", F.last("_match", ignorenulls=True).over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("_asks"))
    # only a key that began in an earlier block brings something over an edge
    earlier = Window.partitionBy("_key").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    brought = (dealt.groupBy("_key", BLOCK)
               .agg(F.max_by("_match", F.when(~F.col("_asks"), F.struct(*order))).alias("_latest"))
               .withColumn("_brought", F.last("_latest", ignorenulls=True).over(earlier))
               .where("_brought IS NOT NULL").drop("_latest"))
    matched = (asked.join(brought, ["_key", BLOCK], "left")
               .select("_row.*", F.coalesce("_match", "_brought").alias(match)))
    undated = left.where(~dated).withColumn(match, nothing.cast(matched.schema[match].dataType))
    return matched.unionByName(undated)
