"""Consecutive numbering within groups without sorting a group in one task.

``number_within_groups`` gives every row its 1-based rank by an order column
inside its group. Rows are cut into buckets of the order column (``order //
bucket_width``); each bucket is numbered locally in its own task, while the
bucket sizes (one small row per bucket) are prefix-summed per group to give
each bucket its offset. A group holding most of the rows is thereby spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group: str, order: str,
                         out: str = "n", bucket_width: int = 4096) -> DataFrame:
    """Add ``out``: 1-based position of each row by ``order`` within ``group``.

    ``order`` must be an integral column, unique within the group.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    sizes = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w = (Window.partitionBy(group).orderBy("_bucket")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(group, "_bucket",
                           F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_bucket").orderBy(order)
    return (b.join(offsets, [group, "_bucket"])
            .withColumn(out, F.col("_offset") + F.row_number().over(local))
            .drop("_bucket", "_offset"))
