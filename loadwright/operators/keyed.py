"""Latest-wins merges that read and write only the parts of a table that a batch touches.

A table is laid out by a hash of its key: one partition per hash bucket. All
versions of a key share a bucket, so a batch is merged bucket by bucket and the
others are neither read nor written. The first merge into a table without this
layout rewrites it once; the name of its last column then tells the number of
buckets to every later merge. A table that has outgrown its buckets is laid out
anew, so each merge costs as much as the buckets that it touches.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .loads import coerce_to_schema, finish_replacement, merge_latest_state, replace_partitions
from .publish import existing_table, publish

#: Rows for which a newly laid out table gets a bucket, and the most buckets it gets.
BUCKET_ROWS, MOST_BUCKETS = 4_000_000, 8192
#: A table is laid out anew once its buckets hold so many times those rows.
OUTGROWN = 4
_COLUMN = re.compile(r"_bucket_of_(\d+)")


def bucket_column(table: DataFrame) -> str | None:
    """The column by which ``table`` is laid out, if it is."""
    return next((c for c in table.columns if _COLUMN.fullmatch(c)), None)


def table_rows(table: DataFrame) -> DataFrame:
    """``table`` without the column that only serves its layout."""
    return table.drop(*filter(None, [bucket_column(table)]))


def _with_bucket(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    buckets = int(_COLUMN.fullmatch(column)[1])
    return rows.withColumn(column, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def merge_latest_by_bucket(spark: SparkSession, incoming: DataFrame, target: str,
                           keys: Sequence[str], order: Sequence[Column],
                           bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge ``incoming`` into ``target`` and keep the best version of each key.

    ``order`` ranks versions best first, as for ``merge_latest``. An empty batch
    changes nothing in a table that is laid out already. A merge that was killed
    while it replaced buckets is completed first, so no old row is lost.
    """
    finish_replacement(spark, target)
    current = existing_table(spark, target)
    column = bucket_column(current)
    incoming = coerce_to_schema(incoming, table_rows(current).schema)
    # counting a Parquet table reads no column
    wanted = min(MOST_BUCKETS, 1 + current.count() // bucket_rows)
    if column is None or wanted > OUTGROWN * int(_COLUMN.fullmatch(column)[1]):
        column = f"_bucket_of_{wanted}"
        merged = merge_latest_state(table_rows(current), incoming, keys, order)
        # rebalancing gives each bucket one file, or several if it is large
        publish(spark, _with_bucket(merged, keys, column).hint("rebalance", column), target,
                partition_by=[column])
        return
    incoming = _with_bucket(incoming, keys, column)
    # at most as many values as the table has buckets
    touched = [r[0] for r in incoming.select(column).distinct().collect()]
    if touched:
        merged = merge_latest_state(current.where(F.col(column).isin(touched)), incoming,
                                    [column, *keys], order)
        replace_partitions(spark, merged.hint("rebalance", column), target)
