"""Load strategies. Each computes the target's next state as one DataFrame
plan and hands it to ``publish`` (stage, check, swap).

* ``full_refresh``       replace all rows, keep the target's schema.
* ``rebuild_and_swap``   build from any query, refuse an empty result; the
                         schema may change.
* ``upsert_by_key``      delete target rows whose key is staged, insert every
                         staged row (``=`` matching: a NULL key never matches,
                         duplicate staged keys all land, unstaged keys stay).
* ``merge_latest``       pool old and new rows, keep the newest version per key;
                         keys absent from the batch survive.
"""

from __future__ import annotations

import time
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordering import latest_per_key
from .gates import RowCountCheck
from .publish import (PublishResult, drop_table, existing_table, publish, quoted, rename_table,
                      sibling, table_exists, write_counted)


def coerce_to_schema(df: DataFrame, schema: T.StructType,
                     defaults: dict[str, Column] | None = None) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position and cast each value.

    Missing trailing columns take their default: the one given, else the one that
    the table declares, else NULL. Extra columns are an error. Casts run under ANSI rules, so a value that does not
    fit its column aborts the load instead of turning into NULL. Doubles bound
    for integer columns are rounded first rather than truncated.
    """
    defaults = defaults or {}
    src = df.columns
    if len(src) > len(schema.fields):
        raise ValueError(f"{len(src)} columns do not fit a {len(schema.fields)}"
                         f"-column target")
    src_types = dict(df.dtypes)
    cols = []
    for i, fld in enumerate(schema.fields):
        if i < len(src):
            c = F.col(f"`{src[i]}`")
            if (isinstance(fld.dataType, T.IntegralType)
                    and src_types[src[i]] in ("double", "float")):
                c = F.round(c)
            cols.append(c.cast(fld.dataType).alias(fld.name))
        else:
            d = defaults.get(fld.name, F.expr(fld.metadata.get("CURRENT_DEFAULT", "NULL")))
            cols.append(d.cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def full_refresh(spark: SparkSession, rows: DataFrame, target: str,
                 checks: Sequence[RowCountCheck] = (),
                 defaults: dict[str, Column] | None = None) -> PublishResult:
    """Replace every row of ``target`` with ``rows`` (an empty input empties
    the table), keeping the target's column names and types. Columns that ``rows``
    lacks at its end, such as the load time, are filled from ``defaults`` or by the
    table's own."""
    if table_exists(spark, target):
        rows = coerce_to_schema(rows, spark.table(target).schema, defaults)
    return publish(spark, rows, target, checks)


def refresh_by_name(spark: SparkSession, rows: DataFrame, target: str,
                    checks: Sequence[RowCountCheck] = ()) -> PublishResult:
    """Replace every row of the existing ``target`` with ``rows``, bound by column name.

    The stage is created like the target; columns that ``rows`` lacks take the
    default that the table declares, wherever they stand.
    """
    existing_table(spark, target)
    return publish(spark, rows, target, checks, by_name=True)


def rebuild_and_swap(spark: SparkSession, query: DataFrame | str, target: str,
                     checks: Sequence[RowCountCheck] = ()) -> PublishResult:
    """Build a new table from ``query`` (a DataFrame or Spark SQL text),
    refuse an empty result, then swap it in for ``target`` as a whole."""
    df = spark.sql(query) if isinstance(query, str) else query
    return publish(spark, df, target, checks, forbid_empty=True)


def upsert_next_state(current: DataFrame, stage: DataFrame,
                      keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Target rows whose key is not staged, plus every staged row."""
    staged_keys = stage.select(*keys).dropDuplicates()
    if null_safe:
        cond = None
        for k in keys:
            term = current[k].eqNullSafe(staged_keys[k])
            cond = term if cond is None else cond & term
        survivors = current.join(staged_keys, cond, "left_anti")
    else:
        survivors = current.join(staged_keys, list(keys), "left_anti")
    return survivors.unionByName(stage)


def upsert_by_key(spark: SparkSession, stage: DataFrame, target: str,
                  keys: Sequence[str], checks: Sequence[RowCountCheck] = (),
                  null_safe: bool = False) -> PublishResult:
    """Delete-then-insert by key, applied as one change through ``publish``."""
    current = existing_table(spark, target)
    stage = coerce_to_schema(stage, current.schema)
    return publish(spark, upsert_next_state(current, stage, keys, null_safe),
                   target, checks)


def merge_latest_state(current: DataFrame, incoming: DataFrame,
                       keys: Sequence[str], order: Sequence[Column],
                       origin_col: str = "_incoming") -> DataFrame:
    """Pool ``current`` and ``incoming`` and keep one row per key.

    ``order`` ranks rows best first; it may use the boolean ``origin_col``
    (true for incoming rows) to let new rows win ties.
    """
    pool = (current.withColumn(origin_col, F.lit(False))
            .unionByName(incoming.withColumn(origin_col, F.lit(True))))
    return latest_per_key(pool, keys, order).drop(origin_col)


def merge_latest(spark: SparkSession, incoming: DataFrame, target: str,
                 keys: Sequence[str], order: Sequence[Column],
                 checks: Sequence[RowCountCheck] = ()) -> PublishResult:
    """Latest-record-wins merge of ``incoming`` into ``target``.

    The target's file listing is fixed when it is read, so the merge works on
    a consistent snapshot; the result replaces the target only once it is
    fully written and checked.
    """
    current = existing_table(spark, target)
    incoming = coerce_to_schema(incoming, current.schema)
    return publish(spark, merge_latest_state(current, incoming, keys, order),
                   target, checks)


def overwrite_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Replace the partitions of ``target`` that ``source`` holds by its rows."""
    conf = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(conf)
    columns = ", ".join(f"`{c}`" for c in spark.table(quoted(target)).columns)
    try:
        spark.conf.set(conf, "dynamic")
        spark.sql(f"INSERT OVERWRITE TABLE {quoted(target)} SELECT {columns} FROM {quoted(source)}")
    finally:
        spark.conf.set(conf, previous)


def replace_partitions(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Overwrite exactly the partitions of ``target`` that ``rows`` holds.

    Spark empties a partition before it moves the new files in, so a kill in
    between would lose its old rows. ``rows`` is therefore written completely to a
    stage table first, and the finished stage is renamed to a redo table, which
    stays until every partition is replaced. ``finish_replacement`` carries on from
    a redo table that a killed run left.
    """
    stage = sibling(target, "stage")
    redo = sibling(target, f"redo_{time.time_ns():020d}")
    try:
        write_counted(rows, stage)
        rename_table(spark, stage, redo)
    finally:
        drop_table(spark, stage)
    overwrite_partitions(spark, redo, target)
    drop_table(spark, redo)


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Complete a replacement of partitions that was cut off.

    Replacing them again gives the same rows, however far it had come. The table it
    came from is renamed, not dropped, since another run made it.
    """
    database, _, name = target.replace("`", "").rpartition(".")
    place = f"IN `{database}` " if database else ""
    left = [r.tableName for r in spark.sql(f"SHOW TABLES {place}LIKE '{name}__redo_*'").collect()]
    for table in sorted(left):
        full = f"{database}.{table}" if database else table
        overwrite_partitions(spark, full, target)
        rename_table(spark, full, full.replace("__redo_", "__replayed_"))


def merge_latest_into_partitions(spark: SparkSession, incoming: DataFrame, target: str,
                                 keys: Sequence[str], order: Sequence[Column],
                                 partition_col: str) -> None:
    """Latest-record-wins merge that rewrites only the touched partitions.

    ``target`` is partitioned by ``partition_col``, a function of the key, so
    all versions of a key share a partition. Only the partitions the
    incoming rows fall into are read (the scan prunes the rest), merged
    and replaced. ``order`` ranks rows best first over the table's columns.
    """
    finish_replacement(spark, target)
    current = spark.table(quoted(target))
    # a table has no more partitions than its catalog lists, so these values are few
    touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    in_touched = current.where(
        F.col(partition_col).isin([v for v in touched if v is not None])
        | (F.col(partition_col).isNull() & F.lit(None in touched)))
    pool = in_touched.unionByName(incoming.select(*current.columns))
    replace_partitions(spark, latest_per_key(pool, keys, order), target)
