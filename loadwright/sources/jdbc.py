"""Database tables over JDBC: parallel extract and replacing export.

``extract_parallel`` splits a table scan into ``num_partitions`` range
queries on a numeric column (normally the primary key); the bounds come from
one ``MIN``/``MAX`` query pushed to the database, so no rows pass through the
driver. Each partition is its own query, so a consistent "as of one moment"
copy needs a database snapshot: pass a ``session_init`` statement that opens
one (for example a repeatable-read transaction), or read from a replica that
is not being written.

``export_replace`` writes a DataFrame into a database table with ``truncate``
semantics (the table keeps its definition). JDBC commits per partition, so a
failure can leave a partial table; callers that need all-or-nothing write to
a staging table and swap it in on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_parallel(spark: SparkSession, url: str, table: str, column: str,
                     num_partitions: int, properties: dict[str, str] | None = None,
                     session_init: str | None = None) -> DataFrame:
    """Read the whole of ``table`` in ``num_partitions`` range slices."""
    props = dict(properties or {})
    if session_init:
        props["sessionInitStatement"] = session_init
    bounds = (spark.read.format("jdbc").options(**props)
              .option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return (spark.read.format("jdbc").options(**props).option("url", url)
                .option("dbtable", table).load())
    return (spark.read.format("jdbc").options(**props)
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", column)
            .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions))
            .load())


def export_replace(df: DataFrame, url: str, table: str,
                   properties: dict[str, str] | None = None,
                   batch_size: int = 10000) -> None:
    """Replace the rows of database table ``table`` with ``df``."""
    (df.write.format("jdbc").options(**(properties or {}))
     .option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .mode("overwrite").save())
