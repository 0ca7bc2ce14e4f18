"""Staged CSV objects: the hand-over format for bulk loads.

Writing: UTF-8, no index, optional header, a NULL written as an empty field,
quotes doubled inside quoted fields, leading and trailing spaces kept, and
timestamps to the microsecond. Each object lives under a key made of schema
and table (``<root>/<schema>-<table>``) and replaces an earlier one.

Reading: the target's column types bound by position, in ``FAILFAST`` mode,
so a row that doesn't fit those types fails the read instead of being dropped
or nulled. Validation is lazy: callers must materialise every column (for
example by writing the stage table) for the check to happen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Text form of zoneless timestamps in staged files (microsecond precision).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def stage_key(root: str, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{schema}-{table}"


def write_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Write ``df`` as CSV under ``path``, replacing what was there."""
    (df.write.mode("overwrite").options(**_COMMON)
     .option("header", header).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def stage_csv(df: DataFrame, root: str, schema: str, table: str,
              header: bool = False) -> str:
    """Stage ``df`` as CSV under the key of ``schema`` and ``table``."""
    return write_csv(df, stage_key(root, schema, table), header)


def read_csv_typed(spark: SparkSession, path: str, ddl: str,
                   header: bool = False) -> DataFrame:
    """Read staged CSV into the DDL's types by position; malformed rows fail."""
    return (spark.read.schema(ddl).options(**_COMMON)
            .option("header", header).option("mode", "FAILFAST")
            .option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
