"""Publishing a table's next state safely: stage, check, swap.

Parquet tables in the Spark catalog cannot be updated in place, and a failed
``overwrite`` leaves the target empty. Every replacing load therefore:

1. writes the complete next state once to a uniquely named stage table, so the
   checks see exactly the rows that get published;
2. runs the output checks on the stage;
3. renames the target to a backup, renames the stage to the target and drops
   the backup; if the second rename fails the backup is renamed back.

The stage is dropped in a ``finally`` block, so a failed check or write leaves
no stage behind and the next run starts clean. A process that is killed between
the two renames leaves the table under its backup name; ``table_exists``, which
every load and stream asks first, gives it its own name back. The swap assumes a single
writer per target (the recurring jobs run one at a time); it is not atomic for
concurrent readers, which may briefly see the name absent.
"""

from __future__ import annotations

import hashlib
import re
import time
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import unique_suffix, work_path
from .gates import CheckResult, EmptyResult, RowCountCheck, run_checks


@dataclass
class PublishResult:
    target: str
    rows: int
    checks: list[CheckResult] = field(default_factory=list)


def catalog_name(name: str) -> str:
    """A session-catalog-safe table name for ``name``.

    The catalog accepts only letters, digits and '_'; any other character is
    replaced by '_' and a short hash of the original keeps names distinct.
    """
    safe = re.sub(r"[^0-9A-Za-z_]", "_", name)
    if safe == name:
        return name
    return f"{safe}_{hashlib.sha1(name.encode('utf-8')).hexdigest()[:8]}"


def _split(name: str) -> tuple[str | None, str]:
    plain = name.replace("`", "")
    if "." in plain:
        db, table = plain.split(".", 1)
        return db, table
    return None, plain


def quoted(name: str) -> str:
    """``db.table`` with each part back-quoted (names may be any Unicode)."""
    db, table = _split(name)
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def sibling(name: str, tag: str) -> str:
    """A new table name next to ``name``: same database, unique suffix."""
    db, table = _split(name)
    fresh = f"`{table}__{tag}_{unique_suffix()}`"
    return f"`{db}`.{fresh}" if db else fresh


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def rename_table(spark: SparkSession, source: str, target: str) -> None:
    """Rename a table; its partitions follow where the catalog leaves them behind."""
    spark.sql(f"ALTER TABLE {quoted(source)} RENAME TO {quoted(target)}")
    if any(column.isPartition for column in spark.catalog.listColumns(quoted(target))):
        spark.sql(f"MSCK REPAIR TABLE {quoted(target)} SYNC PARTITIONS")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether table ``name`` exists, after bringing back what a killed swap left."""
    if spark.catalog.tableExists(quoted(name)):
        return True
    db, table = _split(name)
    backup = re.compile(re.escape(f"{table}__backup_").lower() + r"\d{20}_\w+")
    if db and not spark.catalog.databaseExists(db):
        return False
    # only names are asked for: a table's details take time, and there may be thousands
    named = spark.sql(f"SHOW TABLES {f'IN `{db}` ' if db else ''}LIKE '*__backup_*'").collect()
    left = [t.tableName for t in named if backup.fullmatch(t.tableName.lower())]
    if not left:
        return False
    rename_table(spark, f"{db}.{max(left)}" if db else max(left), name)
    return True


def existing_table(spark: SparkSession, name: str) -> DataFrame:
    """Table ``name``, brought back first if a killed swap left it under another name."""
    table_exists(spark, name)
    return spark.table(quoted(name))


def swap_in(spark: SparkSession, stage: str, target: str) -> None:
    """Replace ``target`` by ``stage`` as a whole (stage name disappears)."""
    if not table_exists(spark, target):
        rename_table(spark, stage, target)
        return
    # names in order of time tell the newest of several
    backup = sibling(target, f"backup_{time.time_ns():020d}")
    rename_table(spark, target, backup)
    try:
        rename_table(spark, stage, target)
    except Exception:
        rename_table(spark, backup, target)
        raise
    drop_table(spark, backup)


def write_counted(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as new table ``table`` and return its row count, counted
    while writing (no second pass over the written rows)."""
    seen = Observation(f"rows_{unique_suffix()}")
    writer = (df.observe(seen, F.count(F.lit(1)).alias("n"))
              .write.format("parquet").mode("errorifexists"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quoted(table))
    return int(seen.get["n"])


def append_by_name(df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` by column name and return its row count.

    Columns that ``df`` lacks take the default that the table declares for them.
    """
    seen = Observation(f"rows_{unique_suffix()}")
    view = f"rows_{unique_suffix()}"
    df.observe(seen, F.count(F.lit(1)).alias("n")).createOrReplaceTempView(view)
    try:
        df.sparkSession.sql(f"INSERT INTO {quoted(table)} BY NAME SELECT * FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)
    return int(seen.get["n"])


def with_column_notes(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` the comments and defaults of equal columns in ``schema``.

    What a column of ``df`` says itself goes first.
    """
    notes = {(f.name, f.dataType): f.metadata for f in schema if f.metadata}
    if not notes:
        return df
    return df.select(*(F.col(f"`{f.name}`").alias(
        f.name, metadata=notes.get((f.name, f.dataType), {}) | f.metadata) for f in df.schema))


def publish(spark: SparkSession, next_state: DataFrame, target: str,
            checks: Sequence[RowCountCheck] = (), forbid_empty: bool = False,
            partition_by: Sequence[str] = (), by_name: bool = False) -> PublishResult:
    """Write ``next_state`` to a stage, check it, then swap it in for ``target``.

    ``checks`` may refer to the stage as ``{stage}`` in their SQL. With
    ``forbid_empty`` an empty stage raises ``EmptyResult``. Columns keep the
    comments and defaults that they have in ``target``. With ``by_name`` the stage is
    created like ``target``, partitions included, and filled by column name, so that
    missing columns take their declared default. Any failure leaves ``target`` as it
    was and removes the stage.
    """
    stage = sibling(target, "stage")
    try:
        if by_name:
            spark.sql(f"CREATE TABLE {quoted(stage)} LIKE {quoted(target)} USING parquet")
            rows = append_by_name(next_state, stage)
        else:
            if spark.catalog.tableExists(quoted(target)):
                next_state = with_column_notes(next_state, spark.table(quoted(target)).schema)
            rows = write_counted(next_state, stage, partition_by)
        if forbid_empty and rows == 0:
            raise EmptyResult(f"{target}: the new table has no rows")
        results = run_checks(spark, checks, stage=stage)
        swap_in(spark, stage, target)
        return PublishResult(target, rows, results)
    finally:
        drop_table(spark, stage)


class Workspace:
    """A catalog database whose files live under the shared work folder.

    Jobs that start from a table stored as plain Parquet files (the usual hand
    over between systems) first register it here as a managed table, then load
    into it with the strategies of ``operators.loads``.
    """

    def __init__(self, spark: SparkSession, name: str | None = None):
        self.spark = spark
        self.name = name or f"lw_{unique_suffix()}"
        location = work_path(spark, "warehouse", f"{self.name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} "
                  f"LOCATION '{location}'")

    def table(self, name: str) -> str:
        return quoted(f"{self.name}.{catalog_name(name)}")

    def create(self, name: str, df: DataFrame) -> str:
        """Create table ``name`` holding ``df`` (replacing nothing)."""
        full = self.table(name)
        df.write.format("parquet").mode("errorifexists").saveAsTable(full)
        return full

    def attach(self, name: str, path: str) -> str:
        """Register the Parquet data at ``path`` as table ``name`` without
        copying it. The table is external: a load that replaces it publishes
        a new managed table under the name, and dropping the old entry never
        deletes the files at ``path``."""
        full = self.table(name)
        try:
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        except AnalysisException as refused:
            # some catalogs accept only folders as locations; they get a copy
            if "not a directory" not in str(refused).lower():
                raise
            self.spark.read.parquet(path).write.format("parquet").saveAsTable(full)
        return full

    def create_empty(self, name: str, ddl: str) -> str:
        full = self.table(name)
        self.spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet")
        return full
