"""Maintaining a summary table from a declared query, key and checks.

A ``SummarySpec`` names the target, its key, the query computing the fresh
rows (Spark SQL text or a DataFrame function) and two lists of row-count
checks. ``maintain_summary`` runs:

1. the input checks, before anything is written;
2. the query, bound by position to the target's columns and written once to a
   uniquely named stage table;
3. the output checks against that stage (``{stage}`` in their SQL);
4. delete-then-insert by key, published as one change (``publish``).

The stage is dropped afterwards, also after a failure, so a failed check never
blocks the next run.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from .gates import CheckResult, RowCountCheck, run_checks
from .loads import coerce_to_schema, upsert_next_state
from .publish import drop_table, existing_table, publish, quoted, sibling, write_counted


@dataclass(frozen=True)
class SummarySpec:
    target: str
    primary_key: Sequence[str]
    main_sql: str | None = None
    build: Callable[[SparkSession], DataFrame] | None = None
    input_checks: Sequence[RowCountCheck] = field(default_factory=tuple)
    output_checks: Sequence[RowCountCheck] = field(default_factory=tuple)

    def query(self, spark: SparkSession) -> DataFrame:
        if self.build is not None:
            return self.build(spark)
        return spark.sql(self.main_sql)


@dataclass
class SummaryRun:
    target: str
    staged_rows: int
    input_checks: list[CheckResult]
    output_checks: list[CheckResult]


def maintain_summary(spark: SparkSession, spec: SummarySpec) -> SummaryRun:
    """Check input, stage, check output, upsert by key (see module doc)."""
    inputs = run_checks(spark, spec.input_checks)
    stage = sibling(spec.target, "stage")
    try:
        current = existing_table(spark, spec.target)
        fresh = coerce_to_schema(spec.query(spark), current.schema)
        staged_rows = write_counted(fresh, stage)
        staged = spark.table(quoted(stage))
        outputs = run_checks(spark, spec.output_checks, stage=stage)
        publish(spark, upsert_next_state(current, staged, spec.primary_key),
                spec.target)
        return SummaryRun(spec.target, staged_rows, inputs, outputs)
    finally:
        drop_table(spark, stage)
