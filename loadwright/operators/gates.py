"""Row-count gates that stop a bad result from being published.

A check measures one scalar and passes when it is at least its minimum, so a
count equal to the threshold passes. A NULL or missing measurement fails. Jobs
run input checks before computing anything and output checks on the written
stage, before the target changes; the first failure aborts the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Measure = Callable[[SparkSession, "str | None"], "int | None"]


class GateFailed(RuntimeError):
    """Raised when a check's observed value is below its minimum."""

    def __init__(self, result: "CheckResult"):
        super().__init__(
            f"check {result.check!r} failed: observed {result.observed}, "
            f"minimum {result.minimum}")
        self.result = result


class EmptyResult(RuntimeError):
    """Raised when a rebuild produced no rows; the old table stays."""


@dataclass(frozen=True)
class RowCountCheck:
    """A named scalar measurement with a minimum.

    ``sql`` is a Spark SQL query whose first column of the first row is the
    observed value; ``{stage}`` in it is replaced by the stage table's name.
    ``measure`` is the programmatic alternative: a function of the session and
    the stage name returning the observed value.
    """

    check: str
    minimum: int
    sql: str | None = None
    measure: Measure | None = None

    def observe(self, spark: SparkSession, stage: str | None = None):
        if self.measure is not None:
            return self.measure(spark, stage)
        text = self.sql.format(stage=stage) if stage else self.sql
        row = spark.sql(text).first()
        return None if row is None else row[0]


@dataclass(frozen=True)
class CheckResult:
    check: str
    observed: int | None
    minimum: int
    passed: bool


REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("minimum", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def evaluate(observed, minimum: int) -> bool:
    """At-least rule: equality passes, NULL fails."""
    return observed is not None and observed >= minimum


def run_checks(spark: SparkSession, checks: Sequence[RowCountCheck],
               stage: str | None = None, stop_at_first: bool = True
               ) -> list[CheckResult]:
    """Evaluate checks in order; raise ``GateFailed`` on the first failure
    unless ``stop_at_first`` is false, in which case every result is returned.
    """
    results = []
    for chk in checks:
        observed = chk.observe(spark, stage)
        observed = None if observed is None else int(observed)
        result = CheckResult(chk.check, observed, chk.minimum,
                             evaluate(observed, chk.minimum))
        results.append(result)
        if stop_at_first and not result.passed:
            raise GateFailed(result)
    return results


def report_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """The results as a small DataFrame (check, observed, minimum, passed)."""
    return spark.createDataFrame(
        [(r.check, r.observed, r.minimum, r.passed) for r in results],
        REPORT_SCHEMA)

