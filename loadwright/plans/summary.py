"""Summaries declared as configuration.

A declaration is a plain dict (so it can live in a config file): the target
schema and table, its primary key, the Spark SQL producing the fresh rows,
and input and output row-count checks. ``{name}`` placeholders in the SQL are
bound to the tables the job is given; ``{stage}`` in an output check names
the stage table. ``run_declared_summary`` turns it into a ``SummarySpec`` and
runs check input, stage, check output, upsert by key.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators.gates import RowCountCheck
from ..operators.publish import Workspace
from ..operators.summary import SummaryRun, SummarySpec, maintain_summary
from ..session import unique_suffix
from ..sources.tables import read_table, table_path

#: Daily answered-score NPS, declared as configuration.
DAILY_NPS_DECLARATION = {
    "schema": "analytics",
    "table": "nps_summary",
    "primary_key": ["date"],
    "main_sql": """
        SELECT to_date(created_at) AS date,
               try_divide(CAST(count_if(score BETWEEN 9 AND 10) - count_if(score < 7) AS DOUBLE),
                          CAST(count(score) AS DOUBLE)) AS nps
        FROM {nps}
        GROUP BY to_date(created_at)
    """,
    "input_test": [{"sql": "SELECT COUNT(1) FROM {nps}", "count": 1}],
    "output_test": [{"sql": "SELECT COUNT(1) FROM {stage}", "count": 1}],
}


def spec_from_declaration(decl: Mapping, target: str,
                          tables: Mapping[str, str]) -> SummarySpec:
    """Bind a declaration's SQL placeholders to ``tables`` and build the spec."""
    def bind(sql: str) -> str:
        return sql.format(stage="{stage}", **tables)

    def checks(items, prefix):
        return tuple(RowCountCheck(f"{prefix}_{i}", int(t["count"]), sql=bind(t["sql"]))
                     for i, t in enumerate(items))

    return SummarySpec(target=target, primary_key=tuple(decl["primary_key"]),
                       main_sql=bind(decl["main_sql"]),
                       input_checks=checks(decl.get("input_test", []), "input"),
                       output_checks=checks(decl.get("output_test", []), "output"))


def run_declared_summary(spark: SparkSession, decl: Mapping, target: str,
                         tables: Mapping[str, str]) -> SummaryRun:
    return maintain_summary(spark, spec_from_declaration(decl, target, tables))


def summary_from_spec(spark: SparkSession, data_dir: str,
                      decl: Mapping = DAILY_NPS_DECLARATION) -> DataFrame:
    """Maintain the declared daily NPS summary over the given tables."""
    ws = Workspace(spark)
    target = ws.attach(decl["table"], table_path(data_dir, "nps_summary"))
    view = f"nps_{unique_suffix()}"
    read_table(spark, data_dir, "nps").createOrReplaceTempView(view)
    run_declared_summary(spark, decl, target, {"nps": view})
    return spark.table(target)
