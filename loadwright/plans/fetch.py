"""Landing fetched documents: each configured URL once per run.

A run is a day. URLs that have not landed in the run yet are fetched and
appended in one write, so running the job again after a failure fetches only
what is still missing, while the next day's run fetches everything anew. What
earlier loads hold is read in place, not copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.publish import Workspace
from ..session import unique_suffix
from ..sources.http import FETCH_SCHEMA, RETRY_WAIT, fetch_urls
from ..sources.tables import read_table

LANDED_SCHEMA = f"run_date DATE, {FETCH_SCHEMA}"


def land_run(spark: SparkSession, configured: DataFrame, landed: DataFrame, table: str,
             run_date: dt.date, timeout: float = 30.0, retry_wait: float = RETRY_WAIT) -> int:
    """Fetch the ``configured`` URLs that have not landed on ``run_date``.

    Appends the responses to ``table`` and returns their number.
    """
    done = landed.where(F.col("run_date") == F.lit(run_date)).select("url").distinct()
    todo = configured.select("url").distinct().join(done, "url", "left_anti")
    seen = Observation(f"fetched_{unique_suffix()}")
    fetched = (fetch_urls(todo, spark.sparkContext.defaultParallelism, timeout, retry_wait)
               .select(F.lit(run_date).alias("run_date"), "*")
               .observe(seen, F.count(F.lit(1)).alias("n")))
    # written once: the responses are counted as they are written, never recomputed
    fetched.write.insertInto(table)
    return int(seen.get["n"])


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the latest run of the landed fetches; returns all landed rows.

    Copies of a landed row count once. Without any landed row, the run is today's.
    """
    landed = read_table(spark, data_dir, "fetch_landed")
    run_date = landed.agg(F.max("run_date")).first()[0] or dt.date.today()
    table = Workspace(spark).create_empty("fetched", LANDED_SCHEMA)
    land_run(spark, read_table(spark, data_dir, "fetch_urls"), landed, table, run_date)
    # one row per key carries the long body, whichever copy comes first
    return landed.dropDuplicates(["run_date", "url"]).unionByName(spark.table(table))
