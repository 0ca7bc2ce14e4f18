"""Session construction and the shared work folder.

Jobs that cut lineage or stage tables write under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, object
store) on a real cluster; without the setting a folder of the warehouse is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job here assumes: adaptive execution (runtime coalescing,
#: skew-join splitting, broadcast conversion by measured size) and UTC so that
#: any zone-dependent expression is deterministic.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20
               ) -> dict[str, str]:
    """Settings that keep every task's share near ``partition_bytes``.

    ``input_bytes`` is the size of the largest input a job reads and
    ``executor_cores`` the cluster's total task slots. The initial shuffle
    partition count covers the input at the target size (adaptive execution
    coalesces small ones and splits skewed ones); scans are cut at the same
    size so map tasks fit executor memory and spill rarely.
    """
    shuffle = max(executor_cores * 2, -(-input_bytes // partition_bytes))
    size = str(partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(partition_bytes // 4),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }


def build_session(master: str = "local[*]", app_name: str = "loadwright",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured with ``DEFAULT_CONF``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared work folder, from ``spark.checkpoint.dir``.

    When the setting is missing, a folder under the session's warehouse, which
    all executors share as well, is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_work-{unique_suffix()}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends.

    They would stay until the driver collects garbage, so that the files of all steps
    of a job add up. This holds for frames that are made inside the block.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame) -> DataFrame:
    """``df``, written to the checkpoint folder and read from there; its shuffle files go at once."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([checkpoint_root(spark), *parts])


def unique_suffix() -> str:
    """Short random token for stage and database names."""
    return uuid.uuid4().hex[:12]
