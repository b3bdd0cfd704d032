"""Spark session helpers and shared-storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: naive wall-clock timestamps, ANSI arithmetic and adaptive
# execution (runtime partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # a partitioned write keeps up to eight files open per task instead of sorting its rows;
    # beyond eight partition values the task sorts the rest (spillable), so a task's buffered
    # Parquet row groups stay bounded
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.ui.enabled": "false",
}


def _export_package_path() -> None:
    """Let local Python workers import this package whatever the working directory.

    Local workers inherit the environment of the JVM, which inherits it from this process, so
    the folder holding the package is put on ``PYTHONPATH`` before the JVM starts. A cluster
    ships the package to its executors instead (``--py-files`` or an installed wheel).
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "firnline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    if master.startswith("local"):
        _export_package_path()
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always used when present.
    Only when it is unset in a local session (as in tests) a fresh temporary folder is taken
    and recorded in the session so that every later call agrees; a cluster without the setting
    is refused, as its machines do not share temporary folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="firnline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the reloaded plan.

    Used before iterative work (repeated model fits, recursive elimination) so that a lost
    executor recomputes from the checkpoint, not from the raw readings.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
