"""Stored tables: partitioned Parquet folders that jobs write, reload and upsert into."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", balanced: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned.

    With ``balanced`` the rows are first rebalanced by the partition columns, so that each
    partition value is written by few tasks: adaptive execution merges small partition values
    into one task and splits a large (skewed) one over several. Tables with many small
    partition values (readings by delivery and month) then get a few files per partition
    instead of one per task and partition value.
    """
    if balanced and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table at ``path``. ``schema`` is needed for a partitioned one: the values of partition
    columns are folder names, and without it a name such as ``08`` would become a number."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# --- tables that are upserted into ----------------------------------------------------------------
# The rows lie in ``data/<slice>=<value>/version=<id>``; the log names the version of each slice
# that counts. An upsert writes new versions first and then logs them in a single file, so a run
# that stops in between leaves the table as it was, and readers never see half an upsert. An empty
# table in ``columns`` holds the names and types, since partition columns are folder names elsewhere.

def _versions(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """The step and version that count for each slice; empty if there is no table yet."""
    try:
        log = spark.read.parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = F.max(F.struct("step", "version")).alias("last")
    return {r["slice"]: tuple(r["last"]) for r in log.groupBy("slice").agg(last).collect()}


def _read_slices(spark: SparkSession, path: str, slice_by: str, versions: dict[str, tuple[int, str]]) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns")
    if not versions:
        return columns
    folders = [f"{path}/data/{slice_by}={value}/version={version}" for value, (_, version) in sorted(versions.items())]
    return (spark.read.schema(columns.schema).option("basePath", f"{path}/data").parquet(*folders)
            .select(*columns.columns))


def read_slices(spark: SparkSession, path: str, slice_by: str, only: Sequence[str] | None = None) -> DataFrame:
    """The rows of an upserted table, of all slices or of ``only`` some; other files stay unread."""
    versions = _versions(spark, path)
    return _read_slices(spark, path, slice_by,
                        {k: v for k, v in versions.items() if only is None or k in only})


def upsert(spark: SparkSession, updates: DataFrame, path: str, slice_by: str, partition_by: Sequence[str],
           resolve: Callable[[DataFrame], DataFrame], touched: Sequence[str] | None = None) -> None:
    """Merge ``updates`` into the table at ``path``.

    ``resolve`` turns a union of stored and new rows into one row per key (for readings: latest
    load wins). Rows with the same key must have the same value of ``slice_by`` (a month: few
    values, as text); only slices that the updates touch are read and written anew, whole, so a
    row may move between the partitions of its slice. ``touched`` lists the slices of the updates, if
    they are known; else the updates are worked out once more to find them.
    """
    updates.limit(0).write.mode("ignore").parquet(f"{path}/columns")
    if touched is None:
        touched = [r[0] for r in updates.select(slice_by).distinct().collect()]
    if not touched:
        return
    versions = _versions(spark, path)
    known = {value: versions[value] for value in touched if value in versions}
    rows = _read_slices(spark, path, slice_by, known).unionByName(updates) if known else updates
    version = f"v{uuid.uuid4().hex}"
    write_table(resolve(rows).withColumn("version", F.lit(version)), f"{path}/data",
                [slice_by, "version", *partition_by], mode="append", balanced=True)
    step = 1 + max((step for step, _ in versions.values()), default=0)
    log = spark.createDataFrame([(value, step, version) for value in touched],
                                "slice string, step long, version string")
    log.coalesce(1).write.mode("append").parquet(f"{path}/log")
