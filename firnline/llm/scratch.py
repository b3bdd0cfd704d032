"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.session import scratch_path


# Makes Spark remove the shuffle files of a query as soon as it ends.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    The result survives lost executors, is computed once, and has a known size, so that Spark
    broadcasts it in joins only when it is small. With ``tidy`` the shuffle files behind it go at
    once, not when the session happens to collect its garbage.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, str(tidy or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(TIDY, before)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, taken by a hash of ``key`` (all if there are fewer)."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
