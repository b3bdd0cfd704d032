"""From raw documents to training tokens.

Each stage takes ``(spark, docs, folder)``, works on every document that the stage before it
kept, and returns a DataFrame with the columns of ``documents`` (the last one: the tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm import byte_pairs, decontaminate, quality_rules, secret_scan, simhash
from firnline.llm.jobs import default_ranks
from firnline.session import scratch_path
from firnline.sources.tables import read_table


def _boxed(docs: DataFrame) -> DataFrame:
    """Whole documents as a struct ``row`` beside ``doc_id`` and ``text``.

    The columns that an operator adds then never clash with those of the documents.
    """
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = quality_rules.ledger(_boxed(docs))
    return rows.where(quality_rules.passes(F.col("quality.failed"), "v1")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontaminate.find_passages(_boxed(docs), read_table(spark, folder, "benchmark"))
    return found.where("leaks.n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    clean = secret_scan.scan(_boxed(docs)).withColumn(
        "text", secret_scan.masked(F.col("text"), F.col("secrets")))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return clean.select(row.alias("row")).select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode(docs, default_ranks()).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
