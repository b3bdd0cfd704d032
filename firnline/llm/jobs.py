"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm import (byte_pairs, decontaminate, divergence, domain_score, quality_rules, secret_scan, shards,
                          simhash, site_style, toxicity, vantage)
from firnline.sources.tables import read_table


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_verdicts(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    rows = quality_rules.ledger(read_table(spark, folder, "documents"))
    failed = F.col("quality.failed")
    base = quality_rules.passes(failed, "base")
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = [name for name in rows.schema["quality"].dataType.names if name not in first]
    return rows.select("doc_id", *[f"quality.{name}" for name in first], (~base).alias("base_failed"),
                       (base & quality_rules.passes(failed, policy)).alias("kept"),
                       *[f"quality.{name}" for name in others])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand verbatim in benchmark items, and in which."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit",
                        F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
                        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by fixed pattern and the places of all of them."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select("doc_id", *map(count, secret_scan.KINDS),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), ranks_path or default_ranks())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    A quarter of the documents, by a checksum of the id, is held out: its labels are never read.
    Another quarter sets the cut, and the rest fits the models.
    """
    fold = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 4
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold("doc_id") != 2)
    scorer = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic"), calibrate=fold("key") == 3)
    return toxicity.score(docs, scorer).select(
        "doc_id", (fold("doc_id") == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Shard and slot of every document, with nearly the same number of bytes in each shard."""
    placed = shards.assign_shards(read_table(spark, folder, "documents"), n)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = site_style.extract(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good, against the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1")
    models = domain_score.fit(domain_score.mark_targets(docs, good), F.col("target"))
    return domain_score.score(docs, models).select("doc_id", "domain.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector, by exact search."""
    rows = read_table(spark, folder, "embeddings")
    found = vantage.nearest(rows, F.col("vec_id") % 100 == 0, keep=10, factor=1.0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source differ from those of the other sources of its language."""
    return divergence.audit(read_table(spark, folder, "documents"), k=200)
