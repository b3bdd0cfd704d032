"""How much a document resembles a target collection: difference of two language models.

Both models count the same words and word pairs, one over the target documents and one over the
whole corpus. A document's score is its loss per word under the target model minus its loss
under the corpus model: the lower, the more it reads like the target.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.ngrams import Block, corpus_counts, look_up, second_word, text_blocks, unpack
from firnline.llm.scratch import stored

# Occurrences in the corpus from which on a word or a pair is modelled by itself.
LEAST_COUNT = 2

DISCOUNT = 0.75

# Share that a word leaves at least to followers without a pair of their own.
LEAST_REST = 1e-6

# The two models and the counts they are made from.
COUNTS = {"target": "n_flagged", "corpus": "n"}


def _gain(kept, seen, rest, share, ln: Callable):
    """Log of what a pair adds to the chance of its second word, for columns or arrays."""
    return ln(kept / seen / (rest * share) + 1)


class Models(NamedTuple):
    """Target and corpus word-pair models with absolute discounting over one vocabulary.

    ``words`` and ``pairs`` are stored tables of the modelled words and pairs with their counts;
    for a word also with the part of its count that its pairs take up, by model.
    ``size`` has what word counts are divided by, and ``unknown`` the log probability of all words
    outside the vocabulary, by model.
    """

    words: DataFrame
    pairs: DataFrame
    size: dict[str, int]
    unknown: dict[str, float]

    @property
    def weights(self) -> DataFrame:
        """``(key, target, corpus, target_rest, corpus_rest)``: for a word the log of its probability
        against that of an unknown word, and of the share left to followers without a pair of their
        own; for a pair, the log of what the pair adds to that."""
        share = {m: (F.col(n) + 1) / self.size[m] for m, n in COUNTS.items()}
        seen = {m: F.greatest(n, F.lit(1)) for m, n in COUNTS.items()}
        rest = {m: F.greatest(1 - F.col(f"{m}_used") / seen[m], F.lit(LEAST_REST)) for m in COUNTS}
        before = self.words.select(F.col("key").alias("first"), *[rest[m].alias(f"{m}_rest") for m in COUNTS],
                                   *[seen[m].alias(f"{m}_seen") for m in COUNTS])
        after = self.words.select(F.col("key").alias("second"), *[share[m].alias(m) for m in COUNTS])
        gains = self.pairs.withColumn("second", second_word("key", "first")).join(before, "first").join(after, "second").select("key", *[
            _gain(F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)), F.col(f"{m}_seen"), F.col(f"{m}_rest"), F.col(m),
                  F.log).alias(m) for m, n in COUNTS.items()], *[F.lit(0.0).alias(f"{m}_rest") for m in COUNTS])
        single = self.words.select("key", *[(F.log(share[m]) - self.unknown[m]).alias(m) for m in COUNTS],
                                   *[F.log(rest[m]).alias(f"{m}_rest") for m in COUNTS])
        return single.unionByName(gains)


def mark_targets(docs: DataFrame, targets: DataFrame, key: str = "doc_id", to: str = "target") -> DataFrame:
    """``docs`` with a flag ``to`` on all rows whose key is in ``targets``."""
    chosen = targets.select(key).distinct().withColumn(to, F.lit(True))
    return docs.join(chosen.hint("shuffle_hash"), key, "left")


def fit(docs: DataFrame, target: Column, text: str = "text") -> Models:
    """Count all of ``docs``; rows where ``target`` holds (not null) are the target collection."""
    found = corpus_counts(docs, target, text, LEAST_COUNT).withColumn("paired", F.col("second").isNotNull())
    counts = stored(found.drop("second"), "counts", tidy=True)  # a pair's key and first word give the second
    words, pairs = counts.where("not paired"), counts.where("paired")
    known = F.col("n") >= LEAST_COUNT
    sums = words.agg(F.count_if(known).alias("words"), *[
        F.coalesce(F.sum(value), F.lit(0)).alias(name) for model, n in COUNTS.items()
        for name, value in ((model, F.col(n)), (f"{model}_rare", F.when(~known, F.col(n))))]).first()
    size = {model: sums[model] + sums["words"] + 1 for model in COUNTS}
    unknown = {model: log((sums[f"{model}_rare"] + 1) / size[model]) for model in COUNTS}

    kept = {model: F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) for model, n in COUNTS.items()}
    used = pairs.groupBy(F.col("first").alias("key")).agg(*[F.sum(kept[m]).alias(f"{m}_used") for m in COUNTS])
    vocabulary = words.where(known).join(used, "key", "left").select(
        "key", *COUNTS.values(), *[F.coalesce(f"{m}_used", F.lit(0.0)).alias(f"{m}_used") for m in COUNTS])
    return Models(stored(vocabulary, "vocabulary", tidy=True), pairs, size, unknown)


def _block_sums(block: Block, facts: dict[str, np.ndarray], size: dict[str, int],
                unknown: dict[str, float]) -> dict[str, np.ndarray]:
    """Log probability of each text of a block against as many unknown words, by model.

    ``facts`` has the counts of the models for the keys of the block, 0 where unknown.
    """
    text = np.repeat(np.arange(len(block.sizes)), block.sizes)
    word, pair = np.searchsorted(block.keys, block.words), np.searchsorted(block.keys, block.pairs)
    known, paired = facts["n"][word] > 0, facts["n"][pair] > 0
    at, pair = block.at[paired], pair[paired]
    sums = {}
    for model, n in COUNTS.items():
        count, share = facts[n][word], (facts[n][word] + 1) / size[model]
        seen = np.maximum(count, 1)
        rest = np.maximum(1 - facts[f"{model}_used"][word] / seen, LEAST_REST)
        chance = np.where(known, np.log(share) - unknown[model], 0.0)
        chance[block.at] += np.log(rest[block.at])
        chance[at] += _gain(np.maximum(facts[n][pair] - DISCOUNT, 0), seen[at], rest[at],
                            share[at + 1], np.log)
        sums[model] = np.bincount(text, chance, len(block.sizes)).astype(float)  # integers if there are no words
    return sums


def score(docs: DataFrame, models: Models, text: str = "text", to: str = "domain") -> DataFrame:
    """``docs`` with a struct ``to``: ``n_words``, ``target_loss``, ``corpus_loss``, ``difference``.

    Losses are in nats per word, and null for a text without words. The words and pairs of many
    texts at a time are looked up in the models, so neither has to fit into a task.
    """
    size, unknown = models.size, models.unknown
    names = [*COUNTS.values(), *[f"{m}_used" for m in COUNTS]]

    def add_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(blocks.to_pylist()[0]), answers.sort_by("bucket")
        facts = {c: np.concatenate([np.empty(0), *[unpack(v, np.float64) for v in answers[c].to_pylist()]])
                 for c in names}
        sums = _block_sums(block, facts, size, unknown)
        return pa.table([block.ids, block.sizes, *[sums[m] for m in COUNTS]], ["text_id", "n_words", *COUNTS])

    text_id = F.xxhash64(F.col(text).cast("binary"))
    blocks = text_blocks(docs, text_id, text)
    known = models.words.unionByName(models.pairs.select("key", *COUNTS.values()), allowMissingColumns=True)
    answers = look_up(blocks, known.select("key", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                    for c in names]))
    sums = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "text_id long, n_words long, target double, corpus double")
    losses = {m: -(F.col(m) / F.col("n_words") + unknown[m]) for m in COUNTS}
    scores = stored(sums.where("n_words > 0").dropDuplicates(["text_id"]).select("text_id", F.struct(
        "n_words", *[losses[m].alias(f"{m}_loss") for m in COUNTS],
        (losses["target"] - losses["corpus"]).alias("difference")).alias(to)), "scores", tidy=True)
    none = F.struct(F.lit(0).cast("long").alias("n_words"), *[
        F.lit(None).cast("double").alias(c) for c in ("target_loss", "corpus_loss", "difference")])
    return (docs.withColumn("text_id", text_id).join(scores, "text_id", "left").drop("text_id")
            .withColumn(to, F.coalesce(to, none)))
