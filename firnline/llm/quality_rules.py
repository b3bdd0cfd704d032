"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule; policies are named sets of rules, so a new policy, a comparison of policies or an
ablation reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.texts import per_text

WINDOW = 8  # words in a passage that counts as repeated
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stutters")

# Failure conditions in bit order. Append only: stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 25 * n_words",
    "stutter": "10 * n_stutters > 3 * n_words",
}

# Rules that a document must pass, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length",
           "stutter"),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by windows that occur at least twice in ``words``, first ones included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    # equal hashes only propose windows; the words themselves decide
    proposed = np.zeros(n, bool)
    proposed[order[1:][same]] = proposed[order[:-1][same]] = True
    starts = np.flatnonzero(proposed).tolist()
    found = Counter(tuple(words[i:i + window]) for i in starts)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in starts:
        if found[tuple(words[i:i + window])] > 1:
            edges[i] += 1
            edges[i + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of one UTF-8 text; words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    continuation = len(joined) - len(joined.decode("utf-8", "replace"))
    return (len(words), len(joined) - continuation,
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            sum(map(eq, words, words[1:])))


def bits(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: the measurements and ``failed``, a bit per failed rule.

    A null text is measured as an empty one. An existing column of that name is replaced.
    """
    measured = per_text(", ".join(f"{m} long" for m in MEASURES), lambda: measure)
    failed = F.lit(0)
    for position, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition_on("quality", condition)), 1 << position)
                                  .otherwise(0))
    return (docs.withColumn("quality", measured(F.col(text)))
            .withColumn("quality", F.col("quality").withField("failed", failed.cast("long"))))


def condition_on(struct: str, condition: str) -> str:
    """The rule condition with each measurement read from ``struct``."""
    return " ".join(f"{struct}.{word}" if word in MEASURES else word for word in condition.split())


def passes(failed: Column, policy: str) -> Column:
    """True where no rule of the policy failed."""
    return failed.bitwiseAND(F.lit(bits(*POLICIES[policy])).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, from the failure bits alone.

    Returns ``rule``, ``n_failed`` (documents failing it) and ``n_only`` (documents that the
    policy would keep without it). The bits are counted first, so at most one row per bit
    combination is compared with the rules. An empty ledger gives no rows.
    """
    counts = ledger_rows.groupBy(F.col("quality.failed").alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    failed_here = F.col("failed").bitwiseAND(F.lit(bits(*POLICIES[policy])).cast("long"))
    return (counts.select("count", failed_here.alias("failed"), F.explode(rules).alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                      .otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))
                      .otherwise(0)).alias("n_only")))
