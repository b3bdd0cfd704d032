"""Toxic documents by two Kneser-Ney word models, one of toxic and one of ordinary texts.

Words are counted by how many different words they follow. Each class discounts its counts and
gives the freed share to its words' stems, and those to counts that both classes share, so a
rare word is judged by its stem and an unknown one hardly at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import sample_rows, stored
from firnline.llm.texts import per_text, plain_words

DISCOUNT = 0.75
STEM_BYTES = 4

# Labelled documents that the models are fitted on and calibrated with; this bounds their size.
SAMPLE_ROWS = 12_000

# Nats by which the toxic model must beat the ordinary one on a word, beyond the text's median
# word (which carries its language and subject), for the word to count.
MARGIN = 2.5

# Score from which a document is called toxic.
CUT = 0.3


class Contrast(dict):
    """Log-likelihood ratio, toxic to ordinary, of words under the two models."""

    def __init__(self, words: dict[bytes, tuple[int, int]]):
        """``words``: for each word how many different words it follows in toxic and other texts."""
        super().__init__()
        counts = np.array([*words.values()], float).reshape(-1, 2) + 0.0
        stems = {s: i for i, s in enumerate(dict.fromkeys(w[:STEM_BYTES] for w in words))}
        of = np.array([stems[w[:STEM_BYTES]] for w in words], int)
        by_stem = np.stack([np.bincount(of, counts[:, c], len(stems)) for c in (0, 1)], 1)
        kinds = np.bincount(of, minlength=len(stems))
        total = np.maximum(by_stem.sum(0), 1)

        shared = (by_stem.sum(1) + 1) / (total.sum() + len(stems) + 1)
        freed = DISCOUNT * (by_stem > 0).sum(0) / total + 1e-9
        stem = np.maximum(by_stem - DISCOUNT, 0) / total + freed * shared[:, None]
        within = (counts.sum(1) + 1) / (by_stem.sum(1) + kinds + 1)[of]
        freed = DISCOUNT * (counts > 0).sum(0) / total + 1e-9
        word = np.maximum(counts - DISCOUNT, 0) / total + freed * stem[of] * within[:, None]
        self.update(zip(words, np.log(word[:, 0] / word[:, 1]).tolist()))
        self.stems = dict(zip(stems, np.log(freed[0] * stem[:, 0] / (freed[1] * stem[:, 1])).tolist()))
        self.unknown = float(np.log(freed[0] / freed[1]))

    def __missing__(self, word: bytes) -> float:
        return self.stems.get(word[:STEM_BYTES], self.unknown)

    def excess(self, text: bytes) -> float:
        """Mean log-likelihood ratio per word beyond the margin over the text's median word."""
        words = plain_words(text)
        if not words:
            return 0.0
        ratios = np.fromiter(map(self.__getitem__, words), float, len(words))
        return float(np.maximum(ratios - np.median(ratios) - MARGIN, 0).mean())


def best_cut(excess: np.ndarray, toxic: np.ndarray) -> float:
    """The value that parts toxic from other texts with the highest F1 score."""
    order = np.argsort(-excess, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    at = int(f1.argmax())
    below = excess[order[at + 1]] if at + 1 < len(order) else 0.0
    return float(excess[order[at]] + below) / 2


class Scorer:
    """The contrast of the two models with the cut that a score of :data:`CUT` stands for."""

    def __init__(self, contrast: Contrast, cut: float):
        self.contrast, self.cut = contrast, max(cut, 1e-3)

    def score(self, text: bytes) -> float:
        """0 to 1, higher for texts likelier to be toxic; a text without words scores lowest."""
        steps = 6 * (self.contrast.excess(text) / self.cut - 1)
        return float(1 / (1 + (1 - CUT) / CUT * np.exp(-min(steps, 600))))


def _predecessors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct ``(word, before, toxic)`` of each batch; the word before is given by a checksum."""
    for batch in batches:
        seen = set()
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            words = plain_words(text or b"")
            seen.update(zip(words[1:], map(zlib.crc32, words), [toxic] * len(words)))
        columns = list(zip(*seen)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.bool_()))],
            ["word", "before", "toxic"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, text, toxic)`` of about :data:`SAMPLE_ROWS` labelled documents at most.

    The sample is taken by a hash of the key. Rows with a null label are left out; a key that is
    labelled more than once is toxic if any of its labels says so.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        (F.max(label) > 0).alias("toxic"))
    chosen = sample_rows(known, "key", SAMPLE_ROWS)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return stored(texts.join(F.broadcast(chosen), "key"), "labelled")


def fit(sample: DataFrame, calibrate: Column) -> Scorer:
    """Fit on ``sample(key, text, toxic)``; rows where ``calibrate`` holds only set the cut.

    Without toxic rows to calibrate with, the cut is where one word in a hundred exceeds the
    margin by two nats.
    """
    counts = (sample.where(~calibrate).select("text", "toxic")
              .mapInArrow(_predecessors, "word binary, before long, toxic boolean").distinct()
              .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")))
    table = counts.toArrow()
    words = dict(zip(table["word"].to_pylist(), zip(table["toxic"].to_pylist(), table["other"].to_pylist())))
    contrast = Contrast(dict(sorted(words.items())))
    shared = sample.sparkSession.sparkContext.broadcast(contrast)
    measure = per_text("excess double", lambda: lambda t: (shared.value.excess(t),))
    held = sample.where(calibrate).select(measure("text").getField("excess").alias("excess"), "toxic").toArrow()
    toxic = np.array(held["toxic"].to_pylist(), bool)
    excess = np.array(held["excess"].to_pylist(), float)
    return Scorer(contrast, best_cut(excess, toxic) if toxic.any() else 0.02)


def score(docs: DataFrame, scorer: Scorer, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity score of ``text`` in ``to``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    of = per_text("score double", lambda: lambda t: (shared.value.score(t),))
    return docs.withColumn(to, of(F.col(text)).getField("score"))
