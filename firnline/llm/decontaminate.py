"""Benchmark passages in training documents, found in suffix arrays of the documents.

Each shard of documents is turned into a word-level suffix array. Every suffix of every
benchmark item is looked up in it by binary search, which gives all places where the item's
next words stand verbatim.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.texts import per_slice, plain_words

WINDOW = 10  # words that a document and an item must share in a row

# Benchmark text searched for in one pass over the documents. A larger benchmark is split into
# as many blocks as it needs, searched one after the other, so that tasks hold one block at a time.
BLOCK_BYTES = 4 << 20

SHARD_TEXTS = 1024


class Searcher:
    """The suffixes of benchmark items, ready to be looked up in shards of documents."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[start:start + window])].update([] if item is None else [item])
        self.owners = [tuple(names) for names in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.shortest = int(self.lengths.min(initial=window))
        width = (len(owners), window)
        self.first = self.keys(np.array([w + (0,) * (window - len(w)) for w in owners],
                                        np.uint32).reshape(width))
        self.last = self.keys(np.array([w + (0xFFFFFFFF,) * (window - len(w)) for w in owners],
                                       np.uint32).reshape(width))

    def keys(self, numbers: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort like the rows."""
        return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def suffix_array(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes (their first words) and where each starts.

        A word that no item has is number 0 and ends every match, so only suffixes with enough
        item words before the next 0 are listed.
        """
        ends = np.flatnonzero(numbers == 0)
        run = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(numbers))
        starts = np.flatnonzero(run >= self.shortest)
        suffixes = self.keys(np.lib.stride_tricks.sliding_window_view(
            np.concatenate([numbers, np.zeros(self.window, np.uint32)]), self.window)[starts])
        order = np.argsort(suffixes, kind="stable")
        return suffixes[order], starts[order]

    def search(self, texts: list[bytes]) -> list[tuple]:
        """``(n_words, spans, items)`` of each text; spans are the verbatim item passages."""
        shard, offsets = [], [0]
        for text in texts:
            words = plain_words(text)
            shard.append(np.fromiter((self.numbers.get(w, 0) for w in words), np.uint32, len(words)))
            shard.append(np.zeros(1, np.uint32))  # no match runs into the next document
            offsets.append(offsets[-1] + len(words) + 1)
        found = [(offsets[k + 1] - offsets[k] - 1, [], []) for k in range(len(texts))]
        if not texts or not self.owners:
            return found
        suffixes, starts = self.suffix_array(np.concatenate(shard))
        low = np.searchsorted(suffixes, self.first, "left")
        high = np.searchsorted(suffixes, self.last, "right")
        hit = np.flatnonzero(high > low)
        sizes = (high - low)[hit]
        which = np.repeat(hit, sizes)
        at = starts[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    + np.repeat(low[hit], sizes)]
        order = np.lexsort((which, at))
        which, at = which[order], at[order]
        docs = np.searchsorted(offsets, at, "right") - 1
        items: dict[int, set[str]] = defaultdict(set)
        for doc, start, owner in zip(docs.tolist(), at.tolist(), which.tolist()):
            begin = start - offsets[doc]
            end, spans = begin + int(self.lengths[owner]), found[doc][1]
            if spans and begin <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(end, spans[-1]["stop"])
            else:
                spans.append({"start": begin, "stop": end})
            items[doc].update(self.owners[owner])
        for doc, names in items.items():
            found[doc][2].extend(names)
        return found


def _blocks(benchmark: DataFrame, key: str, text: str) -> list[Column]:
    """Conditions that part the benchmark's rows into blocks of about :data:`BLOCK_BYTES`."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    return [F.pmod(F.xxhash64(key, text), F.lit(n)) == k for k in range(n)]


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted and may overlap."""
    nothing = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, nothing, lambda seen, s: F.struct(
        F.greatest(seen.stop, s.stop).alias("stop"),
        (seen.n + F.greatest(F.lit(0), s.stop - F.greatest(seen.stop, s.start))).alias("n")),
        lambda seen: seen.n)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text", to: str = "leaks") -> DataFrame:
    """``docs`` with a struct ``to``: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are word positions (stop exclusive) of passages that stand verbatim in the
    benchmark, ``n_hit`` counts their words and ``items`` holds the ids of the matched items,
    sorted as strings. An item shorter than the window must occur whole; items and documents
    that are null or have no words match nothing. An item without an id still marks its words.
    """
    spark = docs.sparkSession
    ddl = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"
    found = docs.withColumn(to, F.array().cast(f"array<struct<{ddl}>>"))
    blocks = _blocks(benchmark, item, item_text)
    for block in blocks:
        rows = benchmark.where(block).select(F.col(item).cast("string"), F.col(item_text)).collect()
        shared = spark.sparkContext.broadcast(Searcher([(i, (t or "").encode()) for i, t in rows]))
        search = per_slice(ddl, lambda shared=shared: shared.value.search, SHARD_TEXTS)
        found = found.withColumn(to, F.concat(to, F.array(search(F.col(text)))))
        if len(blocks) > 1:
            found = stored(found, "passages")
    spans = F.array_sort(F.flatten(F.transform(to, lambda part: part["spans"])))
    items = F.flatten(F.transform(to, lambda part: part["items"]))
    return found.withColumn(to, F.struct(
        F.col(to)[0]["n_words"].alias("n_words"), _covered(spans).alias("n_hit"),
        spans.alias("spans"), F.array_sort(F.array_distinct(items)).alias("items")))
