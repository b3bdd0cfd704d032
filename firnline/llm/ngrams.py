"""Word and word-pair counts of a corpus, and what is known of the words and pairs of its texts.

Words and pairs go by 64-bit keys. Between tasks they travel as packed arrays for many texts at
once, which take a fraction of the space of a row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.texts import plain_words

# Texts split into words at a time.
CHUNK_ROWS = 1024

# Words from which on a block of texts is complete, for counting and for looking up.
COUNT_WORDS, BLOCK_WORDS = 3_000_000, 1_500_000

# Keys with the same highest bits meet in one group, of 512.
BUCKET_SHIFT = 55

PAIR_FACTOR = np.int64(0x1E3779B97F4A7C15)


class WordKeys(dict):
    """Keys of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return key

    def of(self, text: bytes | None) -> np.ndarray:
        words = plain_words(text or b"")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs; the product wraps around."""
    return first * PAIR_FACTOR + second


def second_word(key: str, first: str) -> Column:
    """The key of a pair's second word, from the columns with the keys of the pair and the first one."""
    def solve(key: pa.Array, first: pa.Array) -> pa.Array:
        return pa.array(key.to_numpy() - first.to_numpy() * PAIR_FACTOR)

    return F.arrow_udf(solve, "long")(key, first)


def followed(sizes: np.ndarray) -> np.ndarray:
    """Places of the words that another one follows, in texts of ``sizes`` words laid end to end."""
    inside = np.ones(sizes.sum(), bool)
    inside[np.cumsum(sizes)[sizes > 0] - 1] = False
    return np.flatnonzero(inside)


def pack(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed: first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).reshape(size)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.int64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _parts(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each of the sorted ``buckets`` and where it is."""
    distinct, starts = np.unique(buckets, return_index=True)
    for bucket, start, stop in zip(distinct.tolist(), starts, [*starts[1:], len(buckets)]):
        yield bucket, slice(start, stop)


def _blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of many texts laid end to end, ``least`` or more at a time, the number of words of
    each text, and the second column."""
    keys, texts, others, size = WordKeys(), [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            rows = batch.slice(start, CHUNK_ROWS)
            found = [keys.of(text) for text in rows.column(0).to_pylist()]
            texts += found
            others.append(rows.column(1).to_numpy(zero_copy_only=False))
            size += sum(map(len, found))
            if size >= least:
                yield np.concatenate(texts), np.array([len(t) for t in texts]), np.concatenate(others)
                keys, texts, others, size = WordKeys(), [], [], 0
    if texts:
        yield np.concatenate(texts), np.array([len(t) for t in texts]), np.concatenate(others)


def _totals(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, a place of each, and the sums of ``columns`` by key."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    return ordered[starts], order[starts], *[np.add.reduceat(c[order], starts, dtype=np.int64) for c in columns]


def corpus_counts(docs: DataFrame, flag: Column, text: str = "text", least: int = 1) -> DataFrame:
    """``(key, first, second, n, n_flagged)``: occurrences of every word and every pair of
    neighbouring words in all documents and in the flagged ones. ``second`` is null for a word.
    Pairs with fewer than ``least`` occurrences are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sizes, flags in _blocks(batches, COUNT_WORDS):
            marks, at = np.repeat(flags.astype(bool), sizes), followed(sizes)
            yield tally(False, words, np.zeros_like(words), words, marks)
            yield tally(True, words[at], words[at + 1], pair_keys(words[at], words[at + 1]), marks[at])

    def tally(paired: bool, first: np.ndarray, second: np.ndarray, keys: np.ndarray,
              marks: np.ndarray) -> pa.RecordBatch:
        _, places, n, n_flagged = _totals(keys, np.ones(len(keys), bool), marks)
        first, second = first[places], second[places]
        # pairs with the same first word share its key; eight buckets for each, as some words are frequent
        buckets = first + (second << 61) >> BUCKET_SHIFT
        order = np.lexsort((first, buckets))
        rows = []
        for bucket, part in _parts(buckets[order]):
            part = order[part]
            distinct, times = np.unique(first[part], return_counts=True)
            rows.append({"bucket": bucket, "paired": paired, "first": pack_sorted(distinct), "times": pack(times),
                         "second": pack(second[part]), "n": pack(n[part]), "n_flagged": pack(n_flagged[part])})
        return pa.RecordBatch.from_pylist(rows, packed)

    def add_up(rows: pa.Table) -> pa.Table:
        first = np.concatenate([np.repeat(unpack_sorted(words), unpack(times)) for words, times in zip(
            rows["first"].to_pylist(), rows["times"].to_pylist())])
        second, n, n_flagged = (np.concatenate([unpack(v) for v in rows[c].to_pylist()])
                                for c in ("second", "n", "n_flagged"))
        paired = rows["paired"][0].as_py()
        key, places, n, n_flagged = _totals(pair_keys(first, second) if paired else first, n, n_flagged)
        kept = n >= (least if paired else 1)
        second = second[places][kept] if paired else pa.nulls(len(key), pa.int64())
        return pa.table([key[kept], first[places][kept], second, n[kept], n_flagged[kept]], columns)

    columns, binaries = ["key", "first", "second", "n", "n_flagged"], ["first", "times", "second", "n", "n_flagged"]
    packed = pa.schema([("bucket", pa.int64()), ("paired", pa.bool_()), *[(c, pa.binary()) for c in binaries]])
    rows = docs.select(F.col(text).cast("binary"), F.coalesce(flag, F.lit(False))).mapInArrow(
        count, "bucket long, paired boolean, " + ", ".join(f"{c} binary" for c in binaries))
    return rows.groupBy("bucket", "paired").applyInArrow(add_up, ", ".join(f"{c} long" for c in columns))


class Block:
    """Texts of a row of :func:`text_blocks`: ``words`` end to end, ``pairs`` at the places
    ``at`` of their first words, and all distinct ``keys`` in order."""

    def __init__(self, row: dict):
        self.ids, self.sizes = unpack(row["ids"]), unpack(row["sizes"])
        self.words = unpack(row["words"])[unpack(row["places"])]
        self.at = followed(self.sizes)
        self.pairs = pair_keys(self.words[self.at], self.words[self.at + 1])
        self.keys = np.unique(np.concatenate([self.words, self.pairs]))


def text_blocks(docs: DataFrame, text_id: Column, text: str = "text") -> DataFrame:
    """A stored table of the words of all texts, many texts to a row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sizes, ids in _blocks(batches, BLOCK_WORDS):
            distinct, places, n = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-n)  # frequent words get small numbers, which pack well
            number = np.empty_like(order)
            number[order] = np.arange(len(order))
            yield pa.RecordBatch.from_pylist([{
                "block": uuid4().int >> 65, "ids": pack(ids), "sizes": pack(sizes), "words": pack(distinct[order]),
                "places": pack(number[places])}])

    return stored(docs.select(F.col(text).cast("binary"), text_id).mapInArrow(
        gather, "block long, ids binary, sizes binary, words binary, places binary"), "blocks", tidy=True)


def look_up(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """A stored table of what ``known`` has for the keys of each block.

    ``known`` has a ``key`` and columns of type double. The result has, by block and bucket, their
    packed values for the sorted keys of the block; 0 where a key is not known.
    """
    names = [c for c in known.columns if c != "key"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys = Block(row).keys
                yield pa.RecordBatch.from_pylist([{
                    "bucket": bucket, "block": row["block"], "keys": pack_sorted(keys[part])}
                    for bucket, part in _parts(keys >> BUCKET_SHIFT)], questions)

    def answer(asked: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["key"].to_numpy())
        keys = np.append(found["key"].to_numpy()[order], 0)
        values = {c: np.append(found[c].to_numpy()[order], 0.0) for c in names}
        rows = []
        for row in asked.to_pylist():
            wanted = unpack_sorted(row["keys"])
            at = np.searchsorted(keys[:-1], wanted)
            at[keys[at] != wanted] = len(keys) - 1
            rows.append({"block": row["block"], "bucket": row["bucket"]} | {c: pack(v[at]) for c, v in values.items()})
        return pa.Table.from_pylist(rows, answers)

    questions = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())])
    answers = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), *[(c, pa.binary()) for c in names]])
    asked = blocks.mapInArrow(ask, "bucket long, block long, keys binary")
    dealt = known.withColumn("bucket", F.shiftright("key", BUCKET_SHIFT).cast("long"))
    return stored(asked.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(
        answer, "block long, bucket long, " + ", ".join(f"{c} binary" for c in names)), "answers", tidy=True)
