"""Byte-level BPE token ids by tree reduction.

A long text is encoded from its halves. Joining two halves re-encodes a window of text around
the cut and widens it until both of its ends are places where a match of the split pattern
starts whatever stands around them: the tokens outside the window then are those of the whole
text. Decoding joins the bytes of the tokens in the same order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm.texts import per_text

# Split pattern of the rank files: contractions, words, numbers, punctuation, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters that are encoded at once; longer texts are halved.
LEAF_CHARS = 1024

# First width, in characters, of the window on either side of a cut.
WINDOW_CHARS = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a local ``.tiktoken`` file (a base64 token and rank a line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def match_start(text: str, start: int, end: int, last: bool) -> int:
    """First (or last) place in ``text[start:end]`` where a match always starts, else -1.

    That is a blank before anything but white space: no match reaches across it, as only a
    match's first character can be a blank followed by other characters.
    """
    places = range(start, end)
    find = text.rfind if last else text.find
    while (at := find(" ", places.start, places.stop)) >= 0:
        if at + 1 < len(text) and not text[at + 1].isspace():
            return at
        places = range(places.start, at) if last else range(at + 1, places.stop)
    return -1


class Encoder:
    """Encodes and decodes texts by a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def leaf(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> list[bytes]:
        table = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.leaf.encode_ordinary(text)
        cut = len(text) // 2
        return self.join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text`` from the ids of ``text[:cut]`` and ``text[cut:]``."""
        width, start = WINDOW_CHARS, -1
        while start < 0:
            start = match_start(text, max(0, cut - width), cut - 1, last=True)
            if width >= cut:
                start = max(start, 0)
            width *= 2
        width, end = WINDOW_CHARS, -1
        while end < 0:
            end = match_start(text, cut, min(len(text), cut + width), last=False)
            if end < 0 and cut + width >= len(text):
                end = len(text)
            width *= 2
        before, after = len(text[start:cut].encode()), len(text[cut:end].encode())
        keep, skip = len(left), 0
        while before > 0:
            keep -= 1
            before -= len(self.tokens[left[keep]])
        while after > 0:
            after -= len(self.tokens[right[skip]])
            skip += 1
        return left[:keep] + self.leaf.encode_ordinary(text[start:end]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _with_encoder(ranks_path: str, spark: SparkSession,
                  of: Callable[[Encoder, bytes], tuple]) -> Callable:
    # a vocabulary file has a fixed size; workers keep the encoder from task to task
    shared = spark.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    def prepare():
        encoder = shared.value
        return lambda text: of(encoder, text)

    return prepare


def encode(docs: DataFrame, ranks_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``to`` (null text: no ids)."""
    ids = per_text("ids array<int>", _with_encoder(
        ranks_path, docs.sparkSession, lambda encoder, t: (np.array(encoder.encode(t.decode()), np.int32),)))
    return docs.withColumn(to, ids(F.col(text)).getField("ids"))


def round_trip(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests that prove an encoding: token count, SHA-256 of the ids and of the decoded bytes.

    The ids are hashed as little-endian unsigned 32-bit integers. A null text counts as empty.
    """
    def digests(encoder: Encoder, value: bytes) -> tuple:
        ids = encoder.encode(value.decode())
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(encoder.decode(ids)).hexdigest())

    of = per_text("n_tokens long, ids_sha256 string, decoded_sha256 string",
                  _with_encoder(ranks_path, docs.sparkSession, digests))
    return docs.select(F.col(key), of(F.col(text)).alias("t")).select(key, "t.*")
