"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text. Keys drawn in proportion to row size give the borders
of many small ranges; ranges that turn out too large are subdivided; whole ranges are then dealt
to the shards, largest first. Equal texts stay in one shard unless they alone would overfill it.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from firnline.llm.scratch import stored

# Ranges are found in two steps, by one of so many outer and then one of so many inner borders.
BORDERS = 32

# Keys drawn for the borders.
DRAWS = 65_536

# A range is subdivided beyond this share of a shard.
FULL = 1 / 16

# Rows, roughly, that one task numbers. Larger parts of a range are numbered in cells.
CELL_ROWS = 2_000_000


def _borders(rows: DataFrame, total: int) -> list[int]:
    """Keys that part the bytes of ``rows`` into about ``BORDERS ** 2`` equal ranges, sorted.

    Each row is drawn once per step of ``total / DRAWS`` bytes, and once more with the
    probability that the rest of its size has in a step.
    """
    steps = F.col("size") * DRAWS / max(total, DRAWS)
    chance = F.pmod(F.xxhash64("id", "point"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.select("point", F.floor(steps + chance).alias("draws")).where("draws > 0")
    n = BORDERS ** 2
    found = drawn.agg(F.percentile("point", [i / n for i in range(1, n)], F.col("draws"))).first()[0]
    return sorted({int(x) for x in found or []})


def _range(point: Column, borders: list[int]) -> Column:
    """Number of the range that holds ``point``; a border key has a range of its own.

    A key that fills much of the data is drawn as a border almost surely.
    """
    outer = borders[::BORDERS]
    inner = [borders[i:i + BORDERS] for i in range(0, len(borders), BORDERS)]
    known = lambda keys: F.array(*[F.lit(k) for k in keys]).cast("array<bigint>")
    reached = lambda keys: F.size(F.filter(keys, lambda key: key <= point))
    block = reached(known(outer))
    keys = F.get(F.array(*map(known, inner)), block - 1)
    last = reached(keys)
    on_border = F.get(keys, last - 1) == point
    number = 2 * ((block - 1) * BORDERS + last) - F.when(on_border, 1).otherwise(0)
    return F.when(block == 0, 0).otherwise(number) if borders else F.lit(0)


def _lookup(rows: DataFrame, table: list[dict], ddl: str, on: list[str]) -> DataFrame:
    """``rows`` joined with a table made on the driver: at most some thousand ranges."""
    listed = rows.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(table)), f"array<struct<{ddl}>>")).alias("t")).select("t.*")
    return rows.join(F.broadcast(listed), on)


def _sizes(rows: DataFrame, by: list[str]) -> list[dict]:
    return [r.asDict() for r in rows.groupBy(*by).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"),
        (F.min("point") == F.max("point")).alias("one_text")).orderBy(*by).collect()]


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), ``shard`` runs from 0
    and ``slot`` numbers the rows of a shard from 0 without gaps. Shards hold nearly the same
    number of bytes, as far as single rows allow. Repeated rows are placed one by one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        # 52 bits, which a double holds exactly
        F.shiftrightunsigned(F.xxhash64(content), 12).alias("point")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_bytes = total / shards

    ranged = rows.withColumn("range", _range(F.col("point"), _borders(rows, total)))
    ranges = []
    for r in _sizes(ranged, ["range"]):
        fits = r["one_text"] and r["bytes"] <= shard_bytes
        parts = 1 if fits else max(1, round(r["bytes"] / (FULL * shard_bytes)))
        ranges.append({"range": r["range"], "split_text": r["one_text"], "parts": parts,
                       "cells": 1 + r["rows"] // parts // CELL_ROWS})
    by = F.when(F.col("split_text"), F.xxhash64("id")).otherwise(F.xxhash64("point"))
    parted = (_lookup(ranged, ranges, "range int, parts int, cells int, split_text boolean", ["range"])
              .withColumn("part", F.pmod(by, F.col("parts")).cast("int"))
              .withColumn("cell", F.pmod(F.xxhash64("id", F.lit("cell")), F.col("cells")).cast("int")))

    whole = defaultdict(list)
    for cell in _sizes(parted, ["range", "part", "cell"]):
        whole[cell["range"], cell["part"]].append(cell)
    part_bytes = lambda cells: sum(cell["bytes"] for cell in cells)
    filled = [(0, shard, 0) for shard in range(shards)]
    places = []
    for cells in sorted(whole.values(), key=part_bytes, reverse=True):
        size, shard, slots = heapq.heappop(filled)
        for cell in cells:
            places.append({"range": cell["range"], "part": cell["part"], "cell": cell["cell"],
                           "shard": shard, "before": slots})
            slots += cell["rows"]
        heapq.heappush(filled, (size + part_bytes(cells), shard, slots))
    by_cell = ["range", "part", "cell"]
    within = Window.partitionBy(*by_cell).orderBy("point", "id")
    placed = _lookup(parted, places, "range int, part int, cell int, shard int, before long", by_cell)
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard",
                         (F.col("before") + F.row_number().over(within) - 1).alias("slot"))
