"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.graph import connected_components
from firnline.llm.scratch import stored
from firnline.llm.texts import lower_ascii, per_text

BITS = 64
HASH_SEED = 42

# Fingerprints in one mask table that share the kept bits; larger groups are told apart by a
# second set of masks over the bits that the first one ignores.
GROUP_LIMIT = 64

# Shingle hashes whose bits are counted at once, so that a long text needs little memory.
COUNTED_HASHES = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a text (A-Z lowered, repeats included).

    A bit is 1 if it is set in more than half of the shingle hashes. A text with fewer words
    than a shingle is hashed whole; a text without words has fingerprint 0.
    """
    words = lower_ascii(text).split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p, HASH_SEED) for p in parts), np.uint64, n)
    octets = hashes.astype(">u8").view(np.uint8).reshape(n, 8)
    ones = sum(np.unpackbits(octets[at:at + COUNTED_HASHES], axis=1).sum(axis=0, dtype=np.int64)
               for at in range(0, n, COUNTED_HASHES))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks of which at least one ignores every bit of any ``radius`` positions.

    Each position gets a non-zero vector of ``radius + 1`` bits; the mask of a non-zero vector
    v keeps the positions whose vector has an odd product with v. The vectors of up to
    ``radius`` positions leave some v with even products for all of them, so two fingerprints
    that differ in at most ``radius`` bits agree on that mask.
    """
    vectors = [v for v in range(1, 2 ** (radius + 1))]
    return [sum(1 << p for i, p in enumerate(positions)
                if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masked(bits: Column, masks: list[int]) -> Column:
    """One ``(mask, key)`` row per mask; the key is the fingerprint's kept bits."""
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), bits.bitwiseAND(F.lit(_signed(m)).cast("long")).alias("key"))
        for i, m in enumerate(masks)]))


def _pairs(rows: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """Links between fingerprints with equal keys that differ in at most ``radius`` bits."""
    left = rows.select(*keys, F.col("bits").alias("u"))
    right = rows.select(*keys, F.col("bits").alias("v"))
    near = (F.col("u") > F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= radius)
    return left.join(right, keys).where(near).select("u", "v")


def links(bits: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(u, v)`` of the distinct fingerprints ``bits`` at most ``radius`` bits apart.

    Every pair meets in some mask table. Tables are compared group by group; a group of more
    than :data:`GROUP_LIMIT` fingerprints is dealt out again by covering masks of the bits
    that its own mask ignores, which leaves so few free bits that groups stay small however
    many documents there are. A pair may be returned more than once.
    """
    masks = covering_masks(list(range(BITS)), radius)
    tables = bits.select("bits", _masked(F.col("bits"), masks).alias("t")).select("bits", "t.*")
    sizes = tables.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = tables.join(sizes, ["mask", "key"])
    found = _pairs(shared.where(F.col("n") <= GROUP_LIMIT), ["mask", "key"], radius)
    crowded = shared.where(F.col("n") > GROUP_LIMIT)
    finer = F.array(*[F.array(*[F.lit(_signed(m)).cast("long") for m in covering_masks(
        [p for p in range(BITS) if not mask >> p & 1], radius)]) for mask in masks])
    again = (crowded.select("bits", "mask", "key", F.posexplode(F.get(finer, F.col("mask"))).alias("second", "finer"))
             .withColumn("rest", F.col("bits").bitwiseAND(F.col("finer"))))
    return found.union(_pairs(again, ["mask", "key", "second", "rest"], radius))


def _fingerprints(text: Column, shingle: int) -> Column:
    mark = per_text("bits long", lambda: lambda t: (fingerprint(t, shingle),))
    return mark(text).getField("bits")


def _written(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id, component_bits)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; a component is
    named by the smallest key that links reach. Null texts count as empty; texts without words
    share fingerprint 0. Exact copies share one fingerprint, so only distinct fingerprints are
    compared. ``component_bits`` is the component's smallest fingerprint as a signed number; it
    tells components apart whose rows have no key and hence no ``component_id``.
    """
    marked = stored(docs.select(F.col(key).alias("id"), _fingerprints(F.col(text), shingle).alias("bits")),
                    "fingerprints")
    first = marked.groupBy("bits").agg(F.min("id").alias("first"))
    parts = connected_components(links(first.select("bits"), radius))
    named = first.join(parts.withColumnRenamed("node", "bits"), "bits", "left")
    group = F.coalesce("component", "bits")
    smallest = named.groupBy(group.alias("component")).agg(F.min("first").alias("component_id"))
    owner = (named.select("bits", group.alias("component")).join(smallest, "component")
             .select("bits", "component_id", F.col("component").alias("component_bits")))
    return (marked.join(owner, "bits")
            .select(F.col("id").alias(key), _written(F.col("bits")).alias("fingerprint"),
                    "component_id", "component_bits"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the smallest key.

    A row without a key stays only if no row of its component has one. Rows that share a key but
    not a component are different documents.
    """
    groups = near_duplicates(docs, shingle, radius, text, key)
    first = groups.groupBy("component_bits").agg(F.min(F.struct(
        F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), "fingerprint")).alias("first"))
    chosen = first.select(F.col("first.id").alias("first_id"), F.col("first.fingerprint").alias("first_print"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"),
                       _written(_fingerprints(F.col(text), shingle)).alias("print"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("print") == F.col("first_print"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["id", "print"]).select("row.*")
