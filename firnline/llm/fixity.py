"""Fixity audit of archived web records by Merkle trees.

Records of an archive file are hashed; the offsets and hashes of the records in a range make up the
hash of a tree node, and the numbers and hashes of neighbouring ranges that of their parent. Two replicas are compared from
the roots down, and only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from firnline.llm.scratch import stored

# Bytes of an archive file in a leaf node, and child nodes of every other node.
LEAF_BYTES = 1 << 16
FAN_OUT = 16

ARCHIVE_ROWS = 1000


def to_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as WARC resource records: ``(archive, offset, length, record)``.

    Pages are dealt to archive files of about :data:`ARCHIVE_ROWS` records by a hash of the page
    and lie there in the order of their keys. A null page has an empty body.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n")).cast("binary")
    files = 1 + pages.count() // ARCHIVE_ROWS
    before = Window.partitionBy("archive").orderBy("key", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select(F.pmod(F.xxhash64(key, url, html), F.lit(files)).alias("archive"), F.col(key).alias("key"),
                         F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
            .withColumn("length", F.octet_length("record").cast("long"))
            .select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record"))


def _hash_of(parts: str) -> Column:
    """Hash of the collected ``(position, digest)`` parts in the order of their positions."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda p: p["digest"]), ","), 256)


def _leaves(records: DataFrame, replica: int) -> DataFrame:
    """One hash per offset; records that claim the same offset are hashed together."""
    return (records.select("archive", "offset", "length", F.sha2("record", 256).alias("digest"))
            .groupBy("archive", "offset", "length", "digest").count()
            .select(F.lit(replica).alias("replica"), "archive", F.col("offset").alias("node"), "length",
                    F.struct("length", F.concat_ws(":", "digest", F.col("count").cast("string")).alias("digest")).alias("part"))
            .groupBy("replica", "archive", "node")
            .agg(F.max("length").alias("length"), _hash_of("part").alias("digest")))


def _differing(level: DataFrame) -> DataFrame:
    """Nodes that are missing in a replica or have another hash there."""
    return (level.groupBy("archive", "node")
            .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
                 F.min("replica").alias("replica"), F.max("length").alias("length"))
            .where("n < 2 or low <> high"))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas ``(archive, offset, length, record)`` differ.

    Returns ``archive``, ``offset``, ``length`` and ``fault``: ``altered``, or ``missing`` with
    the replica that lacks the record (``missing in second``). Repeated records count.
    """
    levels = [stored(_leaves(first, 1).union(_leaves(second, 2)), "leaves")]
    width, end = LEAF_BYTES, levels[0].agg(F.max("node")).first()[0] or 0
    scale = LEAF_BYTES
    while True:
        placed = F.concat_ws(":", F.col("node").cast("string"), "digest").alias("digest")
        level = (levels[-1].withColumn("part", F.struct("node", placed))
                 .groupBy("replica", "archive", F.floor(F.col("node") / scale).alias("node"))
                 .agg(F.sum("length").alias("length"), _hash_of("part").alias("digest")))
        levels.append(stored(level, "nodes"))
        if end < width:
            break
        width, scale = width * FAN_OUT, FAN_OUT
    wrong = _differing(levels.pop())
    while levels:
        parents = wrong.select("archive", F.col("node").alias("parent"))
        scale = LEAF_BYTES if len(levels) == 1 else FAN_OUT
        below = levels.pop().withColumn("parent", F.floor(F.col("node") / scale))
        wrong = _differing(below.join(parents, ["archive", "parent"], "left_semi"))
    fault = (F.when(F.col("n") == 2, "altered").when(F.col("replica") == 1, "missing in second")
             .otherwise("missing in first"))
    return wrong.select("archive", F.col("node").alias("offset"), "length", fault.alias("fault"))
