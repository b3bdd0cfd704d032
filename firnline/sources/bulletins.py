"""Stored bulletin pages: archive links, and the zone images that carry the danger levels.

Pages are parsed with regular expressions and higher-order array functions, so extraction
runs inside the JVM as ordinary column expressions (no per-row Python) and needs no shuffle.
The end of a nested panel is found by counting opening and closing tags of the panel's
element over the tag tokens that follow its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.ratings import band_char, digit_level, parse_day, strip_detail

# Root that relative archive links are resolved against.
ARCHIVE_ROOT = "https://avalanche-archive.example.org/archive/"
MAX_ZONES = 6
REJECT_FROM_IMAGES = 9

_PANEL_OPEN = (r"(?is)<([a-z][a-z0-9]*)\b[^>]*?\sclass\s*=\s*[\"']"
               r"(?:[^\"']*\s)?panel-body(?:\s[^\"']*)?[\"'][^>]*>")
_TAG_NAME = r"^</?([A-Za-z][A-Za-z0-9]*)"
_IMG_TAG = r"(?is)<img\b[^>]*>"
_SRC = r"(?is)\ssrc\s*=\s*[\"']?([^\"'>\s]*)"
_H4_INNER = r"(?is)<h4\b[^>]*>(.*?)</h4\s*>"
_DATE_IN_HEADING = r"[0-9].+[0-9]{4}"
_ANCHOR_TAG = r"(?is)<a\b[^>]*>"
_LIST_ITEM_CLASS = r"(?is)\sclass\s*=\s*[\"'](?:[^\"']*\s)?list-group-item(?:\s[^\"']*)?[\"']"
_HREF = r"(?is)\shref\s*=\s*[\"']([^\"']*)[\"']"


def panel_images(html: Column) -> Column:
    """``src`` of every ``img`` inside the first element whose class list contains panel-body,
    nested elements included, in document order; null when the page has no such element. An
    image without ``src`` keeps its place with an empty text."""
    tag = F.lower(F.regexp_extract(html, _PANEL_OPEN, 1))
    after = F.try_element_at(F.split(html, _PANEL_OPEN, 2), F.lit(2))
    tokens = F.split(after, "(?=<)")

    def depth_change(t: Column) -> Column:
        same = F.lower(F.regexp_extract(t, _TAG_NAME, 1)) == tag
        return (F.when(same & t.startswith("</"), F.lit(-1))
                .when(same & ~t.rlike(r"^<[^>]*/\s*>"), F.lit(1))
                .otherwise(F.lit(0)))

    def step(acc: Column, d: Column) -> Column:
        depth = acc["depth"] + d
        closes = acc["closed"] | (depth <= 0)
        return F.struct(depth.alias("depth"),
                        F.when(closes, acc["inside"]).otherwise(acc["inside"] + 1).alias("inside"),
                        closes.alias("closed"))

    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("inside"), F.lit(False).alias("closed"))
    inside = F.aggregate(F.transform(tokens, depth_change), start, step)["inside"]
    content = F.array_join(F.slice(tokens, F.lit(1), inside), "")
    images = F.regexp_extract_all(content, F.lit(_IMG_TAG), 0)
    return F.transform(images, lambda tag: F.regexp_extract(tag, _SRC, 1))


def heading_date(html: Column) -> Column:
    """Greedy ``[0-9].+[0-9]{4}`` in the text of the first ``h4``; null when absent."""
    text = F.regexp_replace(F.regexp_extract(html, _H4_INNER, 1), "<[^>]*>", "")
    found = F.regexp_extract(text, _DATE_IN_HEADING, 0)
    return F.when(F.length(found) > 0, found)


def image_code(src: Column) -> Column:
    """All digits of an image source joined (digits of folder names included)."""
    return F.regexp_replace(src, "[^0-9]", "")


def bulletin_codes(pages: DataFrame) -> DataFrame:
    """``(page_id, url, date_text, codes)`` of readable bulletins: status 200, at least one and
    fewer than nine panel images; ``codes`` holds the raw codes of the first six, in zone order."""
    parsed = (pages.where(F.col("status") == 200)
              .select("page_id", "url", heading_date(F.col("html")).alias("date_text"),
                      panel_images(F.col("html")).alias("imgs")))
    n = F.size("imgs")
    kept = parsed.where(F.col("imgs").isNotNull() & (n >= 1) & (n < REJECT_FROM_IMAGES))
    return kept.select("page_id", "url", "date_text",
                       F.transform(F.slice("imgs", 1, MAX_ZONES), image_code).alias("codes"))


def bulletin_ratings(pages: DataFrame, zones: DataFrame) -> DataFrame:
    """Long ratings ``(page_id, url, date_text, day, zone, region, band, level)`` from bulletins.

    Level 0 (not rated) is dropped; a missing level is kept.
    """
    codes = bulletin_codes(pages)
    per_zone = codes.select("page_id", "url", "date_text",
                            F.posexplode("codes").alias("pos", "raw"))
    banded = per_zone.select(
        "page_id", "url", "date_text", (F.col("pos") + 1).cast("int").alias("zone"),
        strip_detail(F.col("raw")).alias("code"),
        F.explode(F.array(F.lit(1), F.lit(2))).alias("band"))
    rated = (banded.withColumn("level", digit_level(band_char(F.col("code"), F.col("band"))))
             .where(~F.col("level").eqNullSafe(0)))
    regions = zones.select(F.col("zone").cast("int").alias("zone"), "region")
    return (rated.join(regions, "zone", "left")
            .select("page_id", "url", "date_text", parse_day(F.col("date_text")).alias("day"),
                    "zone", "region", F.col("band").cast("int").alias("band"),
                    F.col("level").cast("int").alias("level")))


def bulletin_wide(pages: DataFrame) -> DataFrame:
    """One row per readable bulletin with the raw code of each zone (null beyond its images)."""
    codes = bulletin_codes(pages)
    return codes.select("page_id", "date_text", *[
        F.try_element_at("codes", F.lit(k)).alias(f"zone_{k}") for k in range(1, MAX_ZONES + 1)])


def list_links(html: Column, root: str = ARCHIVE_ROOT) -> Column:
    """``href`` of each ``a`` element whose class list contains list-group-item, in document
    order, prefixed with the archive root."""
    anchors = F.regexp_extract_all(html, F.lit(_ANCHOR_TAG), 0)
    items = F.filter(anchors, lambda a: a.rlike(_LIST_ITEM_CLASS))
    return F.transform(items, lambda a: F.concat(F.lit(root), F.regexp_extract(a, _HREF, 1)))


def _links_by_url(pages: DataFrame, root: str) -> DataFrame:
    """``(source_url, position, target_url)``: links of each URL over all its successful fetches.

    The latest fetch comes first, with its positions; links that stood only in earlier fetches
    follow, each once, so repeated fetches of an unchanged page give one set of links. Only the
    latest fetch and one row per different link leave the tasks that read the pages.
    """
    ok = pages.where(F.col("status") == 200).select(
        "url", "fetched_at", "page_id", list_links(F.col("html"), root).alias("links"))
    latest = (ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "links")).alias("fetch"))
              .select("url", "fetch.fetched_at", "fetch.page_id", F.posexplode("fetch.links").alias("pos", "link")))
    every = (ok.select("url", "fetched_at", "page_id", F.posexplode("links").alias("pos", "link"))
             .groupBy("url", "link").agg(F.max(F.struct("fetched_at", "page_id", (-F.col("pos")).alias("back"))).alias("seen"))
             .select("url", "seen.fetched_at", "seen.page_id", (-F.col("seen.back")).alias("pos"), "link"))
    earlier = every.join(latest.select("url", "link"), ["url", "link"], "left_anti")
    listed = latest.withColumn("gone", F.lit(False)).unionByName(earlier.withColumn("gone", F.lit(True)))
    order = Window.partitionBy("url").orderBy("gone", F.desc("fetched_at"), F.desc("page_id"), "pos", "link")
    return listed.select(F.col("url").alias("source_url"), F.row_number().over(order).alias("position"),
                         F.col("link").alias("target_url"))


def archive_links(pages: DataFrame, root: str = ARCHIVE_ROOT, skip_first: int = 2) -> DataFrame:
    """Two-hop link walk: the archive top page's list links (without the first ``skip_first``),
    then the list links of every stored page those links point to.

    Links are extracted per page in the scan; only the links are grouped.
    """
    links = _links_by_url(pages, root)
    hop1 = (links.where((F.col("source_url") == root) & (F.col("position") > skip_first))
            .select(F.lit(1).alias("hop"), "*"))
    targets = hop1.select(F.col("target_url").alias("source_url")).distinct()
    hop2 = links.join(targets, "source_url", "left_semi").select(F.lit(2).alias("hop"), "*")
    stored = pages.select(F.col("url").alias("target_url")).distinct().withColumn("stored", F.lit(True))
    return (hop1.unionByName(hop2).join(stored, "target_url", "left")
            .select(F.col("hop").cast("int").alias("hop"), "source_url",
                    F.col("position").cast("int").alias("position"), "target_url",
                    F.coalesce("stored", F.lit(False)).alias("stored")))
