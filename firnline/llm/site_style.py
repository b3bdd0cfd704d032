"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of styles (tags with their classes). A branch that
shows the same layout and the same content on most pages matters little; such branches are cut
from every page of the host, as are branches that their markup declares to be menus, adverts
and the like. Copies of an article count once, and an article itself is never cut.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.texts import per_text

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
# Elements that a new block inside them ends, as their end tag may be left out.
SELF_CLOSING = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
UNREAD = frozenset("head script style noscript template svg math iframe object canvas audio video title".split())
HEAD = frozenset("base link meta title style script noscript template".split())
# Elements within a line whose text is not read. The line goes on after them.
ASIDE_INLINE = frozenset("script style noscript template svg math iframe object canvas audio video button select "
                         "textarea".split())
ASIDE = frozenset("nav footer aside menu button select textarea dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())
ADVERTS = frozenset("ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split())
HEADERS = re.compile(r"(?<!\S)(?:site[-_])?header(?!\S)")
# Class names that tell the layout or state of a page, or the subjects of an article, not what the element holds.
STATE = re.compile(r"(?<!\S)(?:(?:has|with|without|no|category|tag)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled))"
                   r"(?!\S)")
MAIN = frozenset(["article", "main"])

# Elements nested deeper, as where end tags are missing, count as siblings; browsers have such a limit too.
DEEPEST = 128

# What an element says about the text in it. A form, or a named aside around an article, may
# also wrap the whole page.
TEXT, WRAPPED, NAMED_ASIDE, FIRM_ASIDE = range(4)

# Different articles in which a branch must be seen, and how much less varied than the pages themselves it
# must be, for the tree to judge it.
LEAST_PAGES = 5
LEAST_SHARE = 0.3


class Page(HTMLParser):
    """Blocks of a page in order: their style path, whether that is an aside, and their text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = []  # tag, style, kind of text
        self.found: list[tuple[tuple[str, ...], int, str]] = []
        self.text: list[str] = []
        self.unread = 0
        self.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))  # a tag cut off at the end
        self.close()
        self.flush()
        most = WRAPPED if self.is_wrapped() else TEXT
        self.blocks = [(path, kind > most, text) for path, kind, text in self.found]

    def is_wrapped(self) -> bool:
        """Whether the page has its text in a wrapper: more than outside, where no article is."""
        size = [0, 0]
        for path, kind, text in self.found:
            if kind == TEXT and article_depth(path):
                return False
            if kind <= WRAPPED:
                size[kind] += len(text)
        return size[WRAPPED] > size[TEXT]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append((tuple(style for _, style, _ in self.open),
                               self.open[-1][2] if self.open else TEXT, text))

    def pop(self, depth: int) -> None:
        if not self.within_line(depth):
            self.flush()
        self.unread -= sum(tag in UNREAD or style == "" for tag, style, _ in self.open[depth:])
        del self.open[depth:]

    def within_line(self, depth: int) -> bool:
        """Whether the open element at ``depth`` is or lies in one that is left out within a line."""
        return self.unread > 0 and any(style == "" for _, style, _ in self.open[:depth + 1])

    def end_head(self, tag: str = "") -> None:
        """Close a head whose end tag is left out, as text, ``body`` or another ``tag`` of the body begins."""
        if tag == "body":
            self.handle_endtag("head")
        elif self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        names = set(re.split(r"[^a-z]+", STATE.sub("", named))) if named else set()
        advert = tag in INLINE and not ADVERTS.isdisjoint(names)
        if (tag in ASIDE_INLINE or advert or self.within_line(len(self.open))) and tag not in VOID:
            if self.open and self.open[-1][0] != "head":
                self.open.append((tag, "", self.open[-1][2]))
                self.unread += 1
                return
        if tag in INLINE:
            if tag in ("br", "img"):
                self.text.append(" ")
            return
        self.flush()
        if self.open and self.open[-1][0] in SELF_CLOSING:
            ended_by = SELF_CLOSING[self.open[-1][0]]
            if ended_by is None or tag in ended_by:
                self.pop(len(self.open) - 1)
        if tag in VOID:
            return
        in_main = any(t in MAIN for t, *_ in self.open)
        kind = self.open[-1][2] if self.open else TEXT
        if tag in ASIDE or (tag == "header" or HEADERS.search(named)) and not in_main:
            kind = FIRM_ASIDE
        elif tag in MAIN:
            kind = min(kind, WRAPPED) if kind < FIRM_ASIDE else kind
        elif tag not in ("html", "body"):
            names &= ASIDE_NAMES
            own = NAMED_ASIDE if names else WRAPPED if tag == "form" else TEXT
            kind = max(kind, own if COMMENTS.isdisjoint(names) else FIRM_ASIDE)
        if len(self.open) == DEEPEST:
            self.pop(DEEPEST - 1)
        style = "-".join([tag, *re.findall("[a-z0-9_]+", named)])
        self.open.append((tag, style, kind))
        self.unread += tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.pop(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.unread and not data.isspace():
            self.end_head()
        if not self.unread:
            self.text.append(data)


def _digest(parts: list[bytes]) -> bytes:
    return blake2b(b"".join(parts), digest_size=8).digest()


@lru_cache(maxsize=4096)  # most blocks of a page share their path with others
def article_depth(path: tuple[str, ...]) -> int:
    """Steps of a style path down to its article, or else main, element; 0 if it has neither."""
    tags = [style.partition("-")[0] for style in path]
    return next((tags.index(tag) + 1 for tag in ("article", "main") if tag in tags), 0)


def _number(parts: list[bytes]) -> int:
    return int.from_bytes(_digest(parts), "big", signed=True)


class Branch:
    """A style path of a page: digests of what lies below it, in the order of the page."""

    def __init__(self):
        self.below: dict[str, Branch] = defaultdict(Branch)
        self.layout: list[bytes] = []
        self.content: list[bytes] = []

    def rows(self, path: tuple[str, ...], contents: list[int]) -> Iterator[dict]:
        """All branches below; ``contents`` numbers the content of the page and of each step of ``path``."""
        for style, branch in self.below.items():
            below, numbers = (*path, style), [*contents, _number(branch.content)]
            depth = article_depth(below)
            yield {"style": "/".join(below), "source": numbers[depth if depth < len(below) else 0],
                   "layout": _number(branch.layout), "content": numbers[-1]}
            yield from branch.rows(below, numbers)


def branches(html: bytes) -> tuple[list[dict]]:
    """Each style path of a page with digests of the layout and of the text below it.

    ``source`` is a digest of the text of the article around the branch, or of the page if there
    is none; asides are left out everywhere, as they change between copies of an article.
    """
    page = Branch()
    for path, aside, text in Page(html.decode()).blocks:
        if aside:
            continue
        shown = _digest([text.encode()])
        branch = page
        branch.content.append(shown)
        for style, next_style in zip(path, [*path[1:], ""]):
            branch = branch.below[style]
            branch.layout.append(next_style.encode() + b" ")
            branch.content.append(shown)
    return ([*page.rows((), [_number(page.content)])],)


def unimportant_branches(pages: DataFrame, host: str, html: str) -> DataFrame:
    """``(host, styles)``: the style paths of each host that say little.

    The importance of a branch is the entropy of its layouts or of its contents over the
    host's articles, whichever is higher, as a share of the most it could be: 1 if every article
    differs, 0 if all agree. Copies of an article count once, so what only they share is no
    boilerplate. The importance is compared with that of whole pages. The counts are sums per
    host and style; no task needs a site's pages together.
    """
    read = per_text("branches array<struct<style: string, source: long, layout: long, content: long>>",
                    lambda: branches)
    nodes = pages.select(F.col(host).alias("host"), F.explode(read(F.col(html)).getField("branches")).alias("b"))
    once = nodes.select("host", "b.*").distinct()
    seen = once.select("host", "style", F.explode(F.map_from_arrays(
        F.array(F.lit("layout"), F.lit("content")), F.array("layout", "content"))).alias("view", "shown"))
    counts = seen.groupBy("host", "style", "view", "shown").count()
    spread = counts.groupBy("host", "style", "view").agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.log2("count")).alias("s"))
    importance = spread.groupBy("host", "style").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("n") > 1, 1 - F.col("s") / (F.col("n") * F.log2("n"))).otherwise(1)).alias("importance"))
    whole = importance.where("style not like '%/%'").groupBy("host").agg(F.max("importance").alias("whole"))
    low = (importance.where(F.col("n") >= LEAST_PAGES).join(whole, "host")
           .where(F.col("importance") < LEAST_SHARE * F.col("whole")))
    return low.groupBy("host").agg(F.collect_set("style").alias("styles"))


def main_text(html: str, cut: list[str]) -> str:
    """Blocks of the article, or of the body if no article is marked, joined by empty lines."""
    page = Page(html)
    cut_paths = {tuple(style.split("/")) for style in cut}
    within = [(path, text) for path, aside, text in page.blocks if not aside
              and not (cut_paths and any(path[:depth] in cut_paths for depth in range(article_depth(path) + 1, len(path) + 1)))]
    marked = [text for path, text in within if any(style.partition("-")[0] in MAIN for style in path)]
    return "\n\n".join(marked or [text for _, text in within])


def extract(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``to``.

    White space inside a block becomes one blank, blocks are joined by an empty line. A null or
    empty page has an empty text; a page whose URL names no host is judged by its markup alone.
    """
    @F.arrow_udf("string")
    def texts(sources: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py() or "", cut.as_py() or [])
                         for source, cut in zip(sources, cuts)], pa.string())

    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    keyed = pages.select(F.struct("*").alias("page"), host.alias("host"))
    low = stored(unimportant_branches(pages.select(host.alias("host"), F.col(html).alias("html")), "host", "html"),
                 "styles")
    found = keyed.join(low, "host", "left").withColumn("found", texts(F.col("page")[html], F.col("styles")))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c != to]
    return found.select(*kept, F.col("found").alias(to))
