"""Independent extraction of bulletin pages with Python's HTML parser, used to check the
Spark column expressions row by row."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

ROOT = "https://avalanche-archive.example.org/archive/"


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.panel_tag = None
        self.depth = 0
        self.done = False
        self.imgs: list[str] = []
        self.in_h4 = False
        self.h4_text: str | None = None
        self._h4_buf = ""
        self.links: list[str] = []

    def _open(self, tag, attrs, closes_itself):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "a" and "list-group-item" in classes:
            self.links.append(a.get("href") or "")
        if tag == "h4" and self.h4_text is None and not self.in_h4:
            self.in_h4 = True
            self._h4_buf = ""
        if self.done:
            return
        if self.panel_tag is None:
            if "panel-body" in classes:
                self.panel_tag = tag
                self.depth = 1
            return
        if tag == "img":
            self.imgs.append(a.get("src") or "")
        if tag == self.panel_tag and not closes_itself:
            self.depth += 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        if tag == "h4" and self.in_h4:
            self.in_h4 = False
            self.h4_text = self._h4_buf
        if self.panel_tag is not None and not self.done and tag == self.panel_tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.in_h4:
            self._h4_buf += data


def parse(html: str) -> _Page:
    p = _Page()
    p.feed(html)
    p.close()
    return p


def _day(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def page_codes(html: str):
    """(date_text, raw codes of the first six images) or None when the page is skipped."""
    p = parse(html)
    imgs = p.imgs if p.panel_tag is not None else []
    if not (1 <= len(imgs) < 9):
        return None
    text = p.h4_text
    m = re.search(r"[0-9].+[0-9]{4}", text) if text is not None else None
    date_text = m.group(0) if m else None
    return date_text, ["".join(ch for ch in s if ch.isdigit()) for s in imgs[:6]]


def ratings(pages, zone_regions):
    """Expected (page_id, url, date_text, day, zone, region, band, level) rows."""
    rows = []
    for page_id, url, status, html in pages:
        if status != 200:
            continue
        got = page_codes(html)
        if got is None:
            continue
        date_text, codes = got
        for k, raw in enumerate(codes, start=1):
            code = raw[:-3] if len(raw) > 3 else raw
            for band in (1, 2):
                ch = code[band - 1] if len(code) >= band else None
                level = int(ch) if ch is not None and ch.isdigit() else None
                if level == 0:
                    continue
                rows.append((page_id, url, date_text, _day(date_text), k, zone_regions.get(k),
                             band, level))
    return rows


def links(pages):
    """Expected (hop, source_url, position, target_url, stored) rows."""
    latest = {}
    for page_id, url, status, fetched_at, html in pages:
        if status != 200:
            continue
        key = (fetched_at, page_id)
        if url not in latest or key > latest[url][0]:
            latest[url] = (key, [ROOT + h for h in parse(html).links])
    stored = {p[1] for p in pages}
    rows = []
    hop1 = latest.get(ROOT, (None, []))[1]
    targets = set()
    for pos, t in enumerate(hop1, start=1):
        if pos > 2:
            rows.append((1, ROOT, pos, t, t in stored))
            targets.add(t)
    for t in sorted(targets):
        if t in latest:
            for pos, u in enumerate(latest[t][1], start=1):
                rows.append((2, t, pos, u, u in stored))
    return rows
