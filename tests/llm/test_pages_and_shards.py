"""Main texts of pages, shards, and fixity audits on small made-up tables."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from firnline.llm import fixity, shards, site_style
from tests.llm.odd_texts import odd_texts, table

PAGE = """<!DOCTYPE html><html><head><title>T{i}</title><style>p {{}}</style></head><body class="home">
<header>Site</header><nav><ul><li><a href="/">Home {i}</a><li>About</ul></nav><div class="ad">Buy {i}!</div>
<article><h1>Title {i}</h1><p>First  <b>line</b> {i} &amp; more&nbsp;text<br>next<p>Second {i}
<div class="x7">Call us any time</div><ul><li>one {i}<li>two</ul><script>var t = "</p>";</script></article>
<section id="comments"><p>Reader {i}</section><footer>&copy; {i}</footer></body></html>"""


def test_main_text_of_a_site(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i=i), "old") for i in range(12)]
    rows += [(20, "http://b.example/", PAGE.format(i=20), "old"), (21, None, None, None), (22, "no url", "", "x"),
             (23, "http://b.example/x", "plain &lt;text&gt; <p>cut off <a hre", None),
             (24, "http://c.example", "<p>a<div>b</div>c<table><tr><td>d<td>e</table>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in site_style.extract(pages).collect()}
    for i in range(12):  # the tree finds that every page has the same line in div.x7
        assert got[i] == f"Title {i}\n\nFirst line {i} & more text next\n\nSecond {i}\n\none {i}\n\ntwo"
    assert "Call us any time" in got[20]  # one page is too few to judge
    assert got[21] == got[22] == ""
    assert got[23] == "plain <text>\n\ncut off"
    assert got[24] == "a\n\nb\n\nc\n\nd\n\ne"


def test_a_site_of_copies_keeps_its_text(spark):
    pages = spark.createDataFrame([(f"http://a.example/{i}", PAGE.format(i=0)) for i in range(9)],
                                  "url string, html string")
    assert all("First line" in r.text for r in site_style.extract(pages).collect())
    assert site_style.extract(pages.where("false")).count() == 0


def test_copies_of_an_article_are_no_boilerplate(spark):
    page = ('<html><body><div class="ad">Buy {i}!</div><div class="x1"><article><p>{text}</p>'
            '<div class="x7">Call us any time</div></article></div></body></html>')
    bare = '<html><body><div class="ad">Buy {i}!</div><div id="{post}"><p>{text}</p></div></body></html>'
    rows = [(f"http://a.example/{i}", page.format(i=i, text="same")) for i in range(5)]
    rows += [(f"http://b.example/{i}", page.format(i=i, text=f"text {max(i, 80)}")) for i in range(100)]
    rows += [(f"http://c.example/{i}", bare.format(i=i, post=f"post-{max(i, 6)}", text=f"text {max(i, 6)}"))
             for i in range(12)]
    got = {r.url: r.text for r in site_style.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert all(got[f"http://a.example/{i}"] == "same\n\nCall us any time" for i in range(5))
    assert all(got[f"http://b.example/{i}"] == f"text {max(i, 80)}" for i in range(100))
    assert all(got[f"http://c.example/{i}"] == f"text {max(i, 6)}" for i in range(12))


@pytest.mark.parametrize("html,text", [
    ('<body><div class="layout has-sidebar"><article><p>text</article></div>', "text"),
    ('<body><div class="layout has-sidebar"><p>text</div><p>end', "text\n\nend"),
    ('<body><div class="sidebar-left"><article><p>a long text</article><div class="ad">Buy</div></div><p>end', "a long text"),
    ('<body><form id="page"><div class="menu">Home</div><p>text</p></form>', "text"),
    ('<body><p>some text<form><p>Name</p><input></form>', "some text"),
    ('<body><article>text</article><div class="related"><article>another long text</article></div>', "text"),
    ('<body><p>text<ol class="comments"><li><article>Reader with much to say</article></ol>', "text"),
    ('<head><title>T</title><body><p>text', "text"),
    ('<head><title>T</title><meta name="x"><p>text', "text"),
    ('<head><title>T</title>text', "text"),
    ('<body><div class="post category-social tag-search"><p>text</div>', "text"),
    ('<body><p>one <script>var x = "<p>";</script>two <svg><g><text>x</text></g></svg>and <button>Buy</button>three</p>',
     "one two and three"),
    ('<body><p>one <noscript><p>no</p><div>no</div></noscript>two<p>three', "one two\n\nthree"),
    ('<body><p>one <button>open<p>two</p></div></body>', "one"),
    ('<body><div class="header">Site</div><p>text', "text"),
    ('<body><article><div class="header">Title</div><p>text</article>', "Title\n\ntext"),
    ('<body><article><p>text</p><div id="respond">Write</div><ol class="replies"><li>Reader</ol></article>', "text"),
    ('<body><p>some <span class="ad">Buy <span>now</span>!</span>text <span class="note">here</span>', "some text here"),
    ('<body><script>x</script><p>text', "text"),
])
def test_elements_around_an_article(html, text):
    assert site_style.main_text("<!DOCTYPE html><html>" + html, []) == text


def test_unclosed_elements_keep_their_text():
    html = "<body>" + "".join(f"<div>text {i}" for i in range(20_000))
    assert site_style.main_text(html, []) == "\n\n".join(f"text {i}" for i in range(20_000))
    assert len(site_style.branches(html.encode())[0]) == site_style.DEEPEST


@pytest.mark.parametrize("copies,cell_rows", [(0, 2_000_000), (500, 2_000_000), (500, 20)])
def test_shards(spark, monkeypatch, copies, cell_rows):
    monkeypatch.setattr(shards, "CELL_ROWS", cell_rows)
    texts = odd_texts()[:12] + odd_texts()[13:] + [f"text number {i} " * (i % 17) for i in range(1500)]
    texts += ["a very common text of some length"] * copies
    docs = table(spark, texts)
    got = shards.assign_shards(docs.union(docs.where("doc_id < 5")), 8).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), *range(5)])
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert sorted(size) == list(range(8)) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())  # equal texts stay together


def test_shards_split_a_text_that_overfills_one(spark):
    got = shards.assign_shards(table(spark, ["same"] * 4000 + ["other"] * 50), 8)
    sizes = [r[0] for r in got.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
    assert shards.assign_shards(table(spark, ["x"]).where("false"), 8).count() == 0


def test_fixity_audit_finds_every_fault(spark):
    rows = [(i, f"http://a.example/{i}", "<p>" + "x" * (i * 7 % 900)) for i in range(3000)]
    pages = spark.createDataFrame(rows + [(5, None, None)] * 3, "page_id long, url string, html string")
    archive = fixity.to_records(pages).cache()
    ends = archive.groupBy("archive").agg(F.sum("length").alias("s"), F.max(F.col("offset") + F.col("length")).alias("m"))
    assert ends.where("s <> m").count() == 0
    assert fixity.audit(archive, archive).count() == 0
    places = [(r.archive, r.offset) for r in archive.orderBy("archive", "offset").select("archive", "offset").collect()]
    altered, lost = places[17::500], places[40::700]
    at = lambda some: F.struct("archive", "offset").isin([F.struct(F.lit(a).cast("long"), F.lit(o).cast("long")) for a, o in some])
    other = (archive.where(~at(lost))
             .withColumn("record", F.when(at(altered), F.lit(b"bad").cast("binary")).otherwise(F.col("record"))))
    got = {(r.archive, r.offset): r.fault for r in fixity.audit(archive, other).collect()}
    assert got == {p: "altered" for p in altered} | {p: "missing in second" for p in lost}
    assert set(r.fault for r in fixity.audit(other, archive).collect()) == {"altered", "missing in first"}
    assert fixity.audit(archive.where("false"), archive.where("false")).count() == 0


def test_fixity_audit_finds_a_moved_record(spark):
    rows = [(0, 0, 10, b"first"), (0, 10, 10, b"second"), (0, 90_000, 10, b"third")]
    first, second = (spark.createDataFrame(r, "archive long, offset long, length long, record binary")
                     for r in (rows, [rows[0], (0, 15, 10, b"second"), rows[2]]))
    assert {(r.offset, r.fault) for r in fixity.audit(first, second).collect()} == {
        (10, "missing in second"), (15, "missing in first")}
