"""Sensor files and bulletin pages: parsers against independent references and hand-made cases."""

import datetime as dt
import os
import tempfile

import pytest

from firnline.plans import source_jobs as SJ
from firnline.sources import bulletins as B
from firnline.sources import sensor_files as S
from firnline.sources import tables as T
from tests import html_reference as H
from tests.oracle import mismatches


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sensor_ingest_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    report = mismatches(SJ.sensor_file_ingest(spark, folder), SJ.SENSOR_FILE_INGEST_SQL, folder,
                        ["path", "line_no"])
    assert report["ok"], report


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sensor_catalog_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    report = mismatches(SJ.sensor_file_catalog(spark, folder), SJ.SENSOR_FILE_CATALOG_SQL, folder,
                        ["path"])
    assert report["ok"], report


def _lines(spark, path, body):
    rows = [(path, i + 1, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_sensor_line_edge_cases(spark):
    preamble = [f"# line {i}" for i in range(1, 15)] + ["Date;Value"]
    body = preamble + [
        "01.01.2014 00:00:00;-1,5",
        "01.01.2014 00:10:00;---",
        "01.01.2014 00:20:00; 2,25\r",
        "",
        "31.02.2014 00:00:00;1,0",
        "30.03.2014 02:30:00;4,0",
        "01.01.2014 00:00:00;-1,5",
        "garbage",
    ]
    lines = _lines(spark, "weather_data/allgaeu/00000001/00000001-TS.100-10min.csv", body)
    got = sorted(S.parse_sensor_lines(lines).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == [16, 17, 18, 21, 22]
    assert [r.value for r in got] == [-1.5, None, 2.25, 4.0, -1.5]
    assert got[3].ts == dt.datetime(2014, 3, 30, 2, 30)
    assert {r.metric for r in got} == {"TS.100"} and {r.station for r in got} == {"00000001"}
    assert {r.delivery for r in got} == {"weather_data"}
    bad = sorted(r.line_no for r in S.quarantined_lines(lines).collect())
    assert bad == [20, 23]
    # a file whose name is no sensor file name gives no rows
    notes = _lines(spark, "weather_data/allgaeu/00000001_notes_2014.txt", body)
    assert S.parse_sensor_lines(notes).count() == 0


def test_metric_names_from_file_names(spark):
    names = ["00000001-WS-kl-10min.csv", "00000001-N.MengeParsivel-10min.csv",
             "00000001-WG_05100419-10min.csv", "00000001-Lt-10min.csv", "00000001_notes_1.txt",
             "123456789-HS-10min.csv"]
    df = spark.createDataFrame([(n,) for n in names], "base string")
    got = {r.base: (r.metric, r.station) for r in
           df.select("base", S.name_metric(df.base).alias("metric"),
                     S.name_station(df.base).alias("station")).collect()}
    assert got["00000001-WS-kl-10min.csv"] == ("WS-kl", "00000001")
    assert got["00000001-N.MengeParsivel-10min.csv"][0] == "N.MengeParsivel"
    assert got["00000001-WG_05100419-10min.csv"][0] == "WG_05100419"
    assert got["00000001-Lt-10min.csv"][0] == "Lt"
    assert got["00000001_notes_1.txt"] == (None, "00000001")
    assert got["123456789-HS-10min.csv"] == (None, None)


def test_files_round_trip_through_folder(spark, small):
    """Lines rendered to real files and read back parse to the same readings."""
    lines = T.sensor_lines(spark, small)
    paths = [r.path for r in lines.select("path").distinct().orderBy("path").limit(5).collect()]
    subset = lines.where(lines.path.isin(paths))
    root = tempfile.mkdtemp(prefix="firnline-files-")
    for p in paths:
        rows = sorted(subset.where(subset.path == p).collect(), key=lambda r: r.line_no)
        full = os.path.join(root, p)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r.line for r in rows))
    from_files = S.parse_sensor_lines(S.lines_from_files(spark, root))
    from_table = S.parse_sensor_lines(subset)
    assert sorted(from_files.collect()) == sorted(from_table.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bulletin_ratings_match_html_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = T.bulletin_pages(spark, folder)
    zones = T.zones(spark, folder)
    expected = H.ratings([(r.page_id, r.url, r.status, r.html) for r in
                          pages.select("page_id", "url", "status", "html").collect()],
                         {r.zone: r.region for r in zones.collect()})
    got = [tuple(r) for r in SJ.bulletin_archive_ingest(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archive_links_match_html_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = T.bulletin_pages(spark, folder)
    expected = H.links([(r.page_id, r.url, r.status, r.fetched_at, r.html) for r in
                        pages.select("page_id", "url", "status", "fetched_at", "html").collect()])
    got = [tuple(r) for r in SJ.archive_links(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def _page(page_id, body, status=200):
    # made-up bulletin markup for the test
    html = f"<html><body><main>{body}</main></body></html>"
    return (page_id, f"https://example.invalid/{page_id}", status, html)


def img(code, folder="zones"):
    return f'<img src="/res/{folder}/{code}.png">'


def test_bulletin_edge_cases(spark):
    pages = [
        _page(1, "<h4>Bulletin of 03.02.2014</h4><div class=\"panel-body\">"
                 + img("32101") + img("21102") + "</div>"),
        _page(2, "<h4>Bulletin of 04.02.2014</h4><div class=\"panel-body\">" + img("32101") + "</div>", 404),
        _page(3, "<h4>Bulletin of 05.02.2014</h4><div class=\"panel-body\"></div>"),
        _page(4, "<h4>Bulletin of 06.02.2014</h4><div class=\"panel-body\">" + img("11101") * 9 + "</div>"),
        _page(5, "<h4>Bulletin of 07.02.2014</h4><div class=\"panel-body\">" + img("22201") * 7 + "</div>"),
        _page(6, "<h4>Bulletin of 08.02.2014</h4><div class=\"panel panel-body\"><div>" + img("33101")
                 + "</div><div><div>" + img("44101") + "</div></div></div>" + img("11101")),
        _page(7, "<h4>Bulletin of Monday, 09.02.2014 (update)</h4><div class=\"panel-body\">"
                 + img("32101", "zones2") + "</div>"),
        _page(8, "<h4>Bulletin of 31.02.2014</h4><div class=\"panel-body\">" + img("3") + img("02101") + "</div>"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, url string, status int, html string")
    zones = spark.createDataFrame([(k, f"r{k}") for k in range(1, 7)], "zone int, region string")
    got = sorted(tuple(r) for r in B.bulletin_ratings(df, zones).select(
        "page_id", "date_text", "day", "zone", "band", "level").collect())
    expected = H.ratings(pages, {k: f"r{k}" for k in range(1, 7)})
    assert got == sorted((r[0], r[2], r[3], r[4], r[6], r[7]) for r in expected)
    by_page = {}
    for r in got:
        by_page.setdefault(r[0], []).append(r)
    assert (1, "03.02.2014", dt.date(2014, 2, 3), 1, 1, 3) in got
    assert 2 not in by_page and 3 not in by_page and 4 not in by_page
    assert max(r[3] for r in by_page[5]) == 6
    assert sorted({r[3] for r in by_page[6]}) == [1, 2]
    # digits of the image folder join the code: '232101' -> '232' -> levels 2 and 3
    assert [(r[4], r[5]) for r in by_page[7]] == [(1, 2), (2, 3)]
    assert by_page[8][0][2] is None
