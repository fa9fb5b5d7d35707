"""Crawl extraction on hand-made pages covering the edge cases, and run-log
reports against reference SQL. All pages below are made up for the test."""

from __future__ import annotations

import pytest
from replaykit.plans import crawl

from .conftest import assert_same_rows, duckdb_rows, tables_dir

BASE = "https://stats.example"
DAY = "2024-01-01"
LISTING = f"{BASE}/stats/matches?startDate={DAY}&endDate={DAY}&rankingFilter=Top50"


def _row(cls, href):
    return f'<tr class="{cls}"><td class="date-col"><a href="{href}">d</a></td></tr>'


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url STRING, status INT, html STRING")


def test_listing_rows_edge_cases(spark):
    html = ("<table>" + _row("group-1 first", "/stats/a") + _row("group-1", "/stats/ignored")
            + _row("first group-2", "/stats/ignored2") + _row("x group-12 first y", "/stats/b")
            + '<tr class="group-3 first"><td class="date-col"><a href="/stats/c">1</a><a href="/stats/d">2</a></td></tr>'
            + _row("group-4 first", "/stats/a") + "</table>")
    rows, rejects = crawl.extract_listing(_pages(spark, [(LISTING, 200, html)]), BASE)
    got = sorted((r["pos"], r["url"]) for r in rows.collect())
    assert got == [(0, f"{BASE}/stats/a"), (1, f"{BASE}/stats/b"), (2, f"{BASE}/stats/c"), (3, f"{BASE}/stats/a")]
    assert {r["ds"] for r in rows.collect()} == {DAY}
    assert rejects.count() == 0


@pytest.mark.parametrize("bad_row", [
    '<tr class="group-1 first"><td class="other"><a href="/s">d</a></td></tr>',
    '<tr class="group-1 first"><td class="date-col">no anchor</td></tr>',
    '<tr class="group-1 first"><td class="date-col"><a name="x">d</a></td></tr>',
])
def test_faulty_listing_rejects_the_page(spark, bad_row):
    html = "<table>" + _row("group-1 first", "/stats/a") + bad_row + "</table>"
    rows, rejects = crawl.extract_listing(_pages(spark, [(LISTING, 200, html)]), BASE)
    assert rows.count() == 0
    assert [(r["ds"], r["item"]) for r in rejects.collect()] == [(DAY, LISTING)]


def test_empty_listing_completes_with_no_links(spark):
    pages = _pages(spark, [(LISTING, 200, "<table><tbody></tbody></table>")])
    out = crawl.download_report_for(pages, BASE).collect()
    assert [(r["ds"], r["n_demos"], list(r["demo_urls"])) for r in out] == [(DAY, 0, [])]


def test_match_page_link_needs_exact_classes(spark):
    stats = f"{BASE}/stats/matches/mapstatsid/1/x"
    stats2 = f"{BASE}/stats/matches/mapstatsid/2/y"
    pages = _pages(spark, [
        (stats, 200, '<a class="button match-page-link" href="/matches/0">no</a>'
                     '<a class="match-page-link button" href="/matches/7">m</a>'),
        (stats2, 200, '<a class="match-page-link button extra" href="/matches/8">m</a>'),
    ])
    rows, rejects = crawl.extract_match_page(pages, BASE)
    assert [(r["url"], r["match_url"]) for r in rows.collect()] == [(stats, f"{BASE}/matches/7")]
    assert [r["item"] for r in rejects.collect()] == [stats2]


def test_demo_link_rules(spark):
    m1, m2, m3 = (f"{BASE}/matches/{i}/x" for i in (1, 2, 3))
    pages = _pages(spark, [
        (m1, 200, '<div class="stream-box">w</div><a class="stream-box" data-demo-link="/download/demo/70">r</a>'),
        (m2, 200, '<div class="stream-box">only a div</div>'),
        (m3, 200, '<a class="stream-box">no attr</a><a class="stream-box" data-demo-link="/download/demo/9">r</a>'),
    ])
    rows, rejects = crawl.extract_demo(pages, BASE)
    assert sorted((r["url"], r["demo_url"]) for r in rows.collect()) == [
        (m1, f"{BASE}/download/demo/70"), (m2, None)]
    assert [r["item"] for r in rejects.collect()] == [m3]


def test_resolve_follows_links_and_rejects_failed_days(spark):
    day2 = "2024-01-02"
    listing2 = f"{BASE}/stats/matches?startDate={day2}&endDate={day2}&rankingFilter=Top50"
    pages = _pages(spark, [
        (LISTING, 200, "<table>" + _row("group-1 first", "/stats/matches/mapstatsid/7/a")
         + _row("group-2 first", "/stats/matches/mapstatsid/8/b")
         + _row("group-3 first", "/stats/matches/mapstatsid/7/a") + "</table>"),
        (f"{BASE}/stats/matches/mapstatsid/7/a", 200, '<a class="match-page-link button" href="/matches/7">m</a>'),
        (f"{BASE}/stats/matches/mapstatsid/8/b", 200, '<a class="match-page-link button" href="/matches/8">m</a>'),
        (f"{BASE}/matches/7", 200, '<a class="stream-box" data-demo-link="/download/demo/70">r</a>'),
        (f"{BASE}/matches/8", 200, "<p>no replay</p>"),
        (listing2, 200, "<table>" + _row("group-1 first", "/stats/matches/mapstatsid/9/c") + "</table>"),
        (f"{BASE}/stats/matches/mapstatsid/9/c", 404, "gone"),
    ])
    r = crawl.resolve(pages, BASE)
    got = sorted((x["ds"], x["pos"], x["demo_url"]) for x in r.links.collect())
    assert got == [(DAY, 0, f"{BASE}/download/demo/70"), (DAY, 2, f"{BASE}/download/demo/70")]
    rej = [(x["ds"], x["reason"]) for x in r.rejects.collect()]
    assert rej == [(day2, f"Error 404 for {BASE}/stats/matches/mapstatsid/9/c")]
    report = {x["ds"]: (x["n_demos"], list(x["demo_urls"])) for x in crawl.download_report_for(pages, BASE).collect()}
    assert report == {DAY: (2, [f"{BASE}/download/demo/70"] * 2)}


SQL_CASES = [
    (crawl.listing_urls, crawl.LISTING_URLS_SQL),
    (crawl.lookup_pages, crawl.LOOKUP_PAGES_SQL),
    (crawl.page_status_errors, crawl.PAGE_STATUS_ERRORS_SQL),
    (crawl.pending_days, crawl.PENDING_DAYS_SQL),
    (crawl.failure_report, crawl.FAILURE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_run_log_reports_match_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    cols, rows = duckdb_rows(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_real_pages_resolve_consistently(spark, folder):
    d = tables_dir(folder)
    links = crawl.resolve_demo_links(spark, d).collect()
    report = {r["ds"]: r for r in crawl.download_report(spark, d).collect()}
    for r in links:
        assert r["demo_url"].startswith(f"{BASE}/")
        assert r["ds"] in report
    for ds, r in report.items():
        mine = [x["demo_url"] for x in sorted((x for x in links if x["ds"] == ds), key=lambda x: x["pos"])]
        assert list(r["demo_urls"]) == mine and r["n_demos"] == len(mine)


def test_require_status_rejects_or_fails(spark):
    # Responses made up for the test: one good, one server error, one never fetched.
    df = spark.createDataFrame([("2024-01-01", "u1", 200), ("2024-01-01", "u2", 503), ("2024-01-02", "u3", None)],
                               "ds STRING, url STRING, status INT")
    ok, bad = crawl.require_status(df)
    assert [r["url"] for r in ok.collect()] == ["u1"]
    assert sorted(r["reason"] for r in bad.collect()) == ["Error 503 for u2", "Error None for u3"]
    checked, _ = crawl.require_status(df, on_error="fail")
    with pytest.raises(Exception, match="Error 503 for u2|Error None for u3"):
        checked.collect()
