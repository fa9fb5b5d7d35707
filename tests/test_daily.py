"""Outcomes of days on hand-made pages, and the whole daily job against SQL over the same rows.
All pages and downloads are made up for the tests."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pytest

from replaykit.plans import daily
from replaykit.schemas import TABLES

from .conftest import tables_dir

BASE = "https://stats.example"
PAGE = "url string, status int, html string, fetched_at timestamp"
RESPONSE = "url string, status int, content binary, fetched_at timestamp"


def listing(ds, stats):
    rows = "".join(f'<tr class="group-{i} first"><td class="date-col"><a href="/stats/matches/mapstatsid/{s}">x</a></td></tr>' for i, s in enumerate(stats))
    return f"{BASE}/stats/matches?startDate={ds}&endDate={ds}&rankingFilter=Top50", 200, f"<table>{rows}</table>"


def stats_page(name, match):
    anchor = f'<a class="match-page-link button" href="/matches/{match}">m</a>' if match else "<a>none</a>"
    return f"{BASE}/stats/matches/mapstatsid/{name}", 200, anchor


def match_page(name, demo):
    return f"{BASE}/matches/{name}", 200, f'<a class="stream-box" data-demo-link="/download/demo/{demo}">d</a>' if demo else "no replay"


def test_first_failure_of_each_day(spark):
    pages = [
        # All is well; one match offers no replay.
        listing("2024-01-01", ["a", "b"]), stats_page("a", "ma"), stats_page("b", "mb"), match_page("ma", 1), match_page("mb", None),
        # The first match page is gone, but all statistics pages are read before.
        listing("2024-01-02", ["c", "d", "e"]), stats_page("c", "mc"), (f"{BASE}/matches/mc", 404, None), stats_page("d", None),
        # Of two match pages the first in listing order was never fetched.
        listing("2024-01-03", ["f", "g"]), stats_page("f", "mf"), stats_page("g", "mg"), (f"{BASE}/matches/mg", 500, None),
        # Two downloads fail: one with several tries, a later one that was never tried.
        listing("2024-01-04", ["h", "a", "i"]), stats_page("h", "mh"), match_page("mh", 2), stats_page("i", "mi"), match_page("mi", 3),
        (listing("2024-01-05", [])[0], 503, None), listing("2024-01-06", [])]
    at = datetime(2024, 1, 1, 12)
    responses = [(1, 200, 2), (1, 200, 5), (2, 404, 5), (2, 503, 5), (2, 500, 5), (2, 200, 6)]
    days = daily.follow_days(
        spark.createDataFrame([(*p, at) for p in pages], PAGE),
        spark.createDataFrame([(f"{BASE}/download/demo/{n}", s, b"x" if s == 200 else None, datetime(2024, 1, d, 3)) for n, s, d in responses], RESPONSE))
    got = {r["ds"]: tuple(r)[1:] for r in days.outcomes.collect()}
    assert got == {
        "2024-01-01": (1, 1, None, None, None),
        "2024-01-02": (0, 0, "resolve_match_pages", f"{BASE}/stats/matches/mapstatsid/d", f"Error 200 for {BASE}/stats/matches/mapstatsid/d"),
        "2024-01-03": (0, 0, "resolve_demo_links", f"{BASE}/matches/mf", f"Error None for {BASE}/matches/mf"),
        "2024-01-04": (3, 1, "download_archives", f"{BASE}/download/demo/2", f"Error 503 for {BASE}/download/demo/2"),
        "2024-01-05": (0, 0, "list_matches", listing("2024-01-05", [])[0], f"Error 503 for {listing('2024-01-05', [])[0]}"),
        "2024-01-06": (0, 0, None, None, None)}
