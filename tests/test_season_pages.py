"""Season pages: the table extractor, the page scan's guards, and the loaded totals."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courtside.plans import season_totals
from courtside.sources.html_tables import extract_table
from courtside.sources.season_pages import (clean_column_name, html_table_extract,
                                            load_season_totals, season_page_scan)
from courtside.sources.landed import read_landed
from tests.conftest import tables_dir

# A made-up page: a decoy table first, then the target with a nested table,
# a link with a mark after it, an entity, an empty rank and an empty cell.
PAGE = """<html><body>
<table id="per_game-team"><tr><th>Rk</th><th>Team</th></tr><tr><td>9</td><td>Decoy</td></tr></table>
<table id="totals-team"><thead><tr><th>Rk</th><th>Team</th><th>3P%</th><th>2P</th></tr></thead>
<tbody>
<tr><th>1</th><td><a href="/t/a">Bell &amp; Moor</a>*</td><td>.473</td><td>12</td></tr>
<tr><th>2</th><td>Plain <table><tr><td>inner</td></tr></table></td><td></td><td>7</td></tr>
<tr class="avg"><th></th><td>League Average</td><td>.400</td><td>9</td></tr>
</tbody></table></body></html>"""


def test_extract_table_reads_only_the_target():
    header, rows = extract_table(PAGE, "totals-team")
    assert header == ["Rk", "Team", "3P%", "2P"]
    assert rows == [["1", "Bell & Moor*", ".473", "12"], ["2", "Plain inner", "", "7"],
                    ["", "League Average", ".400", "9"]]


def test_missing_table_raises():
    with pytest.raises(ValueError):
        extract_table("<html><table id='other'><tr><th>x</th></tr></table></html>", "totals-team")


def test_clean_column_name():
    assert [clean_column_name(c) for c in ["3P%", "2PA", "FG%", "Rk", "23x"]] == \
        ["ThreeP%", "TwoPA", "FG%", "Rk", "Two3x"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")


def test_scan_takes_latest_good_fetch_and_fails_without_one(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    base = "https://example.invalid/SL_"
    pages = _pages(spark, [(f"{base}2001.html", t0, 503, "busy"),
                           (f"{base}2001.html", t1, 200, PAGE),
                           (f"{base}2001.html", t1 + dt.timedelta(days=1), 429, "slow down"),
                           (f"{base}2002.html", t0, 404, "gone")])
    got = season_page_scan(pages, 2001, 2001, base).collect()
    assert [(r.season_year, r.html == PAGE) for r in got] == [(2001, True)]
    with pytest.raises(Exception, match="status 200"):
        season_page_scan(pages, 2001, 2002, base).collect()
    with pytest.raises(Exception, match="status 200"):
        season_page_scan(pages, 2001, 2003, base).collect()


def test_page_without_table_fails(spark):
    import datetime as dt
    base = "https://example.invalid/SL_"
    pages = _pages(spark, [(f"{base}2000.html", dt.datetime(2026, 1, 1), 200, "<html></html>")])
    with pytest.raises(Exception, match="no table"):
        html_table_extract(season_page_scan(pages, 2000, 2000, base)).collect()


def _regex_rows(html: str) -> list[list[str]]:
    """An independent reading of the totals table: regular expressions on the markup."""
    table = html[html.index('id="totals-team"'):]
    table = table[: table.index("</table>")]
    body = table[table.index("<tbody>"):]
    out = []
    for tr in re.findall(r"<tr[^>]*>(.*?)</tr>", body, re.S):
        cells = re.findall(r"<t[hd][^>]*>(.*?)</t[hd]>", tr, re.S)
        out.append([re.sub(r"<[^>]+>", "", c).replace("&amp;", "&").strip() for c in cells])
    return out


def test_loaded_totals_match_an_independent_reading(spark):
    root = tables_dir("sf0.01")
    pages = read_landed(spark, root, "season_pages")
    totals = load_season_totals(pages, 2016, 2025)
    got = sorted((r.season_year, r.Team, r.PTS, r.Rk) for r in totals.collect())
    latest = {}
    for r in pages.collect():
        if r.url not in latest or r.fetched_at > latest[r.url].fetched_at:
            latest[r.url] = r
    want = []
    for year in range(2016, 2026):
        page = latest[f"https://archive.example.org/leagues/SL_{year}.html"]
        for cells in _regex_rows(page.html):
            want.append((year, cells[1], int(cells[-1]), float(cells[0]) if cells[0] else None))
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2], t[3] or 0))


def test_reconcile_sums_games_by_cleaned_name(spark):
    # Made-up totals and game rows: a starred name, another case, and a team without games.
    totals = spark.createDataFrame(
        [(2020, " Alpha Owls* ", 500), (2020, "Beta Rams", 300), (2020, "League Average", 1),
         (2021, "Alpha Owls", 100)], "season_year bigint, Team string, PTS bigint")
    union = spark.createDataFrame(
        [("1", 2019, "alpha owls", 100), ("2", 2019, "ALPHA OWLS", 150), ("3", 2019, "Gamma", 90),
         ("4", 2019, "Alpha Owls", None), ("5", 2020, "Alpha Owls", 95)],
        "game_id string, season_id bigint, team_name string, points bigint")
    got = sorted(tuple(r) for r in season_totals.season_totals_reconcile(totals, union).collect())
    assert got == [(2020, "Alpha Owls", 500, 250, 250), (2020, "Beta Rams", 300, None, None),
                   (2021, "Alpha Owls", 100, 95, 5)]
