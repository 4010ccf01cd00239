"""Ratings against independent reference computations on the same games."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from courtside.operators.ratings import solve_pagerank, solve_srs
from courtside.plans import ratings
from courtside.plans.reports import decided_sides
from courtside.plans.warehouse import LandedData
from tests.conftest import tables_dir


def _sides(spark):
    return decided_sides(LandedData(spark, tables_dir("sf0.01")).games)


def test_srs_satisfies_its_equations(spark):
    got = {(r.season_id, r.team_id): r for r in
           ratings.team_srs(LandedData(spark, tables_dir("sf0.01")).games).collect()}
    rows = _sides(spark).collect()
    by_team = {}
    for r in rows:
        by_team.setdefault((r.season_id, r.team_id), []).append(r)
    assert set(by_team) == set(got)
    seasons = {s for s, _ in got}
    for season in seasons:
        teams = [k for k in got if k[0] == season]
        assert abs(sum(got[k].rating for k in teams)) < 1e-6
    for key, games in by_team.items():
        r = got[key]
        assert r.games == len(games)
        margin = sum(g.points - g.opp_points for g in games) / len(games)
        assert math.isclose(r.avg_margin, margin, abs_tol=1e-9)
        opp = sum(got[(key[0], g.opp_team_id)].rating for g in games) / len(games)
        assert math.isclose(r.rating, margin + opp, abs_tol=1e-6)


def test_srs_split_graph_gives_null_ratings():
    # Made-up season with two separate pairs of teams.
    pairs = pd.DataFrame({"season_id": [1] * 4, "team_id": [1, 2, 3, 4],
                          "opp_team_id": [2, 1, 4, 3], "games": [1] * 4,
                          "margin_sum": [5.0, -5.0, 3.0, -3.0]})
    out = solve_srs(pairs)
    assert out["rating"].isna().all()


def power_iteration(edges: dict, teams: list, damping=0.85, steps=500):
    n = len(teams)
    rank = {t: 1.0 / n for t in teams}
    out = {t: sum(w for (lo, _), w in edges.items() if lo == t) for t in teams}
    for _ in range(steps):
        dangling = sum(rank[t] for t in teams if out[t] == 0)
        nxt = {t: (1 - damping) / n + damping * dangling / n for t in teams}
        for (lo, wi), w in edges.items():
            nxt[wi] += damping * rank[lo] * w / out[lo]
        rank = nxt
    return rank


def test_pagerank_matches_power_iteration(spark):
    got = {(r.season_id, r.team_id): r.rank for r in
           ratings.team_pagerank(LandedData(spark, tables_dir("sf0.01")).games).collect()}
    edges = {}
    for r in _sides(spark).where(F.col("points") < F.col("opp_points")).collect():
        key = (r.team_id, r.opp_team_id)
        edges.setdefault(r.season_id, {}).setdefault(key, 0)
        edges[r.season_id][key] += 1
    for season, e in edges.items():
        teams = sorted({t for k in e for t in k})
        want = power_iteration(e, teams)
        assert math.isclose(sum(got[(season, t)] for t in teams), 1.0, abs_tol=1e-9)
        for t in teams:
            assert math.isclose(got[(season, t)], want[t], abs_tol=1e-9)


def test_pagerank_spreads_rank_of_unbeaten_teams():
    # Made-up season: team 1 beats 2 and 3, and never loses.
    edges = pd.DataFrame({"season_id": [1, 1], "loser": [2, 3], "winner": [1, 1],
                          "weight": [1.0, 1.0]})
    out = solve_pagerank(edges).set_index("team_id")["rank"]
    want = power_iteration({(2, 1): 1, (3, 1): 1}, [1, 2, 3])
    for t in (1, 2, 3):
        assert math.isclose(out[t], want[t], abs_tol=1e-9)


def test_elo_replays_games_in_order(spark):
    games = LandedData(spark, tables_dir("sf0.01")).games
    got = {(r.season_id, r.team_id): r for r in ratings.team_elo(games).collect()}
    home = decided_sides(games).where(
        (F.col("home_away") == "HOME") & (F.col("points") != F.col("opp_points"))).collect()
    rating, played = {}, {}
    for g in sorted(home, key=lambda g: (g.season_id, g.game_date, int(g.game_id))):
        a, b = (g.season_id, g.team_id), (g.season_id, g.opp_team_id)
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa = 1.0 if g.points > g.opp_points else 0.0
        rating[a], rating[b] = ra + 20 * (sa - ea), rb + 20 * ((1 - sa) - (1 - ea))
        played[a] = played.get(a, 0) + 1
        played[b] = played.get(b, 0) + 1
    assert set(got) == set(rating)
    for key, value in rating.items():
        assert math.isclose(got[key].rating, value, abs_tol=1e-9)
        assert got[key].games == played[key]
