"""Hand-made rows that pin the semantics of the models and checks.

All rows are made up for the test: three teams, four known players, one
listed season (2022).
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import checks, ingest, models
from courtside.schemas import BOX_SCORES_DDL, GAME_LOG_DDL, ddl_columns

GAME_COLS = ddl_columns(GAME_LOG_DDL)
BOX_COLS = ddl_columns(BOX_SCORES_DDL)
LANDED = dt.datetime(2023, 1, 1, 12, 0, 0)


def game(gid, season_id, team, matchup, pts):
    values = {c: None for c in GAME_COLS}
    values.update(season="2022-23", season_type="Regular Season", GAME_ID=gid,
                  SEASON_ID=season_id, TEAM_ID=team, TEAM_NAME=f"Team {team}",
                  GAME_DATE="2022-12-01", MATCHUP=matchup, MIN=240, PTS=pts, REB=40, AST=20,
                  FG_PCT=0.5, PLUS_MINUS=0.0, landed_at=LANDED)
    return tuple(values[c] for c in GAME_COLS)


def line(gid, team, player, clock, pts):
    values = {c: None for c in BOX_COLS}
    values.update(GAME_ID=gid, TEAM_ID=team, PLAYER_ID=player, PLAYER_NAME=f"P{player}",
                  MIN=clock, PTS=pts, REB=None if pts is None else 5.0,
                  AST=None if pts is None else 3.0, landed_at=LANDED)
    return tuple(values[c] for c in BOX_COLS)


GAMES = [game("0022200001", "22022", 1, "ALP vs. BET", 59),
         game("0022200001", "22022", 2, "BET @ ALP", 20),
         game("0022200002", "22022", 2, "BET vs. ALP", 16),
         game("0022200002", "22022", 1, "ALP @ BET", 15),
         game("0022300001", "22023", 1, "ALP vs. GAM", 12)]

LINES = [line("0022200001", 1, 10, "36:30", 30.0),          # exactly 30 points
         line("0022200001", 1, 11, "48:00", 29.0),          # exactly 48 minutes
         line("0022200001", 2, 20, "48:01", 14.0),          # over 48; team off by 6
         line("0022200001", 2, 21, None, None),             # did not play
         line("0022200002", 2, 10, "34.000000:15", 11.0),   # traded; decimal clock; off by 5
         line("0022200002", 1, 99, "10:00", 15.0),          # unknown player
         line("0022200002", 3, 11, "5:00", 2.0),            # team not in this game
         line("0022300001", 1, 10, "60:00", 12.0)]          # unlisted season; one side


@pytest.fixture(scope="module")
def league(spark):
    games = ingest.build_games(spark.createDataFrame(GAMES, GAME_LOG_DDL))
    lines = spark.createDataFrame(LINES, BOX_SCORES_DDL)
    players_fact = ingest.build_players_fact(lines, games.select("GAME_ID"))
    union = models.games_union(games)
    fact = models.fct_player_games(models.int_player_game_stats(players_fact, union))
    teams = spark.createDataFrame([(t, f"Team {t}") for t in (1, 2, 3)],
                                  "team_id bigint, team_name string")
    players = spark.createDataFrame([(p, f"P{p}") for p in (10, 11, 20, 21)],
                                    "player_id bigint, full_name string")
    seasons = spark.createDataFrame([(2022, "2022-2023")], "season_id bigint, season_label string")
    return dict(games=games, union=union, fact=fact, teams=teams, players=players,
                seasons=seasons)


def test_games_and_sides(league):
    assert sorted(r.GAME_ID for r in league["games"].collect()) == \
        ["22200001", "22200002", "22300001"]
    rows = league["union"].collect()
    assert len(rows) == 6
    lone = [r for r in rows if r.game_id == "22300001" and r.home_away == "AWAY"][0]
    assert lone.team_id is None and lone.season_id is None and lone.points is None


def test_fact(league):
    rows = league["fact"].collect()
    assert len(rows) == 6
    assert sum(r.is_30_plus for r in rows) == 1
    assert [r.min for r in rows if r.player_id == 10 and r.team_id == 2] == [34.25]


def test_player_season_fact(league):
    rows = {(r.season_id, r.player_id): r for r in
            models.fct_player_season(league["fact"]).collect()}
    assert len(rows) == 5
    p10 = rows[(2022, 10)]
    assert (p10.games_played, p10.avg_points, p10.games_30_plus) == (2, 20.5, 1)


def test_season_reports(league):
    rpt = models.rpt_player_season_stats(league["fact"], league["players"], league["teams"],
                                         league["seasons"]).collect()
    assert sorted((r.player_id, r.team_id, r.total_points) for r in rpt) == \
        [(10, 1, 30.0), (10, 2, 11.0), (11, 1, 29.0), (20, 2, 14.0)]
    team = {r.team_id: r for r in
            models.rpt_team_season_stats(league["union"], league["seasons"]).collect()}
    assert (team[1].games_played, team[1].avg_points) == (2, 37.0)
    assert (team[2].games_played, team[2].avg_points) == (2, 18.0)


def test_checks(league):
    fact, union = league["fact"], league["union"]
    assert checks.stat_range_violations(fact).where("column_name = 'min'").count() == 0
    orphans = checks.relationship_violations(fact, league["players"], league["teams"]).collect()
    assert [(r.column_name, r.value) for r in orphans] == [("player_id", 99)]
    assert [r.game_id for r in checks.both_sides_violations(fact).collect()] == ["22300001"]
    minutes = sorted((r.game_id, r.player_id) for r in
                     checks.player_minutes_violations(fact, union).collect())
    assert minutes == [("22200001", 20), ("22300001", 10)]
    diffs = [(r.game_id, r.team_id, r.diff) for r in
             checks.points_reconcile_violations(fact, union).collect()]
    assert diffs == [("22200001", 2, 6.0)]


def test_two_rows_on_one_side_fail(spark):
    rows = GAMES + [game("0022200001", "22022", 3, "GAM vs. ALP", 1)]
    with pytest.raises(Exception, match="one game and side"):
        ingest.build_games(spark.createDataFrame(rows, GAME_LOG_DDL)).collect()


@pytest.mark.parametrize("clock", ["34", "", "ab:10"])
def test_bad_clock_on_a_played_line_fails(spark, league, clock):
    lines = spark.createDataFrame([line("0022200001", 1, 10, clock, 10.0)], BOX_SCORES_DDL)
    pf = ingest.build_players_fact(lines, league["games"].select("GAME_ID"))
    with pytest.raises(Exception, match="minutes:seconds"):
        models.int_player_game_stats(pf, league["union"]).collect()
