"""Lineups, impact and scoring tiers on made-up games, with expected rows by hand."""

from __future__ import annotations

from courtside.plans import ingest, reports
from courtside.schemas import BOX_SCORES_DDL, GAME_LOG_DDL
from tests.test_streaming import BOX_COLS, T0, box_row, game_row

GAMES = [game_row("0022200000001", 1, "A vs. B", 90, T0), game_row("0022200000001", 2, "B @ A", 80, T0),
         game_row("0022200000002", 1, "A @ B", 70, T0), game_row("0022200000002", 2, "B vs. A", 75, T0),
         game_row("0022200000003", 1, "A vs. B", 99, T0)]


def starter(gid, player, team=1):
    row = list(box_row(gid, player, 5.0, T0, team))
    row[BOX_COLS.index("START_POSITION")] = "G"
    return tuple(row)


def test_lineups_need_five_starters_and_both_scores(spark):
    first = [starter("0022200000001", p) for p in (5, 4, 3, 2, 1, 1)]
    second = [starter("0022200000002", p) for p in (1, 2, 3, 4, 5)]
    others = [starter("0022200000003", p) for p in (1, 2, 3, 4, 5)] + [starter("0022200000001", 9, team=2)]
    lines = ingest.normalize_box_lines(spark.createDataFrame(first + second + others, BOX_SCORES_DDL))
    games = ingest.build_games(spark.createDataFrame(GAMES, GAME_LOG_DDL))
    got = [tuple(r) for r in reports.starting_lineup_records(lines, games).collect()]
    assert got == [(2022, 1, [1, 2, 3, 4, 5], 2, 1, 2.5)]


def test_impact_and_tiers(spark):
    games = ingest.build_games(spark.createDataFrame(GAMES, GAME_LOG_DDL))
    fact = spark.createDataFrame(
        [("22200000001", 2022, 1, 7, 8.0), ("22200000001", 2022, 1, 7, 8.0), ("22200000002", 2022, 1, 7, 30.0),
         ("22200000002", 2022, 1, 8, None), ("22200000003", 2022, 1, 8, 200.0)],
        "game_id string, season_id bigint, team_id bigint, player_id bigint, pts double")
    got = {tuple(r) for r in reports.player_impact_splits(fact, games).collect()}
    assert got == {(2022, 1, 7, 2, 0, 2.5, None), (2022, 1, 8, 1, 1, -5.0, 10.0)}
    tiers = spark.createDataFrame([("low", 0, 8), ("mid", 8, 29), ("top", 30, 100)],
                                  "tier string, min_points bigint, max_points bigint")
    got = {tuple(r) for r in reports.scoring_tiers(fact, tiers).collect()}
    assert got == {(2022, "low", 2, 1), (2022, "mid", 2, 1), (2022, "top", 1, 1)}
