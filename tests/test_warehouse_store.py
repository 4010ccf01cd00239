"""The incremental warehouse against a full build, for several orders of made-up batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from courtside.plans import ingest, models
from courtside.schemas import BOX_SCORES_DDL, GAME_LOG_DDL, PLAYERS_DDL, TEAMS_DDL
from courtside.streaming.warehouse_store import WarehouseStore
from tests.compare import assert_same_rows
from tests.test_streaming import GAME_COLS, SEASONS_DDL, T0, box_row, game_row

DAY = dt.timedelta(days=1)
TABLES = ["games", "players_fact", "games_union", "int_player_game_stats", "dim_players", "dim_teams",
          "fct_player_games", "fct_player_season", "rpt_player_season_stats", "rpt_team_season_stats"]


def in_season(row, season_id):
    return tuple(season_id if c == "SEASON_ID" else v for c, v in zip(GAME_COLS, row))


def landed():
    """Three batches of (game rows, box lines)."""
    a, b, c = "0022200000001", "0022200000002", "0022300004001"
    return [
        ([game_row(a, 1, "A vs. B", 90, T0), game_row(a, 2, "B @ A", 80, T0), game_row(c, 3, "C vs. A", 70, T0)],
         [box_row(a, 10, 31.0, T0), box_row(a, 11, 12.0, T0), box_row(b, 10, 40.0, T0), box_row(c, 10, 5.0, T0, team=3),
          box_row(a, 12, None, T0), box_row("0012200000009", 10, 9.0, T0)]),
        # A correction, a copy, a game that lands after its box lines, and a player's line for the other team.
        ([game_row(a, 1, "A vs. B", 99, T0 + 3 * DAY, ast=25), game_row(a, 1, "A vs. B", 90, T0),
          game_row(b, 1, "A @ C", 65, T0 + 90 * DAY)],
         [box_row(a, 10, 31.0, T0 + DAY), box_row(a, 10, 2.0, T0 + DAY, team=2)]),
        # The only game of a season moves to another one.
        ([in_season(game_row(c, 3, "C vs. A", 70, T0 + DAY), "22023"), game_row("0012200000009", 1, "A @ C", 65, T0, season_type="Pre Season")],
         []),
    ]


def master_lists(spark):
    return {
        "players": spark.createDataFrame([(10, "P Ten", "P", "Ten", True), (10, "P Ten", "P", "Ten", False),
                                          (11, "P Eleven", "P", "Eleven", True)], PLAYERS_DDL),
        "teams": spark.createDataFrame([(i, f"Team {i}", "T", "T", "C", None, 1950) for i in (1, 2, 3)], TEAMS_DDL),
        "seasons": spark.createDataFrame([(y, f"{y}-{y + 1}", y, y + 1, False) for y in (2022, 2023)], SEASONS_DDL)}


def full_build(spark, batches, lists):
    rows = [spark.createDataFrame([r for b in batches for r in b[i]], ddl) for i, ddl in ((0, GAME_LOG_DDL), (1, BOX_SCORES_DDL))]
    games = ingest.build_games(rows[0])
    lines = ingest.build_players_fact(rows[1], games)
    union, players, teams = models.games_union(games), models.dim_players(lists["players"]), models.dim_teams(lists["teams"])
    stats = models.int_player_game_stats(lines, union)
    fact = models.fct_player_games(stats)
    return dict(zip(TABLES, [games, lines, union, stats, players, teams, fact, models.fct_player_season(fact),
                             models.rpt_player_season_stats(fact, players, teams, lists["seasons"]),
                             models.rpt_team_season_stats(union, lists["seasons"])]))


def apply(store, spark, batch):
    games, lines = batch
    store.refresh(spark.createDataFrame(games, GAME_LOG_DDL) if games else None,
                  spark.createDataFrame(lines, BOX_SCORES_DDL) if lines else None)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_all_tables_equal_a_full_build(spark, order):
    batches, lists, root = landed(), master_lists(spark), tempfile.mkdtemp(prefix="warehouse-")
    WarehouseStore(spark, root).load_master_lists(**lists)
    for i in order:
        apply(WarehouseStore(spark, root), spark, batches[i])
    store = WarehouseStore(spark, root)
    for name, want in full_build(spark, batches, lists).items():
        got = store.table(name)
        assert got.columns == want.columns, name
        assert_same_rows(got, [tuple(r) for r in want.collect()], want.columns)
    assert store.table("box_lines").count() == 7


def test_a_stopped_batch_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    batches, lists, root = landed(), master_lists(spark), tempfile.mkdtemp(prefix="warehouse-")
    store = WarehouseStore(spark, root)
    store.load_master_lists(**lists)
    apply(store, spark, batches[0])
    before = {name: sorted(store.table(name).collect(), key=repr) for name in TABLES}

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(WarehouseStore, "_commit", stop)
    with pytest.raises(RuntimeError):
        apply(store, spark, batches[1])
    monkeypatch.undo()
    store = WarehouseStore(spark, root)
    assert {name: sorted(store.table(name).collect(), key=repr) for name in TABLES} == before
    apply(store, spark, batches[1])
    want = full_build(spark, batches[:2], lists)["rpt_player_season_stats"]
    assert_same_rows(store.table("rpt_player_season_stats"), [tuple(r) for r in want.collect()], want.columns)


def test_what_fails_the_full_build_fails_here(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    store = WarehouseStore(spark, root)
    tied = [game_row("0022200000001", 1, "A vs. B", pts, T0) for pts in (90, 91)]
    apply(store, spark, (tied, []))
    with pytest.raises(ValueError, match="same time"):
        store.table("games")
    apply(store, spark, ([game_row("0022200000001", 1, "A vs. B", 95, T0 + DAY)], []))
    assert [r.PTS_HG for r in store.table("games").collect()] == [95]
    bad = tuple("thirty" if v == "30:00" else v for v in box_row("0022200000001", 10, 1.0, T0))
    with pytest.raises(Exception, match="clock"):
        apply(store, spark, ([], [bad]))
    assert store.table("players_fact").count() == 0


def test_refresh_shuffles_whole_lines_once(spark):
    plans = {}

    class Watched(WarehouseStore):
        def _write(self, state, name, rows, *rest, **how):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString(), how.get("gathered", False)
            return super()._write(state, name, rows, *rest, **how)

    games, lines = landed()[0]
    Watched(spark, tempfile.mkdtemp()).refresh(spark.createDataFrame(games, GAME_LOG_DDL), spark.createDataFrame(lines, BOX_SCORES_DDL))
    plan, gathered = plans["lines"]
    assert gathered and sum("Exchange" in line for line in plan.splitlines()) == 1


def written_plans(spark, games=None, lines=None):
    """For each table that a batch writes: its plan, and whether its rows are shuffled no more."""
    plans = {}

    class Watched(WarehouseStore):
        def _write(self, state, name, rows, *rest, **how):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString(), how.get("gathered", False)
            return super()._write(state, name, rows, *rest, **how)

    Watched(spark, tempfile.mkdtemp()).refresh(games and spark.createDataFrame(games, GAME_LOG_DDL),
                                               lines and spark.createDataFrame(lines, BOX_SCORES_DDL))
    return plans


def test_lines_without_games_are_not_matched_with_games(spark):
    plan, gathered = written_plans(spark, lines=landed()[0][1])["lines"]
    assert gathered and plan.count("Exchange") == 1 and "Window" not in plan


def test_refresh_shuffles_game_rows_once_to_find_the_newest(spark):
    plan, gathered = written_plans(spark, games=landed()[0][0])["versions"]
    assert gathered and plan.count("Exchange") == 1
