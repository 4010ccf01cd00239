"""Incremental merge and streaming jobs on small made-up landings, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.operators.versions import newest_rows
from courtside.plans import ingest
from courtside.schemas import BOX_SCORES_DDL, GAME_LOG_DDL, ddl_columns
from courtside.streaming import streams
from courtside.streaming.game_store import GameStore
from tests.compare import assert_same_rows

GAME_COLS = ddl_columns(GAME_LOG_DDL)
BOX_COLS = ddl_columns(BOX_SCORES_DDL)


def game_row(gid, team, matchup, pts, landed, ast=20, season="2022-23",
             season_type="Regular Season"):
    # Made-up team line of one game.
    values = dict(season=season, season_type=season_type, GAME_ID=gid, SEASON_ID="22022",
                  TEAM_ID=team, TEAM_ABBREVIATION="T%d" % team, TEAM_NAME="Team %d" % team,
                  GAME_DATE="2022-11-01", MATCHUP=matchup, WL="W", MIN=240, PTS=pts, FGM=40,
                  FGA=80, FG_PCT=0.5, FG3M=10, FG3A=30, FG3_PCT=0.333, FTM=10, FTA=12,
                  FT_PCT=0.833, OREB=10, DREB=30, REB=40, AST=ast, STL=5, BLK=5, TOV=10, PF=20,
                  PLUS_MINUS=5.0, landed_at=landed)
    return tuple(values[c] for c in GAME_COLS)


SEASONS_DDL = "season_id long, season_label string, start_year long, end_year long, is_active boolean"
T0 = dt.datetime(2022, 11, 2, 3, 0, 0)


def rows_batches():
    early = [game_row("0022200000001", 1, "A vs. B", 90, T0),
             game_row("0022200000001", 2, "B @ A", 80, T0),
             game_row("0022200000002", 3, "C vs. A", 70, T0)]
    late = [game_row("0022200000001", 1, "A vs. B", 99, T0 + dt.timedelta(days=3), ast=25),
            game_row("0022200000001", 1, "A vs. B", 99, T0 + dt.timedelta(days=3), ast=25),
            game_row("0022200000002", 1, "A @ C", 65, T0 + dt.timedelta(days=90)),
            game_row("0012200000009", 1, "A @ C", 65, T0, season_type="Pre Season")]
    return early, late


def expected_games(spark, rows):
    return ingest.build_games(spark.createDataFrame(rows, GAME_LOG_DDL))


def test_store_converges_whatever_the_order(spark):
    early, late = rows_batches()
    want = expected_games(spark, early + late)
    for order in ([early, late], [late, early]):
        store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
        for i, rows in enumerate(order):
            store.apply_batch(f"b{i}", spark.createDataFrame(rows, GAME_LOG_DDL))
        assert not store.apply_batch("b0", spark.createDataFrame(order[0], GAME_LOG_DDL))
        assert_same_rows(store.games(), [tuple(r) for r in want.collect()], want.columns)


def test_older_row_changes_nothing(spark):
    early, late = rows_batches()
    store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.merge(spark.createDataFrame(late, GAME_LOG_DDL))
    store.merge(spark.createDataFrame(early, GAME_LOG_DDL))
    pts = {r.GAME_ID: r.PTS_HG for r in store.games().collect()}
    assert pts["22200000001"] == 99


def test_conflicting_rows_fail_until_a_newer_row_settles_them(spark):
    store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = [game_row("0022200000001", 1, "A vs. B", 90, T0),
            game_row("0022200000001", 1, "A vs. B", 91, T0)]
    store.merge(spark.createDataFrame(rows, GAME_LOG_DDL))
    with pytest.raises(Exception, match="same time"):
        store.games().collect()
    assert store.games(settled_only=True).count() == 0
    # The newer row also carries another landing season, which is no part of the key.
    newer = [game_row("0022200000001", 1, "A vs. B", 95, T0 + dt.timedelta(days=1), season="2023-24")]
    store.merge(spark.createDataFrame(newer, GAME_LOG_DDL))
    assert [r.PTS_HG for r in store.games().collect()] == [95]


def test_stop_between_the_writes_loses_nothing(spark, monkeypatch):
    early, late = rows_batches()
    store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.merge(spark.createDataFrame(early, GAME_LOG_DDL))
    before = sorted(store.games().collect())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("courtside.streaming.game_store.pivot_sides", stop)
    with pytest.raises(RuntimeError):
        store.merge(spark.createDataFrame(late, GAME_LOG_DDL))
    monkeypatch.undo()
    assert sorted(store.games().collect()) == before
    store.merge(spark.createDataFrame(late, GAME_LOG_DDL))
    want = expected_games(spark, early + late)
    assert_same_rows(store.games(), [tuple(r) for r in want.collect()], want.columns)


def test_team_report_of_unlisted_seasons_is_empty(spark):
    base = tempfile.mkdtemp(prefix="report-")
    landing, store, cp = (os.path.join(base, p) for p in ("landing", "store", "cp"))
    land(spark, landing, "b0", rows_batches()[0], GAME_LOG_DDL)
    seasons = spark.createDataFrame([(1999, "1999-2000", 1999, 2000, False)], SEASONS_DDL)
    got = streams.team_season_stats_stream(spark, landing + "/*", seasons, store, cp)
    assert got.count() == 0 and got.columns[0] == "season"


def land(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, name))


def test_game_stream_resumes_after_restart(spark):
    early, late = rows_batches()
    base = tempfile.mkdtemp(prefix="stream-")
    landing, store, cp = (os.path.join(base, p) for p in ("landing", "store", "cp"))
    land(spark, landing, "b0", early, GAME_LOG_DDL)
    streams.upsert_games_stream(spark, landing + "/*", store, cp)
    land(spark, landing, "b1", late, GAME_LOG_DDL)
    got = streams.upsert_games_stream(spark, landing + "/*", store, cp)
    want = expected_games(spark, early + late)
    assert_same_rows(got, [tuple(r) for r in want.collect()], want.columns)


def box_row(gid, player, pts, landed, team=1, name="P"):
    # Made-up box line.
    values = {c: None for c in BOX_COLS}
    values.update(GAME_ID=gid, TEAM_ID=team, PLAYER_ID=player, PLAYER_NAME=name, MIN="30:00",
                  PTS=pts, landed_at=landed)
    return tuple(values[c] for c in BOX_COLS)


def test_box_lines_and_alerts_streams_drop_relanded_copies(spark):
    base = tempfile.mkdtemp(prefix="box-")
    landing = os.path.join(base, "landing")
    first = [box_row("0022200000001", 10, 31.0, T0), box_row("0022200000001", 11, 12.0, T0),
             box_row("0022200000001", 12, float("nan"), T0)]
    second = [box_row("0022200000001", 10, 31.0, T0 + dt.timedelta(hours=5)),
              box_row("0022200000001", 11, 12.0, T0),
              box_row("0022200000002", 10, 44.0, T0 + dt.timedelta(hours=6))]
    land(spark, landing, "b0", first, BOX_SCORES_DDL)
    lines_sink, alerts_sink = os.path.join(base, "lines"), os.path.join(base, "alerts")
    streams.append_box_lines_stream(spark, landing + "/*", lines_sink, os.path.join(base, "c1"))
    streams.thirty_point_alerts_stream(spark, landing + "/*", alerts_sink, os.path.join(base, "c2"))
    land(spark, landing, "b1", second, BOX_SCORES_DDL)
    lines = streams.append_box_lines_stream(spark, landing + "/*", lines_sink,
                                            os.path.join(base, "c1"))
    alerts = streams.thirty_point_alerts_stream(spark, landing + "/*", alerts_sink,
                                                os.path.join(base, "c2"))
    want = ingest.normalize_box_lines(
        spark.createDataFrame(first + second, BOX_SCORES_DDL)).distinct()
    assert_same_rows(lines, [tuple(r) for r in want.collect()], want.columns)
    got = sorted((r.GAME_ID, r.PLAYER_ID, r.PTS, r.first_landed) for r in alerts.collect())
    assert got == [("22200000001", 10, 31.0, T0),
                   ("22200000002", 10, 44.0, T0 + dt.timedelta(hours=6))]
    assert alerts.where(F.col("PTS").isNull()).count() == 0


def test_store_without_regular_season_rows_is_empty(spark):
    store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = [game_row("0012200000009", 1, "A @ C", 65, T0, season_type="Pre Season")]
    assert store.merge(spark.createDataFrame(rows, GAME_LOG_DDL)) == []
    assert store.games().count() == 0
    assert store.games().columns[:2] == ["GAME_ID", "SEASON_ID_AG"]


def test_merge_shuffles_game_rows_once_to_find_the_newest(spark, monkeypatch):
    plans = []

    def watched(*args):
        newest = newest_rows(*args)
        plans.append(newest._jdf.queryExecution().executedPlan().toString())
        return newest

    monkeypatch.setattr("courtside.streaming.game_store.newest_rows", watched)
    store = GameStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.merge(spark.createDataFrame(rows_batches()[0], GAME_LOG_DDL))
    assert [plan.count("Exchange") for plan in plans] == [1] and "hashpartitioning(part" in plans[0]
