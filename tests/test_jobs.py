"""Ingest jobs, seed load, JSON hand-off and the warehouse build."""

from __future__ import annotations

import json

from courtside.plans import ingest, jobs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import tables_dir


def test_game_ingest_publishes_raw_tables(spark, duck):
    root = tables_dir("sf0.001")
    games = jobs.run_game_ingest(spark, root)
    con = duck(root)
    assert_matches_sql(games, con, ingest.GAMES_SQL)
    assert_matches_sql(spark.read.table("raw.players_fact"), con, ingest.PLAYERS_FACT_SQL)
    assert spark.read.table("raw.teams").count() == con.execute(
        "SELECT count(*) FROM teams").fetchall()[0][0]
    # A rerun replaces the datasets and adds nothing.
    first_count = games.count()
    again = jobs.run_game_ingest(spark, root)
    assert again.count() == first_count
    assert spark.read.table("raw.games").count() == first_count


def test_box_score_ingest(spark, duck):
    root = tables_dir("sf0.01")
    assert_matches_sql(jobs.run_box_score_ingest(spark, root), duck(root), ingest.PLAYERS_FACT_SQL)


def test_seed_load_replaces(spark, duck):
    root = tables_dir("sf0.001")
    jobs.run_seed_load(spark, root)
    stored = jobs.run_seed_load(spark, root)
    assert_matches_sql(stored, duck(root), jobs.SEED_LOAD_SQL)


def test_json_round_trip_loses_nothing(spark, duck):
    root = tables_dir("sf0.01")
    back = jobs.json_records_roundtrip(spark, root)
    assert_matches_sql(back, duck(root), ingest.PLAYERS_FACT_SQL, digits=17)


def test_games_json_records_parse_to_the_games_rows(spark, duck):
    root = tables_dir("sf0.001")
    got = {r.GAME_ID: json.loads(r.record) for r in jobs.games_json_records(spark, root).collect()}
    cur = duck(root).execute(jobs.GAMES_JSON_RECORDS_SQL)
    want = {gid: json.loads(rec) for gid, rec in cur.fetchall()}
    assert got.keys() == want.keys()
    for gid in want:
        assert list(got[gid]) == list(want[gid])
        assert got[gid] == want[gid], gid


def test_warehouse_build_reports_all_checks(spark):
    report = jobs.warehouse_build(spark, tables_dir("sf0.001"))
    rows = report.collect()
    assert len(rows) == 32
    assert {r.table_name for r in rows} >= {"games", "fct_player_games", "dim_teams"}


def test_check_suite_matches_lazy_suite(spark):
    from courtside.plans import checks
    from courtside.plans.warehouse import LandedData
    root = tables_dir("sf0.001")
    stored = jobs.check_suite(spark, root)
    lazy = checks.run_check_suite(LandedData(spark, root))
    assert_same_rows(stored, [tuple(r) for r in lazy.collect()], lazy.columns)
