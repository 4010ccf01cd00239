"""Warehouse models against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from courtside.plans import ingest, models, warehouse
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

CASES = [
    ("games", None, ingest.GAMES_SQL),
    ("players_fact", None, ingest.PLAYERS_FACT_SQL),
    ("games_union", warehouse.build_games_union, models.GAMES_UNION_SQL),
    ("int_player_game_stats", warehouse.build_int_player_game_stats,
     models.INT_PLAYER_GAME_STATS_SQL),
    ("fct_player_games", warehouse.build_fct_player_games, models.FCT_PLAYER_GAMES_SQL),
    ("fct_player_season", warehouse.build_fct_player_season, models.FCT_PLAYER_SEASON_SQL),
    ("dim_players", warehouse.build_dim_players, models.DIM_PLAYERS_SQL),
    ("dim_teams", warehouse.build_dim_teams, models.DIM_TEAMS_SQL),
    ("rpt_player_season_stats", warehouse.build_rpt_player_season_stats,
     models.RPT_PLAYER_SEASON_STATS_SQL),
    ("rpt_team_season_stats", warehouse.build_rpt_team_season_stats,
     models.RPT_TEAM_SEASON_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, duck, folder, name, build, sql):
    root = tables_dir(folder)
    if build is None:
        df = getattr(warehouse.LandedData(spark, root), name)
    else:
        df = build(spark, root)
    assert_matches_sql(df, duck(root), sql)


def test_conflicting_versions_fail_the_ingest(spark):
    """The odd tables hold two different rows landed at the same time for one
    game and team; the games table must not be built from them."""
    games = warehouse.LandedData(spark, tables_dir("odd")).games
    with pytest.raises(Exception, match="same time for one game and team"):
        games.count()


@pytest.mark.parametrize("name,build,sql", [
    ("dim_players", warehouse.build_dim_players, models.DIM_PLAYERS_SQL),
    ("dim_teams", warehouse.build_dim_teams, models.DIM_TEAMS_SQL),
], ids=["dim_players", "dim_teams"])
def test_dimensions_keep_every_odd_row(spark, duck, name, build, sql):
    """Repeated and stale master-list rows are all kept, names untouched."""
    root = tables_dir("odd")
    assert_matches_sql(build(spark, root), duck(root), sql)


def test_distinct_box_lines_on_odd_rows(spark, duck):
    root = tables_dir("odd")
    lines = ingest.normalize_box_lines(warehouse.LandedData(spark, root).read("box_scores"))
    assert_matches_sql(lines.dropDuplicates(), duck(root), ingest.BOX_LINES_SQL)


def test_distinct_line_values_tell_lines_apart_by_all_columns(spark):
    # Made-up lines: a copy, and lines that differ in a column that is not asked for, or in where a null stands.
    rows = [("1", 7, "a", None), ("1", 7, "a", None), ("1", 7, None, "a"), ("1", 7, None, None), ("2", None, "", None)]
    lines = spark.createDataFrame(rows, "GAME_ID string, PLAYER_ID long, NICKNAME string, COMMENT string")
    got = ingest.distinct_line_values(lines, ["GAME_ID", "PLAYER_ID"]).collect()
    assert sorted(map(tuple, got), key=str) == [("1", 7)] * 3 + [("2", None)]


def test_player_game_fact_shuffles_no_other_line_columns(spark):
    data = warehouse.LandedData(spark, tables_dir("sf0.001"))
    for df in (data.int_player_game_stats, data.line_values("GAME_ID")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        sums = [line for line in plan.splitlines() if "HashAggregate(keys" in line and "_mark1" in line]
        assert sums and not any("COMMENT" in line or "TEAM_CITY" in line for line in sums)


def test_player_game_fact_shuffles_lines_once(spark):
    data = warehouse.LandedData(spark, tables_dir("sf0.001"))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = data.int_player_game_stats._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    # One for the lines; the games need one for versions, one for sides and one for the join.
    assert sum("Exchange" in line for line in plan.splitlines()) == 4
