"""Data checks against their reference SQL, plus checks that must be seen to fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.plans import checks
from courtside.plans.warehouse import LandedData
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

CASES = [
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    (checks.check_home_away_values, checks.CHECK_HOME_AWAY_VALUES_SQL),
    (checks.check_stat_ranges, checks.CHECK_STAT_RANGES_SQL),
    (checks.check_fact_relationships, checks.CHECK_FACT_RELATIONSHIPS_SQL),
    (checks.check_both_sides, checks.CHECK_BOTH_SIDES_SQL),
    (checks.check_player_minutes, checks.CHECK_PLAYER_MINUTES_SQL),
    (checks.check_points_reconcile, checks.CHECK_POINTS_RECONCILE_SQL),
    (checks.check_report_grain, checks.CHECK_REPORT_GRAIN_SQL),
    (checks.check_unique_player_game, checks.CHECK_UNIQUE_PLAYER_GAME_SQL),
    (checks.check_unique_player_season, checks.CHECK_UNIQUE_PLAYER_SEASON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, duck, query, sql):
    root = tables_dir("sf0.01")
    assert_matches_sql(query(spark, root), duck(root), sql)


def test_suite_reports_32_checks(spark):
    report = checks.run_check_suite(LandedData(spark, tables_dir("sf0.001")))
    rows = report.collect()
    assert len(rows) == 32
    assert len({r.check_name for r in rows}) == 32
    by_name = {r.check_name: r for r in rows}
    assert by_name["not_null.games.GAME_ID"].passed
    assert by_name["unique_player_season"].passed


class Corrupted:
    """Model frames with faults injected by key, so checks that pass on clean
    builds can be seen to fail."""

    def __init__(self, base: LandedData, **frames):
        self._base = base
        self._frames = frames

    def read(self, name):
        return self._frames.get(name) or self._base.read(name)

    def __getattr__(self, name):
        if name in self._frames:
            return self._frames[name]
        return getattr(self._base, name)


def test_checks_fail_on_injected_faults(spark):
    base = LandedData(spark, tables_dir("sf0.001"))
    fact = base.fct_player_games
    # Repeat every row of one game, null one player id, relabel one side.
    one_game = fact.select(F.min("game_id")).first()[0]
    repeated = fact.unionByName(fact.where(F.col("game_id") == one_game))
    broken = repeated.withColumn(
        "home_away", F.when(F.col("game_id") == one_game, F.lit("home")).otherwise(F.col("home_away")))
    teams_missing_one = base.dim_teams.where(
        F.col("team_id") != fact.select(F.min("team_id")).first()[0])
    corrupted = Corrupted(base, fct_player_games=broken, dim_teams=teams_missing_one,
                          dim_players=base.dim_players.unionByName(base.dim_players.limit(1)))
    report = {r.check_name: r for r in checks.run_check_suite(corrupted).collect()}
    for name in ["unique.fct_player_games.game_player_key", "unique.dim_players.player_id",
                 "accepted_values.fct_player_games.home_away",
                 "relationships.fct_player_games.team_id", "unique_player_game"]:
        assert not report[name].passed, name
    grain = checks.report_grain_violations(
        base.rpt_player_season_stats.unionByName(base.rpt_player_season_stats.limit(2)))
    assert grain.count() == 2
    season = checks.unique_player_season_violations(
        base.fct_player_season.unionByName(base.fct_player_season.limit(1)))
    assert season.count() == 1
