"""Physical plans: shuffles, pushdown, single scans, no Python or Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from courtside.plans import checks, jobs, reports
from courtside.plans.warehouse import LandedData
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(spark):
    return LandedData(spark, tables_dir("sf0.001"))


def test_games_build_has_two_shuffles_and_a_pushed_filter(data):
    text = plan_text(data.games)
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") >= 2
    physical = text.split("\n\n")[0]
    assert physical.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull(season_type), EqualTo(season_type,Regular Season)]" in text


def test_games_union_scans_the_game_log_once(data):
    physical = plan_text(data.games_union).split("\n\n")[0]
    assert physical.count("Scan parquet") == 1


def test_scan_reads_only_needed_columns(data):
    text = plan_text(reports.team_name_history(data.read("game_log")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert schema == ("ReadSchema: struct<season:string,TEAM_ID:bigint,TEAM_NAME:string,"
                      "GAME_DATE:string>")


@pytest.mark.parametrize("name", ["games_union", "fct_player_games", "fct_player_season",
                                  "rpt_player_season_stats", "rpt_team_season_stats"])
def test_models_stay_in_the_jvm(data, name):
    text = plan_text(getattr(data, name))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES)


def test_checks_stay_in_the_jvm(data):
    text = plan_text(checks.run_check_suite(data))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES)


def test_checks_of_stored_tables_read_the_fact_four_times(spark):
    tables = jobs.warehouse_tables(spark, tables_dir("sf0.001"))
    text = plan_text(checks.run_check_suite(tables, tables.measured))
    scans = re.findall(r"^\(\d+\) Scan parquet \S*fct_player_games", text, flags=re.M)
    # One more scan has already run: its few rows a game are stored for five checks.
    assert len(scans) <= 3
    assert "players_fact" not in text


def test_leaders_limit_each_partition_before_the_season_shuffle(data):
    text = plan_text(reports.season_scoring_leaders(data.fct_player_games))
    assert "WindowGroupLimit" in text


def test_versions_and_copies_combine_map_side(data):
    games = plan_text(data.games)
    assert "partial_max(struct(o" in games and "partial_min(struct(o" in games
    lines = plan_text(data.distinct_box_lines).split("\n\n")[0]
    exchange = lines.index("Exchange")
    assert "HashAggregate" in lines[exchange:], "no aggregate below the shuffle"


def test_counted_lookups_are_broadcast_in_the_player_report(data):
    text = plan_text(data.rpt_player_season_stats)
    assert "BroadcastHashJoin" in text
    assert not any(node in text for node in PAIR_NODES)
