"""Reports and audits against reference SQL, and approximate queries against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from courtside.operators.sampling import bernoulli_sample
from courtside.plans import audits, ingest, jobs, reports
from courtside.plans.warehouse import LandedData
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

CASES = [
    (reports.standings_report, reports.TEAM_STANDINGS_SQL),
    (reports.home_away_report, reports.HOME_AWAY_SPLITS_SQL),
    (reports.head_to_head_report, reports.HEAD_TO_HEAD_SQL),
    (reports.overtime_report, reports.OVERTIME_GAMES_SQL),
    (reports.career_report, reports.PLAYER_CAREER_TOTALS_SQL),
    (reports.scoring_leaders_report, reports.SEASON_SCORING_LEADERS_SQL),
    (reports.season_highs_report, reports.PLAYER_SEASON_HIGHS_SQL),
    (reports.traded_players_report, reports.TRADED_PLAYERS_SQL),
    (reports.player_game_log_report, reports.PLAYER_GAME_LOG_SQL),
    (reports.roster_sizes_report, reports.TEAM_ROSTER_SIZES_SQL),
    (reports.team_names_report, reports.TEAM_NAME_HISTORY_SQL),
    (reports.box_coverage_report, reports.BOX_SCORE_COVERAGE_SQL),
    (reports.missing_box_requests, reports.MISSING_BOX_SCORE_REQUESTS_SQL),
    (reports.first_three_games, ingest.FIRST_THREE_GAMES_SQL),
    (reports.box_scores_of_first_three_games, ingest.BOX_SCORES_FIRST_THREE_GAMES_SQL),
    (audits.latency_report, audits.LANDING_LATENCY_SQL),
    (audits.dnp_report, audits.DNP_REASONS_SQL),
    (audits.version_changes_report, audits.GAME_VERSION_CHANGES_SQL),
    (audits.unknown_players_report, audits.UNKNOWN_PLAYERS_REPORT_SQL),
    (audits.unknown_player_matches, audits.UNKNOWN_PLAYER_MATCHES_SQL),
    (audits.quarantine_box_lines, audits.BOX_LINES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, query, sql):
    root = tables_dir("sf0.01")
    assert_matches_sql(query(spark, root), duck(root), sql)


ODD_SAFE = [
    (reports.team_names_report, reports.TEAM_NAME_HISTORY_SQL),
    (audits.latency_report, audits.LANDING_LATENCY_SQL),
    (audits.dnp_report, audits.DNP_REASONS_SQL),
    (audits.version_changes_report, audits.GAME_VERSION_CHANGES_SQL),
    (audits.quarantine_box_lines, audits.BOX_LINES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_SAFE, ids=[c[0].__name__ for c in ODD_SAFE])
def test_game_log_audits_on_odd_rows(spark, duck, query, sql):
    """Audits that do not need the games table run on the odd tables too."""
    root = tables_dir("odd")
    df = query(spark, root)
    if query is audits.version_changes_report:
        # Different versions landed at one instant leave the points change open.
        tie = F.col("first_landed") == F.col("last_landed")
        df = df.withColumn("pts_change", F.when(tie, None).otherwise(F.col("pts_change")))
        sql = (f"SELECT * REPLACE (CASE WHEN first_landed = last_landed THEN NULL "
               f"ELSE pts_change END AS pts_change) FROM ({sql})")
    assert_matches_sql(df, duck(root), sql)


def test_approx_distinct_players_within_five_percent(spark):
    fact = LandedData(spark, tables_dir("sf0.01")).fct_player_games
    approx = audits.approx_distinct_players(fact)
    exact = fact.groupBy("season_id", "team_id").agg(F.count_distinct("player_id").alias("n"))
    rows = approx.join(exact, ["season_id", "team_id"], "full").collect()
    assert rows and all(r.players_approx is not None and r.n is not None for r in rows)
    assert all(abs(r.players_approx - r.n) <= 0.05 * r.n for r in rows)


def test_approx_percentiles_within_one_percent_of_rank(spark):
    fact = LandedData(spark, tables_dir("sf0.01")).fct_player_games
    approx = {r.season_id: r for r in audits.approx_points_percentiles(fact).collect()}
    values = {}
    for r in fact.select("season_id", "pts").where("pts IS NOT NULL").collect():
        values.setdefault(r.season_id, []).append(r.pts)
    assert set(approx) == set(values)
    for season, pts in values.items():
        pts.sort()
        n = len(pts)
        slack = math.ceil(0.01 * n)
        for p, got in ((0.5, approx[season].p50), (0.9, approx[season].p90),
                       (0.99, approx[season].p99)):
            exact_pos = math.ceil(p * n)
            lo = pts[max(exact_pos - slack, 1) - 1]
            hi = pts[min(exact_pos + slack, n) - 1]
            assert lo <= got <= hi, (season, p, got, lo, hi)


def test_sample_is_repeatable_and_near_the_fraction(spark):
    lines = jobs.run_box_score_ingest(spark, tables_dir("sf0.01"))
    n = lines.count()
    first = bernoulli_sample(lines, 0.01, 7)
    again = bernoulli_sample(lines.repartition(5), 0.01, 7)
    got = first.collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    mean, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
    assert abs(len(got) - mean) <= 4 * sd
    assert first.exceptAll(lines).count() == 0


def test_quarantine_keeps_one_copy_clean(spark):
    # Made-up lines: one game and team known, a repeated line and an unknown player.
    rows = [("0022200001", 1, 10, "a"), ("0022200001", 1, 10, "a"), ("0022200001", 1, 10, "a"),
            ("0022200001", 1, 99, "b"), ("0022200002", 1, 10, "c"), ("0022200001", 2, 10, "d")]
    box = spark.createDataFrame(rows, "GAME_ID string, TEAM_ID bigint, PLAYER_ID bigint, c string") \
               .withColumn("landed_at", F.to_timestamp(F.lit("2023-01-01 00:00:00")))
    log = spark.createDataFrame([("0022200001", 1)], "GAME_ID string, TEAM_ID bigint")
    players = spark.createDataFrame([(10,)], "id bigint")
    got = sorted(((r.c, r.reason) for r in audits.classify_box_lines(box, log, players).collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == [("a", None), ("a", "repeat"), ("a", "repeat"), ("b", "unknown_player"),
                   ("c", "no_game"), ("d", "team_not_in_game")]


def test_quarantine_shuffles_whole_lines_once(spark):
    data = LandedData(spark, tables_dir("sf0.001"))
    rows = audits.classify_box_lines(*[data.read(name) for name in ("box_scores", "game_log", "players")])
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    lines = plan.toString().splitlines()
    # One shuffle by game; the other follows only where unknown players are too many to broadcast.
    assert sum("Exchange hashpartitioning(_gid" in line for line in lines) == 2
    assert not any("Exchange hashpartitioning" in line and "COMMENT" in line for line in lines)
