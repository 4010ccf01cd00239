"""Raw publication, the clock guard and missing source columns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from courtside.plans import jobs
from courtside.plans.warehouse import LandedData
from tests.conftest import tables_dir

TABLES = ["game_log", "box_scores", "players", "teams", "seasons"]


def landing(spark, tmp_path, **changes):
    """A copy of the landed tables in which ``changes`` alter some of them."""
    source = tables_dir("sf0.001")
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        changes.get(name, lambda x: x)(df).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_results_stay_readable_after_another_run(spark):
    first = jobs.run_box_score_ingest(spark, tables_dir("sf0.001"))
    rows = first.count()
    jobs.run_box_score_ingest(spark, tables_dir("sf0.001"))
    jobs.sampled_box_lines(spark, tables_dir("sf0.001")).count()
    assert first.count() == rows


def test_failed_run_keeps_the_published_tables(spark, tmp_path):
    jobs.run_game_ingest(spark, tables_dir("sf0.001"))
    games, lines = spark.read.table("raw.games").count(), spark.read.table("raw.players_fact").count()
    # Fails while players_fact is written, after the games table.
    broken = landing(spark, tmp_path, box_scores=lambda df: df.withColumn("MIN", F.col("PTS")))
    with pytest.raises(Exception):
        jobs.run_game_ingest(spark, broken)
    assert spark.read.table("raw.games").count() == games
    assert spark.read.table("raw.players_fact").count() == lines


def test_jobs_run_side_by_side(spark):
    root = tables_dir("sf0.001")
    work = [jobs.run_game_ingest, jobs.run_box_score_ingest, jobs.json_records_roundtrip, jobs.run_game_ingest]
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda job: job(spark, root).count(), work))
    assert counts[0] == counts[3] and counts[1] == counts[2]


@pytest.mark.parametrize("season_type, fails", [("Playoffs", False), ("Regular Season", True)])
def test_bad_clock_fails_only_on_published_games(spark, tmp_path, season_type, fails):
    source = tables_dir("sf0.001")
    games = spark.read.parquet(f"{source}/game_log.parquet").where(F.col("season_type") == season_type)
    played = spark.read.parquet(f"{source}/box_scores.parquet").where("PTS IS NOT NULL")
    game = played.join(games.select("GAME_ID"), "GAME_ID", "left_semi").agg(F.min("GAME_ID")).first()[0]
    bad = F.when((F.col("GAME_ID") == game) & F.col("PTS").isNotNull(), "no clock").otherwise(F.col("MIN"))
    data = LandedData(spark, landing(spark, tmp_path, box_scores=lambda df: df.withColumn("MIN", bad)))
    if fails:
        with pytest.raises(Exception, match="minutes:seconds"):
            data.int_player_game_stats.count()
    else:
        assert data.int_player_game_stats.count() == LandedData(spark, source).int_player_game_stats.count()


def test_renamed_source_column_stops_the_ingest(spark, tmp_path):
    root = landing(spark, tmp_path, game_log=lambda df: df.withColumnRenamed("PTS", "POINTS"))
    with pytest.raises(ValueError, match="no column PTS"):
        jobs.run_game_ingest(spark, root)
