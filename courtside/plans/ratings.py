"""Season ratings of teams from the published games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ratings
from courtside.plans.reports import decided_sides
from courtside.plans.warehouse import LandedData


def team_srs(games: DataFrame) -> DataFrame:
    """Simple rating per season and team: margin adjusted for opponents' strength."""
    return ratings.srs_ratings(decided_sides(games))


def team_pagerank(games: DataFrame) -> DataFrame:
    """PageRank of teams per season, each loss linking the loser to the winner."""
    sides = decided_sides(games).where(F.col("points") != F.col("opp_points"))
    return ratings.win_pagerank(sides)


def team_elo(games: DataFrame) -> DataFrame:
    """End-of-season Elo per team, games applied by date then game number."""
    home = decided_sides(games).where(
        (F.col("home_away") == "HOME") & (F.col("points") != F.col("opp_points")))
    rows = home.select("season_id", "game_date",
                       F.col("game_id").cast("bigint").alias("game_no"),
                       F.col("team_id").alias("team_a"), F.col("opp_team_id").alias("team_b"),
                       (F.col("points") > F.col("opp_points")).alias("a_won"))
    return ratings.elo_ratings(rows)


def srs_report(spark: SparkSession, root: str) -> DataFrame:
    return team_srs(LandedData(spark, root).games)


def pagerank_report(spark: SparkSession, root: str) -> DataFrame:
    return team_pagerank(LandedData(spark, root).games)


def elo_report(spark: SparkSession, root: str) -> DataFrame:
    return team_elo(LandedData(spark, root).games)
