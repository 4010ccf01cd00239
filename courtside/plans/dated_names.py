"""A dated team dimension: which name a team bore on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.ingest import build_players_fact
from courtside.plans.jobs import validated_games
from courtside.plans.models import MODEL_CTES_SQL, games_union
from courtside.plans.warehouse import LandedData
from courtside.sources.catalog import Warehouse


def team_name_periods(union: DataFrame) -> DataFrame:
    """(team_id, team_name, valid_from, valid_to) from the rows of ``games_union``.

    A name holds from the first game that shows it until the day before a game
    shows another. Of several names on one day, that of the greatest game id counts.
    Games are reduced to one row per team and day before they are put in order.
    """
    days = (union.where("team_id IS NOT NULL AND team_name IS NOT NULL AND game_date IS NOT NULL")
            .groupBy("team_id", "game_date")
            .agg(F.max_by("team_name", F.struct(F.col("game_id").cast("bigint"), "team_name")).alias("team_name")))
    order = Window.partitionBy("team_id").orderBy("game_date")
    starts = days.withColumn("before", F.lag("team_name").over(order)).where("NOT team_name <=> before")
    return starts.select("team_id", "team_name", F.col("game_date").alias("valid_from"),
                         F.date_sub(F.lead("game_date").over(order), 1).alias("valid_to"))


def box_score_team_names(players_fact: DataFrame, games: DataFrame, periods: DataFrame) -> DataFrame:
    """Each team of each box score with the name it bore on the day of the game.

    Nulls before a team's first period, and for teams without any. Periods do not
    overlap, so every box score keeps one row.
    """
    dates = games.select(F.col("GAME_ID").alias("game_id"), F.coalesce("GAME_DATE_HG", "GAME_DATE_AG").alias("game_date"))
    boxes = players_fact.select(F.col("GAME_ID").alias("game_id"), F.col("TEAM_ID").alias("team_id")).distinct()
    dated = boxes.join(dates, "game_id").alias("b")
    p = periods.alias("p")
    holds = ((F.col("b.team_id") == F.col("p.team_id")) & (F.col("b.game_date") >= F.col("p.valid_from"))
             & (F.col("p.valid_to").isNull() | (F.col("b.game_date") <= F.col("p.valid_to"))))
    return dated.join(p, holds, "left").select("b.game_id", "b.team_id", "b.game_date", "p.team_name", "p.valid_from", "p.valid_to")


def dated_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dated team dimension as ``dim_team_names`` and name the teams of all box scores by it."""
    data = LandedData(spark, root)
    games = validated_games(spark, data)
    periods = Warehouse(spark).publish(team_name_periods(games_union(games)), "dim_team_names")
    lines = build_players_fact(data.read("box_scores"), games.select("GAME_ID"))
    return box_score_team_names(lines, games, periods)


# Reference SQL (DuckDB over the landed tables), for the tests.
DATED_TEAM_NAMES_SQL = f"""{MODEL_CTES_SQL},
boxes AS (
  SELECT DISTINCT p.GAME_ID AS game_id, p.TEAM_ID AS team_id, coalesce(g.GAME_DATE_HG, g.GAME_DATE_AG) AS game_date
  FROM players_fact p JOIN games g USING (GAME_ID)
),
days AS (
  SELECT team_id, game_date, arg_max(team_name, CAST(game_id AS BIGINT)) AS team_name
  FROM games_union WHERE team_id IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT team_id, team_name, game_date AS valid_from,
         CAST(lead(game_date) OVER (PARTITION BY team_id ORDER BY game_date) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM (SELECT *, lag(team_name) OVER (PARTITION BY team_id ORDER BY game_date) AS before FROM days)
  WHERE before IS DISTINCT FROM team_name
)
SELECT b.game_id, b.team_id, b.game_date, s.team_name, s.valid_from, s.valid_to
FROM boxes b LEFT JOIN spans s
  ON s.team_id = b.team_id AND b.game_date >= s.valid_from AND (s.valid_to IS NULL OR b.game_date <= s.valid_to)"""
