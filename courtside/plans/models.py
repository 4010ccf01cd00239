"""Warehouse models: staging, intermediate, dimensions, facts and season reports.

Each model is a function of DataFrames. Inputs are the raw tables (games,
players_fact, players, teams) and the season list; outputs keep the column
names and order the warehouse publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import clock_parse_failed, clock_to_minutes, flag_30_plus
from courtside.operators.guards import require
from courtside.operators.reshape import unpivot_home_away
from courtside.plans.ingest import GAMES_CTE_SQL, PLAYERS_FACT_CTE_SQL


#: Columns of a box line that the player game fact is made of.
STATS_COLUMNS = ["GAME_ID", "TEAM_ID", "PLAYER_ID", "PTS", "REB", "AST", "MIN", "PLUS_MINUS"]


def games_union(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with the decoded season and main figures."""
    return unpivot_home_away(games)


def dim_players(players: DataFrame) -> DataFrame:
    """Player dimension: every master-list row, renamed, nothing filtered."""
    return players.select(F.col("id").alias("player_id"), "full_name", "first_name",
                          "last_name", "is_active")


def dim_teams(teams: DataFrame) -> DataFrame:
    """Team dimension: every master-list row, renamed; the nickname is dropped."""
    return teams.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name"),
                        "abbreviation", "city", "state", "year_founded")


def int_player_game_stats(players_fact: DataFrame, union: DataFrame) -> DataFrame:
    """Each played line joined to its team's side of the game, with decimal minutes.

    Lines with null points did not play and are dropped first. A clock that is
    not 'minutes:seconds' fails the job on any played line of a game in
    ``union``, also if the line's team did not play in it.
    """
    played = players_fact.where(F.col("PTS").isNotNull()).select(
        F.col("GAME_ID").alias("game_id"), F.col("TEAM_ID").alias("team_id"),
        F.col("PLAYER_ID").alias("player_id"), F.col("PTS").alias("pts"),
        F.col("REB").alias("reb"), F.col("AST").alias("ast"), F.col("MIN").alias("clock"),
        F.col("PLUS_MINUS").alias("plus_minus"))
    sides = union.groupBy("game_id").agg(
        F.collect_list(F.struct("team_id", "season_id", "game_date", "home_away")).alias("sides"))
    # The guard also reads the game's side of the join, so that Spark cannot check
    # lines of other games before the join drops them.
    joined = require(played.join(sides, "game_id"), clock_parse_failed("clock") & (F.size("sides") > 0),
                     "a played line has a clock that is not minutes:seconds")
    own = F.filter("sides", lambda side: side["team_id"] == F.col("team_id"))
    return joined.withColumn("side", F.explode(own)).select(
        "game_id", "side.season_id", "side.game_date", "player_id", "team_id", "side.home_away",
        "pts", "reb", "ast", clock_to_minutes("clock").alias("min"), "plus_minus")


def fct_player_games(stats: DataFrame) -> DataFrame:
    """Player game fact: every played line plus a flag for 30-point games."""
    return stats.withColumn("is_30_plus", flag_30_plus("pts"))


def fct_player_season(fact: DataFrame) -> DataFrame:
    """Per season and player, across all teams: games, averages and 30-point games."""
    return fact.groupBy("season_id", "player_id").agg(
        F.count_distinct("game_id").alias("games_played"),
        F.avg("pts").alias("avg_points"),
        F.avg("reb").alias("avg_rebounds"),
        F.avg("ast").alias("avg_assists"),
        F.sum("is_30_plus").cast("bigint").alias("games_30_plus"))


def player_team_totals(fact: DataFrame) -> DataFrame:
    """The fact as one row per (season, player, team): sums, counts of known values, and games."""
    return fact.groupBy("season_id", "player_id", "team_id").agg(
        F.sum("pts").alias("pts"), F.sum("reb").alias("reb"), F.sum("ast").alias("ast"),
        F.count("pts").alias("n_pts"), F.count("reb").alias("n_reb"),
        F.count("ast").alias("n_ast"), F.count_distinct("game_id").alias("games"))


def rpt_player_season_stats(fact: DataFrame, players: DataFrame, teams: DataFrame,
                            seasons: DataFrame) -> DataFrame:
    """Per season label, player and team: totals, averages and games played.

    Inner joins to both dimensions and the season list drop orphans and
    unlisted seasons; a dimension row repeated k times counts the fact k times.
    """
    return player_season_report(player_team_totals(fact), players, teams, seasons)


def player_season_report(per_group: DataFrame, players: DataFrame, teams: DataFrame,
                         seasons: DataFrame) -> DataFrame:
    """The player season report from the rows of ``player_team_totals``.

    The joins see one row per (season, player, team) instead of one per game,
    and each dimension is reduced to (key, name, copies); sums are weighted by
    the copies, which gives exactly the totals of joining row by row.
    """
    player_names = players.groupBy("player_id", F.col("full_name").alias("player_name")) \
                          .agg(F.count(F.lit(1)).alias("p_copies"))
    team_names = teams.groupBy("team_id", "team_name").agg(F.count(F.lit(1)).alias("t_copies"))
    season_labels = seasons.groupBy("season_id", "season_label") \
                           .agg(F.count(F.lit(1)).alias("s_copies"))
    joined = (per_group.join(player_names, "player_id")
                       .join(team_names, "team_id")
                       .join(season_labels, "season_id")
                       .withColumn("m", F.col("p_copies") * F.col("t_copies") * F.col("s_copies")))

    def total(c: str) -> F.Column:
        return F.sum(F.col(c) * F.col("m"))

    def mean(c: str) -> F.Column:
        return F.try_divide(total(c), F.sum(F.col(f"n_{c}") * F.col("m")))

    out = joined.groupBy(F.col("season_label").alias("season"), "player_id", "player_name",
                         "team_id", "team_name").agg(
        total("pts").alias("total_points"), total("reb").alias("total_rebounds"),
        total("ast").alias("total_assists"), mean("pts").alias("avg_points"),
        mean("reb").alias("avg_rebounds"), mean("ast").alias("avg_assists"),
        F.sum("games").cast("bigint").alias("games_played"))
    return out


def rpt_team_season_stats(union: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season label, team and team name: averages and games played.

    The team name is the one carried by the game rows, so a renamed team gives
    one row per name. avg_fg_pct is a mean of per-game percentages.
    """
    season_labels = seasons.select("season_id", "season_label")
    joined = union.join(season_labels, "season_id")
    return joined.groupBy(F.col("season_label").alias("season"), "team_id", "team_name").agg(
        F.avg("points").alias("avg_points"),
        F.avg("rebounds").alias("avg_rebounds"),
        F.avg("assists").alias("avg_assists"),
        F.avg("fg_pct").alias("avg_fg_pct"),
        F.avg("plus_minus").alias("avg_plus_minus"),
        F.count_distinct("game_id").alias("games_played"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the landed tables) of each model, for the tests.
# ---------------------------------------------------------------------------



def _side_sql(side: str, label: str) -> str:
    return (f"SELECT GAME_ID AS game_id, CAST(substr(CAST(SEASON_ID_{side} AS VARCHAR), 2) AS BIGINT) "
            f"AS season_id, TEAM_ID_{side} AS team_id, TEAM_NAME_{side} AS team_name, "
            f"GAME_DATE_{side} AS game_date, '{label}' AS home_away, PTS_{side} AS points, "
            f"REB_{side} AS rebounds, AST_{side} AS assists, FG_PCT_{side} AS fg_pct, "
            f"PLUS_MINUS_{side} AS plus_minus FROM games")


GAMES_UNION_CTE_SQL = f"""
games_union AS ({_side_sql('AG', 'AWAY')}
  UNION ALL {_side_sql('HG', 'HOME')})"""

FACT_CTE_SQL = """
int_player_game_stats AS (
  SELECT g.game_id, g.season_id, g.game_date, p.PLAYER_ID AS player_id, p.TEAM_ID AS team_id,
         g.home_away, p.PTS AS pts, p.REB AS reb, p.AST AS ast,
         CAST(split_part(p."MIN", ':', 1) AS DOUBLE) + CAST(split_part(p."MIN", ':', 2) AS DOUBLE) / 60
           AS "min",
         p.PLUS_MINUS AS plus_minus
  FROM players_fact p JOIN games_union g ON g.game_id = p.GAME_ID AND g.team_id = p.TEAM_ID
  WHERE p.PTS IS NOT NULL
),
fct_player_games AS (
  SELECT *, CAST(CASE WHEN pts >= 30 THEN 1 ELSE 0 END AS BIGINT) AS is_30_plus
  FROM int_player_game_stats
)"""

MODEL_CTES_SQL = f"WITH {GAMES_CTE_SQL},{PLAYERS_FACT_CTE_SQL},{GAMES_UNION_CTE_SQL},{FACT_CTE_SQL}"

GAMES_UNION_SQL = f"{MODEL_CTES_SQL}\nSELECT * FROM games_union"
INT_PLAYER_GAME_STATS_SQL = f"{MODEL_CTES_SQL}\nSELECT * FROM int_player_game_stats"
FCT_PLAYER_GAMES_SQL = f"{MODEL_CTES_SQL}\nSELECT * FROM fct_player_games"
DIM_PLAYERS_SQL = ("SELECT id AS player_id, full_name, first_name, last_name, is_active "
                   "FROM players")
DIM_TEAMS_SQL = ("SELECT id AS team_id, full_name AS team_name, abbreviation, city, state, "
                 "year_founded FROM teams")
FCT_PLAYER_SEASON_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, player_id, count(DISTINCT game_id) AS games_played, avg(pts) AS avg_points,
       avg(reb) AS avg_rebounds, avg(ast) AS avg_assists,
       CAST(sum(is_30_plus) AS BIGINT) AS games_30_plus
FROM fct_player_games GROUP BY season_id, player_id"""
RPT_PLAYER_SEASON_STATS_SQL = f"""{MODEL_CTES_SQL}
SELECT s.season_label AS season, f.player_id, p.full_name AS player_name, f.team_id,
       t.full_name AS team_name, sum(f.pts) AS total_points, sum(f.reb) AS total_rebounds,
       sum(f.ast) AS total_assists, avg(f.pts) AS avg_points, avg(f.reb) AS avg_rebounds,
       avg(f.ast) AS avg_assists, count(DISTINCT f.game_id) AS games_played
FROM fct_player_games f
JOIN players p ON p.id = f.player_id
JOIN teams t ON t.id = f.team_id
JOIN seasons s ON s.season_id = f.season_id
GROUP BY 1, 2, 3, 4, 5"""
RPT_TEAM_SEASON_STATS_SQL = f"""{MODEL_CTES_SQL}
SELECT s.season_label AS season, g.team_id, g.team_name, avg(g.points) AS avg_points,
       avg(g.rebounds) AS avg_rebounds, avg(g.assists) AS avg_assists,
       avg(g.fg_pct) AS avg_fg_pct, avg(g.plus_minus) AS avg_plus_minus,
       count(DISTINCT g.game_id) AS games_played
FROM games_union g JOIN seasons s ON s.season_id = g.season_id
GROUP BY 1, 2, 3"""
