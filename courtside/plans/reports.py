"""Season and career reports over the published games and the player game fact.

Team-versus-opponent figures come from the wide games row, which already holds
both sides, so no report needs a self-join of games_union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import decode_season_id
from courtside.operators.reshape import game_sides
from courtside.plans import ingest
from courtside.plans.models import MODEL_CTES_SQL
from courtside.plans.warehouse import LandedData


def decided_sides(games: DataFrame) -> DataFrame:
    """Both sides of each game where both teams and both scores are known."""
    return game_sides(games).where(
        F.col("team_id").isNotNull() & F.col("opp_team_id").isNotNull()
        & F.col("points").isNotNull() & F.col("opp_points").isNotNull())


def team_standings(games: DataFrame) -> DataFrame:
    """Wins, losses and win rate per season and team; equal scores count as neither."""
    agg = decided_sides(games).groupBy("season_id", "team_id").agg(
        F.count_if(F.col("points") > F.col("opp_points")).alias("wins"),
        F.count_if(F.col("points") < F.col("opp_points")).alias("losses"))
    decided = F.col("wins") + F.col("losses")
    return agg.withColumn("win_pct", F.when(decided > 0, F.col("wins") / decided))


def home_away_splits(union: DataFrame) -> DataFrame:
    """Per season, team and side: games, average points and average margin."""
    return union.where(F.col("team_id").isNotNull()).groupBy(
        "season_id", "team_id", "home_away").agg(
        F.count_distinct("game_id").alias("games"),
        F.avg("points").alias("avg_points"),
        F.avg("plus_minus").alias("avg_plus_minus"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, as team_a < team_b, over all seasons."""
    home = decided_sides(games).where(F.col("home_away") == "HOME")
    a_is_home = F.col("team_id") < F.col("opp_team_id")
    pairs = home.where(F.col("team_id") != F.col("opp_team_id")).select(
        F.least("team_id", "opp_team_id").alias("team_a"),
        F.greatest("team_id", "opp_team_id").alias("team_b"),
        F.when(a_is_home, F.col("points")).otherwise(F.col("opp_points")).alias("pa"),
        F.when(a_is_home, F.col("opp_points")).otherwise(F.col("points")).alias("pb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pa") > F.col("pb")).alias("wins_a"),
        F.count_if(F.col("pb") > F.col("pa")).alias("wins_b"),
        F.avg(F.col("pa") - F.col("pb")).alias("avg_margin"))


def overtime_games(games: DataFrame, regulation_minutes: int = 240,
                   overtime_minutes: int = 25) -> DataFrame:
    """Games whose team minutes pass regulation: overtime periods and total score."""
    minutes = F.greatest("MIN_HG", "MIN_AG")
    return games.where(minutes > regulation_minutes).select(
        "GAME_ID",
        F.floor((minutes - F.lit(regulation_minutes)) / F.lit(overtime_minutes))
         .cast("bigint").alias("overtimes"),
        (F.col("PTS_HG") + F.col("PTS_AG")).alias("total_points"))


def player_career_totals(fact: DataFrame) -> DataFrame:
    """Per player over all games: seasons, games, total, average and best points."""
    return fact.groupBy("player_id").agg(
        F.count_distinct("season_id").alias("seasons"),
        F.count_distinct("game_id").alias("games"),
        F.sum("pts").alias("total_points"),
        F.avg("pts").alias("avg_points"),
        F.max("pts").alias("max_points"))


def season_scoring_leaders(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top scorers per season by total points, ties sharing a rank (gaps after ties).

    The rank filter lets Spark keep only each partition's leaders before the
    per-season shuffle, so a season is never sorted whole in one task.
    """
    totals = fact.groupBy("season_id", "player_id").agg(F.sum("pts").alias("total_points"))
    by_season = Window.partitionBy("season_id").orderBy(F.col("total_points").desc())
    ranked = totals.withColumn("rank", F.rank().over(by_season))
    return ranked.where(F.col("rank") <= top).select(
        "season_id", "player_id", "total_points", F.col("rank").cast("int").alias("rank"))


def player_season_highs(fact: DataFrame) -> DataFrame:
    """Per player and season: single-game highs and the game of the points high.

    Among games tied at the high, the smallest game id read as an integer.
    """
    best = F.max(F.when(F.col("pts").isNotNull(), F.struct(
        F.col("pts"), (-F.col("game_id").cast("bigint")).alias("neg_id"), F.col("game_id"))))
    agg = fact.groupBy("season_id", "player_id").agg(
        F.max("pts").alias("max_points"), F.max("reb").alias("max_rebounds"),
        F.max("ast").alias("max_assists"), best.alias("_best"))
    return agg.select("season_id", "player_id", "max_points", "max_rebounds", "max_assists",
                      F.col("_best.game_id").alias("high_game_id"))


def player_game_log(fact: DataFrame) -> DataFrame:
    """Each player's games in date order with season-to-date totals.

    Totals run over the player's season up to and including the current game
    (all rows of one game count together, so equal dates and ids never make
    the order matter). season_games counts the distinct games so far. The
    window's partition is one player's season.
    """
    order = [F.col("game_date"), F.col("game_id").cast("bigint")]
    season = Window.partitionBy("season_id", "player_id").orderBy(*order)
    to_date = season.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return fact.select(
        "season_id", "player_id", "game_id", "game_date", "team_id", "pts", "reb", "ast",
        F.dense_rank().over(season).cast("bigint").alias("season_games"),
        F.sum("pts").over(to_date).alias("season_points"),
        F.sum("reb").over(to_date).alias("season_rebounds"),
        F.sum("ast").over(to_date).alias("season_assists"))


def traded_players(fact: DataFrame) -> DataFrame:
    """Players with two or more teams in a season, and those teams in ascending order."""
    agg = fact.where(F.col("team_id").isNotNull()).groupBy("season_id", "player_id").agg(
        F.array_sort(F.collect_set("team_id")).alias("team_ids"))
    return agg.select("season_id", "player_id", F.size("team_ids").cast("bigint").alias("teams"),
                      "team_ids").where(F.col("teams") >= 2)


def team_roster_sizes(fact: DataFrame) -> DataFrame:
    """Per season and team: distinct players, distinct games and lines."""
    return fact.groupBy("season_id", "team_id").agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("lines"))


def team_name_history(game_log: DataFrame) -> DataFrame:
    """Every name a team id played under, with first and last game date and seasons."""
    return game_log.where(F.col("TEAM_NAME").isNotNull()).groupBy("TEAM_ID", "TEAM_NAME").agg(
        F.min(F.to_date("GAME_DATE")).alias("first_game_date"),
        F.max(F.to_date("GAME_DATE")).alias("last_game_date"),
        F.count_distinct("season").alias("seasons"))


def box_score_coverage(games: DataFrame, players_fact: DataFrame) -> DataFrame:
    """Per season: games, games with and without box lines, and kept lines."""
    lines = players_fact.groupBy("GAME_ID").agg(F.count(F.lit(1)).alias("lines"))
    per_game = games.select(
        "GAME_ID", decode_season_id(F.coalesce("SEASON_ID_HG", "SEASON_ID_AG")).alias("season_id")
    ).join(lines, "GAME_ID", "left")
    return per_game.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("lines").alias("games_with_box"),
        F.count_if(F.col("lines").isNull()).alias("games_missing_box"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def missing_box_score_requests(games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Published games without any landed box line, with the id to request them."""
    landed = box_scores.select(ingest.normalize_game_id("GAME_ID").alias("GAME_ID"))
    return games.join(landed, "GAME_ID", "left_anti").select(
        "GAME_ID", F.concat(F.lit("00"), F.col("GAME_ID")).alias("request_id"),
        F.coalesce("GAME_DATE_HG", "GAME_DATE_AG").alias("game_date"))


# ---------------------------------------------------------------------------
# Queries over the landed data under ``root``.
# ---------------------------------------------------------------------------

def starting_lineup_records(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Games, wins and average margin of each starting five per season and team.

    A game counts if exactly five different players started for the team and
    both sides have points. Lines of teams that did not play are ignored.
    """
    fives = (lines.where(F.trim("START_POSITION") != "").groupBy("GAME_ID", "TEAM_ID")
             .agg(F.sort_array(F.collect_set("PLAYER_ID")).alias("lineup")).where(F.size("lineup") == 5)
             .toDF("game_id", "team_id", "lineup"))
    margin = F.col("points") - F.col("opp_points")
    sides = game_sides(games).where(margin.isNotNull())
    return sides.join(fives, ["game_id", "team_id"]).groupBy("season_id", "team_id", "lineup").agg(
        F.count("*").alias("games"), F.count_if(margin > 0).alias("wins"), F.avg(margin).alias("avg_margin"))


def player_impact_splits(fact: DataFrame, games: DataFrame) -> DataFrame:
    """A team's average margin in the games that a player played, and in the season's others.

    A team's game counts if both sides have points and any of its players has a
    row. The other games are the team's totals less the player's own.
    """
    played = fact.groupBy("game_id", "team_id").agg(F.collect_set("player_id").alias("players"))
    margin = F.col("points") - F.col("opp_points")
    counted = (game_sides(games).withColumn("margin", margin).where("margin IS NOT NULL")
               .join(played, ["game_id", "team_id"]))
    team = counted.groupBy("season_id", "team_id").agg(F.count("*").alias("n"), F.sum("margin").alias("total"))
    own = (counted.select("season_id", "team_id", "margin", F.explode("players").alias("player_id"))
           .groupBy("season_id", "team_id", "player_id")
           .agg(F.count("*").alias("games_with"), F.sum("margin").alias("with")))
    without = F.col("n") - F.col("games_with")
    return own.join(team, ["season_id", "team_id"]).select(
        "season_id", "team_id", "player_id", "games_with", without.alias("games_without"),
        (F.col("with") / F.col("games_with")).alias("avg_margin_with"),
        F.when(without > 0, (F.col("total") - F.col("with")) / without).alias("avg_margin_without"))


def scoring_tiers(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    """Player games and players per season and scoring tier (tier, min_points, max_points)."""
    limits = tiers.select("tier", "min_points", "max_points")
    fits = (F.col("pts") >= F.col("min_points")) & (F.col("pts") <= F.col("max_points"))
    return fact.select("season_id", "player_id", "pts").join(limits, fits).groupBy("season_id", "tier").agg(
        F.count("*").alias("player_games"), F.count_distinct("player_id").alias("players"))


def starting_lineups_report(spark: SparkSession, root: str) -> DataFrame:
    """Record of every starting five."""
    data = LandedData(spark, root)
    return starting_lineup_records(ingest.normalize_box_lines(data.read("box_scores")), data.games)


def player_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Team margins with and without each player."""
    data = LandedData(spark, root)
    return player_impact_splits(data.fct_player_games, data.games)


def standings_report(spark: SparkSession, root: str) -> DataFrame:
    """Wins and losses per team and season."""
    return team_standings(LandedData(spark, root).games)


def home_away_report(spark: SparkSession, root: str) -> DataFrame:
    """Home and away splits per team and season."""
    return home_away_splits(LandedData(spark, root).games_union)


def head_to_head_report(spark: SparkSession, root: str) -> DataFrame:
    """Records between pairs of teams."""
    return head_to_head(LandedData(spark, root).games)


def overtime_report(spark: SparkSession, root: str) -> DataFrame:
    """Games that went to overtime."""
    return overtime_games(LandedData(spark, root).games)


def career_report(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per player."""
    return player_career_totals(LandedData(spark, root).fct_player_games)


def scoring_leaders_report(spark: SparkSession, root: str) -> DataFrame:
    """Top ten scorers per season."""
    return season_scoring_leaders(LandedData(spark, root).fct_player_games)


def season_highs_report(spark: SparkSession, root: str) -> DataFrame:
    """Single-game highs per player and season."""
    return player_season_highs(LandedData(spark, root).fct_player_games)


def player_game_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Every player's games with season-to-date totals."""
    return player_game_log(LandedData(spark, root).fct_player_games)


def traded_players_report(spark: SparkSession, root: str) -> DataFrame:
    """Players who played for several teams in a season."""
    return traded_players(LandedData(spark, root).fct_player_games)


def roster_sizes_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per team and season."""
    return team_roster_sizes(LandedData(spark, root).fct_player_games)


def team_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Names each team played under."""
    return team_name_history(LandedData(spark, root).read("game_log"))


def box_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Box-score coverage of published games per season."""
    data = LandedData(spark, root)
    return box_score_coverage(data.games, data.line_values("GAME_ID"))


def missing_box_requests(spark: SparkSession, root: str) -> DataFrame:
    """Published games that still need their box scores fetched."""
    data = LandedData(spark, root)
    return missing_box_score_requests(data.games, data.read("box_scores"))


def first_three_games(spark: SparkSession, root: str) -> DataFrame:
    """The three smallest game ids with their request ids."""
    return ingest.first_n_games(LandedData(spark, root).games, 3)


def box_scores_of_first_three_games(spark: SparkSession, root: str) -> DataFrame:
    """players_fact limited to the three smallest game ids (a bounded box-score ingest)."""
    data = LandedData(spark, root)
    return ingest.build_players_fact(data.read("box_scores"),
                                     F.broadcast(ingest.first_n_games(data.games, 3)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the landed tables), for the tests.
# ---------------------------------------------------------------------------

_DECIDED_SQL = """
decided AS (
  SELECT a.game_id, a.season_id, a.home_away, a.team_id, a.points, b.team_id AS opp_team_id,
         b.points AS opp_points
  FROM games_union a JOIN games_union b ON a.game_id = b.game_id AND a.home_away <> b.home_away
  WHERE a.team_id IS NOT NULL AND b.team_id IS NOT NULL AND a.points IS NOT NULL
    AND b.points IS NOT NULL)"""

TEAM_STANDINGS_SQL = f"""{MODEL_CTES_SQL},{_DECIDED_SQL}
SELECT season_id, team_id, wins, losses,
       CASE WHEN wins + losses > 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END AS win_pct
FROM (SELECT season_id, team_id, count(*) FILTER (WHERE points > opp_points) AS wins,
             count(*) FILTER (WHERE points < opp_points) AS losses
      FROM decided GROUP BY season_id, team_id)"""

HOME_AWAY_SPLITS_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, team_id, home_away, count(DISTINCT game_id) AS games,
       avg(points) AS avg_points, avg(plus_minus) AS avg_plus_minus
FROM games_union WHERE team_id IS NOT NULL GROUP BY season_id, team_id, home_away"""

HEAD_TO_HEAD_SQL = f"""{MODEL_CTES_SQL},{_DECIDED_SQL}
SELECT team_id AS team_a, opp_team_id AS team_b, count(*) AS games,
       count(*) FILTER (WHERE points > opp_points) AS wins_a,
       count(*) FILTER (WHERE opp_points > points) AS wins_b,
       avg(points - opp_points) AS avg_margin
FROM decided WHERE team_id < opp_team_id GROUP BY team_id, opp_team_id"""

OVERTIME_GAMES_SQL = f"""WITH {ingest.GAMES_CTE_SQL}
SELECT GAME_ID, CAST(floor((greatest(MIN_HG, MIN_AG) - 240) / 25) AS BIGINT) AS overtimes,
       PTS_HG + PTS_AG AS total_points
FROM games WHERE greatest(MIN_HG, MIN_AG) > 240"""

PLAYER_CAREER_TOTALS_SQL = f"""{MODEL_CTES_SQL}
SELECT player_id, count(DISTINCT season_id) AS seasons, count(DISTINCT game_id) AS games,
       sum(pts) AS total_points, avg(pts) AS avg_points, max(pts) AS max_points
FROM fct_player_games GROUP BY player_id"""

SEASON_SCORING_LEADERS_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, player_id, total_points, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY season_id ORDER BY total_points DESC) AS rnk
  FROM (SELECT season_id, player_id, sum(pts) AS total_points FROM fct_player_games
        GROUP BY season_id, player_id))
WHERE rnk <= 10"""

PLAYER_SEASON_HIGHS_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, player_id, max(pts) AS max_points, max(reb) AS max_rebounds,
       max(ast) AS max_assists,
       arg_min(game_id, CAST(game_id AS BIGINT)) FILTER (WHERE is_high) AS high_game_id
FROM (SELECT *, pts = max(pts) OVER (PARTITION BY season_id, player_id) AS is_high
      FROM fct_player_games)
GROUP BY season_id, player_id"""

TRADED_PLAYERS_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, player_id, count(DISTINCT team_id) AS teams,
       list_sort(list(DISTINCT team_id) FILTER (WHERE team_id IS NOT NULL)) AS team_ids
FROM fct_player_games GROUP BY season_id, player_id HAVING count(DISTINCT team_id) >= 2"""

TEAM_ROSTER_SIZES_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, team_id, count(DISTINCT player_id) AS players,
       count(DISTINCT game_id) AS games, count(*) AS lines
FROM fct_player_games GROUP BY season_id, team_id"""

TEAM_NAME_HISTORY_SQL = """
SELECT TEAM_ID, TEAM_NAME, min(CAST(GAME_DATE AS DATE)) AS first_game_date,
       max(CAST(GAME_DATE AS DATE)) AS last_game_date, count(DISTINCT season) AS seasons
FROM game_log WHERE TEAM_NAME IS NOT NULL GROUP BY TEAM_ID, TEAM_NAME"""

BOX_SCORE_COVERAGE_SQL = f"""WITH {ingest.GAMES_CTE_SQL},{ingest.PLAYERS_FACT_CTE_SQL},
per_game AS (
  SELECT g.GAME_ID, CAST(substr(CAST(coalesce(SEASON_ID_HG, SEASON_ID_AG) AS VARCHAR), 2) AS BIGINT)
         AS season_id, l.lines
  FROM games g LEFT JOIN (SELECT GAME_ID, count(*) AS lines FROM players_fact GROUP BY GAME_ID) l
  ON l.GAME_ID = g.GAME_ID)
SELECT season_id, count(*) AS games, count(lines) AS games_with_box,
       count(*) FILTER (WHERE lines IS NULL) AS games_missing_box,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines
FROM per_game GROUP BY season_id"""

MISSING_BOX_SCORE_REQUESTS_SQL = f"""WITH {ingest.GAMES_CTE_SQL}
SELECT GAME_ID, '00' || GAME_ID AS request_id, coalesce(GAME_DATE_HG, GAME_DATE_AG) AS game_date
FROM games WHERE GAME_ID NOT IN (
  SELECT CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) FROM box_scores)"""

PLAYER_GAME_LOG_SQL = f"""{MODEL_CTES_SQL}
SELECT season_id, player_id, game_id, game_date, team_id, pts, reb, ast,
       CAST(dense_rank() OVER w_rank AS BIGINT) AS season_games,
       sum(pts) OVER w_sum AS season_points, sum(reb) OVER w_sum AS season_rebounds,
       sum(ast) OVER w_sum AS season_assists
FROM fct_player_games
WINDOW w_rank AS (PARTITION BY season_id, player_id ORDER BY game_date, CAST(game_id AS BIGINT)),
       w_sum AS (PARTITION BY season_id, player_id ORDER BY game_date, CAST(game_id AS BIGINT)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
