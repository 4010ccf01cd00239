"""Audits of the landed data: arrival delays, versions, non-playing lines,
unknown players, approximate summaries, samples and the box-line quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.names import fold_name
from courtside.plans import ingest
from courtside.plans.models import MODEL_CTES_SQL
from courtside.plans.warehouse import LandedData
from courtside.schemas import BOX_SCORES_DDL, ddl_columns
from courtside.session import scratch_path
from courtside.sources.catalog import Warehouse

MICROS_PER_DAY = 86_400 * 1_000_000


def landing_latency(game_log: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per season and season type: landed rows, rows landed late, and the longest delay.

    The delay runs from midnight UTC of the game date to landed_at, in
    microseconds, so the session time zone does not matter.
    """
    delay = F.unix_micros("landed_at") - \
        F.unix_date(F.to_date("GAME_DATE")).cast("bigint") * F.lit(MICROS_PER_DAY)
    return game_log.groupBy("season", "season_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_after_days * MICROS_PER_DAY)).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"))


def dnp_reasons(box_scores: DataFrame) -> DataFrame:
    """Lines of players who did not play (null clock), counted by stated reason.

    Exact copies of a line count once. The reason is the comment without outer
    white space, lower-cased; a missing or empty comment is 'unstated'.
    """
    lines = box_scores.dropDuplicates().where(F.col("MIN").isNull())
    reason = F.lower(F.regexp_replace("COMMENT", r"^\s+|\s+$", ""))
    reason = F.when(reason.isNull() | (reason == ""), F.lit("unstated")).otherwise(reason)
    return lines.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def game_version_changes(game_log: DataFrame) -> DataFrame:
    """(GAME_ID, TEAM_ID) landed in two or more distinct versions, with the points change."""
    versions = game_log.dropDuplicates()
    agg = versions.groupBy("GAME_ID", "TEAM_ID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max_by("PTS", "landed_at").alias("_last_pts"),
        F.min_by("PTS", "landed_at").alias("_first_pts"))
    return agg.where(F.col("versions") >= 2).select(
        "GAME_ID", "TEAM_ID", "versions", "first_landed", "last_landed",
        (F.col("_last_pts") - F.col("_first_pts")).alias("pts_change"))


#: Columns of a box line that name its player.
NAMED_LINE = ("GAME_ID", "PLAYER_ID", "PLAYER_NAME")


def unknown_players(players_fact: DataFrame, players: DataFrame) -> DataFrame:
    """Player ids of published lines missing from the master list, with names and counts."""
    known = players.where(F.col("id").isNotNull()).select(F.col("id").alias("PLAYER_ID"), F.lit(True).alias("_known")).distinct()
    orphans = players_fact.join(known, "PLAYER_ID", "left").where(F.col("_known").isNull())
    return orphans.groupBy("PLAYER_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("GAME_ID").alias("games"),
        F.array_sort(F.collect_set("PLAYER_NAME")).alias("names"))


def player_matches(unknown: DataFrame, players: DataFrame) -> DataFrame:
    """Master-list players whose name equals one of an unknown id's names, accents and case aside.

    ``unknown`` has the rows of ``unknown_players``. Returns (player_id,
    candidate_id, candidates); an id without a candidate has one row. Each side
    is reduced to its different names before they are folded and joined.
    """
    ids = unknown.select(F.col("PLAYER_ID").alias("player_id"), F.explode_outer("names").alias("name"))
    listed = players.where(F.col("id").isNotNull()).select(F.col("id").alias("candidate_id"), F.col("full_name").alias("name"))
    sides = [df.distinct().withColumn("name", fold_name("name")) for df in (ids, listed)]
    pairs = sides[0].join(sides[1], "name", "left").select("player_id", "candidate_id").distinct()
    count = F.count("candidate_id").over(Window.partitionBy("player_id"))
    return (pairs.withColumn("candidates", count)
            .where(F.col("candidate_id").isNotNull() | (F.col("candidates") == 0)).distinct())


def approx_distinct_players(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season and team."""
    return fact.groupBy("season_id", "team_id").agg(
        F.approx_count_distinct("player_id", relative_error).cast("double").alias("players_approx"))


def approx_points_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per season.

    The sketch's rank error is 1/accuracy of the rows, merged map-side; each
    answer is a value that occurs in the data.
    """
    q = F.percentile_approx("pts", [0.5, 0.9, 0.99], accuracy)
    agg = fact.where(F.col("pts").isNotNull()).groupBy("season_id").agg(q.alias("q"))
    return agg.select("season_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


QUARANTINE_REASONS = ["no_game", "team_not_in_game", "unknown_player", "repeat"]


def classify_box_lines(box_scores: DataFrame, game_log: DataFrame,
                       players: DataFrame) -> DataFrame:
    """Every landed line with its first failing rule, or null when clean.

    Rules in order: no game_log row has the game; no game_log row has the game
    and team; the player is not in the master list; the line is an exact copy
    of another (one copy of each group stays clean unless another rule fails).

    The games and teams of the log are one row per game. Lines meet it by their
    game and are counted per distinct line in the same place, so whole lines are
    shuffled once. The players missing from the master list are few.
    """
    columns = box_scores.columns
    games = (game_log.select(ingest.normalize_game_id("GAME_ID").alias("_gid"), "TEAM_ID")
             .groupBy("_gid").agg(F.collect_set("TEAM_ID").alias("_teams")))
    known = players.select(F.col("id").alias("PLAYER_ID"))
    unknown = (box_scores.select("PLAYER_ID").distinct().join(known, "PLAYER_ID", "left_anti")
               .select(F.col("PLAYER_ID").alias("_pid"), F.lit(True).alias("_unknown")))
    lines = (box_scores.withColumn("_gid", ingest.normalize_game_id("GAME_ID")).join(games, "_gid", "left")
             .withColumn("_rule", F.when(F.col("_teams").isNull(), F.lit("no_game"))
                         .when(~F.coalesce(F.array_contains("_teams", F.col("TEAM_ID")), F.lit(False)), F.lit("team_not_in_game")))
             .groupBy("_gid", "_rule", *columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
             .join(unknown, F.col("PLAYER_ID").eqNullSafe(F.col("_pid")), "left"))
    first = F.coalesce("_rule", F.when(F.col("_unknown"), F.lit("unknown_player")))
    others = F.array_repeat(F.coalesce(first, F.lit("repeat")), F.col("_copies") - 1)
    return lines.select(*columns, F.col("_gid").alias("game_id_normalized"),
                        F.explode(F.concat(F.array(first), others)).alias("reason"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The quarantine's published columns: normalized game, team, player, landing, reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("game_id_normalized").alias("GAME_ID"), "TEAM_ID", "PLAYER_ID", "landed_at", "reason")


def clean_lines(classified: DataFrame) -> DataFrame:
    """Lines that passed every rule, in landed form."""
    return classified.where(F.col("reason").isNull()).drop("game_id_normalized", "reason")


# ---------------------------------------------------------------------------
# Queries over the landed data under ``root``.
# ---------------------------------------------------------------------------

def latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-landing game rows per season and season type."""
    return landing_latency(LandedData(spark, root).read("game_log"))


def dnp_report(spark: SparkSession, root: str) -> DataFrame:
    """Did-not-play lines by reason."""
    return dnp_reasons(LandedData(spark, root).read("box_scores"))


def version_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Game rows landed in several versions."""
    return game_version_changes(LandedData(spark, root).read("game_log"))


def unknown_players_report(spark: SparkSession, root: str) -> DataFrame:
    """Players of published lines missing from the master list."""
    data = LandedData(spark, root)
    return unknown_players(data.line_values(*NAMED_LINE), data.read("players"))


def unknown_player_matches(spark: SparkSession, root: str) -> DataFrame:
    """Master-list players proposed for the unknown ids of published lines."""
    data = LandedData(spark, root)
    players = data.read("players")
    return player_matches(unknown_players(data.line_values(*NAMED_LINE), players), players)


def distinct_players_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per season and team."""
    return approx_distinct_players(LandedData(spark, root).fct_player_games)


def points_percentiles_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate points percentiles per season."""
    return approx_points_percentiles(LandedData(spark, root).fct_player_games)


def quarantine_box_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed box lines; publish clean and quarantined lines as two tables.

    The classification is stored once, so both tables come from the same
    evaluation and the join work is not repeated.
    """
    data = LandedData(spark, root)
    path = scratch_path(spark, "quarantine")
    classify_box_lines(data.read("box_scores"), data.read("game_log"), data.read("players")).write.parquet(path)
    classified = spark.read.parquet(path)
    wh = Warehouse(spark)
    wh.publish(clean_lines(classified), "box_lines_clean")
    return wh.publish(quarantined_lines(classified), "box_lines_quarantine")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the landed tables), for the tests.
# ---------------------------------------------------------------------------

LANDING_LATENCY_SQL = """
SELECT season, season_type, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_rows,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM (SELECT *, epoch_us(landed_at)
               - CAST(date_diff('day', DATE '1970-01-01', CAST(GAME_DATE AS DATE)) AS BIGINT)
                 * 86400000000 AS delay
      FROM game_log)
GROUP BY season, season_type"""

DNP_REASONS_SQL = """
SELECT CASE WHEN r IS NULL OR r = '' THEN 'unstated' ELSE r END AS reason, count(*) AS lines
FROM (SELECT lower(regexp_replace(COMMENT, '^\\s+|\\s+$', '', 'g')) AS r
      FROM (SELECT DISTINCT * FROM box_scores) WHERE "MIN" IS NULL)
GROUP BY 1"""

GAME_VERSION_CHANGES_SQL = """
SELECT GAME_ID, TEAM_ID, count(*) AS versions, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       arg_max(PTS, landed_at) FILTER (WHERE landed_at = last_at)
         - arg_min(PTS, landed_at) FILTER (WHERE landed_at = first_at) AS pts_change
FROM (SELECT *, max(landed_at) OVER w AS last_at, min(landed_at) OVER w AS first_at
      FROM (SELECT DISTINCT * FROM game_log)
      WINDOW w AS (PARTITION BY GAME_ID, TEAM_ID))
GROUP BY GAME_ID, TEAM_ID HAVING count(*) >= 2"""

UNKNOWN_PLAYERS_REPORT_SQL = f"""{MODEL_CTES_SQL}
SELECT PLAYER_ID, count(*) AS lines, count(DISTINCT GAME_ID) AS games,
       coalesce(list_sort(list(DISTINCT PLAYER_NAME) FILTER (WHERE PLAYER_NAME IS NOT NULL)),
                []) AS names
FROM players_fact WHERE PLAYER_ID NOT IN (SELECT id FROM players WHERE id IS NOT NULL)
GROUP BY PLAYER_ID"""

_FOLDED_SQL = "trim(regexp_replace(strip_accents(replace(lower({}), 'ł', 'l')), '\\s+', ' ', 'g'))"
UNKNOWN_PLAYER_MATCHES_SQL = f"""{MODEL_CTES_SQL},
unknown AS (
  SELECT DISTINCT PLAYER_ID AS player_id, {_FOLDED_SQL.format("PLAYER_NAME")} AS name
  FROM players_fact WHERE PLAYER_ID NOT IN (SELECT id FROM players WHERE id IS NOT NULL)),
pairs AS (
  SELECT DISTINCT player_id, p.id AS candidate_id
  FROM unknown JOIN players p ON {_FOLDED_SQL.format("p.full_name")} = unknown.name)
SELECT DISTINCT u.player_id, candidate_id, count(DISTINCT candidate_id) OVER (PARTITION BY u.player_id) AS candidates
FROM (SELECT DISTINCT player_id FROM unknown) u LEFT JOIN pairs USING (player_id)"""

_ALL_BOX_COLUMNS_SQL = ", ".join(f'"{c}"' for c in ddl_columns(BOX_SCORES_DDL))

BOX_LINES_QUARANTINE_SQL = f"""
WITH lines AS (
  SELECT *, CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS gid,
         row_number() OVER (PARTITION BY {_ALL_BOX_COLUMNS_SQL}) AS copy_no
  FROM box_scores),
game_keys AS (SELECT DISTINCT CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS gid FROM game_log),
team_keys AS (SELECT DISTINCT CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS gid, TEAM_ID FROM game_log),
classified AS (
  SELECT l.gid AS GAME_ID, l.TEAM_ID, l.PLAYER_ID, l.landed_at,
    CASE WHEN l.gid NOT IN (SELECT gid FROM game_keys) THEN 'no_game'
         WHEN NOT EXISTS (SELECT 1 FROM team_keys t WHERE t.gid = l.gid AND t.TEAM_ID = l.TEAM_ID)
           THEN 'team_not_in_game'
         WHEN l.PLAYER_ID NOT IN (SELECT id FROM players WHERE id IS NOT NULL) THEN 'unknown_player'
         WHEN l.copy_no > 1 THEN 'repeat' END AS reason
  FROM lines l)
SELECT * FROM classified WHERE reason IS NOT NULL"""
