"""The warehouse's data checks, one function each, and the suite that runs all 32.

Every check takes DataFrames, so it runs the same way on lazily built models
and on published tables. ``run_check_suite`` reports (check_name, table_name,
failures, passed) for every check, passing or not, as one DataFrame.
"""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import composite_key
from courtside.operators import checks as ops
from courtside.plans.models import MODEL_CTES_SQL
from courtside.plans.warehouse import LandedData
from courtside.session import checkpoint_root

# Declared not-null columns: raw tables, season list, dimensions and the fact.
NOT_NULL_TARGETS = [
    ("games", ["GAME_ID"]),
    ("players_fact", ["PLAYER_ID", "TEAM_ID", "GAME_ID"]),
    ("teams", ["id"]),
    ("players", ["id"]),
    ("seasons", ["season_id"]),
    ("dim_teams", ["team_id", "team_name", "abbreviation"]),
    ("dim_players", ["player_id", "full_name"]),
    ("fct_player_games", ["game_id", "player_id", "team_id", "pts"]),
]

# Accepted inclusive ranges of the player game fact.
STAT_RANGES = {"pts": (0, 100), "min": (0, 60), "reb": (0, 50), "ast": (0, 30)}
HOME_AWAY_VALUES = ["HOME", "AWAY"]
MINUTES_LIMIT = 48
POINTS_TOLERANCE = 5


class CheckInputs(Protocol):
    games: DataFrame
    players_fact: DataFrame
    seasons: DataFrame
    dim_teams: DataFrame
    dim_players: DataFrame
    games_union: DataFrame
    fct_player_games: DataFrame
    fct_player_season: DataFrame
    rpt_player_season_stats: DataFrame

    def read(self, name: str) -> DataFrame: ...


def _target(tables: CheckInputs, name: str) -> DataFrame:
    if name in ("teams", "players"):
        return tables.read(name)
    return getattr(tables, name)


def not_null_report(tables: CheckInputs) -> DataFrame:
    """The sixteen not-null checks: (table_name, column_name, failures, passed)."""
    parts = [ops.null_counts(_target(tables, t).select(*cols), t, cols)
             for t, cols in NOT_NULL_TARGETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_violations(tables: CheckInputs) -> DataFrame:
    """Repeated values of the three declared unique keys."""
    fact = tables.fct_player_games
    return (ops.repeated_values(tables.dim_teams, F.col("team_id"), "dim_teams.team_id")
            .unionByName(ops.repeated_values(tables.dim_players, F.col("player_id"),
                                             "dim_players.player_id"))
            .unionByName(ops.repeated_values(fact, composite_key("game_id", "player_id"),
                                             "fct_player_games.game_player_key")))


def home_away_violations(fact: DataFrame) -> DataFrame:
    """Values of home_away other than exactly HOME or AWAY, with their row counts."""
    return ops.unaccepted_values(fact, "home_away", HOME_AWAY_VALUES)


def stat_range_violations(fact: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Fact values outside the accepted ranges, one row per row and column."""
    return ops.out_of_range(fact, ranges or STAT_RANGES, ["game_id", "player_id", "team_id"])


def relationship_violations(fact: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Fact rows whose player or team is missing from its dimension.

    One pass over the fact: left joins to the distinct keys of both
    dimensions flag each row, and a generator emits one output row per
    missing reference.
    """
    player_keys = players.select(F.col("player_id").alias("_pid")).distinct() \
                         .withColumn("_player_known", F.lit(True))
    team_keys = teams.select(F.col("team_id").alias("_tid")).distinct() \
                     .withColumn("_team_known", F.lit(True))
    flagged = (fact.select("game_id", "player_id", "team_id")
               .join(player_keys, F.col("player_id") == F.col("_pid"), "left")
               .join(team_keys, F.col("team_id") == F.col("_tid"), "left"))
    player_orphan = F.col("player_id").isNotNull() & F.col("_player_known").isNull()
    team_orphan = F.col("team_id").isNotNull() & F.col("_team_known").isNull()
    cells = [F.struct(F.lit("player_id").alias("column_name"), F.col("player_id").alias("value"),
                      F.col("game_id"), player_orphan.alias("_bad")),
             F.struct(F.lit("team_id").alias("column_name"), F.col("team_id").alias("value"),
                      F.col("game_id"), team_orphan.alias("_bad"))]
    return (flagged.where(player_orphan | team_orphan).select(F.inline(F.array(*cells)))
                   .where(F.col("_bad")).drop("_bad"))


def both_sides_violations(fact: DataFrame) -> DataFrame:
    """Games whose player rows do not cover exactly two distinct sides."""
    return (fact.groupBy("game_id").agg(F.count_distinct("home_away").alias("sides"))
                .where(F.col("sides") != 2))


def player_minutes_violations(fact: DataFrame, union: DataFrame,
                              limit: float = MINUTES_LIMIT) -> DataFrame:
    """Rows over ``limit`` minutes, joined to every side row of their game and team."""
    long_rows = fact.where(F.col("min") > limit).select("game_id", "player_id", "team_id", "min")
    sides = union.select("game_id", "team_id", "home_away", "points")
    return long_rows.join(sides, ["game_id", "team_id"]).select(
        "game_id", "player_id", "team_id", "min", "home_away", "points")


def points_reconcile_violations(fact: DataFrame, union: DataFrame,
                                tolerance: float = POINTS_TOLERANCE) -> DataFrame:
    """Game sides whose players' points differ from the team's by more than ``tolerance``.

    Equal to grouping the joined rows by (game_id, team_id) and comparing
    sum(pts) with avg(points). Both sides are reduced to one row per
    (game_id, team_id) first: a side row repeated k times multiplies the
    players' sum by k and leaves the team's average unchanged.
    """
    players = fact.groupBy("game_id", "team_id").agg(F.sum("pts").alias("pts"))
    teams = union.where(F.col("team_id").isNotNull()).groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("k"), F.avg("points").alias("points"))
    joined = players.join(teams, ["game_id", "team_id"])
    return (joined.select("game_id", "team_id",
                          F.abs(F.col("pts") * F.col("k") - F.col("points")).alias("diff"))
                  .where(F.col("diff") > tolerance))


def report_grain_violations(report: DataFrame) -> DataFrame:
    """Player season report groups occurring more than once per season, player and team."""
    return ops.groups_with_count_above(report, ["season", "player_id", "team_id"], 1, "cnt")


def unique_player_game_violations(fact: DataFrame) -> DataFrame:
    """(game_id, player_id) pairs with more than one fact row."""
    return ops.groups_with_count_above(fact, ["game_id", "player_id"])


def unique_player_season_violations(season_fact: DataFrame) -> DataFrame:
    """(player_id, season_id) pairs with more than one season fact row."""
    return ops.groups_with_count_above(season_fact, ["player_id", "season_id"])


def row_checks(table: str) -> dict[str, Column]:
    """The failures of each check that looks at single rows of ``table``, as aggregates by check name."""
    found = {f"not_null.{table}.{c}": F.count_if(F.col(c).isNull())
             for t, columns in NOT_NULL_TARGETS if t == table for c in columns}
    if table == "fct_player_games":
        found |= {f"accepted_range.{table}.{c}": F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi))
                  for c, (lo, hi) in STAT_RANGES.items()}
    return found


def watched(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``df``, and its row checks, which are known as soon as ``df`` has been written once."""
    seen = Observation()
    return df.observe(seen, *[failures.alias(name) for name, failures in row_checks(table).items()]), seen


def _check_rows(df: DataFrame, table: str, failures: dict[str, Column]) -> DataFrame:
    """(check_name, table_name, failures) for aggregates over ``df``, in one pass."""
    row = df.agg(*[c.alias(f"n{i}") for i, c in enumerate(failures.values())])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("failures"))
        for i, name in enumerate(failures)])))


def run_check_suite(tables: CheckInputs, measured: dict[str, int] | None = None) -> DataFrame:
    """All 32 checks as (check_name, table_name, failures, passed).

    Failures count the rows each check returns. ``measured`` has the row checks
    that were taken while a table was written; the others need a scan. Grouped
    checks of the player game fact read it four times: by game, team and side,
    by game and player, by player, and for long minutes.
    """
    fact, measured = tables.fct_player_games, measured or {}
    spark = fact.sparkSession
    rows = F.count(F.lit(1))
    parts = [spark.createDataFrame([(name, name.split(".")[1], n) for name, n in measured.items()],
                                   "check_name string, table_name string, failures bigint")]
    for table, _ in NOT_NULL_TARGETS:
        missing = {name: c for name, c in row_checks(table).items() if name not in measured}
        if missing:
            parts.append(_check_rows(_target(tables, table), table, missing))

    # At most a few rows a game, read by five checks.
    checkpoint_root(spark)
    sides = fact.groupBy("game_id", "team_id", "home_away").agg(rows.alias("rows"), F.sum("pts").alias("pts")).checkpoint()
    pairs = unique_player_game_violations(fact)
    known = F.col("game_id").isNotNull() & F.col("player_id").isNotNull()
    player_rows = fact.groupBy("player_id").agg(rows.alias("rows"))
    lost = F.sum("rows")
    parts += [
        _check_rows(home_away_violations(sides), "fct_player_games", {"accepted_values.fct_player_games.home_away": rows}),
        _check_rows(both_sides_violations(sides), "fct_player_games", {"one_home_one_away": rows}),
        _check_rows(points_reconcile_violations(sides, tables.games_union), "fct_player_games", {"player_points_vs_team": rows}),
        _check_rows(ops.orphans(sides, "team_id", tables.dim_teams, "team_id"), "fct_player_games",
                    {"relationships.fct_player_games.team_id": lost}),
        _check_rows(ops.orphans(player_rows, "player_id", tables.dim_players, "player_id"), "fct_player_games",
                    {"relationships.fct_player_games.player_id": lost}),
        _check_rows(pairs, "fct_player_games", {"unique_player_game": rows,
                                                "unique.fct_player_games.game_player_key": F.count_if(known)}),
        _check_rows(player_minutes_violations(fact, tables.games_union), "fct_player_games", {"player_minutes_vs_game": rows}),
        _check_rows(ops.repeated_values(tables.dim_teams, F.col("team_id"), ""), "dim_teams", {"unique.dim_teams.team_id": rows}),
        _check_rows(ops.repeated_values(tables.dim_players, F.col("player_id"), ""), "dim_players",
                    {"unique.dim_players.player_id": rows}),
        _check_rows(report_grain_violations(tables.rpt_player_season_stats), "rpt_player_season_stats",
                    {"rpt_player_season_stats_grain": rows}),
        _check_rows(unique_player_season_violations(tables.fct_player_season), "fct_player_season",
                    {"unique_player_season": rows}),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


# ---------------------------------------------------------------------------
# Queries over the landed data under ``root``.
# ---------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the sixteen declared not-null columns."""
    data = LandedData(spark, root)
    data.players_fact = data.line_values(*dict(NOT_NULL_TARGETS)["players_fact"])
    return not_null_report(data)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the declared unique keys."""
    return unique_key_violations(LandedData(spark, root))


def check_home_away_values(spark: SparkSession, root: str) -> DataFrame:
    """Unexpected home_away values of the player game fact."""
    return home_away_violations(LandedData(spark, root).fct_player_games)


def check_stat_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range points, minutes, rebounds and assists."""
    return stat_range_violations(LandedData(spark, root).fct_player_games)


def check_fact_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a player or team missing from the dimensions."""
    data = LandedData(spark, root)
    return relationship_violations(data.fct_player_games, data.dim_players, data.dim_teams)


def check_both_sides(spark: SparkSession, root: str) -> DataFrame:
    """Games whose player rows do not cover both sides."""
    return both_sides_violations(LandedData(spark, root).fct_player_games)


def check_player_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Player game rows over 48 minutes with their team's side of the game."""
    data = LandedData(spark, root)
    return player_minutes_violations(data.fct_player_games, data.games_union)


def check_points_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Game sides whose player points do not add up to the team's points."""
    data = LandedData(spark, root)
    return points_reconcile_violations(data.fct_player_games, data.games_union)


def check_report_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (season, player, team) groups in the player season report."""
    return report_grain_violations(LandedData(spark, root).rpt_player_season_stats)


def check_unique_player_game(spark: SparkSession, root: str) -> DataFrame:
    """(game, player) pairs with several fact rows."""
    return unique_player_game_violations(LandedData(spark, root).fct_player_games)


def check_unique_player_season(spark: SparkSession, root: str) -> DataFrame:
    """(player, season) pairs with several season fact rows."""
    return unique_player_season_violations(LandedData(spark, root).fct_player_season)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the landed tables) of each check, for the tests.
# ---------------------------------------------------------------------------

_NOT_NULL_TABLE_SQL = {
    "games": "games", "players_fact": "players_fact", "teams": "teams", "players": "players",
    "seasons": "seasons",
    "dim_teams": "(SELECT id AS team_id, full_name AS team_name, abbreviation FROM teams)",
    "dim_players": "(SELECT id AS player_id, full_name FROM players)",
    "fct_player_games": "fct_player_games",
}

CHECK_NOT_NULL_SQL = MODEL_CTES_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) "
    f"AS failures, count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed "
    f"FROM {_NOT_NULL_TABLE_SQL[t]}"
    for t, cols in NOT_NULL_TARGETS for c in cols)

CHECK_UNIQUE_KEYS_SQL = f"""{MODEL_CTES_SQL}
SELECT 'dim_teams.team_id' AS check_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM teams WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dim_players.player_id', CAST(id AS VARCHAR), count(*)
FROM players WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'fct_player_games.game_player_key', k, count(*) FROM (
  SELECT game_id || '-' || CAST(player_id AS VARCHAR) AS k FROM fct_player_games)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1"""

CHECK_HOME_AWAY_VALUES_SQL = f"""{MODEL_CTES_SQL}
SELECT home_away, count(*) AS occurrences FROM fct_player_games
WHERE home_away IS NOT NULL AND home_away NOT IN ('HOME', 'AWAY') GROUP BY home_away"""

CHECK_STAT_RANGES_SQL = MODEL_CTES_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, game_id, player_id, team_id, CAST(\"{c}\" AS DOUBLE) AS value "
    f"FROM fct_player_games WHERE \"{c}\" IS NOT NULL AND NOT (\"{c}\" BETWEEN {lo} AND {hi})"
    for c, (lo, hi) in STAT_RANGES.items())

CHECK_FACT_RELATIONSHIPS_SQL = f"""{MODEL_CTES_SQL}
SELECT 'player_id' AS column_name, player_id AS value, game_id FROM fct_player_games
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT id FROM players WHERE id IS NOT NULL)
UNION ALL
SELECT 'team_id', team_id, game_id FROM fct_player_games
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)"""

CHECK_BOTH_SIDES_SQL = f"""{MODEL_CTES_SQL}
SELECT game_id, count(DISTINCT home_away) AS sides FROM fct_player_games
GROUP BY game_id HAVING count(DISTINCT home_away) <> 2"""

CHECK_PLAYER_MINUTES_SQL = f"""{MODEL_CTES_SQL}
SELECT f.game_id, f.player_id, f.team_id, f."min", g.home_away, g.points
FROM fct_player_games f JOIN games_union g ON g.game_id = f.game_id AND g.team_id = f.team_id
WHERE f."min" > {MINUTES_LIMIT}"""

CHECK_POINTS_RECONCILE_SQL = f"""{MODEL_CTES_SQL}
SELECT * FROM (
  SELECT f.game_id, f.team_id, abs(sum(f.pts) - avg(g.points)) AS diff
  FROM fct_player_games f JOIN games_union g ON g.game_id = f.game_id AND g.team_id = f.team_id
  GROUP BY f.game_id, f.team_id)
WHERE diff > {POINTS_TOLERANCE}"""

_RPT_SQL = """
rpt AS (
  SELECT s.season_label AS season, f.player_id, p.full_name AS player_name, f.team_id,
         t.full_name AS team_name
  FROM fct_player_games f JOIN players p ON p.id = f.player_id JOIN teams t ON t.id = f.team_id
  JOIN seasons s ON s.season_id = f.season_id
  GROUP BY 1, 2, 3, 4, 5)"""

CHECK_REPORT_GRAIN_SQL = f"""{MODEL_CTES_SQL},{_RPT_SQL}
SELECT season, player_id, team_id, count(*) AS cnt FROM rpt
GROUP BY season, player_id, team_id HAVING count(*) > 1"""

CHECK_UNIQUE_PLAYER_GAME_SQL = f"""{MODEL_CTES_SQL}
SELECT game_id, player_id, count(*) AS occurrences FROM fct_player_games
GROUP BY game_id, player_id HAVING count(*) > 1"""

CHECK_UNIQUE_PLAYER_SEASON_SQL = f"""{MODEL_CTES_SQL}
SELECT player_id, season_id, count(*) AS occurrences FROM (
  SELECT season_id, player_id FROM fct_player_games GROUP BY season_id, player_id)
GROUP BY player_id, season_id HAVING count(*) > 1"""
