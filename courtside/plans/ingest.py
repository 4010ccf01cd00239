"""Game ingest: landed team rows to one wide row per game, and box lines to players_fact.

Both run over every landed season at once; a season filter, when given, is a
predicate on the ``season`` column and reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import nan_to_null, normalize_game_id, request_game_id
from courtside.operators.reshape import pivot_home_away
from courtside.operators.versions import latest_per_key
from courtside.schemas import (BOX_DOUBLE_COLUMNS, GAME_DOUBLE_COLUMNS, GAME_SIDE_COLUMNS,
                               GAMES_COLUMNS, PLAYERS_FACT_COLUMNS)

REGULAR_SEASON = "Regular Season"


def typed_game_rows(game_log: DataFrame, season_type: str | None = REGULAR_SEASON,
                    seasons: list[str] | None = None,
                    keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Landed team rows of one season type, typed as the games table stores them.

    GAME_ID loses its leading zeros, SEASON_ID becomes bigint, GAME_DATE a date
    and NaN percentages null. ``landed_at`` is kept to choose between versions.
    """
    rows = game_log
    if season_type is not None:
        rows = rows.where(F.col("season_type") == F.lit(season_type))
    if seasons:
        rows = rows.where(F.col("season").isin(seasons))
    typed = {
        "SEASON_ID": F.col("SEASON_ID").cast("bigint"),
        "GAME_DATE": F.to_date(F.col("GAME_DATE")),
        **{c: nan_to_null(c) for c in GAME_DOUBLE_COLUMNS},
    }
    return rows.select(normalize_game_id("GAME_ID").alias("GAME_ID"),
                       *[typed.get(c, F.col(c)).alias(c) for c in GAME_SIDE_COLUMNS],
                       F.col("landed_at"), *[F.col(c) for c in keep_columns])


def latest_game_rows(typed_rows: DataFrame) -> DataFrame:
    """The newest landed version of each (GAME_ID, TEAM_ID); copies count once."""
    return latest_per_key(typed_rows, ["GAME_ID", "TEAM_ID"], "landed_at",
                          "two different rows landed at the same time for one game and team")


def build_games(game_log: DataFrame, season_type: str | None = REGULAR_SEASON,
                seasons: list[str] | None = None) -> DataFrame:
    """The games table: one wide row per game with _AG and _HG columns."""
    latest = latest_game_rows(typed_game_rows(game_log, season_type, seasons))
    return pivot_home_away(latest, "GAME_ID", GAME_SIDE_COLUMNS).select(*GAMES_COLUMNS)


def normalize_box_lines(box_scores: DataFrame) -> DataFrame:
    """The 29 published columns of landed box lines: GAME_ID normalized, NaN to null."""
    typed = {"GAME_ID": normalize_game_id("GAME_ID"),
             **{c: nan_to_null(c) for c in BOX_DOUBLE_COLUMNS}}
    return box_scores.select(*[typed.get(c, F.col(c)).alias(c) for c in PLAYERS_FACT_COLUMNS])


def distinct_line_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` (GAME_ID among them) of the distinct rows of ``lines``, one row for each.

    Rows that differ in other columns only are still different: those columns
    are compared by a 128-bit hash, so that they need not be shuffled. Rows are
    shuffled by game, which a join on the game can then use.
    """
    rest = [v for c in lines.columns if c not in columns for v in (F.col(c).isNull(), F.col(c))]
    marks = [F.xxhash64(F.lit(seed), *rest).alias(f"_mark{seed}") for seed in (1, 2)]
    return lines.select(*columns, *marks).repartition("GAME_ID").dropDuplicates().select(*columns)


def published_line_values(box_scores: DataFrame, game_ids: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` (GAME_ID among them) of the rows that ``build_players_fact`` gives."""
    lines = distinct_line_values(normalize_box_lines(box_scores), columns)
    # Spark would move a semi join below the step that drops the other columns.
    return lines.join(game_ids.select("GAME_ID").distinct(), "GAME_ID").select(*columns)


def build_players_fact(box_scores: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Box lines of the given games, one row per distinct line.

    ``game_ids`` has one column, GAME_ID (normalized). Lines equal in all 29
    columns are re-landed copies and count once; the de-duplication combines
    map-side, so heavily repeated lines never meet in one task.
    """
    lines = normalize_box_lines(box_scores)
    return lines.join(game_ids.select("GAME_ID"), "GAME_ID", "left_semi").dropDuplicates()


def first_n_games(games: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest game ids read as integers, with the id used to request them.

    A top-k (no global sort): each partition keeps its ``n`` best before merging.
    """
    ids = games.select("GAME_ID").distinct()
    return (ids.orderBy(F.col("GAME_ID").cast("bigint"))
               .limit(n)
               .select("GAME_ID", request_game_id("GAME_ID").alias("request_id")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views) stating what the
# ingest computes, used by the tests. Composed from named common table
# expressions so later models can extend the chain.
# ---------------------------------------------------------------------------

def _sql_nan_to_null(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"'


_TYPED_SIDE_SQL = ", ".join(
    "CAST(SEASON_ID AS BIGINT) AS SEASON_ID" if c == "SEASON_ID"
    else "CAST(GAME_DATE AS DATE) AS GAME_DATE" if c == "GAME_DATE"
    else _sql_nan_to_null(c) if c in GAME_DOUBLE_COLUMNS
    else c
    for c in GAME_SIDE_COLUMNS)

_GAMES_SELECT_SQL = ", ".join(
    f"{'a' if side == 'AG' else 'h'}.{c} AS {c}_{side}"
    for c in GAME_SIDE_COLUMNS for side in ("AG", "HG"))

# Regular-season games: newest version per game and team, pivoted by side.
GAMES_CTE_SQL = f"""
game_rows AS (
  SELECT DISTINCT CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS GAME_ID, {_TYPED_SIDE_SQL}, landed_at
  FROM game_log WHERE season_type = 'Regular Season'
),
latest_rows AS (
  SELECT *, CASE WHEN contains(MATCHUP, 'vs.') THEN 'HG' ELSE 'AG' END AS side
  FROM game_rows
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY GAME_ID, TEAM_ID)
),
games AS (
  SELECT k.GAME_ID, {_GAMES_SELECT_SQL}
  FROM (SELECT DISTINCT GAME_ID FROM latest_rows) k
  LEFT JOIN latest_rows a ON a.GAME_ID = k.GAME_ID AND a.side = 'AG'
  LEFT JOIN latest_rows h ON h.GAME_ID = k.GAME_ID AND h.side = 'HG'
)"""

_BOX_SELECT_SQL = ", ".join(
    "CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS GAME_ID" if c == "GAME_ID"
    else _sql_nan_to_null(c) if c in BOX_DOUBLE_COLUMNS
    else f'"{c}"'
    for c in PLAYERS_FACT_COLUMNS)

# Distinct box lines of the published games.
PLAYERS_FACT_CTE_SQL = f"""
players_fact AS (
  SELECT DISTINCT * FROM (SELECT {_BOX_SELECT_SQL} FROM box_scores)
  WHERE GAME_ID IN (SELECT GAME_ID FROM games)
)"""

GAMES_SQL = f"WITH {GAMES_CTE_SQL}\nSELECT * FROM games"
PLAYERS_FACT_SQL = f"WITH {GAMES_CTE_SQL},{PLAYERS_FACT_CTE_SQL}\nSELECT * FROM players_fact"
FIRST_THREE_GAMES_SQL = f"""WITH {GAMES_CTE_SQL}
SELECT GAME_ID, '00' || CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS request_id
FROM games ORDER BY CAST(GAME_ID AS BIGINT) LIMIT 3"""
BOX_SCORES_FIRST_THREE_GAMES_SQL = f"""WITH {GAMES_CTE_SQL},
first_games AS (SELECT GAME_ID FROM games ORDER BY CAST(GAME_ID AS BIGINT) LIMIT 3),
lines AS (SELECT DISTINCT * FROM (SELECT {_BOX_SELECT_SQL} FROM box_scores))
SELECT * FROM lines WHERE GAME_ID IN (SELECT GAME_ID FROM first_games)"""

# Distinct normalized box lines of every season type, published or not.
BOX_LINES_SQL = f"SELECT DISTINCT * FROM (SELECT {_BOX_SELECT_SQL} FROM box_scores)"
