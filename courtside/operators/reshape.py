"""Reshape games between per-team rows and one wide row per game.

The pivot is a single aggregation by game with one conditional value per side,
guarded against two rows on one side. The unpivot is a generator over each
wide row (no shuffle, one scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import classify_side, decode_season_id
from courtside.operators.guards import require

SIDES = ("AG", "HG")
SIDE_LABELS = {"AG": "AWAY", "HG": "HOME"}


def pivot_sides(team_rows: DataFrame, key: str, value_cols: list[str],
                matchup_col: str = "MATCHUP") -> DataFrame:
    """One row per ``key`` with the columns of both sides, and ``_rows``: the most rows on one side.

    The side of a row comes from its matchup text. A missing side gives nulls.
    """
    side = classify_side(matchup_col)
    row = F.struct(*[F.col(c) for c in value_cols])
    agg = team_rows.groupBy(key).agg(
        F.greatest(*[F.count_if(side == F.lit(s)) for s in SIDES]).alias("_rows"),
        *[F.max(F.when(side == F.lit(s), row)).alias(f"_{s}") for s in SIDES])
    return agg.select(F.col(key), *[F.col(f"_{s}.{c}").alias(f"{c}_{s}") for c in value_cols for s in SIDES], "_rows")


def pivot_home_away(team_rows: DataFrame, key: str, value_cols: list[str],
                    matchup_col: str = "MATCHUP") -> DataFrame:
    """One row per ``key``: each value column as ``<col>_AG`` then ``<col>_HG``.

    Two rows for one game and side fail the job.
    """
    wide = pivot_sides(team_rows, key, value_cols, matchup_col)
    return require(wide, F.col("_rows") > 1, "two rows for one game and side").drop("_rows")


def _side_struct(side: str) -> F.Column:
    return F.struct(
        F.col("GAME_ID").alias("game_id"),
        decode_season_id(F.col(f"SEASON_ID_{side}")).alias("season_id"),
        F.col(f"TEAM_ID_{side}").alias("team_id"),
        F.col(f"TEAM_NAME_{side}").alias("team_name"),
        F.col(f"GAME_DATE_{side}").alias("game_date"),
        F.lit(SIDE_LABELS[side]).alias("home_away"),
        F.col(f"PTS_{side}").alias("points"),
        F.col(f"REB_{side}").alias("rebounds"),
        F.col(f"AST_{side}").alias("assists"),
        F.col(f"FG_PCT_{side}").alias("fg_pct"),
        F.col(f"PLUS_MINUS_{side}").alias("plus_minus"))


def unpivot_home_away(games: DataFrame) -> DataFrame:
    """Two rows per wide game row, 'AWAY' from the _AG columns and 'HOME' from _HG.

    A missing side still yields its row, null apart from game_id and home_away.
    """
    return games.select(F.inline(F.array(_side_struct("AG"), _side_struct("HG"))))


def game_sides(games: DataFrame) -> DataFrame:
    """Both sides of every game with the opponent's figures on the same row.

    Built straight from the wide row, so comparing a team with its opponent
    needs no self-join: (game_id, season_id, game_date, home_away, team_id,
    team_name, points, plus_minus, opp_team_id, opp_points).
    """
    def side(own: str, other: str) -> F.Column:
        return F.struct(
            F.col("GAME_ID").alias("game_id"),
            decode_season_id(F.col(f"SEASON_ID_{own}")).alias("season_id"),
            F.col(f"GAME_DATE_{own}").alias("game_date"),
            F.lit(SIDE_LABELS[own]).alias("home_away"),
            F.col(f"TEAM_ID_{own}").alias("team_id"),
            F.col(f"TEAM_NAME_{own}").alias("team_name"),
            F.col(f"PTS_{own}").alias("points"),
            F.col(f"PLUS_MINUS_{own}").alias("plus_minus"),
            F.col(f"TEAM_ID_{other}").alias("opp_team_id"),
            F.col(f"PTS_{other}").alias("opp_points"))
    return games.select(F.inline(F.array(side("AG", "HG"), side("HG", "AG"))))


def append_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def cast_present_columns(df: DataFrame, columns: list[str], to: str = "string") -> DataFrame:
    """Cast the listed columns that exist in ``df``; absent ones are skipped."""
    present = {c: F.col(c).cast(to) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df
