"""Declared schemas of the landed inputs and of the raw tables built from them.

Landed data is always read with these schemas, never inferred, so a change at
the source shows up as an error instead of a silently different type.
"""

from __future__ import annotations

# Team measures of one game, in landed order (after the four leading columns).
GAME_LOG_DDL = (
    "season string, season_type string, GAME_ID string, SEASON_ID string, "
    "TEAM_ID bigint, TEAM_ABBREVIATION string, TEAM_NAME string, GAME_DATE string, "
    "MATCHUP string, WL string, MIN bigint, PTS bigint, FGM bigint, FGA bigint, "
    "FG_PCT double, FG3M bigint, FG3A bigint, FG3_PCT double, FTM bigint, FTA bigint, "
    "FT_PCT double, OREB bigint, DREB bigint, REB bigint, AST bigint, STL bigint, "
    "BLK bigint, TOV bigint, PF bigint, PLUS_MINUS double, landed_at timestamp")

BOX_SCORES_DDL = (
    "GAME_ID string, TEAM_ID bigint, TEAM_ABBREVIATION string, TEAM_CITY string, "
    "PLAYER_ID bigint, PLAYER_NAME string, NICKNAME string, START_POSITION string, "
    "COMMENT string, MIN string, FGM double, FGA double, FG_PCT double, FG3M double, "
    "FG3A double, FG3_PCT double, FTM double, FTA double, FT_PCT double, OREB double, "
    "DREB double, REB double, AST double, STL double, BLK double, TO double, PF double, "
    "PTS double, PLUS_MINUS double, landed_at timestamp")

PLAYERS_DDL = "id bigint, full_name string, first_name string, last_name string, is_active boolean"

TEAMS_DDL = ("id bigint, full_name string, abbreviation string, nickname string, "
             "city string, state string, year_founded bigint")

SEASONS_DDL = ("season_id bigint, season_label string, start_year bigint, "
               "end_year bigint, is_active boolean")

SEASON_PAGES_DDL = "url string, fetched_at timestamp, status int, html string"

LANDED_DDL = {
    "game_log": GAME_LOG_DDL,
    "box_scores": BOX_SCORES_DDL,
    "players": PLAYERS_DDL,
    "teams": TEAMS_DDL,
    "seasons": SEASONS_DDL,
    "season_pages": SEASON_PAGES_DDL,
}


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


def ddl_types(ddl: str) -> dict[str, str]:
    """Column name to type name of a DDL string."""
    out = {}
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out[name] = typ.strip()
    return out


# Columns of one team's line that the games table spreads over both sides.
# Every landed column except season, season_type, GAME_ID and landed_at.
GAME_SIDE_COLUMNS = ddl_columns(GAME_LOG_DDL)[3:-1]

GAME_LOG_TYPES = ddl_types(GAME_LOG_DDL)
# Typed form of each side column in the games table.
GAMES_SIDE_TYPES = {c: GAME_LOG_TYPES[c] for c in GAME_SIDE_COLUMNS}
GAMES_SIDE_TYPES["SEASON_ID"] = "bigint"
GAMES_SIDE_TYPES["GAME_DATE"] = "date"

GAMES_COLUMNS = ["GAME_ID"] + [f"{c}_{side}" for c in GAME_SIDE_COLUMNS for side in ("AG", "HG")]
GAMES_DDL = ", ".join(
    ["GAME_ID string"] + [f"{c}_{side} {GAMES_SIDE_TYPES[c]}"
                          for c in GAME_SIDE_COLUMNS for side in ("AG", "HG")])

# The 29 columns of a published box-score line (landed_at is dropped).
PLAYERS_FACT_DDL = BOX_SCORES_DDL.rsplit(",", 1)[0]
PLAYERS_FACT_COLUMNS = ddl_columns(PLAYERS_FACT_DDL)
BOX_DOUBLE_COLUMNS = [c for c, t in ddl_types(PLAYERS_FACT_DDL).items() if t == "double"]
GAME_DOUBLE_COLUMNS = [c for c in GAME_SIDE_COLUMNS if GAME_LOG_TYPES[c] == "double"]
