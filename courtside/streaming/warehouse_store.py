"""Keep the raw and warehouse tables current as game rows and box lines land in batches.

Games are divided into parts of about a thousand by their id. A batch passes on
only what it changes: the parts of its games are merged and derived anew, down
to small sums per season, player and team. The season tables add these sums up
when they are read, so they cannot fall behind. Everything is written to new
folders. Then one small file names them, so all tables change at once, a stop in
between loses nothing, and the batch can simply be applied again.

Merging ignores order and repeats: of a game row the newest version counts, and
equal box lines count once. Box lines are kept before their game is known, so a
game that lands late brings them in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.reshape import pivot_sides
from courtside.operators.versions import newest_rows
from courtside.plans import ingest, models
from courtside.schemas import (GAME_SIDE_COLUMNS, GAMES_COLUMNS, GAMES_DDL, GAMES_SIDE_TYPES, PLAYERS_DDL,
                               PLAYERS_FACT_COLUMNS, PLAYERS_FACT_DDL, SEASONS_DDL, TEAMS_DDL)
from courtside.session import checkpoint_root, run_token
from courtside.sources.catalog import list_objects, path_exists
from courtside.streaming.game_store import PART_LENGTH

PART = "part"
COMMIT_DDL = "number long, run string, name string, part string, unsettled long"
SUMS = ("pts", "reb", "ast")
TEAM_MEASURES = {"points": "avg_points", "rebounds": "avg_rebounds", "assists": "avg_assists",
                 "fg_pct": "avg_fg_pct", "plus_minus": "avg_plus_minus"}

#: Stored tables and their columns. The other tables are projections of these.
STORED = {
    "versions": f"GAME_ID string, {', '.join(f'{c} {t}' for c, t in GAMES_SIDE_TYPES.items())}, landed_at timestamp",
    "games": f"{GAMES_DDL}, conflict boolean",
    "lines": f"{PLAYERS_FACT_DDL}, published boolean",
    "fct_player_games": "game_id string, season_id long, game_date date, player_id long, team_id long, "
                        "home_away string, pts double, reb double, ast double, min double, plus_minus double, "
                        "is_30_plus long",
    "player_sums": "season_id long, player_id long, team_id long, whole boolean, games long, is_30_plus long, "
                   + ", ".join(f"{c} double, n_{c} long" for c in SUMS),
    "team_sums": "season_id long, team_id long, team_name string, games long, "
                 + ", ".join(f"{c} double, n_{c} long" for c in TEAM_MEASURES),
    "players": PLAYERS_DDL, "teams": TEAMS_DDL, "seasons": SEASONS_DDL,
}
PROJECTIONS = {
    "games": ("games", lambda df: df.select(*GAMES_COLUMNS)),
    "games_union": ("games", models.games_union),
    "players_fact": ("lines", lambda df: df.where("published").select(*PLAYERS_FACT_COLUMNS)),
    "box_lines": ("lines", lambda df: df.select(*PLAYERS_FACT_COLUMNS)),
    "int_player_game_stats": ("fct_player_games", lambda df: df.drop("is_30_plus")),
    "dim_players": ("players", models.dim_players),
    "dim_teams": ("teams", models.dim_teams),
}

#: Tables that are put together from the sums of all parts when they are read.
SUMMARIES = ("fct_player_season", "rpt_player_season_stats", "rpt_team_season_stats")


def game_part(game_id: str) -> Column:
    """The part of a game: season type, year and all but three digits of its id."""
    return F.coalesce(F.regexp_replace(F.substring(game_id, 1, PART_LENGTH), "[^0-9A-Za-z]", "_"), F.lit("none"))


def by_part(rows: DataFrame, game_id: str) -> DataFrame:
    """``rows`` with their part, shuffled so that the rows of a part lie together."""
    return rows.withColumn(PART, game_part(game_id)).repartition(PART)


def summed(sums: DataFrame, keys: list[str], measures: Iterable[str]) -> DataFrame:
    """Sums of several parts added up. A game lies in one part, so the numbers of games add up too."""
    counts = [f"n_{c}" for c in measures if f"n_{c}" in sums.columns]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("games", *measures, *counts)])


def mean(measure: str) -> Column:
    return F.try_divide(F.col(measure), F.col(f"n_{measure}"))


class WarehouseStore:
    """The tables under ``root``, for one writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = f"{self.root}/commits"
        checkpoint_root(spark)

    # -- stored parts ----------------------------------------------------------
    def _state(self) -> dict[tuple[str, str], tuple[int, str | None, int]]:
        """For each table and part: the number, folder and unsettled games of its last write."""
        if not path_exists(self.spark, self.commits):
            return {}
        last = F.max(F.struct("number", "run", "unsettled")).alias("last")
        rows = self.spark.read.schema(COMMIT_DDL).parquet(self.commits).groupBy("name", PART).agg(last)
        return {(r["name"], r[PART]): tuple(r["last"]) for r in rows.collect()}

    def _begin(self) -> tuple[dict[tuple[str, str], tuple[int, str | None, int]], str]:
        """The current state, to be changed by a new write, and the folder name for it."""
        state = self._state()
        self.number = 1 + max((number for number, _, _ in state.values()), default=0)
        return state, run_token()

    def _read(self, state: dict, name: str, parts: list[str] | None = None) -> DataFrame:
        folders = [f"{self.root}/{name}/{run}/{PART}={part}" for (table, part), (_, run, _) in sorted(state.items())
                   if table == name and run and (parts is None or part in parts)]
        if not folders:
            return self.spark.createDataFrame([], STORED[name])
        return self.spark.read.schema(STORED[name]).parquet(*folders)

    def _write(self, state: dict, name: str, rows: DataFrame, part: Column, parts: list[str], run: str,
               gathered: bool = False) -> None:
        """Write ``rows`` as the new content of ``parts``, to be read with ``_read``.

        ``gathered`` rows of a part already lie together and are not shuffled again.
        """
        path = f"{self.root}/{name}/{run}"
        columns = self.spark.createDataFrame([], STORED[name]).schema
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns], part.alias(PART))
        (typed if gathered else typed.repartition(PART)).write.partitionBy(PART).parquet(path)
        filled = {folder.removeprefix(f"{PART}=") for folder, _ in list_objects(self.spark, path)}
        state.update({(name, p): (self.number, run if p in filled else None, 0) for p in parts})

    def _commit(self, state: dict) -> None:
        rows = [(n, run, name, part, unsettled) for (name, part), (n, run, unsettled) in state.items() if n == self.number]
        self.spark.createDataFrame(rows, COMMIT_DDL).coalesce(1).write.mode("append").parquet(self.commits)

    # -- input -------------------------------------------------------------------
    def load_master_lists(self, **lists: DataFrame) -> None:
        """Store the master lists ``players``, ``teams`` and ``seasons``; a list replaces its earlier copy."""
        state, run = self._begin()
        for name, rows in lists.items():
            self._write(state, name, rows, F.lit("all"), ["all"], run)
        self._commit(state)

    def refresh(self, game_rows: DataFrame | None = None, box_lines: DataFrame | None = None) -> None:
        """Bring all tables up to date with landed game rows and box lines, in one step.

        A played line whose clock cannot be read fails the batch once its game is known.
        """
        typed = None if game_rows is None else ingest.typed_game_rows(game_rows)
        lines = None if box_lines is None else ingest.normalize_box_lines(box_lines)
        parts = sorted({r[0] for df in (typed, lines) if df is not None
                        for r in df.select(game_part("GAME_ID")).distinct().collect()})
        if not parts:
            return
        state, run = self._begin()
        games = self._merge_games(state, typed, parts, run)
        self._merge_lines(state, lines, games, parts, run)
        self._commit(state)

    # -- what a batch passes on ----------------------------------------------------
    def _merge_games(self, state: dict, typed: DataFrame | None, parts: list[str], run: str) -> DataFrame:
        """The newest versions, the wide games and the sums per team of ``parts``."""
        if typed is None:
            return self._read(state, "games", parts)
        # The rows of a part are shuffled together first, so that the versions of a game need no shuffle of their own.
        rows = by_part(self._read(state, "versions", parts).unionByName(typed), "GAME_ID")
        newest = newest_rows(rows, [PART, "GAME_ID", "TEAM_ID"], "landed_at")
        self._write(state, "versions", newest, F.col(PART), parts, run, gathered=True)
        # Tied rows of a team stand on one side, or on both sides as the same team.
        conflict = (F.col("_rows") > 1) | F.coalesce(F.col("TEAM_ID_AG") == F.col("TEAM_ID_HG"), F.lit(False))
        wide = pivot_sides(self._read(state, "versions", parts), "GAME_ID", GAME_SIDE_COLUMNS).withColumn("conflict", conflict)
        self._write(state, "games", wide, game_part("GAME_ID"), parts, run)
        games = self._read(state, "games", parts)
        for r in games.where("conflict").groupBy(game_part("GAME_ID").alias(PART)).count().collect():
            state["games", r[PART]] = (*state["games", r[PART]][:2], r["count"])
        sides = models.games_union(games.where("NOT conflict")).where("team_id IS NOT NULL")
        sums = sides.groupBy(game_part("game_id").alias(PART), "season_id", "team_id", "team_name").agg(
            F.count_distinct("game_id").alias("games"), *[F.sum(c).alias(c) for c in TEAM_MEASURES],
            *[F.count(c).alias(f"n_{c}") for c in TEAM_MEASURES])
        self._write(state, "team_sums", sums, F.col(PART), parts, run)
        return games

    def _merge_lines(self, state: dict, lines: DataFrame | None, games: DataFrame, parts: list[str], run: str) -> None:
        """The box lines, the player game fact and the sums per player of ``parts``."""
        known = self._read(state, "lines", parts).drop("published")
        if lines is None and not any((("lines", p) in state) for p in parts):
            return
        rows = known if lines is None else known.unionByName(lines)
        if not any(("games", p) in state for p in parts):
            unmatched = by_part(rows, "GAME_ID").dropDuplicates().withColumn("published", F.lit(False))
            self._write(state, "lines", unmatched, F.col(PART), parts, run, gathered=True)
            return
        # Whole lines are shuffled once, by part, together with the ids of its games: a join would shuffle them again.
        found = games.where("GAME_ID IS NOT NULL").select("GAME_ID", F.lit(True).alias("found"))
        rows = rows.unionByName(found, allowMissingColumns=True)
        published = F.max("found").over(Window.partitionBy(PART, "GAME_ID")).isNotNull()
        flagged = by_part(rows, "GAME_ID").dropDuplicates().withColumn("published", published).where("found IS NULL")
        self._write(state, "lines", flagged, F.col(PART), parts, run, gathered=True)
        published = self._read(state, "lines", parts).where("published")
        stats = models.int_player_game_stats(published, models.games_union(games.where("NOT conflict")))
        self._write(state, "fct_player_games", models.fct_player_games(stats), game_part("game_id"), parts, run)
        fact = self._read(state, "fct_player_games", parts)
        keyed = by_part(fact.select("game_id", "season_id", "player_id", "team_id", "is_30_plus", *SUMS), "game_id")
        by_player = [PART, "season_id", "player_id"]
        measures = [F.count_distinct("game_id").alias("games"), F.sum("is_30_plus").alias("is_30_plus"),
                    *[F.sum(c).alias(c) for c in SUMS], *[F.count(c).alias(f"n_{c}") for c in SUMS]]
        # A player's games over all teams are counted apart, as one game may hold lines for two teams.
        whole = keyed.groupBy(*by_player).agg(F.lit(None).alias("team_id"), F.lit(True).alias("whole"), *measures)
        per_team = keyed.groupBy(*by_player, "team_id").agg(F.lit(False).alias("whole"), *measures)
        self._write(state, "player_sums", whole.unionByName(per_team), F.col(PART), parts, run, gathered=True)

    # -- output ------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A raw or warehouse table as of the last batch.

        Fails while different rows of a game share the newest landing time, as
        the full build does; a newer row settles them.
        """
        state = self._state()
        if name != "box_lines" and any(unsettled for _, _, unsettled in state.values()):
            raise ValueError("different rows landed at the same time for one game and team or side")
        if name in SUMMARIES:
            return getattr(self, f"_{name}")(state)
        stored, project = PROJECTIONS.get(name, (name, lambda df: df))
        return project(self._read(state, stored))

    def _fct_player_season(self, state: dict) -> DataFrame:
        sums = self._read(state, "player_sums").where("whole")
        return summed(sums, ["season_id", "player_id"], ["is_30_plus", *SUMS]).select(
            "season_id", "player_id", F.col("games").alias("games_played"), mean("pts").alias("avg_points"),
            mean("reb").alias("avg_rebounds"), mean("ast").alias("avg_assists"), F.col("is_30_plus").alias("games_30_plus"))

    def _rpt_player_season_stats(self, state: dict) -> DataFrame:
        totals = summed(self._read(state, "player_sums").where("NOT whole"), ["season_id", "player_id", "team_id"], SUMS)
        return models.player_season_report(
            totals, models.dim_players(self._read(state, "players")), models.dim_teams(self._read(state, "teams")),
            self._read(state, "seasons"))

    def _rpt_team_season_stats(self, state: dict) -> DataFrame:
        labels = self._read(state, "seasons").select("season_id", F.col("season_label").alias("season")).distinct()
        sums = self._read(state, "team_sums").join(labels, "season_id")
        return summed(sums, ["season", "team_id", "team_name"], TEAM_MEASURES).select(
            "season", "team_id", "team_name", *[mean(c).alias(name) for c, name in TEAM_MEASURES.items()],
            F.col("games").alias("games_played"))
