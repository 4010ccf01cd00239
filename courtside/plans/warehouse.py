"""The warehouse chain built from one landing root, and one query per model.

``LandedData`` builds every frame lazily from the landed tables, so a query
only plans what it needs and Catalyst prunes the rest. The ``build_*``
functions publish one model as a warehouse table and return the stored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import ingest, models
from courtside.sources.catalog import Warehouse
from courtside.sources.landed import read_landed


class LandedData:
    """Frames derived from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @cached_property
    def games(self) -> DataFrame:
        return ingest.build_games(self.read("game_log"))

    @cached_property
    def players_fact(self) -> DataFrame:
        return ingest.build_players_fact(self.read("box_scores"), self.games.select("GAME_ID"))

    def line_values(self, *columns: str) -> DataFrame:
        """``columns`` (GAME_ID among them) of ``players_fact``, with less to shuffle."""
        return ingest.published_line_values(self.read("box_scores"), self.games.select("GAME_ID"), list(columns))

    @cached_property
    def distinct_box_lines(self) -> DataFrame:
        return ingest.normalize_box_lines(self.read("box_scores")).dropDuplicates()

    @cached_property
    def games_union(self) -> DataFrame:
        return models.games_union(self.games)

    @cached_property
    def int_player_game_stats(self) -> DataFrame:
        # Joining games_union on the game already keeps only lines of published games, so the distinct lines stand in for players_fact
        # here without a second pass over the games.
        lines = ingest.distinct_line_values(ingest.normalize_box_lines(self.read("box_scores")), models.STATS_COLUMNS)
        return models.int_player_game_stats(lines, self.games_union)

    @cached_property
    def fct_player_games(self) -> DataFrame:
        return models.fct_player_games(self.int_player_game_stats)

    @cached_property
    def fct_player_season(self) -> DataFrame:
        return models.fct_player_season(self.fct_player_games)

    @cached_property
    def dim_players(self) -> DataFrame:
        return models.dim_players(self.read("players"))

    @cached_property
    def dim_teams(self) -> DataFrame:
        return models.dim_teams(self.read("teams"))

    @cached_property
    def seasons(self) -> DataFrame:
        return self.read("seasons")

    @cached_property
    def rpt_player_season_stats(self) -> DataFrame:
        return models.rpt_player_season_stats(self.fct_player_games, self.dim_players,
                                              self.dim_teams, self.seasons)

    @cached_property
    def rpt_team_season_stats(self) -> DataFrame:
        return models.rpt_team_season_stats(self.games_union, self.seasons)


def _publish(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Warehouse(spark).publish(getattr(LandedData(spark, root), name), name)


def build_games_union(spark: SparkSession, root: str) -> DataFrame:
    """Publish games_union (two rows per game) from the landed data under ``root``."""
    return _publish(spark, root, "games_union")


def build_int_player_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Publish int_player_game_stats (played lines with their game side)."""
    return _publish(spark, root, "int_player_game_stats")


def build_dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Publish the player dimension."""
    return _publish(spark, root, "dim_players")


def build_dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """Publish the team dimension."""
    return _publish(spark, root, "dim_teams")


def build_fct_player_games(spark: SparkSession, root: str) -> DataFrame:
    """Publish the player game fact."""
    return _publish(spark, root, "fct_player_games")


def build_fct_player_season(spark: SparkSession, root: str) -> DataFrame:
    """Publish the player season fact."""
    return _publish(spark, root, "fct_player_season")


def build_rpt_player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Publish the player season report."""
    return _publish(spark, root, "rpt_player_season_stats")


def build_rpt_team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Publish the team season report."""
    return _publish(spark, root, "rpt_team_season_stats")
